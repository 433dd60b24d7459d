"""Test that layout jobs preserve all rows and apply the expected sort order and bucketing."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from quayside.helpdesk import layouts, layouts_sql, upserts, upserts_sql
from tests.support import to_multiset, collect_rows


@pytest.mark.parametrize(
    ("job", "rows_sql", "keys"),
    [
        (layouts.layout_sorted, "FROM tickets", ["updated_at"]),
        (
            layouts.layout_compound,
            "FROM ticket_changes",
            ["account_id", "id", "updated_at"],
        ),
        (layouts.layout_interleaved, layouts_sql.PAYMENTS_WITH_Z_VALUE, ["z_value"]),
        (layouts.layout_compact, "FROM payments", ["account_id", "paid_at"]),
    ],
    ids=["sorted", "compound", "interleaved", "compact"],
)
def test_rows_are_sorted_across_files(spark, data_dir, database, job, rows_sql, keys):
    result_df = job(spark, data_dir)
    assert to_multiset(result_df.drop("file_no", "row_no")) == to_multiset(
        database.sql(rows_sql).fetchall()
    )
    rows = collect_rows(
        result_df.select("file_no", "row_no", *keys).orderBy("file_no", "row_no")
    )
    rows_per_file = Counter(row[0] for row in rows)
    assert len(rows_per_file) > 1
    assert [row[:2] for row in rows] == [
        (f, n) for f in range(len(rows_per_file)) for n in range(rows_per_file[f])
    ]
    nulls_first_keys = [
        [(value is not None, value) for value in row[2:]] for row in rows
    ]
    assert nulls_first_keys == sorted(nulls_first_keys)


@pytest.mark.parametrize(
    ("job", "rows_sql", "key", "buckets"),
    [
        (layouts.layout_bucketed, "FROM ticket_changes", "account_id", 32),
        (upserts.upsert_keeps_layout, upserts_sql.ACCOUNTS_AFTER_UPSERT, "id", 16),
    ],
    ids=["appends", "upsert"],
)
def test_equal_keys_share_a_bucket(
    spark, data_dir, database, job, rows_sql, key, buckets
):
    result_df = job(spark, data_dir)
    assert to_multiset(result_df.drop("bucket")) == to_multiset(
        database.sql(rows_sql).fetchall()
    )
    bucket_assignments = set(collect_rows(result_df.select(key, "bucket")))
    assert len(bucket_assignments) == len(dict(bucket_assignments))
    keys_per_bucket = Counter(bucket for _, bucket in bucket_assignments)
    assert set(keys_per_bucket) == set(range(buckets))
    assert max(keys_per_bucket.values()) <= len(bucket_assignments) / 10


def test_interleaved_bins_are_balanced(spark, data_dir, database):
    result_df = layouts.layout_bucketed_interleaved(spark, data_dir)
    rows = result_df.collect()
    assert to_multiset(row[:-4] for row in rows) == to_multiset(
        database.sql("FROM ticket_changes").fetchall()
    )
    bucket_assignments = {(row.change_id, row.bucket) for row in rows}
    assert len(bucket_assignments) == len(dict(bucket_assignments))
    for row in rows:
        bit_pairs = zip(f"{row.account_bin:08b}", f"{row.time_bin:08b}", strict=True)
        assert row.z_value == int("".join(high + low for high, low in bit_pairs), 2)
    for key, bin_column in [("account_id", "account_bin"), ("updated_at", "time_bin")]:
        assert {row[bin_column] for row in rows if row[key] is None} == {0}
        non_null_pairs = sorted(
            (row[key], row[bin_column]) for row in rows if row[key] is not None
        )
        values, bins = zip(*non_null_pairs, strict=True)
        assert list(bins) == sorted(bins)
        for value, bin_no in zip(values, bins, strict=True):
            lower_rank = bisect_left(values, value)
            upper_rank = bisect_right(values, value)
            assert bins[lower_rank] == bins[upper_rank - 1]
            assert (
                256 * lower_rank / len(values) - 4
                <= bin_no
                <= 256 * upper_rank / len(values) + 4
            )


def test_data_skipping_depends_on_sort_style_and_filter_column(spark, data_dir):
    report = layouts.layout_compare_sort_styles(spark, data_dir).collect()
    scan_ratio = {
        (row.sort_style, row.filter_column): row.share_of_rows_read for row in report
    }
    assert (
        scan_ratio["compound", "account_id"]
        < scan_ratio["interleaved", "account_id"]
        < 0.5
    )
    assert (
        scan_ratio["interleaved", "updated_at"]
        < 0.5
        < scan_ratio["compound", "updated_at"]
    )
