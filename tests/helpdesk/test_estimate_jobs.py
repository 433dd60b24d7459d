"""Test approximate statistics jobs: exact columns match and estimates are within tolerance."""

from bisect import bisect_left, bisect_right

import pytest

from quayside.helpdesk import statistics, statistics_sql
from tests.support import collect_rows


@pytest.mark.parametrize(
    ("job", "truth_sql", "exact_columns"),
    [
        (statistics.stats_approx_distinct, statistics_sql.CHANGE_STATISTICS, 3),
        (statistics.stats_running_distinct, statistics_sql.EXACT_RUNNING_TOTALS, 3),
        (statistics.upsert_overlap_estimate, statistics_sql.EXACT_OVERLAP, 2),
    ],
    ids=["distinct", "running", "overlap"],
)
def test_estimates_are_within_tolerance(
    spark, data_dir, database, job, truth_sql, exact_columns
):
    actual_rows = sorted(collect_rows(job(spark, data_dir)))
    expected_rows = sorted(database.sql(truth_sql).fetchall())
    for actual, expected in zip(actual_rows, expected_rows, strict=True):
        assert actual[:exact_columns] == expected[:exact_columns]
        approx_expected = pytest.approx(
            expected[exact_columns : len(actual)], rel=0.05, abs=2
        )
        assert actual[exact_columns:] == approx_expected


def test_sort_key_quantiles_are_within_rank_tolerance(spark, data_dir, database):
    query = "SELECT updated_at FROM ticket_changes WHERE updated_at NOTNULL ORDER BY 1"
    values = [value for (value,) in database.sql(query).fetchall()]
    boundaries = sorted(
        collect_rows(statistics.stats_sort_key_quantiles(spark, data_dir))
    )
    assert [quantile_no for quantile_no, *_ in boundaries] == list(range(1, 64))
    for quantile_no, boundary, count in boundaries:
        tolerance = 0.002 * count + 1
        lower_rank = bisect_left(values, boundary)
        upper_rank = bisect_right(values, boundary)
        assert count == len(values) and lower_rank < upper_rank
        assert (
            lower_rank - tolerance <= count * quantile_no / 64 <= upper_rank + tolerance
        )
