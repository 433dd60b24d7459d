"""Tests for exact statistics, the accuracy of approximate statistics, and the volume model."""

from bisect import bisect_left, bisect_right
from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pytest

from quayside import LoadTask, load
from quayside.operators.growth import (
    estimate_overlap,
    compute_running_totals,
    summarize_runs,
)
from quayside.operators.quantiles import compute_range_boundaries
from quayside.operators.statistics import (
    estimate_statistics,
    compute_exact_statistics,
    find_frequent_values,
    measure_key_skew,
)
from quayside.operators.volume import (
    fit_volume_model,
    compute_hourly_volumes,
    score_volumes,
)
from quayside.session import create_local_df
from quayside.warehouse.maintenance import get_statistics_table
from tests.support import collect_rows


def test_exact_statistics_use_native_type_ordering(spark):
    rows = [
        (9, Decimal("-0.50"), "", datetime(2024, 3, 10, 2, 30), None),
        (10, Decimal("0.00"), "😀", datetime(1, 1, 1, 0, 0, 0, 1), None),
        (10, None, "\uffff", None, None),
    ]
    schema = "n int, d decimal(4,2), s string, t timestamp_ntz, none string"
    df = create_local_df(spark, rows, schema)
    assert sorted(collect_rows(compute_exact_statistics(df))) == [
        ("d", 3, 1, 2, "-0.50", "0.00", None),
        ("n", 3, 0, 2, "9", "10", None),
        ("none", 3, 3, 0, None, None, None),
        ("s", 3, 0, 3, "", "😀", 4),
        (
            "t",
            3,
            1,
            2,
            "0001-01-01 00:00:00.000001",
            "2024-03-10 02:30:00.000000",
            None,
        ),
    ]


def test_statistics_handle_empty_table(spark):
    empty_df = spark.range(0)
    assert collect_rows(compute_exact_statistics(empty_df)) == [
        ("id", 0, 0, 0, None, None, None)
    ]
    assert collect_rows(estimate_statistics(empty_df)) == [("id", 0, 0, 0)]
    assert collect_rows(measure_key_skew(empty_df, ["id"], 32)) == [
        ("id", 0, 0, None, 0, 1.0)
    ]
    assert (
        find_frequent_values(empty_df, ["id"]).isEmpty()
        and compute_range_boundaries(empty_df, "id", 4).isEmpty()
    )


@pytest.mark.parametrize("statistics", ["off", "estimated", "exact"])
def test_load_respects_statistics_mode(spark, warehouse, statistics):
    df = spark.range(7)
    state = load(warehouse, LoadTask("d.t", df, df.schema, statistics=statistics)).state
    column_stats = dict(spark.sql(f"DESCRIBE EXTENDED {state.generation} id").collect())
    assert (column_stats["max"] == "6") == (statistics == "estimated")
    assert get_statistics_table(warehouse.table("d.t")).exists() == (
        statistics == "exact"
    )


def test_approximate_distinct_counts_are_within_tolerance(spark):
    columns = "id", "string(id % 40000) AS s", "nullif(id % 3, 0) AS few"
    df = spark.range(300_000).selectExpr(*columns)
    estimates = {name: stats for name, *stats in collect_rows(estimate_statistics(df))}
    assert estimates["id"] == [300_000, 0, pytest.approx(300_000, rel=0.03)]
    assert estimates["s"] == [300_000, 0, pytest.approx(40_000, rel=0.03)]
    assert estimates["few"] == [300_000, 100_000, 2]


def test_frequent_values_at_the_threshold(spark):
    key_expr = "CASE WHEN id % 100 = 0 THEN -1 WHEN id < 1001 THEN -2 WHEN id % 3 > 0 THEN id END AS key"
    frequent_df = find_frequent_values(
        spark.range(0, 100_000, 1, 7).selectExpr(key_expr), ["key"]
    )
    assert collect_rows(frequent_df) == [("key", -1, 1000, 100_000)]


def test_key_skew_breaks_ties_by_smallest_value(spark):
    df = create_local_df(spark, zip([5, 5, 3, 3, 9, None, None, None]), "key int")
    assert collect_rows(measure_key_skew(df, ["key"], 4)) == [("key", 3, 3, 3, 2, 1.5)]


def test_range_boundaries_are_input_values_within_rank_tolerance(spark):
    timestamp_expr = "timestampadd(MICROSECOND, -if(id % 3 = 0, 0, id * id), TIMESTAMP_NTZ '9999-12-31') AS at"
    df = spark.range(0, 150_000, 1, 5).selectExpr(timestamp_expr)
    values = sorted(value for (value,) in collect_rows(df))
    boundaries = collect_rows(compute_range_boundaries(df, "at", 64))
    assert [index for index, *_ in boundaries] == list(range(1, 64))
    for index, boundary, count in boundaries:
        lower_rank = bisect_left(values, boundary)
        upper_rank = bisect_right(values, boundary)
        assert count == len(values) and lower_rank < upper_rank
        assert (
            lower_rank - 0.002 * count
            <= count * index / 64
            <= upper_rank + 0.002 * count
        )


def test_running_totals_merge_independent_summaries(spark):
    runs = [
        spark.range(n, n + 50_000).selectExpr("id", f"{n} AS run") for n in (0, 20_000)
    ]
    first_summary, second_summary = (summarize_runs(run, "id", "run") for run in runs)
    totals = sorted(
        collect_rows(
            compute_running_totals(
                second_summary.union(first_summary).union(first_summary), "run"
            )
        )
    )
    assert totals[0] == pytest.approx((0, 100_000, 100_000, 50_000, 50_000), rel=0.03)
    assert totals[1] == pytest.approx(
        (20_000, 50_000, 150_000, 50_000, 70_000), rel=0.03
    )


def test_overlap_estimate_is_accurate_for_small_and_large_batches(spark):
    small_df = spark.range(1_999_970, 2_000_070).selectExpr("id", "1 AS run")
    large_df = spark.range(1_940_000, 2_060_000).selectExpr(
        "least(id, 2020000) AS id", "2 AS run"
    )
    null_key_df = spark.range(5).selectExpr("bigint(NULL) AS id", "3 AS run")
    batches_df = small_df.union(large_df).union(null_key_df)
    overlap_df = estimate_overlap(spark.range(2_000_000), batches_df, "id", "run")
    shared_key_counts = {row.run: row.shared_keys for row in overlap_df.collect()}
    assert shared_key_counts == {1: 30, 2: pytest.approx(60_000, rel=0.05), 3: 0}


def test_volume_model_fits_marginal_totals_and_flags_holdout_anomalies(spark):
    hours = [datetime(2024, 3, 1) + timedelta(hours=n) for n in range(24 * 14)]
    rates = [
        (200 + 10 * hour.hour) * (0.4 if hour.weekday() > 4 else 1) for hour in hours
    ]
    volumes = np.random.default_rng(1).poisson(rates).tolist()
    volumes[180], volumes[300] = 0, volumes[300] * 3
    schema = "hour_start timestamp_ntz, volume long"
    df = create_local_df(spark, zip(hours, volumes, strict=True), schema)
    model = fit_volume_model(df.filter("date(hour_start) < '2024-03-08'"))
    scored = sorted(collect_rows(score_volumes(df, model)))
    assert [hour for hour, *_, is_anomaly in scored if is_anomaly] == [
        hours[180],
        hours[300],
    ]
    assert [row[2] for row in scored[168:]] == pytest.approx(rates[168:], rel=0.1)
    # In a maximum likelihood fit, expected and actual totals match for every level of each factor.
    for in_level in (lambda hour: hour.hour == 5, lambda hour: hour.weekday() > 4):
        _, actual, expected, _ = zip(
            *(row for row in scored[:168] if in_level(row[0])), strict=True
        )
        assert sum(expected) == pytest.approx(sum(actual))


def test_hourly_volumes_count_distinct_ids_for_every_hour(spark):
    timestamps = [datetime(2024, 3, 10, 2, 59)] * 2 + [datetime(2024, 3, 11), None]
    df = create_local_df(
        spark, [(1, ts) for ts in timestamps], "id int, at timestamp_ntz"
    )
    day = date(2024, 3, 10)
    volumes = sorted(collect_rows(compute_hourly_volumes(df, "at", "id", day, day)))
    assert volumes == [
        (datetime(2024, 3, 10, hour), int(hour == 2)) for hour in range(24)
    ]
