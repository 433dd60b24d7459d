"""Tests for table layouts, verified against the Parquet files and query plans."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quayside import Layout, LoadTask, Schema, load
from quayside.functions.ordinals import deinterleave
from quayside.operators.layout import Z_VALUE, with_z_value
from quayside.session import create_local_df
from quayside.warehouse.alter import add_columns
from quayside.warehouse.maintenance import compact
from quayside.warehouse.placement import (
    read_range,
    read_with_bucket,
    summarize_children,
)
from quayside.warehouse.writes import append_rows
from tests.support import (
    SimulatedCrash,
    to_multiset,
    get_executed_plan,
    collect_rows,
    settings,
    stopping,
)

LAYOUTS = [
    Layout(sort_by="at", partition_by="slice", min_files=2),
    Layout("key", 4, "at"),
    Layout("key", 4, "at", partition_by="slice"),
    Layout("key", 4, ["key", "at"], "interleaved"),
]


def make_skewed_df(spark, num_rows: int = 6000):
    """Build a skewed DataFrame in which half the rows are duplicates of a single row."""
    return (
        spark.range(0, num_rows, 1, 16)
        .selectExpr("if(id % 2 = 0, 0, id) AS n")
        .selectExpr(
            "n % 101 AS key",
            "timestampadd(HOUR, n * 7919 % 2400, TIMESTAMP_NTZ '2024-01-01') AS at",
            "n % 3 = 0 AS slice",
        )
    )


def read_rows_per_file(state, *columns: str) -> list[list[tuple]]:
    paths = sorted(path.removeprefix("file://") for path in state.rows().inputFiles())
    tables = (pq.ParquetFile(path).read(list(columns)) for path in paths)
    return [
        [tuple(map(row.get, columns)) for row in table.to_pylist()] for table in tables
    ]


def test_sorted_files_are_range_partitioned_and_balanced(spark, warehouse):
    layout = Layout(sort_by=["key", "at"], min_files=8)
    state = append_rows(warehouse.table("d.t"), make_skewed_df(spark), layout=layout)
    rows_per_file = read_rows_per_file(state, "key", "at")
    assert sum(rows_per_file, []) == sorted(
        collect_rows(make_skewed_df(spark).select("key", "at"))
    )
    assert len(rows_per_file) == 8 and max(map(len, rows_per_file)) < 6000 / 4


@pytest.mark.parametrize("layout", LAYOUTS)
def test_files_remain_sorted_after_upsert(spark, warehouse, layout):
    df = make_skewed_df(spark, 600)
    for task_layout in (layout, Layout()):
        task = LoadTask("d.t", df, df.schema, "upsert", "key", "at", layout=task_layout)
        state = load(warehouse, task).state
        rows_per_file = read_rows_per_file(
            state, Z_VALUE if layout.interleaved else "at"
        )
        assert all(rows == sorted(rows) for rows in rows_per_file)
        assert to_multiset(
            spark.table(warehouse.table("d.t").sql_name())
        ) == to_multiset(df)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_small_upsert_does_not_shuffle_large_table(spark, warehouse, layout):
    """The new row is written to its own file, showing that existing rows were not shuffled."""
    df = make_skewed_df(spark)
    table = warehouse.table("d.t")
    append_rows(table, df, layout=layout)
    batch_df = create_local_df(spark, [(7, datetime(2025, 1, 1), True)], df.schema)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "4k"}):
        state = load(
            warehouse, LoadTask("d.t", batch_df, None, "upsert", "key", "at")
        ).state
    assert to_multiset(table.read()) == to_multiset(
        df.filter("key <> 7").union(batch_df)
    )
    rows_per_file = read_rows_per_file(state, Z_VALUE if layout.interleaved else "at")
    assert all(rows == sorted(rows) for rows in rows_per_file)
    assert any(len(rows) == 1 for rows in rows_per_file)


@pytest.mark.usefixtures("as_if_large")
def test_skewed_bucket_is_written_by_multiple_tasks(spark, warehouse):
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k"}):
        state = append_rows(
            warehouse.table("d.t"), make_skewed_df(spark), layout=Layout("key", 2)
        )
    assert sum((0,) in rows for rows in read_rows_per_file(state, "key")) > 1
    assert read_with_bucket(state).select("key", "bucket").distinct().count() == 101
    assert (
        state.rows().filter("key = 0").count()
        == make_skewed_df(spark).filter("key = 0").count()
    )


def test_time_range_read_skips_data_in_sorted_table(spark, warehouse):
    layout = Layout(sort_by="at", min_files=16)
    state = append_rows(warehouse.table("d.t"), make_skewed_df(spark), layout=layout)
    day_df = read_range(state, "at", F.lit(date(2024, 3, 10)), F.lit(date(2024, 3, 11)))
    assert (
        len(day_df.collect())
        == make_skewed_df(spark).filter("date(at) = '2024-03-10'").count()
        > 0
    )
    scan = day_df._jdf.queryExecution().executedPlan().collectLeaves().apply(0)
    assert scan.metrics().apply("numOutputRows").value() < 6000 / 4


@pytest.mark.parametrize("hot_rows", ["1000", "1000000"])
def test_bucketed_join_shuffles_only_with_hot_keys(spark, warehouse, hot_rows):
    parent_df = spark.range(-1, 120).selectExpr("nullif(id div 2, 5) AS id")
    parent_state = append_rows(
        warehouse.table("d.parent"), parent_df, layout=Layout("id", 4)
    )
    child_state = append_rows(
        warehouse.table("d.child"), make_skewed_df(spark), layout=Layout("key", 4)
    )
    agg_exprs = F.count("*").alias("rows"), F.count_distinct("at").alias("times")
    with settings(spark, {"spark.quayside.hotKeyRows": hot_rows}):
        joined_df = summarize_children(parent_state, child_state, *agg_exprs)
    assert ("Exchange" in get_executed_plan(joined_df)) == (hot_rows == "1000")
    summary_df = make_skewed_df(spark).groupBy(F.col("key").alias("id")).agg(*agg_exprs)
    assert to_multiset(joined_df) == to_multiset(
        parent_df.join(summary_df, "id", "left")
    )


@pytest.mark.usefixtures("as_if_large")
def test_hot_key_aggregation_includes_defaults_and_partition_values(spark, warehouse):
    parent_state = append_rows(
        warehouse.table("d.parent"), spark.range(2), layout=Layout("id", 4)
    )
    child_table = warehouse.table("d.child")
    append_rows(
        child_table,
        make_skewed_df(spark),
        layout=Layout("key", 4, partition_by="slice"),
    )
    add_columns(child_table, Schema.of(fee="int4 DEFAULT 5"))
    joined_df = summarize_children(
        parent_state, child_table.state(), F.avg("fee"), F.max("slice")
    )
    assert "Bucketed: false" in get_executed_plan(joined_df)
    assert to_multiset(joined_df) == to_multiset([(0, 5, True), (1, 5, True)])


@pytest.mark.usefixtures("at_any_size")
@pytest.mark.parametrize("binning", ["quantile", "range"])
def test_z_values_are_stable_until_compaction(spark, warehouse, binning):
    grid_df = spark.range(400).selectExpr("id", "id div 20 AS x", "id % 20 AS y")
    layout = Layout(
        sort_by=["x", "y"], sort_style="interleaved", binning=binning, bin_bits=4
    )
    table = warehouse.table("d.t")
    initial_state = append_rows(table, grid_df, layout=layout)
    batch_df = create_local_df(
        spark, [(0, 8, 8), *((n, n, -n) for n in range(500, 900))], grid_df.schema
    )
    state = load(warehouse, LoadTask("d.t", batch_df, None, "upsert", "id", "x")).state
    assert list(
        to_multiset(
            state.stored_rows().filter("x = 8 AND y = 8").select(Z_VALUE)
        ).values()
    ) == [2]
    assert state.stored_rows().filter(f"{Z_VALUE} NOT BETWEEN 0 AND 255").isEmpty()
    compact(table)
    assert initial_state.definition == state.definition != table.state().definition


def test_z_ordering_enables_file_skipping_on_both_keys(spark, warehouse):
    grid_df = spark.range(128 * 128).selectExpr("id div 128 AS x", "id % 128 AS y")

    def count_candidate_files(sort_style: str) -> list[int]:
        layout = Layout(sort_by=["x", "y"], sort_style=sort_style, min_files=16)
        state = append_rows(warehouse.table(f"d.{sort_style}"), grid_df, layout=layout)
        return [
            sum(
                min(rows) <= (50,) <= max(rows)
                for rows in read_rows_per_file(state, key)
            )
            for key in "xy"
        ]

    assert count_candidate_files("compound")[1] == 16
    assert max(count_candidate_files("interleaved")) <= 10


@pytest.mark.parametrize("binning", ["quantile", "range"])
def test_binning_preserves_sort_order_for_all_types(spark, binning):
    key_exprs = {
        "extreme": "(n - 50) * 180000000000000000",
        "text": "concat(char(40 + n), 'é')",
        "day": "date_add(DATE '0001-01-01', int(n * 30000))",
        "money": "CAST((n - 50) / 100 AS decimal(18,2))",
        "real": "if(n = 99, double('inf'), (n - 50) * 1e306)",
    }
    df = spark.range(100).selectExpr("nullif(id, 7) AS n")
    select_exprs = (f"{expr} AS {key}" for key, expr in key_exprs.items())
    df = df.selectExpr("n", *select_exprs, "int(NULL) AS none")
    layout = Layout(
        sort_by=[*key_exprs, "none"],
        sort_style="interleaved",
        binning=binning,
        bin_bits=4,
    )
    bins_df = with_z_value(df, layout).orderBy("n").select(deinterleave(Z_VALUE, 6, 4))
    *bins_per_key, null_column_bins = zip(*collect_rows(bins_df), strict=True)
    for bin_ids in bins_per_key:
        assert list(bin_ids) == sorted(bin_ids) and (bin_ids[0], bin_ids[-1]) == (0, 15)
    assert set(null_column_bins) == {0}


@pytest.mark.parametrize("layout", [Layout(), Layout(sort_by="at"), Layout("key", 2)])
def test_compaction_merges_files_and_preserves_rows(
    monkeypatch, spark, warehouse, layout
):
    table = warehouse.table("d.t")
    for _ in range(2):
        append_rows(table, make_skewed_df(spark, 200), layout=layout)
    expected_rows = to_multiset(table.read())
    with stopping(monkeypatch, table, "before"), pytest.raises(SimulatedCrash):
        compact(table)
    assert to_multiset(table.read()) == expected_rows
    report = compact(table)
    assert 0 < report.files_after < report.files_before
    assert to_multiset(table.read()) == expected_rows
