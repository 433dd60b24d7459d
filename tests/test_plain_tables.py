"""Tests for loading into tables that other applications create and read without this library."""

import pytest

from quayside import DeclarationError, LoadTask, Receipt, load
from quayside.session import create_local_df
from quayside.warehouse.plain import PlainState
from tests.support import SimulatedCrash, to_multiset, get_executed_plan

SCHEMA = "id int, version int, region int"
OLD_ROWS = [(1, 1, 1), (2, 1, None), (3, 1, None), (4, 1, 4), (5, 1, 5)]
BATCH = [(2, 2, 5), (4, 2, 6)]
EXPECTED_ROWS_BY_MODE = {
    "append": OLD_ROWS + BATCH,
    "truncate": BATCH,
    "upsert": [(1, 1, 1), (3, 1, None), (5, 1, 5), *BATCH],
    "replace_slices": OLD_ROWS[:4] + BATCH,
}


@pytest.fixture
def create(spark, warehouse):
    def create_plain_table(*partition_by: str) -> str:
        spark.sql(f"CREATE DATABASE {warehouse.namespace_prefix}d")
        table_name = f"{warehouse.namespace_prefix}d.t"
        writer = create_local_df(spark, OLD_ROWS, SCHEMA).write.partitionBy(
            *partition_by
        )
        writer.bucketBy(3, "id").saveAsTable(table_name, format="parquet")
        return table_name

    return create_plain_table


@pytest.fixture
def task(spark):
    batch_df = create_local_df(spark, BATCH, SCHEMA).selectExpr("*", "'new' AS note")
    return LoadTask("d.t", batch_df, batch_df.schema, "upsert", "id", "version")


@pytest.mark.parametrize("mode", EXPECTED_ROWS_BY_MODE)
def test_each_mode_preserves_partitioning_and_bucketing(
    spark, warehouse, create, task, mode
):
    table_name = create("region")
    region_1_files = {
        path for path in spark.table(table_name).inputFiles() if "/region=1/" in path
    }
    load(warehouse, task.but(mode=mode))
    result_df = spark.table(table_name)
    assert to_multiset(result_df.select("id", "version", "region")) == to_multiset(
        EXPECTED_ROWS_BY_MODE[mode]
    )
    assert result_df.filter("note = 'new' AND id IN (2, 4)").count() == 2
    assert "Exchange" not in get_executed_plan(result_df.groupBy("id").count())
    assert (region_1_files < set(result_df.inputFiles())) == (mode != "truncate")


def test_upsert_swaps_entire_unpartitioned_table(spark, warehouse, create, task):
    table_name = create()
    for _ in range(2):
        load(warehouse, task)
    assert to_multiset(spark.table(table_name).drop("note")) == to_multiset(
        EXPECTED_ROWS_BY_MODE["upsert"]
    )


def test_partial_load_is_rolled_back_on_failure(
    monkeypatch, spark, warehouse, create, task
):
    table_name = create("region")
    original_point = PlainState._point
    calls = []

    def fail_on_fourth_call(*args) -> None:
        calls.append(args)
        if len(calls) == 4:
            raise SimulatedCrash
        original_point(*args)

    monkeypatch.setattr(PlainState, "_point", fail_on_fourth_call)
    with pytest.raises(SimulatedCrash):
        load(warehouse, task)
    assert to_multiset(
        spark.table(table_name).select("id", "version", "region")
    ) == to_multiset(OLD_ROWS)


def test_unsupported_load_options_are_rejected(spark, warehouse, create, task):
    table_name = create("region")
    for overrides in ({"mode": "rebuild"}, {"receipts": Receipt("once")}):
        with pytest.raises(DeclarationError, match="made by other means"):
            load(warehouse, task.but(**overrides))
    assert to_multiset(spark.table(table_name)) == to_multiset(OLD_ROWS)
