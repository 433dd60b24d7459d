"""Tests for upsert semantics, using hand-written cases and a row-by-row reference model."""

import random
from functools import reduce

import pytest
from pyspark.sql import functions as F

from quayside.operators import merge
from quayside.operators.skew import find_hot_values, join_lookup
from quayside.session import create_local_df
from tests import model
from tests.support import to_multiset, get_executed_plan, collect_rows, settings

SCHEMA = "id int, version int, tag string"
MATCH = merge.MergeSpec("id", "version")

# Merge key -> (target versions, batch versions, tags of the expected output rows).
CASES = {
    "newer": ([1], [2], "b2"),
    "tie": ([2], [2], "b2"),
    "stale": ([2], [1], "t2"),
    "table only": ([1], [], "t1"),
    "batch only": ([], [1], "b1"),
    "both newer": ([1], [2, 3], "b2 b3"),
    "older lands with newer": ([2], [1, 3], "b1 b3"),
    "no table version": ([None], [1], "tNone b1"),
    "no batch version": ([1], [None], "t1 bNone"),
    "stale yet superseding": ([1, 3], [2], "t3"),
    None: ([1], [2], "t1 b2"),
}


def random_rows(seed: int, num_rows: int) -> list[tuple]:
    """Generate rows with frequent nulls, ties and duplicates. About a third share one key."""
    rng = random.Random(seed)
    keys = [0] * 50 + [None] * 10 + list(range(1, 91))
    versions = [None, *range(5)]
    return [
        (rng.choice(keys), rng.choice(versions), f"{seed}") for _ in range(num_rows)
    ]


def test_upsert_applies_version_rules(spark):
    def make_input_df(index, tag):
        rows = [
            (key, v, f"{tag}{v}") for key, case in CASES.items() for v in case[index]
        ]
        return create_local_df(spark, rows, "id string, version int, tag string")

    result_df = (
        merge.Upsert(make_input_df(0, "t"), make_input_df(1, "b"), MATCH)
        .result()
        .select("id", "tag")
    )
    assert to_multiset(result_df) == to_multiset(
        (key, tag) for key, case in CASES.items() for tag in case[2].split()
    )


@pytest.mark.usefixtures("at_any_size")
@pytest.mark.parametrize(("table_size", "batch_size"), [(300, 300), (0, 50), (50, 0)])
def test_upsert_output_reconciles_with_input(spark, table_size, batch_size):
    inputs = random_rows(1, table_size), random_rows(2, batch_size)
    target_df, batch_df = (create_local_df(spark, rows, SCHEMA) for rows in inputs)
    upsert = merge.Upsert(target_df, batch_df, MATCH)
    result = to_multiset(upsert.result())
    assert result == to_multiset(model.upsert(*inputs))
    superseded = to_multiset(upsert.superseded_rows().drop("batch_version"))
    stale = to_multiset(upsert.stale_rows().drop("table_version"))
    assert result + superseded + stale == to_multiset(inputs[0] + inputs[1])


@pytest.mark.usefixtures("at_any_size")
def test_multi_run_upsert_matches_sequential_upserts(spark):
    target_rows, *batches = (random_rows(seed, 120) for seed in range(7))
    input_dfs = (
        create_local_df(spark, rows, SCHEMA) for rows in (target_rows, sum(batches, []))
    )
    result_df = merge.MultiRunUpsert(
        *input_dfs, MATCH, order=-F.col("tag").cast("int")
    ).result()
    assert to_multiset(result_df) == to_multiset(
        reduce(model.upsert, reversed(batches), target_rows)
    )


@pytest.mark.usefixtures("at_any_size")
def test_preview_matches_upsert_row_counts(spark):
    target_rows, *batches = (random_rows(seed, 150) for seed in range(4))
    input_dfs = (
        create_local_df(spark, rows, SCHEMA) for rows in (target_rows, sum(batches, []))
    )
    preview = {
        row.tag: row
        for row in merge.preview_upserts(*input_dfs, MATCH, "tag").collect()
    }
    for batch in batches:
        row, merged_rows = preview[batch[0][2]], model.upsert(target_rows, batch)
        retained_count = sum(tag == "0" for *_, tag in merged_rows)
        assert (row.batch_rows, row.rows_after) == (len(batch), len(merged_rows))
        assert row.removed_rows == len(target_rows) - retained_count
        assert row.stale_rows == len(batch) - (len(merged_rows) - retained_count)


@pytest.mark.usefixtures("at_any_size")
def test_upsert_scans_target_at_most_twice(spark):
    scan_count = spark.sparkContext.accumulator(0)

    def count_scans(batches):
        scan_count.add(1)
        yield from batches

    target_df, batch_df = (
        create_local_df(spark, random_rows(seed, 300), SCHEMA) for seed in (1, 2)
    )
    upsert = merge.Upsert(
        target_df.coalesce(1).mapInArrow(count_scans, SCHEMA), batch_df, MATCH, "tag"
    )
    assert upsert.losing_parts() == {"1"} and upsert.result().count()
    assert scan_count.value == 2


def test_deduplicate_keeps_latest_row_per_key_and_all_null_key_rows(spark):
    rows = [(1, 2, "a"), (1, 2, "b"), (1, 2, None), (1, None, "z"), (2, None, "c")]
    rows += [(None, 1, "n")] * 2
    merge_spec = merge.MergeSpec("id", "version", ["tag"])
    deduplicated_df = merge.deduplicate_batch(
        create_local_df(spark, rows, SCHEMA), merge_spec
    )
    assert to_multiset(deduplicated_df) == to_multiset([(1, 2, "b"), *rows[4:]])


def test_small_batch_uses_broadcast_join(spark):
    target_df = spark.range(10**12).selectExpr(
        "id", "id % 5 AS version", "string(id) AS payload"
    )
    batch_df = create_local_df(spark, [(1, 1, "x")], target_df.schema)
    plan = get_executed_plan(merge.Upsert(target_df, batch_df, MATCH).result())
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_hot_key_is_distributed_across_partitions(spark, hot_key):
    skewed_df = spark.range(0, 9000, 1, 32).selectExpr(
        f"int(if(id % 2 = 0, {hot_key}, id)) AS key"
    )
    lookup_df = spark.range(9000).selectExpr("id AS key", "id + 1 AS next")
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined = collect_rows(
            join_lookup(skewed_df, lookup_df, ["key"]).withColumn(
                "task", F.spark_partition_id()
            )
        )
    assert len(joined) == 9000
    assert all(lookup_value == (key and key + 1) for key, lookup_value, _ in joined)
    assert (
        max(to_multiset((partition_id,) for *_, partition_id in joined).values())
        < 9000 * 0.35
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(("tasks", "hot"), [("2000", 1_001), ("8", 0)])
def test_hot_key_threshold_depends_on_shuffle_partitions(spark, tasks, hot):
    """Each of 1,001 equally frequent keys fills about two of 2,000 partitions, but far less than one of 8."""
    with settings(spark, {"spark.sql.shuffle.partitions": tasks}):
        assert (
            len(find_hot_values(spark.range(0, 30_030, 1, 2), F.col("id") % 1_001))
            == hot
        )
