"""Tests for audits and repairs, using small datasets with synthetic data quality issues."""

import random
from collections import defaultdict
from datetime import date, datetime
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from quayside import ForeignKey, LoadTask, Schema, load
from quayside.operators.keys import (
    find_early_arrivals,
    find_orphans,
    find_key_violations,
)
from quayside.operators.merge import MergeSpec
from quayside.operators.objects import find_duplicate_objects, find_undeclared_fields
from quayside.operators.proposal import propose_types, build_proposed_schema
from quayside.operators.snapshots import diff_extracts, reconcile
from quayside.operators.versions import (
    measure_run_lateness,
    find_version_conflicts,
    build_version_history,
)
from quayside.session import create_local_df
from quayside.warehouse.maintenance import repair_primary_key, rollback_run
from quayside.warehouse.writes import append_rows
from tests.support import SimulatedCrash, to_multiset, collect_rows, settings, stopping

LOG_SCHEMA = "id int, version int, run int"
LINES_SCHEMA = "object_key string, line_no bigint, raw_line string"
MATCH = MergeSpec("id", "version", ["run"])


def day(day_of_month: int) -> date:
    return date(2024, 3, day_of_month)


def test_finds_duplicate_and_null_keys(spark):
    rows = [(1, "a"), (1, "a"), (2, None), (2, ""), (2, None), (3, "c"), (None, "d")]
    violations_df = find_key_violations(
        create_local_df(spark, rows, "id int, a string"), "id"
    )
    assert to_multiset(violations_df) == to_multiset(
        [(1, 2, 1), (2, 3, 2), (None, 1, 1)]
    )


@pytest.mark.usefixtures("at_any_size")
def test_finds_orphans_across_int_and_bigint_keys(spark):
    children_df = create_local_df(
        spark, [(1, 7), (None, 8), (3, None)] * 30, "id int, parent int"
    )
    parents = {"p": create_local_df(spark, [(7,), (7,), (None,)], "key bigint")}
    orphans_df = find_orphans(
        children_df, "id", ForeignKey("parent", "p", "key"), parents
    )
    assert collect_rows(orphans_df) == [("parent", "p", None, 8)] * 30


def test_finds_rows_that_arrive_before_their_parent(spark):
    children_df = create_local_df(
        spark, [(key, day(5)) for key in (1, 2, 3, 4, None)], "key int, ds date"
    )
    parent_rows = [(1, None), (1, day(9)), (2, day(5)), (3, day(9)), (3, day(7))]
    early_df = find_early_arrivals(
        children_df,
        "key",
        "ds",
        create_local_df(spark, parent_rows, "id int, since date"),
    )
    assert to_multiset(early_df) == to_multiset(
        [(3, day(5), day(7), 2), (4, day(5), None, None)]
    )


@pytest.mark.usefixtures("as_if_large")
def test_hot_key_history_spans_partitions_without_gaps(spark):
    rng = random.Random(2)
    rows = [(rng.choice([0, 0, 0, 1, n]), rng.randrange(900), n) for n in range(2000)]
    latest_runs = defaultdict(dict)
    for key, version, run in rows:
        latest_runs[key][version] = run
    expected = [
        (key, version, runs[version], version_number, next_version)
        for key, runs in latest_runs.items()
        for version_number, (version, next_version) in enumerate(
            pairwise([*sorted(runs), None]), 1
        )
    ]
    changes_df = create_local_df(spark, [*rows, (None, 1, 1), (1, None, 1)], LOG_SCHEMA)
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        history_df = build_version_history(changes_df, MATCH)
        rows_with_partition = collect_rows(
            history_df.withColumn("task", F.spark_partition_id())
        )
    assert to_multiset(row[:-1] for row in rows_with_partition) == to_multiset(expected)
    assert len({row[-1] for row in rows_with_partition if row[0] == 0}) > 4


def test_same_version_with_different_content_is_a_conflict(spark):
    rows = [
        (1, 1, 1, None),
        (1, 1, 2, ""),
        (1, 1, 3, ""),
        (1, 2, 1, "a"),
        (1, 2, 2, "a"),
    ]
    changes_df = create_local_df(spark, rows, f"{LOG_SCHEMA}, note string")
    conflicts_df = find_version_conflicts(
        changes_df, MergeSpec("id", "version"), ["note"], "run"
    )
    assert collect_rows(conflicts_df) == [(1, 1, 3, 2, 1, 3, False)]


def test_measures_lateness_per_run(spark):
    new_ts = datetime(2024, 3, 1, 9)
    old_ts = datetime(2024, 2, 28, 23, 59)
    rows = [
        (1, day(1), 7, new_ts),
        (1, day(3), 7, new_ts),
        (2, day(3), 7, old_ts),
        (3, day(3), None, None),
    ]
    changes_df = create_local_df(
        spark, rows, "change int, ds date, id int, at timestamp_ntz"
    )
    report_df = measure_run_lateness(changes_df, MergeSpec("id", "at"), "change", "ds")
    expected = [
        (day(1), 1, 0, 0, 0, None),
        (day(2), 0, 0, 0, 0, None),
        (day(3), 3, 2, 1, 1, 4),
    ]
    assert to_multiset(report_df) == to_multiset(expected)


def test_extracts_are_compared_as_sets_of_rows(spark):
    first_rows = [
        (1, 1, 1, "a"),
        (2, 1, 1, "a"),
        (3, 1, 1, "a"),
        (4, 1, 1, None),
        (None, 1, 1, "a"),
    ]
    second_rows = [
        (1, 1, 2, "a"),
        (1, 1, 2, "a"),
        (2, 2, 2, "a"),
        (4, 1, 2, ""),
        (5, None, 2, "a"),
    ]
    extracts_df = create_local_df(
        spark, first_rows + second_rows, f"{LOG_SCHEMA}, note string"
    )
    changes_df = diff_extracts(extracts_df, "id", "version", ["note"], "run")
    assert sorted(collect_rows(changes_df)) == [
        (2, 2, "update", 1, 2, False),
        (2, 3, "delete", 1, None, False),
        (2, 4, "update", 1, 1, True),
        (2, 5, "insert", None, None, False),
    ]
    table_df = extracts_df.filter("run = 1")
    source_df = extracts_df.filter("run = 2")
    expected = [
        (3, "gone_from_source", 1, 0),
        (4, "differs", 1, 1),
        (5, "missing_in_table", 0, 1),
    ]
    assert to_multiset(reconcile(table_df, source_df, "id", ["note"])) == to_multiset(
        expected
    )
    assert diff_extracts(table_df, "id", "version", ["note"], "run").isEmpty()


@pytest.mark.parametrize("step", [1, 3])
def test_duplicate_objects_require_identical_lines_in_same_order(spark, step):
    objects = {
        "b": "xyy",
        "a": "xyy",
        "reordered": "yxy",
        "short": "xy",
        "blank": "xyy ",
    }
    rows = [
        (key, n, line)
        for key, lines in objects.items()
        for n, line in enumerate(lines, 1)
    ]
    rows += [("c", n * step, line) for n, line in enumerate("xyy", 1)]
    duplicates_df = find_duplicate_objects(create_local_df(spark, rows, LINES_SCHEMA))
    assert to_multiset(duplicates_df) == to_multiset([("b", "a", 3), ("c", "a", 3)])


def test_undeclared_fields_count_once_per_well_formed_record(spark):
    lines = ['{"id":1,"x":1,"x":null,"ID":{"y":1}}', '{"x":null,"x":2}', '{"z":1', "{}"]
    rows = [(f"object {n % 2}", n, line) for n, line in enumerate(lines, 1)]
    fields_df = find_undeclared_fields(
        create_local_df(spark, rows, LINES_SCHEMA), Schema.of(id="int4")
    )
    assert to_multiset(fields_df) == to_multiset(
        [("x", 2, 1, 2, "object 0", None), ("ID", 1, 1, 1, "object 1", "id")]
    )


def test_type_inference_handles_boundary_cases(spark):
    columns = {
        "int2": ["-32768"] * 19 + ["x"],
        "int4": ["32768"] * 20,
        "int8": ["2147483648"] * 20,
        "float8": ["1"] * 18 + ["1.5"] * 2,
        "bool": ["1"] * 10 + ["no"] * 10,
        "date": ["2024-03-01"] * 20,
        "timestamp": ["2024-03-01", "20240301 100000"] * 10,
        "varchar(5)": ["1"] * 17 + ["é", "é", "     "],
        "text": [None, " "] * 10,
    }
    names = [f"c{index}" for index in range(len(columns))]
    text_schema = Schema.of(**dict.fromkeys(names, "text")).to_spark()
    proposals = propose_types(
        create_local_df(spark, zip(*columns.values(), strict=True), text_schema), names
    )
    assert [proposal.misfit_rows for proposal in proposals] == [1] + [0] * 8
    schema_json = build_proposed_schema(proposals).to_json()
    assert [field.declared for field in Schema.from_json(schema_json)] == list(columns)


@pytest.mark.usefixtures("at_any_size")
def test_repair_retried_after_crash_archives_removed_rows_once(
    monkeypatch, spark, warehouse
):
    rows = [
        *[(1, 2, 2)] * 30,
        (1, 2, None),
        (1, None, 9),
        (2, None, None),
        (None, 1, 1),
    ]
    df = create_local_df(spark, rows, LOG_SCHEMA)
    table = warehouse.table("d.t")
    archive = warehouse.table("d.archive")
    load(warehouse, LoadTask("d.t", df, df.schema, key="id"))
    with stopping(monkeypatch, table, "before"), pytest.raises(SimulatedCrash):
        repair_primary_key(table, ["version", "run"], archive)
    for _ in range(2):
        repair_primary_key(table, ["version", "run"], archive)
    assert to_multiset(table.read()) == to_multiset([(1, 2, 2), (2, None, None)])
    assert to_multiset(table.read()) + to_multiset(archive.read()) == to_multiset(rows)


def test_rollback_restores_latest_remaining_versions(spark, warehouse):
    latest_rows = [(1, 9, 2), (2, 1, 2), (3, 5, 3)]
    log_df = create_local_df(
        spark, [*latest_rows, (1, 3, 1), (1, 4, 3), (2, None, 1), (3, 5, 2)], LOG_SCHEMA
    )
    table = warehouse.table("d.t")
    append_rows(table, create_local_df(spark, latest_rows, LOG_SCHEMA))
    rollback_run(table, log_df, MATCH, F.col("run") == 2)
    assert to_multiset(table.read()) == to_multiset([(1, 4, 3), (3, 5, 3)])
