"""Tests for load modes, schema evolution, and cleanup after failed or interrupted loads.

The invalid records in these tests are synthetic.
"""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from quayside import (
    BatchError,
    DeclarationError,
    ForeignKey,
    JsonLines,
    Layout,
    LoadTask,
    MissingTableError,
    Receipt,
    Schema,
    TableDefinition,
    ValueRules,
    Warehouse,
    check,
    load,
    read_rejects,
)
from quayside.session import create_local_df
from quayside.warehouse.alter import (
    add_columns,
    create_table_from_files,
    create_table,
    move_rows,
)
from tests.support import (
    SimulatedCrash,
    to_multiset,
    collect_rows,
    stopping,
    list_parquet_files,
)

OLD_SCHEMA = Schema.of(id="int4", version="int4", old="varchar(8)")
NEW_SCHEMA = Schema.of(ID="int8", version="int4", new="varchar(8)")
OLD_ROWS = [(1, 1, "a"), (2, 1, "b")]
EXPECTED_ROWS_BY_MODE = {
    "append": [
        (1, 1, "a", None),
        (2, 1, "b", None),
        (2, 2, None, "x"),
        (3, 1, None, "y"),
    ],
    "truncate": [(2, 2, None, "x"), (3, 1, None, "y")],
    "rebuild": [(2, 2, "x"), (3, 1, "y")],
    "upsert": [(1, 1, "a", None), (2, 2, None, "x"), (3, 1, None, "y")],
}


@pytest.fixture
def table(spark, warehouse):
    load(
        warehouse,
        LoadTask(
            "Desk.Items",
            create_local_df(spark, OLD_ROWS, OLD_SCHEMA.to_spark()),
            OLD_SCHEMA,
        ),
    )
    return warehouse.table("desk.items")


@pytest.fixture
def task(landing):
    landing.put("new/a", "2,2,x", "3,1,y")
    return LoadTask(
        "desk.items", landing.files("new/"), NEW_SCHEMA, key="id", version="VERSION"
    )


@pytest.mark.parametrize("mode", EXPECTED_ROWS_BY_MODE)
def test_each_mode_applies_exactly_once_after_crash(
    monkeypatch, warehouse, table, task, mode
):
    task = task.but(mode=mode.upper(), receipts=Receipt("once"))
    with stopping(monkeypatch, table, "before"), pytest.raises(SimulatedCrash):
        load(warehouse, task)
    assert to_multiset(table.read()) == to_multiset(OLD_ROWS)
    with stopping(monkeypatch, table, "after"), pytest.raises(SimulatedCrash):
        load(warehouse, task)
    assert load(warehouse, task).outcome == "already_loaded"

    catalog_df = warehouse.spark.table(table.sql_name())
    assert (
        to_multiset(catalog_df)
        == to_multiset(table.read())
        == to_multiset(EXPECTED_ROWS_BY_MODE[mode])
    )
    expected_schema = (
        NEW_SCHEMA if mode == "rebuild" else OLD_SCHEMA.extended_by(NEW_SCHEMA)
    )
    assert catalog_df.dtypes == [
        (field.name, field.type_sql) for field in expected_schema
    ]


@pytest.mark.parametrize("mode", EXPECTED_ROWS_BY_MODE)
def test_invalid_batch_leaves_table_unchanged_and_cleans_up(
    warehouse, landing, table, task, mode
):
    landing.put("new/b", "4,1,z", "5,soon,z")
    initial_state = table.state()
    with pytest.raises(BatchError) as exc_info:
        load(warehouse, task.but(mode=mode))
    assert (exc_info.value.records, exc_info.value.rejected_rows) == (4, 1)
    assert table.state() == initial_state and table.read().columns == OLD_SCHEMA.names
    assert warehouse.unused_folders() == []
    expected_reject = ("new/b", 2, "invalid", "version", "5,soon,z")
    assert collect_rows(read_rejects(table).drop("load_id")) == [expected_reject]


def test_staging_is_cleaned_up_on_task_failure(warehouse, table, task):
    failing_expr = F.raise_error(F.lit("lost")).cast("int")
    with pytest.raises(Exception, match="lost"):
        load(warehouse, task.but(mode="upsert", stamps={"crash": failing_expr}))
    assert warehouse.unused_folders() == []
    assert to_multiset(table.read()) == to_multiset(OLD_ROWS)


def test_upsert_leaves_only_replaced_files_unused_and_snapshot_readable(
    warehouse, table, task
):
    snapshot_df, (old_segment,) = table.read(), table.state().segments
    load(warehouse, task.but(mode="upsert"))
    assert warehouse.unused_folders() == [f"{table.folder}/{old_segment.name}"]
    assert to_multiset(snapshot_df) == to_multiset(OLD_ROWS)


def test_rejects_within_threshold_are_reported(warehouse, landing, table, task):
    landing.put("new/b", "4,1", f"{2**40},1,z")
    result = load(warehouse, task.but(max_rejects=2))
    assert (result.records, result.rejected_rows, result.added_columns) == (
        4,
        2,
        ("new",),
    )
    rejects_df = read_rejects(table).select("reason", "column_name", "load_id")
    expected_rejects = [
        ("malformed", None, result.load_id),
        ("invalid", "id", result.load_id),
    ]
    assert to_multiset(rejects_df) == to_multiset(expected_rejects)


def test_check_counts_errors_without_writing(warehouse, landing, table, task):
    landing.put("new/b", "4,1", "", f"{2**40},1,z")
    files_before = list_parquet_files(warehouse)
    expected_report = [(None, None, 2), ("malformed", None, 1), ("invalid", "id", 1)]
    assert to_multiset(check(warehouse, task)) == to_multiset(expected_report)
    assert (
        list_parquet_files(warehouse) == files_before
        and table.read().columns == OLD_SCHEMA.names
    )


def test_truncate_with_missing_source_requires_allow_empty(
    warehouse, landing, table, task
):
    task = task.but(source=landing.files("absent/"), mode="truncate")
    with pytest.raises(BatchError, match="no records"):
        load(warehouse, task)
    assert table.state().row_count() == 2
    assert load(warehouse, task.but(allow_empty=True)).state.row_count() == 0
    assert table.read().isEmpty()


@pytest.mark.parametrize(
    "change",
    [
        {"schema": None},
        {"schema": "/no/such/schema.json"},
        {"table": "no_namespace"},
        {"key": "absent"},
        {"allowed_types": ["int4", "int8", "text"]},
        {"version": "absent"},
        {"layout": Layout(sort_by="absent")},
        {"mode": "replace_slices"},
        {"rules": ValueRules(time_formats="YYYY-MM-DD HH24:MI:SS")},
    ],
)
def test_invalid_task_is_rejected_before_any_write(warehouse, task, change):
    with pytest.raises(DeclarationError):
        load(warehouse, task.but(**change))
    assert not list_parquet_files(warehouse)
    with pytest.raises(MissingTableError):
        warehouse.read("desk.items")


def test_load_without_schema_uses_target_columns_and_lengths(warehouse, landing, table):
    landing.put("json", '{"id":3,"old":"123456789","other":1}')
    rules = ValueRules(truncate_strings=True)
    load(
        warehouse, LoadTask(table.name, landing.files("json", JsonLines()), rules=rules)
    )
    assert to_multiset(table.read()) == to_multiset([*OLD_ROWS, (3, None, "12345678")])


def test_target_constraints_apply_unless_declared_limits_is_set(
    warehouse, landing, table
):
    landing.put("a", "3,abc", ",a")
    task = LoadTask(
        table.name, landing.files(), Schema.of(id="int4 NOT NULL", old="varchar(2)")
    )
    assert load(warehouse, task).rejected_rows == 0
    strict_task = task.but(rules=ValueRules(declared_limits=True), max_rejects=None)
    assert load(warehouse, strict_task).rejected_rows == 2


def test_missing_columns_use_defaults_or_fail_if_required(warehouse, landing, table):
    landing.put("a", "3")
    task = LoadTask(table.name, landing.files(), [{"name": "id", "type": "int4"}])
    files_before = list_parquet_files(warehouse)
    assert add_columns(table, Schema.of(OLD="int2", tier="text DEFAULT '${a}\\'")) == [
        "tier"
    ]
    assert add_columns(table, Schema.of(tier="int2")) == []
    assert list_parquet_files(warehouse) == files_before
    load(warehouse, task)
    assert to_multiset(table.read().select("id", "tier")) == to_multiset(
        (n, "${a}\\") for n in (1, 2, 3)
    )

    add_columns(table, Schema.of(needed="int4 NOT NULL"))
    with pytest.raises(BatchError):
        load(warehouse, task)


def test_supports_special_and_reserved_column_names(warehouse, landing):
    columns = [
        "_id",
        "a.b",
        "url",
        "with `tick` and space",
        "select",
        "raw_line",
        "é -> x",
    ]
    layout = Layout(
        bucket_by="_id", buckets=2, sort_by=columns[1:4], sort_style="interleaved"
    )
    schema = Schema.of(**dict.fromkeys(columns, "int4"))
    task = LoadTask("d.t", landing.files(), schema, layout=layout)
    landing.put("a", "1,2,3,4,5,6,7", "bad")
    for _ in range(2):
        load(
            warehouse,
            task.but(mode="upsert", key="a.b", version=columns[3], max_rejects=1),
        )
    assert warehouse.read("d.t").columns == columns
    assert collect_rows(warehouse.read("d.t")) == [(1, 2, 3, 4, 5, 6, 7)]


def test_create_table_persists_definition_and_skips_existing_table(spark, warehouse):
    layout = Layout("id", 4, ["version", "old"], "interleaved")
    definition = TableDefinition(
        OLD_SCHEMA, "id", ForeignKey("version", "d.versions", "n"), layout
    )
    assert create_table(warehouse.table("D.T"), definition)
    assert not create_table(warehouse.table("d.t"), TableDefinition(NEW_SCHEMA))
    other_warehouse = Warehouse(
        spark.newSession(), warehouse.root, warehouse.namespace_prefix
    )
    assert other_warehouse.table("d.t").state().definition == definition


def test_partition_overwrite_preserves_other_partitions(spark, warehouse):
    first_date = date(2024, 3, 1)
    second_date = date(2024, 3, 2)

    def overwrite_partitions(rows):
        df = create_local_df(spark, rows, "ds date, n int")
        layout = Layout(partition_by="ds")
        task = LoadTask("d.t", df, df.schema, "replace_slices", layout=layout)
        return load(warehouse, task)

    before = overwrite_partitions([(first_date, 1), (second_date, 2), (None, 3)]).state
    for _ in range(2):
        after = overwrite_partitions([(second_date, 4), (second_date, 4)]).state
    assert to_multiset(after.rows()) == to_multiset(
        [(first_date, 1), (second_date, 4), (second_date, 4), (None, 3)]
    )
    (replaced_segment,) = before.segments - after.segments
    unused_folders = warehouse.unused_folders()
    assert (
        replaced_segment.value == str(second_date)
        and replaced_segment.path in unused_folders
    )
    assert (
        Warehouse(spark, warehouse.root, "another_catalog_").unused_folders()
        == unused_folders
    )


@pytest.mark.usefixtures("as_if_large")
def test_upsert_rewrites_only_segments_with_superseded_rows(spark, warehouse):
    def upsert(*rows):
        df = create_local_df(spark, rows, "id int, version int, region int")
        layout = Layout(partition_by="region")
        task = LoadTask("d.t", df, df.schema, "upsert", "id", "version", layout=layout)
        return load(warehouse, task).state

    before = upsert((1, 5, 1), (2, 1, None), (3, 1, None), (4, 1, -2))
    after = upsert((1, 4, 1), (2, 2, 1), (5, 1, -2))
    assert {segment.value for segment in before.segments & after.segments} == {
        "1",
        "-2",
    }
    assert to_multiset(after.rows()) == to_multiset(
        [(1, 5, 1), (2, 2, 1), (3, 1, None), (4, 1, -2), (5, 1, -2)]
    )
    assert upsert((6, 1, 1)).segments > after.segments


@pytest.mark.usefixtures("at_any_size")
def test_single_row_upsert_rewrites_one_segment_of_unpartitioned_table(
    spark, warehouse
):
    initial_df = spark.range(0, 4_000, 1, 32).selectExpr("id", "1L AS version")
    update_df = create_local_df(spark, [(2_500, 2)], initial_df.schema)
    before, after = (
        load(
            warehouse,
            LoadTask("d.t", batch_df, initial_df.schema, "upsert", "id", "version"),
        ).state
        for batch_df in (initial_df, update_df)
    )
    assert (len(before.segments), len(before.segments - after.segments)) == (4, 1)
    assert (
        replace(after, segments=after.segments - before.segments).row_count() == 1_000
    )
    assert to_multiset(after.rows()) == to_multiset(
        initial_df.filter("id <> 2500").union(update_df)
    )


def test_external_files_are_not_copied_or_modified(spark, warehouse, landing, task):
    folder = landing.folder / "existing"
    create_local_df(spark, OLD_ROWS, OLD_SCHEMA.to_spark()).write.parquet(str(folder))
    original_contents = {path: path.read_bytes() for path in folder.iterdir()}
    create_table_from_files(
        warehouse.table(task.table), [str(folder)], TableDefinition(OLD_SCHEMA)
    )
    assert not list_parquet_files(warehouse)
    load(warehouse, task.but(mode="upsert"))
    assert to_multiset(warehouse.read(task.table)) == to_multiset(
        EXPECTED_ROWS_BY_MODE["upsert"]
    )
    assert original_contents == {path: path.read_bytes() for path in folder.iterdir()}


def test_move_rows_is_metadata_only_and_resumable(monkeypatch, spark, warehouse, table):
    staged_df = create_local_df(spark, [(9, 3)], "version int, id int")
    staging_table = warehouse.table("d.staging")
    load(warehouse, LoadTask(staging_table.name, staged_df, staged_df.schema))
    files_before = list_parquet_files(warehouse)
    with stopping(monkeypatch, table, "after"), pytest.raises(SimulatedCrash):
        move_rows(staging_table, table)
    move_rows(staging_table, table)
    assert to_multiset(table.read()) == to_multiset([*OLD_ROWS, (3, 9, None)])
    assert list_parquet_files(warehouse) == files_before
    assert not staging_table.exists() and warehouse.unused_folders() == []


def test_rebuild_rejects_externally_created_view(spark, warehouse, table, task):
    spark.sql(f"CREATE VIEW {table.sql_name('_report')} AS SELECT 1 AS id")
    with pytest.raises(DeclarationError, match="not created by a load"):
        load(warehouse, task.but(table="desk.items_report", mode="rebuild"))
