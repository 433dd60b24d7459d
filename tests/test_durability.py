"""Tests that tables persist across sessions and replaced files are retained for active readers."""

import json
import subprocess
import sys
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest

import quayside
from quayside import (
    DeclarationError,
    Layout,
    LoadTask,
    Receipt,
    Schema,
    StreamSettings,
    Warehouse,
    load,
    load_new_files,
    reclaim,
    start_loading,
    storage,
)
from quayside.cli import main
from quayside.loading.loader import Load
from quayside.session import create_local_df
from quayside.warehouse.writes import append_rows, replace_rows
from tests.support import to_multiset, collect_rows, list_parquet_files

ID_VERSION_SCHEMA = Schema.of(id="int4", version="int4")
MONDAY = datetime(2024, 3, 4, tzinfo=UTC)
DAY = timedelta(days=1)


def make_id_version_df(spark, *rows):
    return create_local_df(spark, rows, ID_VERSION_SCHEMA.to_spark())


def simulate_restart(warehouse: Warehouse) -> Warehouse:
    """Return a warehouse over the same files, with no shared catalog entries or Python objects."""
    return Warehouse(
        warehouse.spark.newSession(),
        warehouse.root,
        f"new_{storage.generate_unique_name()}_",
    )


def test_restart_recovers_rows_definition_and_receipts(spark, warehouse):
    layout = Layout("id", 2, ["id", "version"], "interleaved")
    df = make_id_version_df(spark, (1, 1), (2, 5))
    task = LoadTask("d.t", df, ID_VERSION_SCHEMA, layout=layout, receipts=Receipt("a"))
    initial_state = load(warehouse, task).state
    restarted = simulate_restart(warehouse)
    ((table, state),) = restarted.open_all().items()
    assert state.definition == initial_state.definition
    assert to_multiset(spark.table(table.sql_name())) == to_multiset([(1, 1), (2, 5)])
    assert load(restarted, task).outcome == "already_loaded"
    table.drop()
    assert not simulate_restart(warehouse).table("d.t").exists()


def test_restarted_stream_preserves_rows_and_rejects_mismatched_checkpoint(
    warehouse, landing, tmp_path
):
    task = LoadTask("d.t", landing.files(), ID_VERSION_SCHEMA)
    checkpoint = str(tmp_path / "checkpoint")
    for row_id in (1, 2):
        landing.put(str(row_id), f"{row_id},1")
        load_new_files(simulate_restart(warehouse), task, checkpoint)
    assert to_multiset(warehouse.read("d.t")) == to_multiset([(1, 1), (2, 1)])
    with pytest.raises(DeclarationError, match="lacks the batches"):
        other_warehouse = Warehouse(warehouse.spark, str(tmp_path / "other"), "other_")
        load_new_files(other_warehouse, task, checkpoint)
    assert not (tmp_path / "other").exists()


def test_cli_is_idempotent_across_processes(spark, landing, tmp_path):
    spec = {
        "db_name": f"cli_{storage.generate_unique_name()}",
        "table_name": "t",
        "once_per_run": "twice",
    }
    spec |= {"key_prefix": "t/{ds}/{ts:%H}", "origin_schema": "schema.json"}
    landing.put("schema.json", ID_VERSION_SCHEMA.to_json())
    for hour in ("00", "12"):
        landing.put(f"t/2024-03-01/{hour}", f"{hour}|1")
    cli_args = [
        landing.put("schedule.json", json.dumps([spec])),
        "--landing",
        landing.root,
    ]
    cli_args += [
        "--warehouse",
        str(tmp_path / "tables"),
        "--date",
        "2024-03-01",
        "--every",
        "720",
    ]
    assert main(cli_args, spark) == 0
    package_parent = Path(quayside.__file__).parents[1]
    rerun_command = [sys.executable, "-m", "quayside", *cli_args]
    output = subprocess.check_output(rerun_command, cwd=package_parent)
    assert [json.loads(line)["outcome"] for line in output.splitlines()] == [
        "already_loaded"
    ] * 2


def test_reclaim_deletes_only_replaced_files_past_retention(spark, warehouse):
    table, states = warehouse.table("d.t"), []
    for day in range(5):
        warehouse.clock = lambda day=day: MONDAY + day * DAY
        states.append(replace_rows(table, make_id_version_df(spark, (1, day))))
    snapshot_df = states[1].rows()
    assert reclaim(table, 3 * DAY) == ([], [])

    with Load(
        warehouse, LoadTask("d.t", make_id_version_df(spark, (2, 9)), ID_VERSION_SCHEMA)
    ) as active_load:
        active_load.stage()
        files_before = list_parquet_files(warehouse)
        report = reclaim(table, 2 * DAY)
        assert len(files_before - list_parquet_files(warehouse)) == 1
        active_load.publish()
    assert report == ([segment.path for segment in states[0].segments], [])
    assert collect_rows(snapshot_df) == [(1, 1)] and to_multiset(
        table.read()
    ) == to_multiset([(1, 4), (2, 9)])
    assert not spark.catalog.tableExists(states[0].generation)


def test_reclaim_skips_directories_in_use_or_created_by_another_run(spark, warehouse):
    layout = Layout(partition_by="id")
    initial_state = append_rows(
        warehouse.table("d.t"), make_id_version_df(spark, (1, 1)), layout=layout
    )
    restarted = simulate_restart(warehouse)
    for rows in ([(1, 2), (2, 2)], [(2, 3)]):
        load(
            restarted,
            LoadTask(
                "d.t",
                make_id_version_df(restarted.spark, *rows),
                ID_VERSION_SCHEMA,
                "replace_slices",
            ),
        )
    report = reclaim(restarted.table("d.t"), timedelta(0))
    assert len(report.freed) == 1 and report.left == [
        segment.path for segment in initial_state.segments
    ]
    assert to_multiset(warehouse.read("d.t")) == to_multiset([(1, 2), (2, 3)])
    assert collect_rows(initial_state.rows()) == [(1, 1)]


def test_stream_reclaims_replaced_files(warehouse, landing, tmp_path):
    for version in (1, 2):
        landing.put(str(version), f"1,{version}")
    settings = StreamSettings(
        str(tmp_path / "checkpoint"), None, 1, retention=timedelta(0)
    )
    task = LoadTask(
        "d.t", landing.files(), ID_VERSION_SCHEMA, "upsert", "id", "version"
    )
    start_loading(warehouse, task, settings).awaitTermination()
    assert (
        collect_rows(warehouse.read("d.t")) == [(1, 2)]
        and warehouse.unused_folders() == []
    )
