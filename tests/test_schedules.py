"""Tests for load schedules, retries and concurrent writers. The corrupt input is synthetic."""

import json
from datetime import date, datetime, timedelta
from functools import partial, reduce

import pytest

from quayside import (
    BatchError,
    ConflictError,
    Delimited,
    ForeignKey,
    LoadTask,
    Schema,
    ValueRules,
    Warehouse,
    backfill,
    daily,
    every,
    load,
    read_held,
    read_rejects,
    release_held,
    retry_rejects,
    run_date,
    run_in_order,
    storage,
)
from quayside.cli import main
from quayside.loading.loader import Load
from quayside.loading.quarantine import get_quarantine_table
from quayside.loading.schedule import InvalidTask, get_pending_runs, count_table_rows
from quayside.loading.specs import make_file_source_factory, task_from_spec
from quayside.session import run_in_parallel, create_local_df
from quayside.warehouse import writes
from quayside.warehouse.maintenance import compact
from quayside.warehouse.writes import TableChange, append_rows, commit, replace_rows
from tests import model
from tests.support import SimulatedCrash, to_multiset, collect_rows, stopping

ID_VERSION_SCHEMA = Schema.of(id="int4", version="int4")
RUNS = daily(date(2024, 3, 1), date(2024, 3, 4))


def make_id_version_df(spark, *rows):
    return create_local_df(spark, rows, ID_VERSION_SCHEMA.to_spark())


def simulate_other_application(warehouse: Warehouse) -> Warehouse:
    """Open the warehouse in a new session that shares the catalog and files, but no Python state."""
    return Warehouse(
        warehouse.spark.newSession(), warehouse.root, warehouse.namespace_prefix
    )


def test_concurrent_staging_matches_sequential_execution(warehouse, landing):
    landing.put("narrow", "1,1")
    landing.put("wide", "2,70000", "3,1")
    make_task = partial(LoadTask, "d.t", max_rejects=1)
    results = run_in_order(
        warehouse,
        [
            make_task(landing.files("narrow")),
            make_task(landing.files("narrow"), Schema.of(id="int4", version="int2")),
            make_task(landing.files("wide"), ID_VERSION_SCHEMA),
            InvalidTask("d.t", "misspelt"),
            make_task(
                landing.files("wide"), ID_VERSION_SCHEMA, "truncate", max_rejects=0
            ),
            make_task(landing.files("wide"), ID_VERSION_SCHEMA, "rebuild"),
            make_task(landing.files("wide")),
        ],
    )
    outcomes = [(result.outcome, result.rejected_rows) for result in results]
    refused, loaded = ("refused", None), ("loaded", 0)
    assert outcomes == [
        refused,
        loaded,
        ("loaded", 1),
        refused,
        ("failed", 1),
        loaded,
        loaded,
    ]
    assert count_table_rows(warehouse.spark, results) == [None, 1, 2, 2, 2, 2, 4]


def test_staged_batch_uses_new_defaults_after_concurrent_rebuild(spark, warehouse):
    def rebuild(column_ddl: str) -> None:
        schema = ID_VERSION_SCHEMA.extended_by(Schema.of(extra=column_ddl))
        load(
            warehouse,
            LoadTask(
                "d.t", make_id_version_df(spark), schema, "rebuild", allow_empty=True
            ),
        )

    rebuild("int4 DEFAULT 1")
    with Load(
        warehouse, LoadTask("d.t", make_id_version_df(spark, (1, 1)), ID_VERSION_SCHEMA)
    ) as append_load:
        append_load.stage()
        rebuild("text DEFAULT 'new'")
        append_load.publish()
    assert collect_rows(warehouse.read("d.t")) == [(1, 1, "new")]


def test_unreadable_file_raises_without_blocking_later_tasks(warehouse, landing):
    (landing.folder / "bad.gz").write_bytes(b"not gzip")
    landing.put("good", "1,1")
    with pytest.raises(Exception, match="bad.gz"):
        run_in_order(
            warehouse,
            [
                LoadTask("d.t", landing.files(p), ID_VERSION_SCHEMA)
                for p in ("bad", "good")
            ],
        )
    assert collect_rows(warehouse.read("d.t")) == [(1, 1)]


@pytest.mark.parametrize("mode", ["append", "upsert"])
def test_resumed_backfill_applies_each_run_exactly_once(
    monkeypatch, warehouse, landing, mode
):
    batches = [[(1, 5, run), (2, -run.day, run), (None, 1, run)] for run in RUNS[:3]]
    for run, batch in zip(RUNS, batches, strict=False):
        landing.put(
            f"t/{run}/a", *(f"{key or ''},{version}" for key, version, _ in batch)
        )
    table = warehouse.table("d.t")
    source = landing.files("t/{ds}")
    task = LoadTask(
        "d.t",
        source,
        ID_VERSION_SCHEMA,
        mode,
        "id",
        "version",
        stamps={"ds": run_date()},
    )
    with stopping(monkeypatch, table, "after"), pytest.raises(SimulatedCrash):
        backfill(warehouse, task, RUNS, runs_per_load=1)
    compact(table)
    assert get_pending_runs(table.state(), RUNS) == RUNS[1:]
    assert len(backfill(warehouse, task, RUNS[:3])) == 1
    assert backfill(warehouse, task, RUNS[:3]) == []
    expected = reduce(model.upsert, batches) if mode == "upsert" else sum(batches, [])
    assert to_multiset(table.read()) == to_multiset(expected)


def test_backfill_picks_up_late_arriving_run(warehouse, landing):
    task = LoadTask("d.t", landing.files("t/{ds}"), ID_VERSION_SCHEMA)
    landing.put(f"t/{RUNS[1]}/a", "2,2")
    backfill(warehouse, task, RUNS[:2])
    landing.put(f"t/{RUNS[0]}/a", "1,1")
    backfill(warehouse, task, RUNS[:2])
    assert to_multiset(warehouse.read("d.t")) == to_multiset([(1, 1), (2, 2)])


def test_hourly_runs_are_distinct_in_any_time_zone(warehouse, landing):
    hours = every(
        timedelta(hours=1), datetime(2024, 3, 10, 0), datetime(2024, 3, 10, 3, 30)
    )
    for hour in (0, 2, 3):
        landing.put(f"t/2024-03-10/0{hour}/a", "1,1", f"{10 + hour},1")
    source = landing.files("t/{ds}/{ts:%H}/")
    task = LoadTask(
        "d.t",
        source,
        ID_VERSION_SCHEMA,
        "upsert",
        "id",
        "version",
        stamps={"at": run_date()},
    )
    backfill(warehouse, task, hours[:2], complete_empty=True)
    assert get_pending_runs(warehouse.table("d.t").state(), hours) == hours[2:]
    backfill(warehouse, task, hours)
    expected = [(1, 1, hours[3]), *((10 + hour, 1, hours[hour]) for hour in (0, 2, 3))]
    assert to_multiset(warehouse.read("d.t")) == to_multiset(expected)


@pytest.mark.parametrize("when", ["before", "after"])
def test_interrupted_retry_recovers_each_reject_exactly_once(
    monkeypatch, warehouse, landing, when
):
    landing.put("a", "1,ok", "2,too long", "x,bad")
    landing.put("b", "3,longer")
    table = warehouse.table("d.t")
    narrow_schema = Schema.of(id="int4", a="varchar(2)")
    task = LoadTask("d.t", landing.files("a"), narrow_schema, max_rejects=None)
    load(warehouse, task)
    retry = partial(
        retry_rejects, table, Delimited(), rules=ValueRules(truncate_strings=True)
    )
    with stopping(monkeypatch, table, when), pytest.raises(SimulatedCrash):
        retry()
    load(warehouse, task.but(source=landing.files("b")))
    retry()
    assert to_multiset(table.read()) == to_multiset([(1, "ok"), (2, "to"), (3, "lo")])
    assert collect_rows(read_rejects(table).select("object_key", "line_no")) == [
        ("a", 3)
    ]


def test_rejects_from_failed_load_are_not_retried(warehouse, landing):
    landing.put("a", "too long")
    with pytest.raises(BatchError):
        load(warehouse, LoadTask("d.t", landing.files(), Schema.of(a="varchar(2)")))
    table = warehouse.table("d.t")
    assert retry_rejects(table, Delimited(), schema=Schema.of(a="text")) == []
    assert read_rejects(table).count() == 1


def test_backfill_resumed_with_more_runs_preserves_rejects(
    monkeypatch, warehouse, landing
):
    for run in RUNS[:2]:
        landing.put(f"t/{run}/a", "bad")
    table = warehouse.table("d.t")
    task = LoadTask("d.t", landing.files("t/{ds}"), ID_VERSION_SCHEMA, max_rejects=None)
    with stopping(monkeypatch, table, "before"), pytest.raises(SimulatedCrash):
        backfill(warehouse, task, RUNS[:1])
    backfill(warehouse, task, RUNS[:2])
    assert read_rejects(table).select("object_key").distinct().count() == 2


def test_rejects_are_committed_before_valid_rows(monkeypatch, warehouse, landing):
    landing.put("a", "1,1", "bad")
    table = warehouse.table("d.t")
    with stopping(monkeypatch, get_quarantine_table(table), "before"), pytest.raises(
        SimulatedCrash
    ):
        load(
            warehouse,
            LoadTask("d.t", landing.files(), ID_VERSION_SCHEMA, max_rejects=1),
        )
    assert not table.exists()


def test_orphan_rows_are_released_when_parent_arrives(spark, warehouse):
    parent_table = warehouse.table("d.parent")
    child_table = warehouse.table("d.child")
    append_rows(parent_table, make_id_version_df(spark, (1, 0), (1, 0), (None, 0)))
    foreign_key = ForeignKey("version", parent_table.name, "id")
    child_df = make_id_version_df(spark, (10, 1), (11, None), (12, 2), (12, 2), (13, 3))
    task = LoadTask(
        child_table.name,
        child_df,
        ID_VERSION_SCHEMA,
        foreign_keys=foreign_key,
        hold_orphans=True,
    )
    result = load(warehouse, task)
    assert (result.records, result.held_rows) == (5, 3)
    append_rows(parent_table, make_id_version_df(spark, (2, 0)))
    release_held(child_table)
    assert to_multiset(child_table.read()) == to_multiset(
        [(10, 1), (11, None), (12, 2), (12, 2)]
    )
    assert collect_rows(read_held(child_table)) == [(13, 3, True)]


def test_concurrent_applications_lose_no_rows(warehouse):
    def run_writer(writer_id: int):
        writer_warehouse = simulate_other_application(warehouse)
        df = make_id_version_df(
            writer_warehouse.spark, (writer_id, 1), (None, writer_id)
        )
        mode = "upsert" if writer_id % 2 else "append"
        return load(
            writer_warehouse,
            LoadTask("d.t", df, ID_VERSION_SCHEMA, mode, "id", "version"),
        )

    run_in_parallel(
        warehouse.spark, [partial(run_writer, writer_id) for writer_id in range(6)]
    )
    assert to_multiset(warehouse.read("d.t")) == to_multiset(
        row for n in range(6) for row in [(n, 1), (None, n)]
    )


def test_commit_retries_after_two_concurrent_commits(spark, warehouse):
    table = warehouse.table("d.t")
    concurrent_table = simulate_other_application(warehouse).table("d.t")
    initial_state = append_rows(table, make_id_version_df(spark, (1, 1)))

    def plan_change(base_state):
        if base_state == initial_state:
            for version in (2, 3):
                replace_rows(
                    concurrent_table,
                    make_id_version_df(concurrent_table.spark, (1, version)),
                )
        return TableChange(
            base_state.definition,
            base_state.rows().union(make_id_version_df(spark, (9, 9))),
        )

    assert to_multiset(commit(table, plan_change).rows()) == to_multiset(
        [(1, 3), (9, 9)]
    )


def test_commit_raises_and_cleans_up_when_retries_are_exhausted(
    monkeypatch, spark, warehouse
):
    monkeypatch.setattr(writes, "PUBLISH_ATTEMPTS", 2)
    table = warehouse.table("d.t")
    concurrent_table = simulate_other_application(warehouse).table("d.t")
    append_rows(table, make_id_version_df(spark, (1, 1)))

    def plan_change(base_state):
        append_rows(
            concurrent_table, make_id_version_df(concurrent_table.spark, (2, 2))
        )
        return TableChange(base_state.definition, make_id_version_df(spark, (9, 9)))

    with pytest.raises(ConflictError):
        commit(table, plan_change)
    assert to_multiset(table.read()) == to_multiset([(1, 1), (2, 2), (2, 2)])
    assert warehouse.unused_folders() == []


def test_concurrent_append_just_before_publish_loses_no_rows(
    monkeypatch, spark, warehouse
):
    table = warehouse.table("d.t")
    concurrent_table = simulate_other_application(warehouse).table("d.t")
    append_rows(table, make_id_version_df(spark, (1, 1)))
    original_hand_over = storage.OwnFolder.hand_over

    def inject_concurrent_append(*args) -> bool:
        monkeypatch.undo()
        append_rows(
            concurrent_table, make_id_version_df(concurrent_table.spark, (2, 2))
        )
        return original_hand_over(*args)

    monkeypatch.setattr(storage.OwnFolder, "hand_over", inject_concurrent_append)
    append_rows(table, make_id_version_df(spark, (3, 3)))
    assert (
        to_multiset(concurrent_table.read())
        == to_multiset(spark.table(table.sql_name()))
        == to_multiset([(1, 1), (2, 2), (3, 3)])
    )


@pytest.mark.parametrize(
    "fields",
    [
        {"key_prefix": None},
        {"load_typ": "append"},
        {"schema_location": "remote"},
        {"schema_location": "local", "origin_schema": "[{"},
        {"foreign_keys": [{"column_name": "id"}]},
        {"distkey": ["a", "b"]},
        {"file_format": {"type": "json", "delimiter": ","}},
        {"copy_options": {"max_errors": 1}},
        {"copy_options": {"max_rejects": "many"}},
    ],
)
def test_invalid_spec_returns_invalid_task(fields):
    spec = {"db_name": "d", "table_name": "t", "key_prefix": ""} | fields
    assert isinstance(
        task_from_spec(spec, make_file_source_factory("/landing"), "/landing"),
        InvalidTask,
    )


def test_cli_runs_schedule_for_each_date(spark, landing, tmp_path, capsys):
    spec = {
        "db_name": f"cli_{storage.generate_unique_name()}",
        "table_name": "t",
        "key_prefix": "t/{ds}",
        "file_format": {"type": "json"},
        "origin_schema": "schema.json",
        "once_per_run": "daily",
    }
    landing.put("schema.json", ID_VERSION_SCHEMA.to_json())
    landing.put("t/2024-03-01/a.json", '{"id": 1}')
    argv = [landing.put("schedule.json", json.dumps([spec])), "--landing", landing.root]
    argv += [
        "--warehouse",
        str(tmp_path),
        "--date",
        "2024-03-01",
        "--through",
        "2024-03-02",
    ]

    def run_cli() -> tuple:
        exit_code = main(argv, spark)
        output_lines = capsys.readouterr().out.splitlines()
        return exit_code, [json.loads(line)["outcome"] for line in output_lines]

    assert run_cli() == (1, ["loaded", "failed"])
    landing.put("t/2024-03-02/a.json", '{"id": 2}')
    assert run_cli() == (0, ["already_loaded", "loaded"])
    assert to_multiset(spark.table(f"{spec['db_name']}.t")) == to_multiset(
        [(1, None), (2, None)]
    )
