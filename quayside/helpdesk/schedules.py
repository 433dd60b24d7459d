"""Scheduled loads: single runs, backfills, daily runs, resumed loads and spec-driven schedules."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import date, datetime, time, timedelta
from functools import partial
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside import (
    Files,
    Layout,
    LoadResult,
    LoadTask,
    Receipt,
    Schema,
    TableDefinition,
    backfill,
    every,
    load,
    load_new_files,
    object_key,
    read_rejects,
    run_date,
    run_in_order,
)
from quayside.helpdesk.declarations import (
    CHANGES,
    EXPORTED_TYPES,
    FEED_FORMATS,
    PAYMENT_RECORD,
    PAYMENT_RULES,
    RUNS,
    SECOND_WEEK,
    TICKET_CHANGE,
    TICKET_RECORD,
    TICKET_RULES,
    TRUNCATION_RULES,
)
from quayside.helpdesk.workspace import (
    Workspace,
    input_path,
    landed_in_first_week,
    lenient_task,
    upsert_task,
)
from quayside.loading.loader import LOADED
from quayside.loading.schedule import get_pending_runs, count_table_rows
from quayside.loading.specs import task_from_spec
from quayside.operators.statistics import count_nulls
from quayside.plans.templates import render
from quayside.session import create_local_df
from quayside.sources.archive import restore_objects
from quayside.sources.files import CombinedFiles
from quayside.warehouse.alter import add_columns, create_table

log = logging.getLogger(__name__)


def load_scheduled_run(
    spark: SparkSession, data_dir: str, run: date = date(2024, 3, 5)
) -> DataFrame:
    """Upsert the ticket files under the templated prefix for ``run``, recording object keys."""
    workspace = Workspace(spark, data_dir)
    table, files = workspace.start_and_land(
        "tickets", "ticket_lines", prefix="tickets/{ds}"
    )
    task = upsert_task(
        table.name,
        files,
        TICKET_RECORD,
        rules=TICKET_RULES,
        stamps={"object_key": object_key()},
        runs=run,
    )
    return workspace.load(task).read()


def load_daily_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the ticket table from all runs of the change log, oldest first.

    The first backfill covers week one. The second is given all runs and skips the completed ones.
    """
    workspace = Workspace(spark, data_dir)
    task = _build_dated_upsert_task(workspace)
    runs = task.source.runs(spark)
    backfill(workspace.warehouse, task, [run for run in runs if run < SECOND_WEEK[0]])
    backfill(workspace.warehouse, task, runs)
    return workspace.warehouse.read(task.table)


def load_hourly_runs(
    spark: SparkSession, data_dir: str, stop_after: datetime = datetime(2024, 3, 7, 11)
) -> DataFrame:
    """Append the change log in hourly runs through ``stop_after``, then backfill the rest.

    Returns one row per scheduled hour with the ``attempt`` that completed it, its row count and
    the running total.
    """
    workspace = Workspace(spark, data_dir)
    files = workspace.land_by_hour("ticket_changes", "changes", "updated_at")
    min_ds, max_ds = (
        workspace.read("ticket_changes").agg(F.min("ds"), F.max("ds")).first()
    )
    bounds = min_ds and (
        datetime.combine(min_ds, time.min),
        datetime.combine(max_ds, time.max),
    )
    hours = every(timedelta(hours=1), *bounds) if bounds else []
    table = workspace.warehouse.table("desk.change_log")
    create_table(
        table, TableDefinition(CHANGES.extended_by(Schema.of(run_hour="timestamp")))
    )
    task = LoadTask(table.name, files, CHANGES, stamps={"run_hour": run_date()})

    attempt_by_hour = {}
    for attempt, requested_hours in enumerate(
        [[hour for hour in hours if hour <= stop_after], hours], 1
    ):
        backfill(workspace.warehouse, task, requested_hours, complete_empty=True)
        completed_hours = set(hours).difference(get_pending_runs(table.state(), hours))
        attempt_by_hour = dict.fromkeys(completed_hours, attempt) | attempt_by_hour

    runs = ((hour, render(files.prefix, hour), attempt_by_hour[hour]) for hour in hours)
    schedule_df = create_local_df(
        spark, runs, "run_hour timestamp_ntz, key_prefix string, attempt int"
    )
    row_count = F.zeroifnull("count")
    return schedule_df.join(
        table.read().groupBy("run_hour").count(), "run_hour", "left"
    ).select(
        *schedule_df.columns,
        F.when(row_count > 0, LOADED).otherwise("empty").alias("outcome"),
        row_count.alias("loaded_rows"),
        F.sum(row_count).over(Window.orderBy("run_hour")).alias("table_rows"),
    )


def load_across_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert two weeks of tickets in runs that share only storage, then retry the second run.

    Each run starts without in-memory state or catalog entries, and recovers the table and its
    completed runs from the warehouse directory. Returns the table as read after a final restart.
    """
    workspace = Workspace(spark, data_dir)
    table_name = workspace.start_table("tickets").name
    lines_df = workspace.read("ticket_lines")
    root = workspace.landing("ticket_lines").root
    is_first_week = landed_in_first_week("tickets")
    for run, week_filter in enumerate([is_first_week, ~is_first_week], 1):
        restore_objects(lines_df.filter(week_filter), f"{root}/{run}")

    case_insensitive_format = replace(FEED_FORMATS["ticket_lines"], ignore_case=True)
    for run in (1, 2, 2):
        workspace.restart()
        task = upsert_task(
            table_name,
            Files(f"{root}/{run}", "", case_insensitive_format),
            TICKET_RECORD,
            rules=TICKET_RULES,
            stamps={"run_no": F.lit(run)},
            receipts=Receipt("weekly", run),
        )
        log.info("run %d: %s", run, load(workspace.warehouse, task).outcome)
    workspace.restart()
    return workspace.warehouse.read(table_name)


def upsert_out_of_order_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the change log's runs newest first. An older run never overwrites a newer version."""
    workspace = Workspace(spark, data_dir)
    task = _build_dated_upsert_task(workspace)
    backfill(workspace.warehouse, task, task.source.runs(spark)[::-1])
    return workspace.warehouse.read(task.table)


def reload_run_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload payments by overwriting each run's date partition, which repairs a partial run.

    Files in other partitions are left untouched, and the job is idempotent.
    """
    workspace = Workspace(spark, data_dir)
    layout = Layout(partition_by="ds")
    table, files = workspace.start_and_land(
        "payments", "payment_lines", "payments/{ds}", layout
    )
    task = lenient_task(
        table.name,
        files,
        PAYMENT_RECORD,
        mode="replace_slices",
        rules=PAYMENT_RULES,
        stamps={"ds": run_date()},
        runs=RUNS,
    )
    return workspace.load(task).read()


def load_strict_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append payments in atomic daily runs, failing any run with a reject. Returns the run log."""
    workspace = Workspace(spark, data_dir)
    table, files = workspace.start_and_land(
        "payments", "payment_lines", prefix="payments/{ds}"
    )
    task = LoadTask(table.name, files, PAYMENT_RECORD, rules=PAYMENT_RULES)
    return _build_run_log(spark, _run_daily(workspace, task)).drop("loaded_from")


def load_reject_budget(
    spark: SparkSession, data_dir: str, max_rejects: int = 10
) -> DataFrame:
    """Overwrite a table with each day's tickets, unless that day's rejects exceed ``max_rejects``.

    Returns the run log, where ``loaded_from`` is the date of the last successful load.
    """
    workspace = Workspace(spark, data_dir)
    table = workspace.warehouse.table("desk.latest_tickets")
    create_table(table, TableDefinition(TICKET_RECORD))
    task = LoadTask(
        table.name,
        workspace.land_objects("ticket_lines", "tickets/{ds}"),
        TICKET_RECORD,
        mode="truncate",
        rules=TRUNCATION_RULES,
        max_rejects=max_rejects,
    )
    return _build_run_log(spark, _run_daily(workspace, task))


def load_schema_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append tickets daily using each run's own schema file, skipping runs without one.

    Returns one row per table column with its declared type, the date it was added, and its
    non-null and null counts.
    """
    workspace = Workspace(spark, data_dir)
    task = lenient_task(
        "desk.ticket_log",
        workspace.land_objects("ticket_lines", "tickets/{ds}"),
        schema=workspace.land_schema_documents() + "/schemas/tickets/{ds}.json",
        rules=TRUNCATION_RULES,
        allowed_types=EXPORTED_TYPES,
    )
    results = _run_daily(workspace, task)
    added_on = {
        name: run
        for run, r in zip(RUNS, results, strict=True)
        for name in r.added_columns
    }
    state, report_rows = results[-1].state, []
    if state:
        counts = count_nulls(state.rows())
        report_rows = [
            (
                field.name.lower(),
                ordinal,
                field.declared,
                added_on[field.name],
                *counts[field.name],
            )
            for ordinal, field in enumerate(state.schema, 1)
        ]
    return create_local_df(
        spark,
        report_rows,
        """column_name string, ordinal int, declared_type string, added_on date,
           filled_rows bigint, null_rows bigint""",
    )


def load_append_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume an append from its checkpoint until caught up, loading each file exactly once.

    The first attempt loads week one, the second loads the rest, and the third finds no new files.
    Returns one row per object with the ``attempt`` that loaded it and its row and reject counts.
    """
    workspace = Workspace(spark, data_dir)
    table = workspace.warehouse.table("desk.ticket_log")
    task = LoadTask(
        table.name,
        workspace.landing("ticket_lines"),
        TICKET_RECORD,
        rules=TRUNCATION_RULES,
    )
    load_attempts = []

    def run_attempt(attempt: int) -> None:
        attempt_task = task.but(
            stamps={"object_key": object_key(), "attempt": F.lit(attempt)}
        )
        results = load_new_files(
            workspace.warehouse, attempt_task, workspace.checkpoint
        )
        load_attempts.extend((result.load_id, attempt) for result in results)

    deliveries = workspace.land_in_turns(
        "ticket_lines", landed_in_first_week("tickets")
    )
    for attempt in (1, 2, 3):
        next(deliveries, None)
        run_attempt(attempt)

    attempts_df = create_local_df(spark, load_attempts, "load_id string, attempt int")
    rejects_df = read_rejects(table).join(attempts_df, "load_id")
    return (
        table.read()
        .selectExpr("object_key", "attempt", "true AS loaded")
        .union(rejects_df.selectExpr("object_key", "attempt", "false AS loaded"))
        .groupBy("object_key", "attempt")
        .agg(
            F.count_if("loaded").alias("table_rows"),
            F.count_if(~F.col("loaded")).alias("rejected_rows"),
        )
    )


def load_from_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and run the schedule defined in ``load_specs``, and return each task's outcome.

    An invalid or failed task makes no changes and does not block subsequent tasks.
    """
    workspace = Workspace(spark, data_dir)
    schema_root = workspace.land_schema_documents()
    workspace.land_all_objects()

    def build_source(spec: Mapping) -> CombinedFiles:
        return CombinedFiles(
            [workspace.landing(feed, spec["key_prefix"]) for feed in FEED_FORMATS]
        )

    specs = spark.read.parquet(input_path(data_dir, "load_specs")).collect()
    specs.sort(key=lambda spec: spec.spec_id)
    build_task = partial(task_from_spec, allowed_types=EXPORTED_TYPES)
    tasks = [
        build_task(spec.asDict(recursive=True), build_source, schema_root)
        for spec in specs
    ]
    results = run_in_order(workspace.warehouse, tasks)
    outcomes = [
        (
            spec.spec_id,
            result.outcome,
            result.rejected_rows,
            row_count,
            _format_column_names(result),
        )
        for spec, result, row_count in zip(
            specs, results, count_table_rows(spark, results), strict=True
        )
    ]
    return create_local_df(
        spark,
        outcomes,
        """spec_id bigint, outcome string, rejected_rows bigint, table_rows bigint,
           table_columns string""",
    )


def _build_dated_upsert_task(workspace: Workspace) -> LoadTask:
    """Build the upsert task for the date-partitioned change log, adding ``ds`` to the table."""
    table = workspace.start_table("tickets")
    schema = TICKET_CHANGE.extended_by(CHANGES.select("ds"))
    add_columns(table, schema)
    return upsert_task(table.name, workspace.land_by_date("ticket_changes"), schema)


def _run_daily(workspace: Workspace, task: LoadTask) -> list[LoadResult]:
    return run_in_order(workspace.warehouse, [task.but(runs=run) for run in RUNS])


def _build_run_log(spark: SparkSession, results: Sequence[LoadResult]) -> DataFrame:
    loaded_dates = (
        run if r.outcome == LOADED else None
        for run, r in zip(RUNS, results, strict=True)
    )
    last_loaded_dates = accumulate(loaded_dates, lambda acc, run: run or acc)
    row_counts = count_table_rows(spark, results)
    outcomes = [
        (
            run,
            result.outcome,
            result.records,
            result.rejected_rows,
            row_count,
            loaded_from,
        )
        for run, result, row_count, loaded_from in zip(
            RUNS, results, row_counts, last_loaded_dates, strict=True
        )
    ]
    return create_local_df(
        spark,
        outcomes,
        """ds date, outcome string, records bigint, rejected_rows bigint, table_rows bigint,
           loaded_from date""",
    )


def _format_column_names(result: LoadResult) -> str | None:
    return result.state and ",".join(result.state.schema.names).lower()
