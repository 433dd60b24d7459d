"""Load orchestration: ordered task execution and backfills over multiple run dates."""

import logging
import threading
from collections.abc import Callable, Sequence
from contextlib import suppress
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quayside.errors import BatchError, DeclarationError
from quayside.loading.loader import FAILED, REFUSED, Load, LoadResult, load
from quayside.plans.receipts import Receipt
from quayside.plans.task import LoadTask
from quayside.session import run_in_parallel
from quayside.warehouse.state import TableState
from quayside.warehouse.tables import Warehouse

log = logging.getLogger(__name__)

WORKERS = 16


@dataclass(frozen=True)
class InvalidTask:
    """Placeholder in a schedule for a declaration that could not be converted to a task."""

    table: str
    problem: str


def run_in_order(
    warehouse: Warehouse,
    tasks: Sequence[LoadTask | InvalidTask],
    max_workers: int = WORKERS,
    on_result: Callable[[int, LoadResult], object] = lambda index, result: None,
) -> list[LoadResult]:
    """Run ``tasks`` with the same outcome as sequential execution and return a result for each.

    Invalid tasks are reported as ``refused`` and bad batches as ``failed``; neither stops later
    tasks. Any other error is raised after all tasks have been attempted. ``on_result`` is called
    as each result becomes available.

    Up to ``max_workers`` tasks stage concurrently, so their sources must be complete before the
    schedule starts. Publishing waits only for earlier tasks on the same table or a related one.
    """
    done_events = [threading.Event() for _ in tasks]

    def run_task(index: int) -> LoadResult:
        def wait_for_dependencies() -> None:
            for prior_index in range(index):
                if _has_table_dependency(tasks[prior_index], tasks[index]):
                    done_events[prior_index].wait()

        try:
            result = _run_scheduled_task(warehouse, tasks[index], wait_for_dependencies)
            on_result(index, result)
            return result
        finally:
            done_events[index].set()

    calls = [partial(run_task, index) for index in range(len(tasks))]
    return run_in_parallel(warehouse.spark, calls, max_workers)


def count_table_rows(
    spark: SparkSession, results: Sequence[LoadResult]
) -> list[int | None]:
    """Return the table's row count after each load, using the files published at that point."""
    states = list({result.state for result in results} - {None})
    counts = run_in_parallel(spark, [state.row_count for state in states], WORKERS)
    counts_by_state = dict(zip(states, counts, strict=True))
    return [counts_by_state.get(result.state) for result in results]


def backfill(
    warehouse: Warehouse,
    task: LoadTask,
    run_dates: Sequence[date],
    runs_per_load: int | None = None,
    series: str = "run",
    complete_empty: bool = False,
) -> list[LoadResult]:
    """Append or upsert the ``run_dates`` that have not been loaded yet, in the given order.

    Each run's receipt is published with its rows, so an interrupted backfill is safe to rerun.
    A run without files stays pending unless ``complete_empty`` indicates that none are expected.
    Feeds that share a table must each use a distinct ``series``.

    Runs are merged in one pass, so the table is rewritten once per load rather than per run.
    ``runs_per_load`` limits the work lost on interruption. Runs in a load share its reject limit.
    """
    if task.mode not in ("append", "upsert"):
        raise DeclarationError(
            "a backfill appends or upserts; other modes need only the last run"
        )
    if isinstance(task.source, DataFrame):
        raise DeclarationError("only files can be selected by run date")
    table, results = warehouse.table(task.table), []
    eligible_runs = get_pending_runs(table.state(), run_dates, series)
    if complete_empty:
        task = task.but(allow_empty=True)
    else:
        eligible_runs = [
            run
            for run in eligible_runs
            if task.source.has_landed(warehouse.spark, [run])
        ]
    while pending_runs := get_pending_runs(table.state(), eligible_runs, series)[
        :runs_per_load
    ]:
        receipts = [Receipt.for_run(run, series) for run in pending_runs]
        results.append(load(warehouse, task.but(runs=pending_runs, receipts=receipts)))
    return results


def get_pending_runs(
    state: TableState | None, run_dates: Sequence[date], series: str = "run"
) -> list[date]:
    """Return the distinct ``run_dates`` for which the table has no receipt."""
    run_dates = dict.fromkeys(run_dates)
    return [
        run
        for run in run_dates
        if not (state and state.has(Receipt.for_run(run, series)))
    ]


def _has_table_dependency(*tasks: LoadTask | InvalidTask) -> bool:
    """Return whether two tasks share a table, or one loads a table the other may depend on."""
    tables = {task.table.lower() for task in tasks}
    valid_tasks = [task for task in tasks if isinstance(task, LoadTask)]
    parent_tables = {
        fk.parent.lower() for task in valid_tasks for fk in task.foreign_keys
    }
    return (
        len(tables) == 1
        or bool(tables & parent_tables)
        or any(task.hold_orphans for task in valid_tasks)
    )


def _run_scheduled_task(
    warehouse: Warehouse,
    task: LoadTask | InvalidTask,
    wait_for_dependencies: Callable[[], None],
) -> LoadResult:
    try:
        if isinstance(task, InvalidTask):
            raise DeclarationError(task.problem)
        with Load(warehouse, task) as active_load:
            # An earlier task may still create the table or load the parent rows this task needs.
            if not task.hold_orphans:
                with suppress(DeclarationError):
                    active_load.stage()
            wait_for_dependencies()
            return active_load.publish()
    except (DeclarationError, BatchError) as error:
        wait_for_dependencies()
        log.info("%s was not loaded: %s", task.table, error)
        state = None
        with suppress(DeclarationError):
            state = warehouse.table(task.table).state()
        build_result = partial(
            LoadResult, task.table.lower(), message=str(error), state=state
        )
        if isinstance(error, BatchError):
            return build_result(FAILED, error.records, error.rejected_rows)
        return build_result(REFUSED)
