"""Reprocess quarantined records and held rows without rereading their source files.

Rows are loaded before they are removed from the quarantine or holding table, with one receipt per
segment. An interrupted retry can therefore be rerun without duplicating or losing rows.
"""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame

from quayside.loading.holding import get_holding_table
from quayside.loading.loader import Load, LoadResult
from quayside.loading.quarantine import get_quarantine_table
from quayside.plans.receipts import Receipt
from quayside.plans.task import LoadTask
from quayside.sources.files import Frame
from quayside.sources.lines import LineFormat
from quayside.warehouse.state import Segment, TableState
from quayside.warehouse.tables import Table
from quayside.warehouse.writes import TableChange, commit


def retry_rejects(
    table: Table,
    line_format: LineFormat,
    target_table: Table | None = None,
    **task_options,
) -> list[LoadResult]:
    """Reload the quarantined lines of ``table``. Lines that still fail remain in quarantine.

    ``task_options`` are passed to ``LoadTask``, e.g. a wider schema or truncation. An existing
    table's types take precedence, so lines that need wider types require another ``target_table``.
    """
    target = target_table or table

    def build_task(lines_df: DataFrame) -> LoadTask:
        return LoadTask(target.name, Frame(lines_df, line_format), **task_options)

    return _retry_pending_segments(
        get_quarantine_table(table), "rejects", target, build_task
    )


def release_held(table: Table, **task_options) -> list[LoadResult]:
    """Load held rows whose parent rows now exist. Remaining orphans stay in the holding table.

    Rows are appended unless ``task_options`` specify another mode.
    """

    def build_task(held_df: DataFrame) -> LoadTask:
        schema = table.require_state().definition.schema
        return LoadTask(table.name, held_df, schema, hold_orphans=True, **task_options)

    return _retry_pending_segments(get_holding_table(table), "held", table, build_task)


def _retry_pending_segments(
    pending_table: Table,
    batch_attr: str,
    target: Table,
    build_task: Callable[[DataFrame], LoadTask],
) -> list[LoadResult]:
    state = pending_table.state()
    target_state = target.state()
    if state is None:
        return []
    interrupted = frozenset(
        s
        for s in state.segments
        if target_state and target_state.has(_build_retry_receipt(s))
    )
    results = []
    for segments in filter(None, (interrupted, state.segments - interrupted)):
        task = build_task(replace(state, segments=segments).rows())
        task = task.but(
            max_rejects=None,
            receipts=[_build_retry_receipt(segment) for segment in segments],
        )
        results.append(_run_retry_load(task, pending_table, batch_attr, segments))
    return results


def _run_retry_load(
    task: LoadTask, pending_table: Table, batch_attr: str, segments: frozenset[Segment]
) -> LoadResult:
    with Load(pending_table.warehouse, task, leaves_alone=batch_attr) as active_load:
        active_load.stage(even_if_loaded=True)
        result = active_load.publish()
        remaining = getattr(active_load.batch, batch_attr)

        def replace_segments(base_state: TableState) -> TableChange:
            return TableChange(
                base_state.definition, remaining, base_state.segments - segments
            )

        commit(pending_table, replace_segments)
        return result


def _build_retry_receipt(segment: Segment) -> Receipt:
    return Receipt(f"retry-{segment.name}")
