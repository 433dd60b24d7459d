"""Single entry point for all load modes."""

import logging
from contextlib import ExitStack
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside import storage
from quayside.errors import BatchError
from quayside.loading.binding import Binding, bind_task
from quayside.loading.quarantine import get_failures_table
from quayside.loading.staging import StagedBatch, stage
from quayside.operators.conform import (
    align_to_schema,
    get_error_reason,
    get_error_column,
)
from quayside.operators.merge import Upsert, MultiRunUpsert
from quayside.plans.definition import TableDefinition
from quayside.plans.receipts import Receipt
from quayside.plans.task import LoadTask
from quayside.plans.templates import run_sql
from quayside.sources.records import REJECT_REASON, RUN_DATE, SKIPPED
from quayside.warehouse.maintenance import refresh_statistics
from quayside.warehouse.state import SEGMENT, TableState
from quayside.warehouse.tables import Warehouse
from quayside.warehouse.writes import (
    TableChange,
    append_rows,
    commit,
    plan_segment_rewrite,
)

log = logging.getLogger(__name__)

LOADED = "loaded"
ALREADY_LOADED = "already_loaded"
FAILED = "failed"
REFUSED = "refused"


@dataclass(frozen=True)
class LoadResult:
    """Outcome of a load. ``state`` is the post-load table state; ``load_id`` tags its rejects."""

    table: str
    outcome: str
    records: int | None = None
    rejected_rows: int | None = None
    held_rows: int = 0
    added_columns: tuple[str, ...] = ()
    load_id: str | None = None
    message: str = ""
    state: TableState | None = field(default=None, repr=False)


def load(warehouse: Warehouse, task: LoadTask) -> LoadResult:
    """Run one load: validate the task, stage the batch, quarantine its rejects, and publish.

    Data and schema changes are committed atomically, and staged data is always cleaned up.
    Raises ``DeclarationError`` for an invalid task and ``BatchError`` for a batch that is
    empty or has too many rejects.
    """
    with Load(warehouse, task) as job:
        job.stage()
        return job.publish()


def check(warehouse: Warehouse, task: LoadTask) -> DataFrame:
    """Dry-run a task: read and validate its batch as ``load`` would, without writing.

    Returns a ``records`` count per ``reason`` and ``column_name``; both are null for valid rows.
    """
    records = bind_task(
        warehouse.spark, task, warehouse.table(task.table).state()
    ).records
    if REJECT_REASON not in records.columns:
        records = records.withColumn(REJECT_REASON, F.lit(None).cast("string"))
    # Use a conditional count, because a filter would make Spark parse each line twice.
    record_count = F.count_if(~F.col(REJECT_REASON).eqNullSafe(SKIPPED)).alias(
        "records"
    )
    error_columns = get_error_reason().alias("reason"), get_error_column().alias(
        "column_name"
    )
    return records.groupBy(*error_columns).agg(record_count).filter("records > 0")


class Load:
    """A two-phase load: stage, then publish. Loads can stage concurrently, even for one table.

    ``leaves_alone`` names a side output, ``rejects`` or ``held``, that the caller publishes itself.
    """

    def __init__(
        self, warehouse: Warehouse, task: LoadTask, leaves_alone: str | None = None
    ):
        self.task = task
        self.leaves_alone = leaves_alone
        self.table = warehouse.table(task.table)
        # Side outputs are skipped only if this exact batch has already written them.
        self._batch_receipts = task.receipts
        if len(task.receipts) > 1:
            self._batch_receipts = [Receipt.covering("batch", map(str, task.receipts))]
        self.load_id = (
            str(self._batch_receipts[0])
            if task.receipts
            else storage.generate_unique_name()
        )
        self._cleanup = ExitStack()
        self._bindings: dict[TableDefinition | None, Binding] = {}
        self.batch: StagedBatch | None = None
        self._added_columns: tuple[str, ...] = ()

    def __enter__(self) -> "Load":
        return self

    def __exit__(self, *exc_info) -> None:
        self._cleanup.close()

    def stage(self, even_if_loaded: bool = False) -> None:
        """Read and validate the batch without making it visible in the warehouse."""
        state = self.table.state()
        if even_if_loaded or not (state and any(map(state.has, self.task.receipts))):
            self._staged_for(self._bound_to(state))

    def publish(self) -> LoadResult:
        """Commit the batch, staging it first if it is unstaged or was staged with other types."""
        state = commit(self.table, self._plan, self.task.receipts)
        if state is None:
            return LoadResult(self.table.name, ALREADY_LOADED, state=self.table.state())
        if self.task.statistics != "off":
            refresh_statistics(self.table, exact=self.task.statistics == "exact")
        result = LoadResult(
            self.table.name,
            LOADED,
            records=self.batch.records,
            rejected_rows=self.batch.rejects.row_count,
            held_rows=self.batch.held.row_count,
            added_columns=self._added_columns,
            load_id=self.load_id,
            state=state,
        )
        log.info("%s", result)
        return result

    def _bound_to(self, state: TableState | None) -> Binding:
        definition = state and state.definition
        if definition not in self._bindings:
            self._bindings[definition] = bind_task(self.table.spark, self.task, state)
        return self._bindings[definition]

    def _staged_for(self, binding: Binding) -> StagedBatch:
        if self.batch is None or not binding.reads_like(self.batch.binding):
            self._cleanup.close()
            self.batch = None
            self.batch = stage(
                self.table, self.task, binding, self.load_id, self._cleanup
            )
        return self.batch

    def _plan(self, base: TableState | None) -> TableChange:
        binding = self._bound_to(base)
        batch = self._staged_for(binding)
        self._accept(batch)
        definition = binding.definition
        mode = self.task.mode
        existing = (
            {name.lower() for name in base.definition.schema.names} if base else set()
        )
        self._added_columns = tuple(
            n for n in definition.schema.names if n.lower() not in existing
        )
        if mode == "upsert":
            return self._upsert(base, binding, batch)
        if mode in ("truncate", "rebuild") or base is None:
            return TableChange(definition, batch.rows)
        return TableChange(
            definition, batch.rows, base.segments, replaces_slices=mode != "append"
        )

    def _accept(self, batch: StagedBatch) -> None:
        """Enforce the empty-batch check and reject threshold, then publish the side outputs.

        Side outputs are written before the target rows, so no record is ever missing from both.
        """
        rejects = batch.rejects.row_count
        limit = self.task.max_rejects
        if batch.records == 0 and not self.task.allow_empty:
            raise BatchError(f"the batch for {self.table.name} has no records", 0, 0)
        if limit is not None and rejects > limit:
            failures_table = get_failures_table(self.table)
            append_rows(failures_table, batch.rejects)
            message = (
                f"the batch for {self.table.name} has {rejects} rejects, but only {limit} are "
                f"allowed; see load {self.load_id} in {failures_table.name}"
            )
            raise BatchError(message, batch.records, rejects)
        side_outputs = {
            "rejects": batch.rejects,
            "held": batch.held,
            "repairs": batch.repairs,
        }
        for name, output in side_outputs.items():
            if output.row_count and not output.kept and name != self.leaves_alone:
                append_rows(output.table, output, self._batch_receipts)

    def _upsert(
        self, base: TableState | None, binding: Binding, batch: StagedBatch
    ) -> TableChange:
        definition = binding.definition
        runs = list(self.task.runs)
        run_columns = [RUN_DATE] if len(runs) > 1 else []
        target_has_rows = bool(base and base.segments)
        if not (target_has_rows or run_columns):
            return TableChange(definition, batch.rows)

        source_df = align_to_schema(batch.rows.read(), definition.schema, *run_columns)
        target_df, segment_col = source_df.limit(0), None
        if target_has_rows:
            target_df = align_to_schema(
                base.labelled_rows(), definition.schema, SEGMENT
            )
            segment_col = SEGMENT
        if run_columns:
            run_order = F.expr(
                f"array_position(array({', '.join(map(run_sql, runs))}), {RUN_DATE})"
            )
            upsert = MultiRunUpsert(
                target_df, source_df, binding.match, run_order, segment_col
            )
        else:
            upsert = Upsert(target_df, source_df, binding.match, segment_col)
        added_df = upsert.added_rows()
        if not target_has_rows:
            return TableChange(definition, added_df)
        affected = upsert.losing_parts()
        retained = upsert.kept_rows
        return plan_segment_rewrite(
            base, definition, affected, retained, added_df, upsert.shuffles_table
        )
