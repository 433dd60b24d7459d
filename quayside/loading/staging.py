"""Stage a batch: read the source once and write it to folders ready for publishing."""

from collections.abc import Sequence
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside import storage
from quayside.loading.binding import Binding
from quayside.loading.holding import get_holding_table
from quayside.loading.quarantine import (
    build_reject_rows,
    build_repair_rows,
    get_quarantine_table,
    get_repairs_table,
)
from quayside.names import columns
from quayside.operators.conform import align_to_schema
from quayside.operators.keys import flag_orphans, is_orphan
from quayside.operators.merge import deduplicate_batch
from quayside.plans.definition import ForeignKey
from quayside.plans.task import LoadTask
from quayside.sources.records import (
    REJECT_REASON,
    POSITION,
    RAW,
    REPAIRS,
    RUN_DATE,
    SKIPPED,
    object_key,
)
from quayside.warehouse.tables import Table
from quayside.warehouse.writes import LoadFolder


@dataclass
class StagedBatch:
    """Unpublished folders for the target table and its quarantine, holding and repairs tables."""

    binding: Binding
    rows: LoadFolder
    rejects: LoadFolder
    held: LoadFolder
    repairs: LoadFolder
    records: int = 0


def stage(
    table: Table, task: LoadTask, binding: Binding, load_id: str, exit_stack: ExitStack
) -> StagedBatch:
    """Write the batch to uniquely named folders. ``exit_stack`` removes any left unpublished."""

    def create_folder(target_table: Table) -> LoadFolder:
        return exit_stack.enter_context(LoadFolder(target_table))

    target_tables = (
        table,
        get_quarantine_table(table),
        get_holding_table(table),
        get_repairs_table(table),
    )
    batch = StagedBatch(binding, *map(create_folder, target_tables))
    data_cols = columns(
        [*binding.columns.names, *({RUN_DATE} & set(binding.records.columns))]
    )
    if REJECT_REASON in binding.records.columns:
        _quarantine_rejects(batch, load_id)
    elif task.mode == "upsert" or task.hold_orphans:
        batch.rows.write(binding.records.select(data_cols))
    else:
        # No validation or merge is needed, so write directly in the table's layout.
        aligned_df = align_to_schema(binding.records, binding.arranged_columns)
        batch.rows.write(aligned_df, binding.definition.layout)
    batch.records = batch.rows.row_count + batch.rejects.row_count

    if task.hold_orphans:
        valid_df, batch.rows = batch.rows.read().select(data_cols), create_folder(table)
        _hold_orphans(
            batch, valid_df, task.foreign_keys or binding.definition.foreign_keys
        )
    if task.newest_only:
        valid_df, batch.rows = batch.rows.read().select(data_cols), create_folder(table)
        partition_cols = [RUN_DATE] if task.runs else []
        batch.rows.write(deduplicate_batch(valid_df, binding.match, partition_cols))
    return batch


def _quarantine_rejects(batch: StagedBatch, load_id: str) -> None:
    """Parse, validate, count and split the records in a single pass over the source."""
    is_rejected = F.col(REJECT_REASON).isNotNull()
    records_df = batch.binding.records
    is_repaired = F.size(REPAIRS) > 0 if REPAIRS in records_df.columns else F.lit(False)
    # Keep positions of clean lines only when needed to compute line numbers for other records.
    needs_position = is_rejected | is_repaired | F.col(f"{POSITION}.block").isNotNull()
    affected_object_key = F.when(
        (F.col(REJECT_REASON) != SKIPPED) | is_repaired, object_key()
    )
    metrics = batch.rows.write_split(
        records_df.withColumns(
            {
                RAW: F.when(is_rejected, F.col(RAW)),
                POSITION: F.when(needs_position, F.col(POSITION)),
            }
        ),
        is_rejected,
        F.count_if(F.col(REJECT_REASON) != SKIPPED).alias("rejects"),
        F.count_if(is_repaired).alias("mended"),
        F.min(affected_object_key).alias("first"),
        F.max(affected_object_key).alias("last"),
    )
    if not (metrics["rejects"] or metrics["mended"]):
        return
    rejected_df, all_records_df = batch.rows.read_split()
    # The range filter lets Parquet statistics skip source objects that need no line numbers.
    in_range_df = all_records_df.filter(
        object_key().between(metrics["first"], metrics["last"])
    )
    if metrics["rejects"]:
        batch.rejects.write(build_reject_rows(rejected_df, in_range_df, load_id))
    if metrics["mended"]:
        batch.repairs.write(
            build_repair_rows(in_range_df, batch.binding.match.key, load_id)
        )


@storage.scratch_scope()
def _hold_orphans(
    batch: StagedBatch, valid_df: DataFrame, foreign_keys: Sequence[ForeignKey]
) -> None:
    parent_dfs = {
        fk.parent: batch.rows.table.warehouse.read(fk.parent) for fk in foreign_keys
    }
    flagged_df = flag_orphans(valid_df, foreign_keys, parent_dfs)
    orphan_condition = is_orphan(foreign_keys)
    if batch.rows.write_split(
        flagged_df, orphan_condition, F.count_if(orphan_condition).alias("orphans")
    )["orphans"]:
        orphans_df, _ = batch.rows.read_split()
        batch.held.write(orphans_df.drop(RUN_DATE))
