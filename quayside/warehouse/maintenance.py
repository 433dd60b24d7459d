"""Table maintenance: compaction, statistics, primary key repair and run rollback."""

import logging
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside import storage
from quayside.errors import DeclarationError
from quayside.functions.ordinals import has_ordinal
from quayside.names import column, columns, hidden, quoted
from quayside.operators.keys import flag_duplicate_keys
from quayside.operators.merge import MergeSpec, get_latest_per_key
from quayside.operators.skew import join_lookup, with_exists_flag
from quayside.operators.statistics import compute_exact_statistics
from quayside.sizes import count_input_files, fits_broadcast
from quayside.warehouse.state import SEGMENT, TableState
from quayside.warehouse.tables import Table
from quayside.warehouse.writes import (
    TableChange,
    append_rows,
    commit,
    get_segment_labels,
    replace_rows,
    plan_segment_rewrite,
)

log = logging.getLogger(__name__)

_ROW_ID = hidden("row")
_KEPT_ROW_ID = hidden("kept_row")
_AFFECTED = hidden("affected")


class CompactionResult(NamedTuple):
    files_before: int
    files_after: int


def compact(table: Table) -> CompactionResult:
    """Rewrite a table in its recorded layout as a single load, without changing its data.

    Each append adds files whose key ranges overlap the existing ones. Compaction merges them,
    restores the sort order across files, and recomputes the bins for interleaved sort keys.
    """
    files_before = 0

    def plan(base: TableState | None) -> TableChange | None:
        nonlocal files_before
        df = table.existing(base).rows()
        files_before = count_input_files(df)
        definition = base.definition.without_bins()
        return (
            TableChange(definition, df, max_files=files_before)
            if files_before
            else None
        )

    state = commit(table, plan)
    result = CompactionResult(
        files_before, count_input_files(state.rows()) if state else 0
    )
    log.info("compacted %s from %d to %d files", table.name, *result)
    return result


def get_statistics_table(table: Table) -> Table:
    """Return the companion table that stores exact statistics, one row per column."""
    return table.companion("statistics")


def refresh_statistics(table: Table, exact: bool = False) -> None:
    """Refresh Spark's optimizer statistics, or store exact statistics if ``exact`` is set."""
    if exact:
        replace_rows(
            get_statistics_table(table), compute_exact_statistics(table.read())
        )
        return
    state = table.require_state()
    column_names = [
        quoted(field.name) for field in state.schema if has_ordinal(field.data_type)
    ]
    columns_clause = f"FOR COLUMNS {', '.join(column_names)}" if column_names else ""
    table.spark.sql(
        f"ANALYZE TABLE {state.generation} COMPUTE STATISTICS {columns_clause}"
    )


def repair_primary_key(table: Table, order_by: Sequence[str], archive: Table) -> None:
    """Deduplicate by primary key, keeping the latest row by ``order_by`` and archiving the rest.

    Rows with a null key are also archived. The archive is written first to prevent data loss, and
    only once per table state, so rerunning an interrupted repair does not archive rows twice.
    """

    def plan(base: TableState | None) -> TableChange:
        definition = table.existing(base).definition
        key = definition.primary_key
        table_columns = columns(definition.schema.names)
        if key is None:
            raise DeclarationError(f"{table.name} declares no primary key")
        # The file path and row index distinguish exact duplicates.
        row_id = F.struct("_metadata.file_path", "_metadata.row_index").alias(_ROW_ID)
        labelled_df = base.labelled_rows()
        latest_df = _get_latest_per_duplicate_key(
            labelled_df.select("*", row_id), key, order_by
        )
        can_broadcast = fits_broadcast(latest_df)
        is_retained = column(key).isNotNull() & (
            F.coalesce(_KEPT_ROW_ID, _ROW_ID) == F.col(_ROW_ID)
        )

        def filter_rows(condition: Column, df: DataFrame) -> DataFrame:
            return join_lookup(
                df.select("*", row_id), latest_df, [key], can_broadcast
            ).filter(condition)

        removed_df = storage.materialize(
            filter_rows(~is_retained, labelled_df).select(*table_columns, SEGMENT)
        )
        append_rows(archive, removed_df.select(table_columns), [base.receipt("repair")])
        affected_labels = get_segment_labels(removed_df)
        filter_retained = partial(filter_rows, is_retained)
        return plan_segment_rewrite(
            base,
            definition,
            affected_labels,
            filter_retained,
            shuffled=not can_broadcast,
        )

    commit(table, plan)


def rollback_run(
    table: Table, change_log: DataFrame, spec: MergeSpec, in_run: Column
) -> None:
    """Roll back one run in a table that holds the latest row per key of ``change_log``.

    ``in_run`` matches the run's rows in both the table and the log. A key whose current row came
    from the run is restored to its latest row from any other run, earlier or later, or deleted if
    there is none. Other keys are not re-ranked, so the cost scales with the size of the run.
    """
    in_run = in_run.eqNullSafe(True)

    def plan(base: TableState | None) -> TableChange:
        labelled_df = table.existing(base).labelled_rows()
        affected_keys_df = labelled_df.filter(in_run).select(column(spec.key))
        other_runs_df = change_log.filter(spec.matchable & ~in_run)
        candidates_df = with_exists_flag(
            other_runs_df, spec.key, affected_keys_df, _AFFECTED
        ).filter(_AFFECTED)
        restored_df = get_latest_per_key(
            candidates_df, [spec.key], [spec.version, *spec.tie_breakers]
        )
        affected_labels = get_segment_labels(labelled_df.filter(in_run))
        filter_retained = lambda df: df.filter(~in_run)
        return plan_segment_rewrite(
            base,
            base.definition,
            affected_labels,
            filter_retained,
            restored_df,
            shuffled=False,
        )

    commit(table, plan)


def _get_latest_per_duplicate_key(
    df: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    duplicates_df = flag_duplicate_keys(df, key, _AFFECTED).filter(_AFFECTED)
    latest_df = get_latest_per_key(duplicates_df, [key], [*order_by, _ROW_ID])
    return storage.materialize(
        latest_df.select(column(key), F.col(_ROW_ID).alias(_KEPT_ROW_ID))
    )
