"""Table operations that avoid rewriting existing rows, regardless of table size."""

from collections.abc import Sequence

from quayside import storage
from quayside.errors import DeclarationError
from quayside.plans.definition import TableDefinition
from quayside.plans.schema import Schema
from quayside.warehouse.state import Segment, TableState
from quayside.warehouse.tables import Table
from quayside.warehouse.writes import TableChange, commit


def create_table(table: Table, definition: TableDefinition) -> bool:
    """Create an empty table and its namespace. An existing table is left untouched."""
    return bool(commit(table, lambda state: None if state else TableChange(definition)))


def create_table_from_files(
    table: Table, folders: Sequence[str], definition: TableDefinition
) -> None:
    """Create a table over existing folders of Parquet files with exactly the declared columns.

    The files are not copied, and later loads never modify or delete them. Sort keys apply to their
    rows once the table is compacted.
    """
    if definition.layout.bucket_by or definition.layout.partition_by:
        raise DeclarationError(
            "adopted files lie in no buckets or partitions; load them instead"
        )
    if any(storage.is_file(table.spark, folder) for folder in folders):
        raise DeclarationError(
            "the catalog can refer to folders only; load single files instead"
        )
    segments = [
        Segment(storage.generate_unique_name(), storage.qualify_path(table.spark, f))
        for f in folders
    ]
    if not commit(
        table, lambda state: None if state else TableChange(definition, keep=segments)
    ):
        raise DeclarationError(f"{table.name} exists already")


def add_columns(table: Table, declared_schema: Schema) -> list[str]:
    """Add the declared columns that are missing from the table, and return their names.

    Existing rows read a new column as its default, or null if it has none. Existing columns keep
    their name, position and type, regardless of the declared schema.
    """
    added_columns = []

    def plan_change(state: TableState | None) -> TableChange | None:
        state = table.existing(state)
        definition = state.definition.extended_by(declared_schema)
        added_columns[:] = definition.schema.names[len(state.definition.schema) :]
        return TableChange(definition, keep=state.segments) if added_columns else None

    commit(table, plan_change)
    return added_columns


def ensure_table(table: Table, definition: TableDefinition) -> None:
    """Create the table, or add any missing columns if it already exists."""
    if not create_table(table, definition):
        add_columns(table, definition.schema)


def move_rows(source: Table, target: Table) -> None:
    """Move all rows of ``source`` into ``target`` by column name, and drop ``source``.

    Columns missing from ``source`` get the target's defaults. If both tables have the same layout,
    file ownership is transferred without copying data. An interrupted move is safe to retry.
    """
    source_state = source.require_state()

    def plan_change(target_state: TableState | None) -> TableChange:
        target_state = target.existing(target_state)
        both_have_snapshots = bool(source_state.edition and target_state.edition)
        can_reuse_files = (
            both_have_snapshots
            and source_state.definition.layout == target_state.definition.layout
        )
        for source_col in source_state.definition.schema:
            target_col = target_state.definition.schema.require(
                source_col.name, f"column of {source.name}"
            )
            if (
                target_col.data_type != source_col.data_type
                or target_col.width not in (source_col.width, None)
            ):
                raise DeclarationError(
                    f"{source_col.name} is {target_col.declared}, not {source_col.declared}"
                )
            can_reuse_files &= source_col.default in (None, target_col.default)
        if not can_reuse_files:
            return TableChange(
                target_state.definition, source_state.rows(), target_state.segments
            )
        source.own_folders.clear()
        return TableChange(
            target_state.definition, keep=target_state.segments | source_state.segments
        )

    commit(target, plan_change, [source_state.receipt("move")])
    source.drop()
