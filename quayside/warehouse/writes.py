"""Stage rows in a per-load folder and commit that folder to the table."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside import storage
from quayside.errors import ConflictError, DeclarationError
from quayside.names import column, columns
from quayside.operators.conform import align_to_schema
from quayside.operators.layout import (
    repartition_for_layout,
    get_stored_sort_keys,
    with_bins,
)
from quayside.plans.definition import Layout, TableDefinition
from quayside.plans.receipts import Receipt
from quayside.plans.schema import Schema
from quayside.warehouse.plain import PlainState
from quayside.warehouse.state import (
    NULL_PARTITION,
    SEGMENT,
    Segment,
    TableState,
    get_stored_schema,
)
from quayside.warehouse.tables import Table

# Maximum attempts to plan and publish a change when another application commits first.
PUBLISH_ATTEMPTS = 10

# Session config key and default for the number of write tasks per folder. Upserts rewrite whole
# folders, so this bounds the cost of updating one row regardless of table size.
TASKS_PER_FOLDER_KEY = "spark.quayside.tasksPerFolder"
DEFAULT_TASKS_PER_FOLDER = 8
_MAX_FOLDERS = 10_000

# This column partitions a load folder into data subfolders and one for quarantined rows.
PART = "quayside_part"
ASIDE = "aside"

# The table's snapshot records whether a folder is complete, so no _SUCCESS marker is needed.
_NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}


class LoadFolder(storage.OwnFolder):
    """A load's staging folder within the table folder. It is removed on exit unless published.

    If ``undivided`` is set, each partition gets a single folder regardless of the task count.
    """

    def __init__(self, table: Table, undivided: bool = False):
        super().__init__(table.spark, table.folder)
        self.table = table
        self.schema = StructType()
        self.layout = Layout()
        self.row_count = 0
        self._most_folders = 1 if undivided else _MAX_FOLDERS

    def write(
        self, rows: DataFrame, layout: Layout = Layout(), **repartition_options
    ) -> None:
        """Write ``rows`` in ``layout`` and count them. See ``repartition_for_layout`` for options."""
        layout = with_bins(rows, layout)
        observation = Observation()
        partition_columns = (
            [PART, layout.partition_by] if layout.partition_by else [PART]
        )
        output_df = repartition_for_layout(
            rows, layout, **repartition_options
        ).withColumn(PART, self._folder_of_task())
        output_df = output_df.observe(observation, F.count("*").alias("rows"))
        # Spark's writer already sorts bucketed files.
        if layout.sort_by and not layout.bucket_by:
            output_df = output_df.sortWithinPartitions(
                columns(partition_columns + get_stored_sort_keys(layout))
            )
        writer = output_df.write.options(**_NO_SUCCESS_MARKER_OPTIONS).partitionBy(
            partition_columns
        )
        if layout.bucket_by:
            self._write_buckets(writer, layout)
        else:
            writer.parquet(self.path)
        self.schema, self.layout, self.row_count = (
            rows.schema,
            layout,
            observation.get["rows"],
        )

    def write_split(
        self, rows: DataFrame, is_quarantined: Column, *metrics: Column
    ) -> dict:
        """Write rows matching ``is_quarantined`` separately from the table's rows, in one pass.

        Returns the values of the aggregate ``metrics`` over all rows.
        """
        observation = Observation()
        routed_df = rows.withColumn(
            PART, F.when(is_quarantined, ASIDE).otherwise(self._folder_of_task())
        )
        observed_df = routed_df.observe(
            observation, F.count_if(F.col(PART) != ASIDE).alias("rows"), *metrics
        )
        observed_df.write.options(**_NO_SUCCESS_MARKER_OPTIONS).partitionBy(
            PART
        ).parquet(self.path)
        self.schema, self.row_count = rows.schema, observation.get["rows"]
        return observation.get

    def read(self) -> DataFrame:
        """Read the staged rows, excluding quarantined ones."""
        if not self.row_count:
            return storage.read_parquet(self.spark, self.schema)
        staged_df = storage.read_parquet(self.spark, self.schema, self.path)
        return staged_df.filter(F.col(PART) != ASIDE).drop(PART)

    def read_split(self) -> tuple[DataFrame, DataFrame]:
        """Read the output of ``write_split`` as (quarantined rows, all rows)."""
        staged_df = storage.read_parquet(self.spark, self.schema, self.path)
        return staged_df.filter(F.col(PART) == ASIDE).drop(PART), staged_df.drop(PART)

    def segments(self) -> list[Segment]:
        subfolders = (
            storage.list_subfolders(self.spark, self.path) if self.row_count else []
        )
        segments = []
        for part in {name.removeprefix(f"{PART}=") for name in subfolders} - {ASIDE}:
            folder = f"{self.path}/{PART}={part}"
            partitions = (
                storage.list_subfolders(self.spark, folder)
                if self.layout.partition_by
                else [""]
            )
            segments += [
                Segment(f"{self.name}+{part}", folder, partition)
                for partition in partitions
            ]
        return segments

    def lies_in(self, layout: Layout) -> bool:
        """Return whether the staged files match ``layout``, which may not have bins yet."""
        return layout in (self.layout, replace(self.layout, bins=()))

    def __exit__(self, *exc_info) -> None:
        self.remove(f"{PART}={ASIDE}" if self.kept else "")

    def _folder_of_task(self) -> Column:
        tasks_per_folder = int(
            self.spark.conf.get(TASKS_PER_FOLDER_KEY, str(DEFAULT_TASKS_PER_FOLDER))
        )
        folder_index_expr = (
            f"spark_partition_id() DIV {tasks_per_folder} % {self._most_folders}"
        )
        return F.expr(f"concat('rows', lpad({folder_index_expr}, 4, '0'))")

    def _write_buckets(self, writer: DataFrameWriter, layout: Layout) -> None:
        """Write buckets via a temporary external table, as bucketing requires ``saveAsTable``."""
        writer = writer.bucketBy(layout.buckets, layout.bucket_by)
        if layout.sort_by:
            writer = writer.sortBy(get_stored_sort_keys(layout))
        temp_table_name = self.table.sql_name(f"__w{self.name}")
        self.table.catalog.create_namespace()
        try:
            writer.saveAsTable(temp_table_name, format="parquet", path=self.path)
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {temp_table_name}")


@dataclass(frozen=True)
class TableChange:
    """A planned table change: the existing segments to ``keep`` and the new ``rows`` to add.

    ``rows`` may be an already staged folder, which is published as is if it matches the table's
    layout. With ``replaces_slices``, new segments overwrite existing ones in the same partition.
    See ``repartition_for_layout`` for ``max_files`` and ``carried``.
    """

    definition: TableDefinition
    rows: DataFrame | LoadFolder | None = None
    keep: Collection[Segment] = ()
    replaces_slices: bool = False
    max_files: int | None = None
    carried: DataFrame | None = None


def get_segment_labels(rows: DataFrame) -> set[str]:
    """Return the distinct segment labels of the labelled ``rows``."""
    return {label for (label,) in rows.select(SEGMENT).distinct().collect()}


def plan_segment_rewrite(
    base: TableState,
    definition: TableDefinition,
    affected_labels: set[str],
    filter_retained: Callable[[DataFrame], DataFrame],
    new_df: DataFrame | None = None,
    shuffled: bool = True,
) -> TableChange:
    """Plan a copy-on-write change that rewrites the segments with deleted rows and adds new rows.

    ``affected_labels`` identifies those segments. ``filter_retained`` takes their labelled rows and
    returns the ones to retain. ``shuffled`` indicates that a join in it shuffles them; otherwise
    they are copied to the new files in their existing layout.
    """
    unaffected_segments = [
        segment for segment in base.segments if segment.label not in affected_labels
    ]
    affected_df = base.labelled_rows().filter(F.col(SEGMENT).isin(affected_labels))
    retained_df = filter_retained(
        align_to_schema(affected_df, get_stored_schema(definition), SEGMENT)
    )
    new_df = align_to_schema(
        retained_df.limit(0) if new_df is None else new_df, definition.schema
    )
    if shuffled:
        return TableChange(
            definition,
            align_to_schema(retained_df, definition.schema).union(new_df),
            unaffected_segments,
        )
    return TableChange(definition, new_df, unaffected_segments, carried=retained_df)


def commit(
    table: Table,
    plan: Callable[[TableState | None], TableChange | None],
    receipts: Sequence[Receipt] = (),
) -> TableState | None:
    """Atomically apply the change that ``plan`` computes from the table's current state.

    Commits within one application are serialized by a lock. If another application commits first,
    ``plan`` is retried with the new state, so no committed row is lost. Returns the new state,
    or ``None`` if there was nothing to do or the table already has one of ``receipts``.
    """
    with table.turn, storage.scratch_scope():
        for _ in range(PUBLISH_ATTEMPTS):
            base = table.state()
            if base and any(map(base.has, receipts)):
                return None
            if receipts and isinstance(base, PlainState):
                raise DeclarationError(
                    f"{table.name} was made by other means and has no receipts"
                )
            if (change := plan(base)) is None:
                return None
            if state := _apply_change(table, base, change, receipts):
                return state
    raise ConflictError(
        f"{table.name} was changed by other writers {PUBLISH_ATTEMPTS} times over"
    )


def append_rows(
    table: Table,
    rows: DataFrame | LoadFolder,
    receipts: Sequence[Receipt] = (),
    layout: Layout = Layout(),
) -> TableState | None:
    """Append rows without validation, creating the table in ``layout`` or evolving its schema."""

    def plan(base: TableState | None) -> TableChange:
        return TableChange(
            evolve_definition(base, rows, layout), rows, base.segments if base else ()
        )

    return commit(table, plan, receipts)


def replace_rows(
    table: Table,
    rows: DataFrame | LoadFolder,
    receipts: Sequence[Receipt] = (),
    layout: Layout = Layout(),
) -> TableState | None:
    """Like ``append_rows``, but overwrite the table's existing rows."""

    def plan(base: TableState | None) -> TableChange:
        return TableChange(evolve_definition(base, rows, layout).without_bins(), rows)

    return commit(table, plan, receipts)


def evolve_definition(
    base: TableState | None, rows: DataFrame | LoadFolder, layout: Layout = Layout()
) -> TableDefinition:
    """Return the table definition extended with the schema of ``rows``, or a new definition."""
    schema = Schema.from_spark(rows.schema)
    return (
        base.definition.extended_by(schema)
        if base
        else TableDefinition(schema, layout=layout)
    )


def _apply_change(
    table: Table,
    base: TableState | None,
    change: TableChange,
    receipts: Sequence[Receipt],
) -> TableState | None:
    is_plain = isinstance(base, PlainState)
    if is_plain:
        change = _expand_to_full_partitions(base, change)
    definition, rows = change.definition, change.rows
    with LoadFolder(table, undivided=is_plain) as folder:
        if isinstance(rows, LoadFolder) and rows.lies_in(definition.layout):
            folder = rows
        elif rows is not None:
            repartition_options = {
                "max_files": change.max_files,
                "carried": change.carried,
            }
            folder.write(
                _align_new_rows(change), definition.layout, **repartition_options
            )

        new_segments = folder.segments()
        if new_segments:
            definition = replace(definition, layout=folder.layout)
        overwritten_partitions = (
            {segment.slice for segment in new_segments}
            if change.replaces_slices
            else set()
        )
        retained_segments = [
            segment
            for segment in change.keep
            if segment.slice not in overwritten_partitions
        ]
        # A publish that raises may still have committed, so the folder must not be cleaned up.
        folder.kept = bool(new_segments)
        state = table.publish(
            base, definition, [*retained_segments, *new_segments], receipts
        )
        folder.kept = bool(new_segments and state)
        if folder.kept:
            table.own_folders[folder.name] = folder
        return state


def _align_new_rows(change: TableChange) -> DataFrame:
    df = change.rows.read() if isinstance(change.rows, LoadFolder) else change.rows
    return align_to_schema(df, change.definition.schema)


def _expand_to_full_partitions(base: PlainState, change: TableChange) -> TableChange:
    """Combine retained and new rows, since a plain table's partition must be a single folder."""
    schema = change.definition.schema
    partition_by = base.definition.layout.partition_by
    if (
        change.definition != base.definition.extended_by(schema)
        or set(change.keep) - base.segments
    ):
        raise DeclarationError(
            f"{base.generation} was made by other means and keeps its layout"
        )
    if change.rows is None:
        return change
    df = _align_new_rows(change)
    if change.keep and not change.replaces_slices:
        partition_value = (
            F.coalesce(column(partition_by).cast("string"), F.lit(NULL_PARTITION))
            if partition_by
            else F.lit("")
        )
        affected_values = {
            value for (value,) in df.select(partition_value).distinct().collect()
        }
        labels = [
            segment.label for segment in change.keep if segment.value in affected_values
        ]
        df = df.union(
            align_to_schema(
                base.labelled_rows().filter(F.col(SEGMENT).isin(labels)), schema
            )
        )
    return replace(change, rows=df, replaces_slices=True)
