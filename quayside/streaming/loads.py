"""Run a load task incrementally, processing each new file exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quayside.errors import DeclarationError
from quayside.loading.binding import bind_task, resolve_declared_schema
from quayside.loading.loader import LoadResult, load
from quayside.plans.receipts import Receipt
from quayside.plans.task import LoadTask
from quayside.session import create_local_df
from quayside.sources.columnar import widen_numeric_types
from quayside.sources.files import Files, Frame
from quayside.streaming.runner import StreamSettings, start
from quayside.warehouse.tables import Warehouse


def start_loading(
    warehouse: Warehouse,
    task: LoadTask,
    settings: StreamSettings,
    on_load: Callable[[LoadResult], object] = lambda result: None,
) -> StreamingQuery:
    """Start a stream that appends or upserts the task's files.

    The table is created, or its missing columns added, immediately. Rejected records are
    quarantined and never stop the stream. An upsert keeps the latest row per key and quarantines
    rows with no key or version. If the tie-breakers order all rows uniquely, the result is
    independent of arrival order and micro-batch boundaries.
    """
    spark, source = warehouse.spark, task.source
    if (
        not isinstance(source, Files)
        or task.runs
        or task.mode not in ("append", "upsert")
    ):
        raise DeclarationError(
            "a stream appends or upserts the files under one fixed prefix"
        )
    is_upsert = task.mode == "upsert"
    task = task.but(
        max_rejects=None,
        allow_empty=True,
        newest_only=is_upsert,
        reject_unmatchable=is_upsert,
    )
    table = warehouse.table(task.table)
    state = table.state()
    task = task.but(schema=resolve_declared_schema(spark, task, state))
    stream_df = source.stream(
        spark, widen_numeric_types(task.schema), settings.files_per_batch
    )
    empty_source = Frame(create_local_df(spark, [], stream_df.schema), source.format)
    definition = bind_task(spark, task.but(source=empty_source), state).definition

    def load_batch(batch_df: DataFrame, receipt: Receipt) -> None:
        on_load(
            load(
                warehouse,
                task.but(source=Frame(batch_df, source.format), receipts=receipt),
            )
        )

    return start(stream_df, table, definition, settings, load_batch)


def load_new_files(
    warehouse: Warehouse,
    task: LoadTask,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> list[LoadResult]:
    """Load the task's files that are not yet recorded in ``checkpoint``, blocking until done.

    Files are recorded before they are loaded. After a restart, the same files are replayed with the
    same receipt, so they are applied exactly once whether or not their rows were already committed.
    """
    results = []
    settings = StreamSettings(checkpoint, files_per_batch=files_per_batch)
    start_loading(warehouse, task, settings, results.append).awaitTermination()
    return results
