"""Run a handler on each micro-batch of a stream, with a per-batch receipt for idempotency."""

import json
from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quayside import storage
from quayside.errors import DeclarationError
from quayside.plans.definition import TableDefinition
from quayside.plans.receipts import Receipt
from quayside.warehouse.alter import ensure_table
from quayside.warehouse.retention import reclaim
from quayside.warehouse.tables import Table


@dataclass(frozen=True)
class StreamSettings:
    """Checkpoint, trigger and retention settings for a stream.

    checkpoint:      checkpoint folder on shared storage. Reuse it to resume the stream.
    every:           trigger interval, such as ``1 minute``. If unset, the stream processes all
                     available data and stops, which suits scheduled jobs.
    files_per_batch: maximum number of files per micro-batch. Defaults to all new files.
    retention:       if set, files that the stream wrote and replaced are deleted after this period.
    """

    checkpoint: str
    every: str | None = None
    files_per_batch: int | None = None
    retention: timedelta | None = None


def start(
    stream_df: DataFrame,
    table: Table,
    definition: TableDefinition,
    settings: StreamSettings,
    batch_handler: Callable[[DataFrame, Receipt], object],
) -> StreamingQuery:
    """Start a stream that calls ``batch_handler`` with each micro-batch and its receipt.

    The table is created, or its missing columns added, first. If it lacks the checkpoint's last
    committed batch, an error is raised before any write, since resuming would silently skip the
    files of the earlier batches.
    """
    spark = table.spark
    checkpoint = settings.checkpoint

    def make_receipt(batch_id: int) -> Receipt:
        # The query ID is tied to the checkpoint, so a new checkpoint produces new receipts.
        metadata = storage.read_text(spark, f"{checkpoint}/metadata")
        return Receipt(f"stream-{json.loads(metadata)['id']}", batch_id)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_handler(batch_df, make_receipt(batch_id))
        if settings.retention is not None:
            reclaim(table, settings.retention)

    commit_paths = storage.list_matching_paths(
        spark, f"{storage.literal_path(checkpoint)}/commits/[0-9]*"
    )
    committed_ids = [int(path.rpartition("/")[2]) for path in commit_paths]
    state = table.state()
    if committed_ids and not (state and state.has(make_receipt(max(committed_ids)))):
        raise DeclarationError(
            f"{table.name} lacks the batches that {checkpoint} has finished"
        )
    ensure_table(table, definition)
    trigger_options = (
        {"processingTime": settings.every} if settings.every else {"availableNow": True}
    )
    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", settings.checkpoint)
        .trigger(**trigger_options)
        .start()
    )
