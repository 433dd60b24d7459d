"""Streaming loads for full extracts and at-least-once feeds, beyond plain appends and upserts."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside import storage
from quayside.names import column, columns, hidden
from quayside.operators.conform import align_to_schema
from quayside.operators.skew import join_lookup, check_broadcastable
from quayside.plans.definition import TableDefinition
from quayside.plans.receipts import Receipt
from quayside.plans.schema import Schema
from quayside.streaming.runner import StreamSettings, start
from quayside.warehouse.state import TableState
from quayside.warehouse.tables import Table
from quayside.warehouse.writes import (
    TableChange,
    LoadFolder,
    commit,
    get_segment_labels,
    plan_segment_rewrite,
)

DELIVERIES = "deliveries"

_FIRST_DELIVERY = hidden("first")
_REDELIVERED = hidden("sent_again")


def start_snapshot_refresh(
    table: Table, extracts_df: DataFrame, run_col: str, settings: StreamSettings
) -> StreamingQuery:
    """Start a stream that refreshes ``table`` with the latest extract, as ordered by ``run_col``.

    A newer extract replaces all rows atomically, so readers never see a mix of extracts. Further
    rows of the current extract are appended, and a late-arriving older extract is ignored.
    """
    definition = TableDefinition(Schema.from_spark(extracts_df.schema))

    def refresh_table(batch_df: DataFrame, receipt: Receipt) -> None:
        (latest_run,) = batch_df.agg(F.max(column(run_col))).first()

        def plan_change(state: TableState) -> TableChange:
            current_row = (
                state.rows().select(column(run_col)).first() if state.segments else None
            )
            if latest_run is None or (current_row and latest_run < current_row[0]):
                return TableChange(state.definition, keep=state.segments)
            retained_segments = (
                state.segments if current_row and latest_run == current_row[0] else ()
            )
            return TableChange(
                state.definition,
                batch_df.filter(column(run_col) == latest_run),
                retained_segments,
            )

        commit(table, plan_change, [receipt])

    return start(extracts_df, table, definition, settings, refresh_table)


def start_delivery_log(
    table: Table, feed_df: DataFrame, key: str, run_col: str, settings: StreamSettings
) -> StreamingQuery:
    """Start a stream that deduplicates an at-least-once feed into ``table`` by ``key``.

    The row with the earliest ``run_col`` is kept, and ``deliveries`` counts how often its key was
    delivered. Each micro-batch looks up only its own keys in the table and rewrites only the
    folders that contain them. Rows with a null key are all kept.
    """
    schema = Schema.from_spark(feed_df.schema).extended_by(
        Schema.of(**{DELIVERIES: "int8"})
    )

    def merge_batch(batch_df: DataFrame, receipt: Receipt) -> None:
        with LoadFolder(table) as staging:
            staging.write(
                align_to_schema(batch_df.withColumn(DELIVERIES, F.lit(1)), schema)
            )
            commit(
                table,
                lambda state: _merge_deliveries(state, staging.read(), key, run_col),
                [receipt],
            )

    return start(
        feed_df, table, TableDefinition(schema, primary_key=key), settings, merge_batch
    )


def _merge_deliveries(
    state: TableState, batch_df: DataFrame, key: str, run_col: str
) -> TableChange:
    keyed_df = batch_df.filter(column(key).isNotNull())
    null_key_df = batch_df.filter(column(key).isNull())
    batch_keys_df, can_broadcast = check_broadcastable(
        keyed_df.select(column(key), F.lit(True).alias(_REDELIVERED)).distinct()
    )

    def filter_by_batch_keys(df: DataFrame, matched: bool) -> DataFrame:
        return join_lookup(df, batch_keys_df, [key], can_broadcast).filter(
            F.col(_REDELIVERED).isNotNull() == matched
        )

    matched_df = storage.materialize(filter_by_batch_keys(state.labelled_rows(), True))
    payload = F.struct(
        columns(name for name in batch_df.columns if name not in (key, DELIVERIES))
    )
    first_delivery = F.min_by(payload, F.struct(column(run_col))).alias(_FIRST_DELIVERY)
    merged_df = (
        keyed_df.union(matched_df.select(columns(batch_df.columns)))
        .groupBy(column(key))
        .agg(first_delivery, F.sum(DELIVERIES).alias(DELIVERIES))
        .select(column(key), f"{_FIRST_DELIVERY}.*", DELIVERIES)
        .unionByName(null_key_df)
    )
    select_unmatched = partial(filter_by_batch_keys, matched=False)
    return plan_segment_rewrite(
        state,
        state.definition,
        get_segment_labels(matched_df),
        select_unmatched,
        merged_df,
        shuffled=not can_broadcast,
    )
