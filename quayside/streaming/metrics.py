"""Cumulative data quality metrics per landing folder, for monitoring a streaming load."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside.names import column
from quayside.operators.conform import conform_to_schema
from quayside.operators.merge import MergeSpec
from quayside.plans.receipts import Receipt
from quayside.plans.schema import Schema
from quayside.plans.task import ValueRules
from quayside.session import create_local_df
from quayside.sources.files import Files
from quayside.sources.records import REJECT_REASON, MALFORMED, SKIPPED, object_key
from quayside.streaming.runner import StreamSettings, start
from quayside.warehouse.state import TableState
from quayside.warehouse.tables import Table
from quayside.warehouse.writes import TableChange, commit, evolve_definition

_COUNT_COLUMNS = (
    "records",
    "malformed_rows",
    "invalid_rows",
    "accepted_rows",
    "unmatchable_rows",
)


def start_folder_metrics(
    table: Table,
    source: Files,
    schema: Schema,
    merge_spec: MergeSpec,
    settings: StreamSettings,
    rules: ValueRules = ValueRules(),
) -> StreamingQuery:
    """Start a stream that accumulates ``compute_folder_metrics`` for ``source`` in ``table``."""

    def compute_batch_metrics(batch_df: DataFrame) -> DataFrame:
        return compute_folder_metrics(
            conform_to_schema(source.format.records(batch_df, schema), schema, rules),
            merge_spec,
        )

    def update_metrics(batch_df: DataFrame, receipt: Receipt) -> None:
        def plan_change(state: TableState) -> TableChange:
            return TableChange(
                state.definition,
                _aggregate_metrics(
                    state.rows().unionByName(compute_batch_metrics(batch_df))
                ),
            )

        commit(table, plan_change, [receipt])

    stream_df = source.stream(table.spark, schema, settings.files_per_batch)
    empty_df = create_local_df(table.spark, [], stream_df.schema)
    return start(
        stream_df,
        table,
        evolve_definition(None, compute_batch_metrics(empty_df)),
        settings,
        update_metrics,
    )


def compute_folder_metrics(records_df: DataFrame, merge_spec: MergeSpec) -> DataFrame:
    """Return per-folder counts of typed records by outcome, and the range of accepted versions.

    ``unmatchable_rows`` counts the accepted records with no key or version.
    """
    reject_reason = F.col(REJECT_REASON)
    is_accepted = reject_reason.isNull()
    accepted_version = F.when(is_accepted, column(merge_spec.version))
    return (
        records_df.groupBy(
            F.regexp_replace(object_key(), r"/?[^/]*\z", "").alias("folder")
        )
        .agg(
            F.count_if(~reject_reason.eqNullSafe(SKIPPED)).alias("records"),
            F.count_if(reject_reason == MALFORMED).alias("malformed_rows"),
            F.count_if(~reject_reason.isin(SKIPPED, MALFORMED)).alias("invalid_rows"),
            F.count_if(is_accepted).alias("accepted_rows"),
            F.count_if(is_accepted & ~merge_spec.matchable).alias("unmatchable_rows"),
            F.min(accepted_version).alias("min_version"),
            F.max(accepted_version).alias("max_version"),
        )
        .filter("records > 0")
    )


def _aggregate_metrics(metrics_df: DataFrame) -> DataFrame:
    return metrics_df.groupBy("folder").agg(
        *(F.sum(count_col).alias(count_col) for count_col in _COUNT_COLUMNS),
        F.min("min_version").alias("min_version"),
        F.max("max_version").alias("max_version"),
    )
