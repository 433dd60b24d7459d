"""Post-load table statistics and estimates for planning the next load."""

from pyspark.sql import DataFrame, SparkSession

from quayside.helpdesk.declarations import FIRST_WEEK, SECOND_WEEK, TICKETS
from quayside.helpdesk.workspace import Workspace, lenient_task, read_input
from quayside.operators.growth import (
    estimate_overlap,
    compute_running_totals,
    summarize_runs,
)
from quayside.operators.quantiles import compute_range_boundaries
from quayside.operators.statistics import estimate_statistics, find_frequent_values
from quayside.operators.volume import (
    fit_volume_model,
    compute_hourly_volumes,
    score_volumes,
)
from quayside.warehouse.maintenance import get_statistics_table


def stats_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the tickets with exact statistics enabled, and return the stored statistics."""
    workspace = Workspace(spark, data_dir)
    task = lenient_task(
        "desk.tickets", workspace.read("tickets"), TICKETS, statistics="exact"
    )
    return get_statistics_table(workspace.load(task)).read()


def stats_approx_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts for every change log column in a single pass."""
    return estimate_statistics(read_input(spark, data_dir, "ticket_changes"))


def stats_sort_key_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ``updated_at`` quantiles that split the change log into 64 roughly equal ranges."""
    return compute_range_boundaries(
        read_input(spark, data_dir, "ticket_changes"), "updated_at", ranges=64
    )


def stats_frequent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys that account for at least 1% of the change log, enough to skew a bucket."""
    changes_df = read_input(spark, data_dir, "ticket_changes")
    frequent_keys_df = find_frequent_values(
        changes_df, ["id", "account_id", "queue_id"], share=0.01
    )
    return frequent_keys_df.withColumnsRenamed(
        {"value": "key_value", "rows": "rows_estimate"}
    )


def stats_running_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cumulative distinct ticket count from one compact stored summary per run."""
    workspace = Workspace(spark, data_dir)
    summaries_df = summarize_runs(workspace.read("ticket_changes"), "id", run="ds")
    totals_df = compute_running_totals(
        workspace.keep("desk.run_summaries", summaries_df), run="ds"
    )
    return totals_df.withColumnsRenamed(
        {"run_keys": "run_ids", "total_keys": "total_ids"}
    )


def upsert_overlap_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the ticket ID overlap between each run and the table, to help choose a load mode."""
    tickets_df, changes_df = (
        read_input(spark, data_dir, name) for name in ("tickets", "ticket_changes")
    )
    return estimate_overlap(tickets_df, changes_df, "id", run="ds").withColumnsRenamed(
        {
            "batch_keys": "batch_ids",
            "table_keys": "table_ids",
            "shared_keys": "shared_ids",
        }
    )


def run_volume_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an hourly volume model on week one of the change log and flag anomalies in week two."""
    workspace = Workspace(spark, data_dir)
    training_df, scoring_df = (
        compute_hourly_volumes(
            workspace.read("ticket_changes"),
            "updated_at",
            "change_id",
            week[0],
            week[-1],
        )
        for week in (FIRST_WEEK, SECOND_WEEK)
    )
    return score_volumes(
        scoring_df, workspace.keep("desk.volume_model", fit_volume_model(training_df))
    )
