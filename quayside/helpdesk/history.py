"""Feed history jobs: versioning, late-arriving data, drift and duplicate uploads."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside import Layout
from quayside.helpdesk.declarations import (
    MATCH_BY_VERSION_AND_DELIVERY,
    MATCH_BY_VERSION,
    CHANGES,
    FEED_FORMATS,
    TICKET_RECORD,
)
from quayside.helpdesk.workspace import Workspace, read_input
from quayside.operators.merge import deduplicate_batch
from quayside.operators.objects import find_duplicate_objects, find_undeclared_fields
from quayside.operators.snapshots import diff_extracts, reconcile
from quayside.operators.versions import (
    measure_run_lateness,
    find_version_conflicts,
    build_version_history,
)
from quayside.warehouse.maintenance import rollback_run

TICKET_CONTENT_COLUMNS = [
    "account_id",
    "queue_id",
    "status",
    "subject",
    "charge",
    "channel",
]
ACCOUNT_CONTENT_COLUMNS = ["parent_id", "account_name", "tier", "seats", "updated_at"]


def version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 table of every ticket version and its validity period."""
    workspace = Workspace(spark, data_dir)
    versions = build_version_history(
        workspace.read("ticket_changes"), MATCH_BY_VERSION_AND_DELIVERY
    )
    history = versions.withColumnRenamed("updated_at", "valid_from").select(
        "id",
        "valid_from",
        "valid_to",
        "version_no",
        "change_id",
        *TICKET_CONTENT_COLUMNS
    )
    return workspace.keep("desk.ticket_history", history)


def rollback_bad_run(
    spark: SparkSession, data_dir: str, run_date: date = date(2024, 3, 6)
) -> DataFrame:
    """Roll back the run on ``run_date`` in the current tickets table, preserving all other runs.

    Returns the resulting state of each original ticket and its action: kept, restored or deleted.
    """
    workspace = Workspace(spark, data_dir)
    changes = workspace.read("ticket_changes")
    in_run = F.col("ds") == run_date
    table = workspace.warehouse.table("desk.current_tickets")
    original_tickets = workspace.keep(
        table.name,
        deduplicate_batch(
            changes.filter(MATCH_BY_VERSION_AND_DELIVERY.matchable),
            MATCH_BY_VERSION_AND_DELIVERY,
        ),
    )
    rollback_run(table, changes, MATCH_BY_VERSION_AND_DELIVERY, in_run)
    is_deleted = F.isnull("ds")
    action = (
        F.when(is_deleted, "deleted")
        .when(F.col("withdrawn"), "restored")
        .otherwise("kept")
    )
    return (
        original_tickets.select("id", in_run.alias("withdrawn"))
        .join(table.read(), "id", "left")
        .select("id", action.alias("action"), *CHANGES.without("id").names)
    )


def audit_version_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tickets with conflicting content for the same version, which an upsert cannot resolve."""
    changes = read_input(spark, data_dir, "ticket_changes")
    return find_version_conflicts(
        changes, MATCH_BY_VERSION, TICKET_CONTENT_COLUMNS, run="ds"
    )


def audit_run_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report skipped runs and per-run counts of late, redelivered and superseded rows."""
    changes = read_input(spark, data_dir, "ticket_changes")
    return measure_run_lateness(changes, MATCH_BY_VERSION, "change_id", run="ds")


def audit_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile accounts with the latest extract to find missing rows, drift and deletions."""
    workspace = Workspace(spark, data_dir)
    return reconcile(
        workspace.read("accounts"),
        workspace.newest_extract().rows,
        "id",
        ACCOUNT_CONTENT_COLUMNS,
    )


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the account extracts into one change batch per date, flagging unversioned updates."""
    workspace = Workspace(spark, data_dir)
    changes = diff_extracts(
        workspace.read("account_snapshots"),
        "id",
        "updated_at",
        [*ACCOUNT_CONTENT_COLUMNS, "locale"],
        run="ds",
    )
    return workspace.keep("desk.account_changes", changes, Layout(partition_by="ds"))


def audit_duplicate_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files re-uploaded under another object key, which an append would load twice."""
    workspace = Workspace(spark, data_dir)
    feeds = (
        workspace.visible_lines(name).withColumn("feed", F.lit(name))
        for name in FEED_FORMATS
    )
    return find_duplicate_objects(reduce(DataFrame.union, feeds), within=["feed"])


def audit_undeclared_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ticket JSON fields that are dropped on load because the schema does not declare them."""
    lines = Workspace(spark, data_dir).visible_lines("ticket_lines")
    return find_undeclared_fields(lines, TICKET_RECORD)
