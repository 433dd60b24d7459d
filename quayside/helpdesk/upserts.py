"""Upsert jobs for the ticket change log and other batches, plus upsert audit reports."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside import Frame, Layout, Schema, run_in_order
from quayside.helpdesk.declarations import (
    MATCH_BY_VERSION_AND_DELIVERY,
    MATCH_BY_VERSION,
    CHANGES,
    SNAPSHOTS,
    TICKET_CHANGE,
)
from quayside.helpdesk.workspace import (
    Workspace,
    in_first_week,
    read_input,
    upsert_task,
)
from quayside.operators.merge import Upsert, preview_upserts, deduplicate_batch
from quayside.session import run_in_parallel
from quayside.warehouse.placement import read_with_bucket

# Run weekdays (Monday = 0) assigned to each concurrent writer.
WRITER_WEEKDAYS = [(0, 1), (2, 3), (4, 5, 6)]


def load_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the full change log, which is skewed by one hot key, into the ticket table."""
    workspace = Workspace(spark, data_dir)
    table = workspace.start_table("tickets")
    files = workspace.columnar_files("ticket_changes")
    return workspace.load(upsert_task(table.name, files, TICKET_CHANGE)).read()


def upsert_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the same upsert twice to simulate a scheduler retry, tagging rows with their ``attempt``.

    Only rows with a null key or version are duplicated. Set a receipt on the task to prevent that.
    """
    workspace = Workspace(spark, data_dir)
    table = workspace.start_table("tickets")
    task = upsert_task(table.name, workspace.read("ticket_changes"), TICKET_CHANGE)
    run_in_order(
        workspace.warehouse, [task.but(stamps={"attempt": F.lit(n)}) for n in (1, 2)]
    )
    return table.read()


def upsert_latest_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert only the latest change per ticket, so older versions in the log are not inserted."""
    workspace = Workspace(spark, data_dir)
    table = workspace.start_table("tickets")
    latest_df = deduplicate_batch(
        workspace.read("ticket_changes"), MATCH_BY_VERSION_AND_DELIVERY
    )
    schema = TICKET_CHANGE.extended_by(CHANGES.select("change_id"))
    return workspace.load(upsert_task(table.name, latest_df, schema)).read()


def upsert_text_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert two weeks of contacts by email and revision. The first upsert creates the table."""
    workspace = Workspace(spark, data_dir)
    contacts_df = workspace.read("contact_extracts")
    tasks = [
        upsert_task(
            "desk.contacts",
            Frame.numbered(
                contacts_df.filter(week_filter), "contact_extracts", "row_id"
            ),
            Schema.of(row_id="int8", email="text", revision="int4", full_name="text"),
            key="email",
            version="revision",
        )
        for week_filter in (in_first_week(), ~in_first_week())
    ]
    run_in_order(workspace.warehouse, tasks)
    return workspace.warehouse.read("desk.contacts")


def upsert_keeps_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest extract into a bucketed, sorted account table.

    The table keeps its layout although the task declares another. Returns rows with their bucket.
    """
    workspace = Workspace(spark, data_dir)
    layout = Layout(bucket_by="id", buckets=16, sort_by="updated_at")
    task = upsert_task(
        workspace.start_table("accounts", layout=layout).name,
        workspace.newest_extract(),
        SNAPSHOTS.select("id", "parent_id", "account_name", "tier", "updated_at"),
        layout=Layout(bucket_by="tier"),
    )
    return read_with_bucket(workspace.load(task).require_state())


def load_concurrent_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert into the ticket table from three concurrent writers, each with a subset of the runs.

    Each writer stages independently and merges with whatever the others have committed. Each keeps
    its latest change per ticket and breaks ties by delivery order, so the result does not depend
    on commit order.
    """
    workspace = Workspace(spark, data_dir)
    table = workspace.start_table("tickets")
    changes_df = workspace.read("ticket_changes")
    tasks = [
        upsert_task(
            table.name,
            changes_df.filter(F.weekday("ds").isin(*weekdays)),
            CHANGES,
            newest_only=True,
            tie_breakers=MATCH_BY_VERSION_AND_DELIVERY.tie_breakers,
        )
        for weekdays in WRITER_WEEKDAYS
    ]
    run_in_parallel(spark, [partial(workspace.load, task) for task in tasks])
    return table.read()


def upsert_superseded_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the ticket rows superseded by a change log upsert, for auditing or recovery."""
    workspace = Workspace(spark, data_dir)
    upsert = Upsert(
        workspace.read("tickets"), workspace.read("ticket_changes"), MATCH_BY_VERSION
    )
    return workspace.keep("desk.tickets_superseded", upsert.superseded_rows())


def upsert_stale_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the changes that an upsert discards because the table has a newer version."""
    workspace = Workspace(spark, data_dir)
    upsert = Upsert(
        workspace.read("tickets"), workspace.read("ticket_changes"), MATCH_BY_VERSION
    )
    return workspace.keep("desk.tickets_stale", upsert.stale_rows())


def upsert_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview what each pending run would insert, replace, discard and remove."""
    tickets_df, changes_df = (
        read_input(spark, data_dir, name) for name in ("tickets", "ticket_changes")
    )
    return preview_upserts(tickets_df, changes_df, MATCH_BY_VERSION, by="ds")
