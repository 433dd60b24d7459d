"""Streaming loads.

Each job lands its feed in two batches. The stream processes the first batch, stops, and then
restarts from its checkpoint. Where arrival order could matter, the later week lands first.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside import LoadTask, StreamSettings, load_new_files, object_key, place
from quayside.helpdesk.declarations import (
    MATCH_BY_VERSION_AND_DELIVERY,
    MATCH_BY_VERSION,
    CHANGES,
    PAYMENT_RECORD,
    SNAPSHOTS,
    TICKET_RECORD,
    TICKET_RULES,
    ACCOUNT_FK,
    QUEUE_FK,
)
from quayside.helpdesk.integrity import read_loaded_and_held_rows
from quayside.helpdesk.workspace import (
    Workspace,
    in_first_week,
    landed_in_first_week,
    upsert_task,
)
from quayside.names import hidden
from quayside.operators.keys import orphan_flag
from quayside.streaming.feeds import start_delivery_log, start_snapshot_refresh
from quayside.streaming.metrics import start_folder_metrics


def stream_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each payment record exactly once as files land, recording its source object key."""
    workspace = Workspace(spark, data_dir)
    metadata_cols = {"object_key": object_key()}
    for files in workspace.land_in_turns(
        "payment_lines", landed_in_first_week("payments")
    ):
        task = LoadTask("desk.payment_log", files, PAYMENT_RECORD, stamps=metadata_cols)
        load_new_files(workspace.warehouse, task, workspace.checkpoint)
    return workspace.warehouse.read("desk.payment_log")


def stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert change files, keeping the latest row per ticket even if older versions arrive late."""
    workspace = Workspace(spark, data_dir)
    for files in workspace.land_in_turns("ticket_changes", ~in_first_week()):
        task = upsert_task(
            "desk.tickets",
            files,
            CHANGES,
            tie_breakers=MATCH_BY_VERSION_AND_DELIVERY.tie_breakers,
        )
        load_new_files(workspace.warehouse, task, workspace.checkpoint)
    return workspace.warehouse.read("desk.tickets")


def stream_json_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job as a stream: validate and upsert JSON tickets as their files land.

    Version ties are broken by the highest object key, then the highest line number. To support
    this, the table stores each row's source position in a hidden column.
    """
    workspace = Workspace(spark, data_dir)
    table = workspace.start_table("tickets")
    origin_col = hidden("origin")
    for files in workspace.land_in_turns(
        "ticket_lines", ~landed_in_first_week("tickets")
    ):
        task = upsert_task(
            table.name,
            files,
            TICKET_RECORD,
            rules=TICKET_RULES,
            stamps={origin_col: place()},
            tie_breakers=origin_col,
        )
        load_new_files(workspace.warehouse, task, workspace.checkpoint)
    return table.read()


def stream_schema_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append changes, then resume with ``channel`` added to the schema without reloading files."""
    workspace = Workspace(spark, data_dir)
    deliveries = workspace.land_in_turns("ticket_changes", in_first_week())
    for files, schema in zip(
        deliveries, [CHANGES.without("channel"), CHANGES], strict=True
    ):
        load_new_files(
            workspace.warehouse,
            LoadTask("desk.change_log", files, schema),
            workspace.checkpoint,
        )
    return workspace.warehouse.read("desk.change_log")


def stream_foreign_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append changes, quarantine those with an unknown account or queue, and return both sets."""
    workspace = Workspace(spark, data_dir)
    workspace.start_table("accounts")
    workspace.start_table("queues")
    table = workspace.warehouse.table("desk.change_log")
    for files in workspace.land_in_turns("ticket_changes", in_first_week()):
        task = LoadTask(
            table.name,
            files,
            CHANGES,
            foreign_keys=[ACCOUNT_FK, QUEUE_FK],
            hold_orphans=True,
        )
        load_new_files(workspace.warehouse, task, workspace.checkpoint)
    return read_loaded_and_held_rows(table).select(
        *CHANGES.names,
        F.coalesce(orphan_flag(ACCOUNT_FK), F.lit(False)).alias("no_account"),
        F.coalesce(orphan_flag(QUEUE_FK), F.lit(False)).alias("no_queue"),
        "destination",
    )


def stream_snapshot_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the accounts table with each newer snapshot, ignoring late-arriving older ones."""
    workspace = Workspace(spark, data_dir)
    table = workspace.warehouse.table("desk.accounts")
    settings = StreamSettings(workspace.checkpoint)
    for files in workspace.land_in_turns("account_snapshots", ~in_first_week()):
        snapshots_df = files.stream(spark, SNAPSHOTS)
        start_snapshot_refresh(table, snapshots_df, "ds", settings).awaitTermination()
    return table.read()


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate changes by ``change_id``, keeping the earliest delivery and a delivery count."""
    workspace = Workspace(spark, data_dir)
    table = workspace.warehouse.table("desk.change_log")
    settings = StreamSettings(workspace.checkpoint)
    for files in workspace.land_in_turns("ticket_changes", ~in_first_week()):
        changes_df = files.stream(spark, CHANGES)
        start_delivery_log(
            table, changes_df, "change_id", "ds", settings
        ).awaitTermination()
    return table.read()


def stream_load_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running counts of accepted and rejected tickets per landing folder."""
    workspace = Workspace(spark, data_dir)
    table = workspace.warehouse.table("desk.folder_metrics")
    settings = StreamSettings(workspace.checkpoint)
    for files in workspace.land_in_turns(
        "ticket_lines", landed_in_first_week("tickets")
    ):
        start_folder_metrics(
            table, files, TICKET_RECORD, MATCH_BY_VERSION, settings, TICKET_RULES
        ).awaitTermination()
    return table.read()
