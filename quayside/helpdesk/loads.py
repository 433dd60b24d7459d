"""Jobs covering each load mode and schema evolution."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside import (
    BatchError,
    Files,
    Layout,
    LoadTask,
    Manifest,
    Schema,
    TableDefinition,
    object_key,
    run_in_order,
    storage,
)
from quayside.helpdesk.declarations import (
    ACCOUNTS,
    PAYMENT_RECORD,
    PAYMENT_RULES,
    PAYMENTS,
    RUNS,
    SNAPSHOTS,
    TICKET_RECORD,
    TICKET_RULES,
    TICKETS,
    ACCOUNT_FK,
    USAGE_V1_RECORD,
    USAGE_V2_RECORD,
)
from quayside.helpdesk.workspace import Workspace, lenient_task, upsert_task
from quayside.names import to_sql_literal
from quayside.operators.objects import find_original_uploads
from quayside.sources.export import (
    export_csv,
    export_table,
    get_export_source,
    get_export_schema_path,
)
from quayside.sources.parts import infer_codec
from quayside.warehouse.alter import add_columns, create_table, move_rows

log = logging.getLogger(__name__)


def load_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job: upsert the landed JSON tickets into the ticket table using a schema file.

    Adds missing columns, quarantines rejected records and publishes the new contents atomically.
    Returns the table.
    """
    workspace = Workspace(spark, data_dir)
    table, files = workspace.start_and_land(
        "tickets", "ticket_lines", prefix="tickets/"
    )
    task = lenient_task(
        table.name,
        files,
        schema=workspace.land_schema("schemas/tickets.json", TICKET_RECORD),
        mode="upsert",
        key="id",
        version="updated_at",
        rules=TICKET_RULES,
    )
    return workspace.load(task).read()


def load_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the landed comma-separated payments, adding a ``pay_method`` column to the table.

    Nothing is deduplicated, so duplicate lines and re-uploaded files load too. Returns the table.
    """
    workspace = Workspace(spark, data_dir)
    table, files = workspace.start_and_land("payments", "payment_lines")
    return workspace.load(
        lenient_task(table.name, files, PAYMENT_RECORD, rules=PAYMENT_RULES)
    ).read()


def load_truncate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate the account table and load the latest extract, keeping column types and layout.

    ``seats`` remains a smallint, so rows that overflow it are rejected. Returns the table.
    """
    workspace = Workspace(spark, data_dir)
    table = workspace.start_table(
        "accounts", layout=Layout(sort_by="updated_at", min_files=4)
    )
    task = lenient_task(
        table.name, workspace.newest_extract(), SNAPSHOTS.without("ds"), "truncate"
    )
    return workspace.load(task).read()


def load_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the account table from the latest extract, replacing rows, schema, key and layout.

    This is the only mode that drops a column or changes its type. Returns the table.
    """
    workspace = Workspace(spark, data_dir)
    num_buckets = workspace.pieces_for("account_snapshots", least=16)
    task = lenient_task(
        workspace.start_table("accounts").name,
        workspace.newest_extract(),
        SNAPSHOTS.without("ds"),
        mode="rebuild",
        key="id",
        layout=Layout(bucket_by="id", buckets=num_buckets, sort_by="updated_at"),
    )
    return workspace.load(task).read()


def load_new_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the usage log with its keys and layout, and load it with default options.

    By default, a single rejected record fails the load and leaves the table empty.
    """
    workspace = Workspace(spark, data_dir)
    num_buckets = workspace.pieces_for("usage_lines", least=16)
    task = LoadTask(
        "Metering.Usage_Log",
        workspace.land_objects("usage_lines", "usage/v1/"),
        USAGE_V1_RECORD,
        foreign_keys=ACCOUNT_FK,
        layout=Layout(bucket_by="account_id", buckets=num_buckets, sort_by="used_at"),
    )
    table = workspace.warehouse.table(task.table)
    create_table(
        table, TableDefinition(task.schema, task.key, task.foreign_keys, task.layout)
    )
    try:
        workspace.load(task)
    except BatchError as error:
        log.error("the load failed: %s", error)
    return table.read()


def load_without_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the landed JSON tickets using the target table's schema instead of a declared one."""
    workspace = Workspace(spark, data_dir)
    table, files = workspace.start_and_land("tickets", "ticket_lines")
    return workspace.load(lenient_task(table.name, files)).read()


def load_positional_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append headerless usage files in two schema versions, where v2 inserts a field mid-record.

    Each batch is parsed with its own schema and written by column name, so values stay aligned.
    """
    workspace = Workspace(spark, data_dir)
    workspace.land_objects("usage_lines")
    tasks = [
        lenient_task(
            "metering.usage",
            workspace.landing("usage_lines", "usage/v1/"),
            USAGE_V1_RECORD,
        ),
        lenient_task(
            "metering.usage",
            workspace.landing("usage_lines", "usage/v2/"),
            USAGE_V2_RECORD,
        ),
    ]
    run_in_order(workspace.warehouse, tasks)
    return workspace.warehouse.read("metering.usage")


def load_compressed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load gzip, bzip2, zstd and plain usage files as one batch, recording each row's ``codec``."""
    workspace = Workspace(spark, data_dir)
    task = lenient_task(
        "metering.usage",
        workspace.land_objects("usage_lines", "usage/v2/"),
        USAGE_V2_RECORD,
        stamps={"codec": infer_codec(object_key())},
    )
    return workspace.load(task).read()


def load_by_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append payments from a manifest that excludes duplicate uploads, and return the rows.

    Loading by prefix would include complete and partial re-uploads and double-count payments.
    """
    workspace = Workspace(spark, data_dir)
    files = workspace.land_objects("payment_lines")
    manifest = Manifest(files.root, "manifests/payments", files.format)
    manifest.write(find_original_uploads(workspace.visible_lines("payment_lines")))
    task = lenient_task(
        "desk.payment_log",
        manifest,
        PAYMENT_RECORD,
        stamps={"object_key": object_key()},
    )
    return workspace.load(task).read()


def load_multiline_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load tickets losslessly from gzipped standard CSV files that have no ``.gz`` extension.

    Subjects can contain newlines, so each row records its ``line_span``. Returns the table.
    """
    workspace = Workspace(spark, data_dir)
    root = workspace.landing("tickets").root
    tickets = workspace.read("tickets").repartition(
        workspace.pieces_for("tickets", least=4)
    )
    files = Files(root, "", export_csv(tickets, root, compression="gzip"))
    newline_count = F.regexp_count(
        F.concat_ws("", "status", "subject", "legacy_ref"), F.lit("\n")
    )
    metadata_columns = {"line_span": newline_count + 1}
    task = LoadTask(
        "copy.tickets", files, TICKETS, allow_empty=True, stamps=metadata_columns
    )
    return workspace.load(task).read()


def load_existing_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the payment files into a partitioned, bucketed table created by the billing system.

    It remains a plain Spark table, with its layout and unaffected partitions preserved. Returns
    the table as the billing system reads it: by catalog name, without this library.
    """
    workspace = Workspace(spark, data_dir)
    database = f"{workspace.warehouse.namespace_prefix}billing"
    spark.sql(
        f"CREATE DATABASE {database} LOCATION {to_sql_literal(f'{workspace.folder}/billing')}"
    )
    num_buckets = workspace.pieces_for("payments", least=4)
    writer = workspace.read("payments").hint("rebalance", "ds").write.partitionBy("ds")
    writer.bucketBy(num_buckets, "account_id").saveAsTable(
        f"{database}.payments", format="parquet"
    )

    task = upsert_task(
        "billing.payments",
        workspace.land_objects("payment_lines"),
        PAYMENT_RECORD,
        version="paid_at",
        rules=PAYMENT_RULES,
        stamps={"ds": F.lit(RUNS[-1])},
    )
    workspace.load(task)
    return spark.table(f"{database}.payments").select(
        PAYMENTS.extended_by(PAYMENT_RECORD).names
    )


def schema_evolve_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evolve the payment table's schema without rewriting any data.

    Existing rows get default values for the new columns. The narrower ``ID`` and ``memo`` types
    are ignored because existing columns never change type. Returns the table.
    """
    table = Workspace(spark, data_dir).start_table("payments")
    declared_schema = Schema.of(
        ID="int4",
        origin="varchar(16) DEFAULT 'legacy'",
        memo="varchar(4)",
        settled="bool DEFAULT false",
        fee="numeric(8,2)",
    )
    added_columns = add_columns(table, declared_schema)
    log.info("%s gained the columns %s", table.name, ", ".join(added_columns))
    return table.read()


def append_from_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move rows from a staging table to the account table, filling missing columns with defaults."""
    workspace = Workspace(spark, data_dir)
    defaults = Schema.of(
        tier="text DEFAULT 'free'", sales_area="text DEFAULT 'unassigned'"
    )
    target = workspace.start_table("accounts", ACCOUNTS.redeclared(defaults))
    staging_schema = SNAPSHOTS.select("updated_at", "tier", "account_name", "id")
    staging = target.companion(f"staging_{storage.generate_unique_name()}")
    try:
        workspace.load(
            lenient_task(
                staging.name, workspace.read("account_snapshots"), staging_schema
            )
        )
        move_rows(staging, target)
    finally:
        staging.drop()
    return target.read()


def export_and_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the tickets losslessly through compressed delimited files and a schema file."""
    workspace = Workspace(spark, data_dir)
    export_dir = f"{workspace.folder}/export"
    export_table(workspace.read("tickets"), export_dir)
    files = get_export_source(export_dir)
    schema_file = get_export_schema_path(export_dir)
    task = LoadTask("copy.tickets", files, schema_file, allow_empty=True)
    return workspace.load(task).read()
