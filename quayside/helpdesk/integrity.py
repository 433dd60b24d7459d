"""Primary and foreign key integrity jobs: audits, repairs and dependency-ordered loads."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside import LoadTask, Table, read_held, release_held, storage
from quayside.helpdesk.declarations import (
    FOREIGN_KEYS,
    PAYMENT_RECORD,
    SNAPSHOTS,
    TICKETS,
    ACCOUNT_FK,
    QUEUE_FK,
)
from quayside.helpdesk.workspace import Workspace, lenient_task, read_input, upsert_task
from quayside.operators.hierarchy import compute_load_levels, compute_orphan_distances
from quayside.operators.keys import (
    find_early_arrivals,
    find_orphans,
    find_key_violations,
)
from quayside.warehouse.maintenance import repair_primary_key


def audit_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate and null ids in the ticket, account and payment tables."""
    reports = (
        find_key_violations(read_input(spark, data_dir, name), "id").select(
            F.lit(name).alias("table_name"), "*"
        )
        for name in ("tickets", "accounts", "payments")
    )
    return reduce(DataFrame.union, reports)


def audit_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every row whose declared foreign key has no parent row."""
    tables = _tables(spark, data_dir, "tickets", "payments", "accounts", "queues")
    reports = (
        find_orphans(tables[name], "id", keys, tables).withColumn(
            "table_name", F.lit(name)
        )
        for name, keys in FOREIGN_KEYS.items()
    )
    return reduce(DataFrame.union, reports).select(
        _strip_namespace("table_name").alias("table_name"),
        "column_name",
        _strip_namespace("parent_table").alias("reftable"),
        "child_id",
        "missing_value",
    )


def audit_orphan_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts, tickets and payments that transitively depend on a missing account or ticket."""
    foreign_keys = {
        name: [fk for fk in keys if fk != QUEUE_FK]
        for name, keys in FOREIGN_KEYS.items()
    }
    tables = _tables(spark, data_dir, "accounts", "tickets", "payments")
    distances = compute_orphan_distances(tables, foreign_keys, "id")
    return distances.withColumn("table_name", _strip_namespace("table_name"))


def hierarchy_load_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign accounts to topological load levels, parents first, and flag those blocked by a cycle."""
    return compute_load_levels(
        read_input(spark, data_dir, "accounts"), "id", "parent_id"
    )


def repair_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate tickets by primary key and return each with its count of archived duplicates."""
    table = Workspace(spark, data_dir).start_table("tickets")
    archive = table.companion("duplicates")
    repair_primary_key(
        table, ["updated_at", *TICKETS.without("id", "updated_at").names], archive
    )
    removed_counts = (
        archive.read().groupBy("id").agg(F.count("*").alias("removed_rows"))
    )
    return table.read().join(removed_counts, "id", "left").fillna(0, "removed_rows")


def load_parent_then_child(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the account table, then load payments, holding those with no matching account."""
    workspace = Workspace(spark, data_dir)
    extract = workspace.newest_extract()
    schema = SNAPSHOTS.without("ds")
    workspace.load(
        lenient_task(ACCOUNT_FK.parent, extract, schema, "rebuild", key="id")
    )
    payments = workspace.load(_build_payment_task_with_fk(workspace))
    return read_loaded_and_held_rows(payments).select(
        *PAYMENT_RECORD.names, "destination"
    )


def load_child_before_parent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load payments against stale accounts, then upsert the accounts and release resolved orphans.

    Returns the loaded payments and those that are still held.
    """
    workspace = Workspace(spark, data_dir)
    accounts = workspace.start_table("accounts")
    payments = workspace.load(_build_payment_task_with_fk(workspace))
    schema = SNAPSHOTS.without("seats", "ds")
    workspace.load(upsert_task(accounts.name, workspace.newest_extract(), schema))
    release_held(payments)
    return read_loaded_and_held_rows(payments).select(
        *PAYMENT_RECORD.names, "destination"
    )


def release_held_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold changes that arrive before their account, and release them once it is in an extract.

    Writes released and still-held rows to separate tables and returns their union.
    """
    workspace = Workspace(spark, data_dir)
    initial_accounts = workspace.read("accounts").selectExpr(
        "id", "CAST(NULL AS date) AS ds"
    )
    accounts = initial_accounts.union(
        workspace.read("account_snapshots").select("id", "ds")
    )
    changes = workspace.read("ticket_changes")
    early_arrivals = storage.materialize(
        find_early_arrivals(changes, "account_id", "ds", accounts)
    )
    released_changes = workspace.keep(
        "desk.changes_released", early_arrivals.filter("released_on IS NOT NULL")
    )
    held_changes = workspace.keep(
        "desk.changes_held", early_arrivals.filter("released_on IS NULL")
    )
    return released_changes.union(held_changes).select(
        "change_id", "ds", "id", "account_id", "released_on", "days_held"
    )


def read_loaded_and_held_rows(table: Table) -> DataFrame:
    """Return the union of a table and its holding table, tagging each row with its ``destination``."""
    loaded_rows = table.read().withColumn("destination", F.lit("loaded"))
    held_rows = read_held(table).withColumn("destination", F.lit("held"))
    return loaded_rows.unionByName(held_rows, allowMissingColumns=True)


def _build_payment_task_with_fk(workspace: Workspace) -> LoadTask:
    files = workspace.land_objects("payment_lines")
    return lenient_task(
        "desk.payments",
        files,
        PAYMENT_RECORD,
        foreign_keys=ACCOUNT_FK,
        hold_orphans=True,
    )


def _tables(spark: SparkSession, data_dir: str, *names: str) -> dict[str, DataFrame]:
    return {f"desk.{name}": read_input(spark, data_dir, name) for name in names}


def _strip_namespace(column_name: str) -> Column:
    return F.substring_index(column_name, ".", -1)
