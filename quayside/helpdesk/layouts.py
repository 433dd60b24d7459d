"""Table layout jobs: applying, querying by and evaluating distribution and sort keys."""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside import Layout, TableDefinition, run_in_order, storage
from quayside.functions.ordinals import deinterleave
from quayside.helpdesk.declarations import CHANGES, INPUT_TABLES, PAYMENTS
from quayside.helpdesk.workspace import (
    Workspace,
    in_first_week,
    lenient_task,
    read_input,
)
from quayside.operators.layout import Z_VALUE
from quayside.operators.quantiles import compute_quantile_cuts
from quayside.operators.statistics import measure_key_skew
from quayside.plans.definition import SORT_STYLES
from quayside.session import run_in_parallel
from quayside.warehouse.alter import create_table_from_files
from quayside.warehouse.maintenance import compact
from quayside.warehouse.placement import (
    read_range,
    read_with_bucket,
    read_with_position,
    build_data_skipping_report,
    summarize_children,
)
from quayside.warehouse.state import TableState

NUM_BUCKETS = 32
# Split even small sorted tables into this many files to allow parallel scans and data skipping.
MIN_FILES = 8


def layout_bucketed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append two weeks of changes to a table bucketed by account and return each row's bucket."""
    workspace = Workspace(spark, data_dir)
    changes = workspace.read("ticket_changes")
    layout = Layout("account_id", NUM_BUCKETS)
    tasks = [
        lenient_task(
            "desk.ticket_changes", changes.filter(week_filter), CHANGES, layout=layout
        )
        for week_filter in (in_first_week(), ~in_first_week())
    ]
    return read_with_bucket(run_in_order(workspace.warehouse, tasks)[-1].state)


def layout_colocated_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ticket changes per account using a colocated join of two bucketed tables."""
    workspace = Workspace(spark, data_dir)
    changes_layout = Layout("account_id", NUM_BUCKETS, sort_by="account_id")
    accounts, changes = run_in_parallel(
        spark,
        [
            partial(
                _load_with_layout, workspace, "accounts", Layout("id", NUM_BUCKETS)
            ),
            partial(_load_with_layout, workspace, "ticket_changes", changes_layout),
        ],
    )
    return summarize_children(
        accounts,
        changes,
        F.count("*").alias("change_rows"),
        F.count_distinct("id").alias("ticket_count"),
        F.max("updated_at").alias("last_update"),
    ).selectExpr(
        "id",
        "account_name",
        "coalesce(change_rows, 0) AS change_rows",
        "coalesce(ticket_count, 0) AS ticket_count",
        "last_update",
    )


def layout_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort tickets into files with non-overlapping time ranges and return each row's position."""
    layout = Layout(sort_by="updated_at", min_files=MIN_FILES)
    return read_with_position(
        _load_with_layout(Workspace(spark, data_dir), "tickets", layout)
    )


def layout_compound(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write changes sorted by account, ticket and time; a high-volume ticket spans several files."""
    layout = Layout(sort_by=["account_id", "id", "updated_at"], min_files=MIN_FILES)
    return read_with_position(
        _load_with_layout(Workspace(spark, data_dir), "ticket_changes", layout)
    )


def layout_interleaved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-order payments by account and time so that filters on either column can skip files."""
    layout = Layout(
        sort_by=["account_id", "paid_at"],
        sort_style="interleaved",
        binning="range",
        bin_bits=10,
        min_files=MIN_FILES,
    )
    state = _load_with_layout(Workspace(spark, data_dir), "payments", layout)
    return read_with_position(state).withColumnRenamed(Z_VALUE, "z_value")


def layout_bucketed_interleaved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket changes evenly and Z-order them by account and time using quantile bins.

    Equal-frequency bins stop one very large account from weakening the clustering on time.
    """
    layout = Layout(
        bucket_by="change_id",
        buckets=16,
        sort_by=["account_id", "updated_at"],
        sort_style="interleaved",
        bin_bits=8,
    )
    account_bin, time_bin = deinterleave(Z_VALUE, len(layout.sort_by), layout.bin_bits)
    return read_with_bucket(
        _load_with_layout(Workspace(spark, data_dir), "ticket_changes", layout)
    ).select(
        *CHANGES.names,
        "bucket",
        account_bin.alias("account_bin"),
        time_bin.alias("time_bin"),
        F.col(Z_VALUE).alias("z_value"),
    )


def layout_range_read(
    spark: SparkSession, data_dir: str, day: date = date(2024, 3, 5)
) -> DataFrame:
    """Aggregate changes per queue for ``day`` from a table sorted by time, skipping other days."""
    layout = Layout(sort_by="updated_at", min_files=MIN_FILES)
    state = _load_with_layout(Workspace(spark, data_dir), "ticket_changes", layout)
    return (
        read_range(state, "updated_at", F.lit(day), F.lit(day + timedelta(days=1)))
        .groupBy("queue_id")
        .agg(
            F.count("*").alias("change_rows"),
            F.count_distinct("id").alias("ticket_count"),
            F.sum("charge").alias("charge_total"),
        )
    )


def layout_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a payment table built from daily appends and return each row's new position."""
    workspace = Workspace(spark, data_dir)
    layout = Layout(sort_by=["account_id", "paid_at"], min_files=MIN_FILES)
    appends_dir = f"{workspace.folder}/daily_appends"
    payments = (
        workspace.read("payments")
        .withColumn("run", F.col("ds"))
        .hint("rebalance", "run")
    )
    payments.sortWithinPartitions("run", *layout.sort_by).write.partitionBy(
        "run"
    ).parquet(appends_dir)
    table = workspace.warehouse.table("desk.payments")
    partition_dirs = [
        f"{appends_dir}/{run}" for run in storage.list_subfolders(spark, appends_dir)
    ]
    create_table_from_files(
        table, partition_dirs, TableDefinition(PAYMENTS, "id", layout=layout)
    )
    compact(table)
    return read_with_position(table.require_state())


def layout_key_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the data skew of each candidate distribution key for the change log."""
    changes = read_input(spark, data_dir, "ticket_changes")
    return measure_key_skew(
        changes, ["change_id", "id", "account_id", "queue_id"], NUM_BUCKETS
    )


def layout_compare_sort_styles(
    spark: SparkSession, data_dir: str, min_files: int = 32
) -> DataFrame:
    """Write the changes in both sort styles and measure data skipping for filters on each key.

    Filter values are evenly spaced quantiles of each key. Returns one row per style and key.
    """
    workspace = Workspace(spark, data_dir)
    sort_keys = ["account_id", "updated_at"]
    cuts = compute_quantile_cuts(
        workspace.read("ticket_changes"), sort_keys, ranges=101
    )
    probe_values = {key: cut.ordinals for key, cut in zip(sort_keys, cuts, strict=True)}

    def measure_skipping(style: str) -> DataFrame:
        layout = Layout(sort_by=sort_keys, sort_style=style, min_files=min_files)
        state = _load_with_layout(workspace, "ticket_changes", layout, namespace=style)
        return build_data_skipping_report(state, probe_values).select(
            F.lit(style).alias("sort_style"), "*"
        )

    compound, interleaved = run_in_parallel(
        spark, [partial(measure_skipping, style) for style in SORT_STYLES]
    )
    return compound.union(interleaved)


def _load_with_layout(
    desk: Workspace, name: str, layout: Layout, namespace: str = "desk"
) -> TableState:
    task = lenient_task(
        f"{namespace}.{name}", desk.read(name), INPUT_TABLES[name], layout=layout
    )
    return desk.load(task).require_state()
