"""Warehouse maintenance: reclaim storage so that it does not grow with every load."""

from datetime import UTC, date, datetime, time, timedelta
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside import reclaim, storage
from quayside.helpdesk.declarations import SNAPSHOTS
from quayside.helpdesk.workspace import Workspace, lenient_task
from quayside.session import create_local_df

# Cleanup dates, as offsets in days from the latest snapshot.
CLEANUP_DAYS = (0, 30)


def reclaim_replaced_files(
    spark: SparkSession, data_dir: str, retention: timedelta = timedelta(days=7)
) -> DataFrame:
    """Overwrite a table with each account snapshot in order, then vacuum replaced files twice.

    Returns one row per cleanup and load, with the load's ``state`` and the rows and bytes still
    in storage after that cleanup.
    """
    workspace = Workspace(spark, data_dir)
    table = workspace.warehouse.table("desk.accounts")
    snapshots_df = workspace.read("account_snapshots")
    row_counts = dict(sorted(snapshots_df.groupBy("ds").count().collect()))
    days, folders_by_day = list(row_counts), {}
    for day in days:
        workspace.warehouse.clock = lambda day=day: _start_of_day(day)
        daily_snapshot_df = snapshots_df.filter(F.col("ds") == day)
        workspace.load(
            lenient_task(table.name, daily_snapshot_df, SNAPSHOTS, "truncate")
        )
        folders_by_day[day] = {
            segment.path for segment in table.require_state().segments
        }

    report_rows, deleted_folders = [], set()
    for cleanup_on in (
        last_day + timedelta(offset)
        for last_day in days[-1:]
        for offset in CLEANUP_DAYS
    ):
        deleted_folders.update(
            reclaim(table, retention, now=_start_of_day(cleanup_on)).freed
        )
        for day, replaced_on in zip_longest(days, days[1:]):
            state = (
                "freed"
                if folders_by_day[day] <= deleted_folders
                else "retained" if replaced_on else "current"
            )
            usage = _measure_storage_usage(spark, folders_by_day[day])
            report_rows.append(
                (cleanup_on, day, replaced_on, state, row_counts[day], *usage)
            )
    return create_local_df(
        spark,
        report_rows,
        """cleanup_on date, ds date, replaced_on date, state string, loaded_rows bigint,
           stored_rows bigint, stored_bytes bigint""",
    )


def _start_of_day(day: date) -> datetime:
    return datetime.combine(day, time.min, UTC)


def _measure_storage_usage(spark: SparkSession, folders: set[str]) -> tuple[int, int]:
    existing_folders = [folder for folder in folders if storage.exists(spark, folder)]
    row_count = (
        storage.read_parquet(spark, StructType(), *existing_folders).count()
        if existing_folders
        else 0
    )
    return row_count, sum(
        storage.stored_bytes(spark, folder) for folder in existing_folders
    )
