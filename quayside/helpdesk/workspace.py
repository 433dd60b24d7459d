"""Per-job workspace: input tables plus an isolated landing area and warehouse."""

from collections.abc import Iterator
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside import (
    Columnar,
    DatedFolders,
    Files,
    Frame,
    Layout,
    LoadTask,
    Schema,
    Table,
    TableDefinition,
    Warehouse,
    load,
    sizes,
    storage,
)
from quayside.helpdesk.declarations import (
    ARCHIVE_FORMATS,
    FEED_FORMATS,
    FOREIGN_KEYS,
    INPUT_TABLES,
    SECOND_WEEK,
    SNAPSHOTS,
)
from quayside.session import run_in_parallel
from quayside.sources.archive import restore_objects
from quayside.sources.selection import is_hidden
from quayside.warehouse.alter import create_table_from_files
from quayside.warehouse.writes import TableChange, append_rows, commit

# Most helpdesk loads allow empty batches and quarantine any number of rejected rows.
lenient_task = partial(LoadTask, max_rejects=None, allow_empty=True)
upsert_task = partial(lenient_task, mode="upsert", key="id", version="updated_at")


def input_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return storage.read_parquet(
        spark, INPUT_TABLES[name].to_spark(), input_path(data_dir, name)
    )


def in_first_week() -> Column:
    """Return a predicate for rows with a run date in or before the first week."""
    return F.col("ds") < SECOND_WEEK[0]


def landed_in_first_week(folder: str) -> Column:
    """Return a predicate for lines of objects landed in ``folder`` in or before the first week."""
    return F.col("object_key") < f"{folder}/{SECOND_WEEK[0]}"


class Workspace:
    """Everything a job writes lies in one new folder under ``spark.checkpoint.dir``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        scratch_dir = storage.create_scratch_folder(spark)
        self.spark = spark
        self.data_dir = str(data_dir)
        self.folder = scratch_dir.path
        self.checkpoint = f"{scratch_dir.path}/checkpoint"
        self.warehouse = Warehouse(
            spark, f"{scratch_dir.path}/warehouse", f"job_{scratch_dir.name}_"
        )

    def read(self, name: str) -> DataFrame:
        return read_input(self.spark, self.data_dir, name)

    def pieces_for(self, name: str, least: int) -> int:
        """Return a bucket or file count that splits an input into partition-sized chunks.

        The count is rounded up to a power of two, with ``least`` as the minimum.
        """
        num_splits = sizes.estimate_size_bytes(self.read(name)) // sizes.split_bytes(
            self.spark
        )
        return max(1 << num_splits.bit_length(), least)

    def restart(self) -> None:
        """Simulate an application restart: keep the files, reset in-memory and catalog state."""
        self.warehouse = Warehouse(
            self.spark, self.warehouse.root, f"job_{storage.generate_unique_name()}_"
        )

    def start_table(
        self, name: str, schema: Schema | None = None, layout: Layout = Layout()
    ) -> Table:
        """Create the table ``desk.<name>`` in its initial state, before any runs.

        Directory inputs, which include all large ones, are copied only if they need a layout.
        """
        table = self.warehouse.table(f"desk.{name}")
        path = input_path(self.data_dir, name)
        foreign_keys = FOREIGN_KEYS.get(table.name, ())
        definition = TableDefinition(
            schema or INPUT_TABLES[name], "id", foreign_keys, layout
        )
        if layout != Layout() or storage.is_file(self.spark, path):
            commit(table, lambda _: TableChange(definition, self.read(name)))
        else:
            create_table_from_files(table, [path], definition)
        return table

    def load(self, task: LoadTask) -> Table:
        """Run a load task and return its target table."""
        load(self.warehouse, task)
        return self.warehouse.table(task.table)

    def keep(self, name: str, df: DataFrame, layout: Layout = Layout()) -> DataFrame:
        """Append ``df`` to the table ``name`` and read the result back."""
        return append_rows(self.warehouse.table(name), df, layout=layout).rows()

    def columnar_files(self, name: str) -> Files:
        """Return an input table's Parquet files as a batch."""
        return Files(self.data_dir, f"{name}.parquet", Columnar())

    def newest_extract(self) -> Frame:
        """Return the latest full extract of the source accounts as a batch."""
        (latest_ds,) = self.read("account_snapshots").agg(F.max("ds")).first()
        extracts_df = self.columnar_files("account_snapshots").scan(
            self.spark, SNAPSHOTS
        )
        return Frame(extracts_df.filter(F.col("ds") == latest_ds))

    def visible_lines(self, name: str) -> DataFrame:
        """Return a text feed's archived lines, excluding hidden (incomplete) objects."""
        return self.read(name).filter(~is_hidden(F.col("object_key")))

    def archived_batch(self, name: str) -> Frame:
        """Return a text feed as a batch read from its archive, for jobs that need no files."""
        return Frame(self.visible_lines(name), FEED_FORMATS[name])

    def landing(self, name: str, prefix: str = "") -> Files:
        """Return a feed's file source in the landing area, even if no files have landed yet."""
        file_format = ARCHIVE_FORMATS.get(name, Columnar())
        return Files(f"{self.folder}/landing/{name}", prefix, file_format)

    def land_objects(
        self, name: str, prefix: str = "", which: Column | None = None
    ) -> Files:
        """Restore a text feed's archived objects as files, and return those under ``prefix``."""
        files = self.landing(name, prefix)
        lines_df = self.read(name)
        restore_objects(
            lines_df if which is None else lines_df.filter(which), files.root
        )
        return files

    def start_and_land(
        self, table_name: str, feed: str, prefix: str = "", layout: Layout = Layout()
    ) -> tuple[Table, Files]:
        """Run ``start_table`` and ``land_objects`` in parallel."""
        init_table = partial(self.start_table, table_name, layout=layout)
        return tuple(
            run_in_parallel(
                self.spark, [init_table, partial(self.land_objects, feed, prefix)]
            )
        )

    def land_all_objects(self) -> None:
        run_in_parallel(
            self.spark, [partial(self.land_objects, feed) for feed in FEED_FORMATS]
        )

    def land_by_date(self, name: str) -> DatedFolders:
        """Land a columnar feed partitioned by run date."""
        root = self.landing(name).root
        self.read(name).write.partitionBy("ds").parquet(root)
        return DatedFolders(root, "ds")

    def land_by_hour(self, name: str, folder: str, timestamp_col: str) -> Files:
        """Land a columnar feed partitioned by run date, then by the hour of ``timestamp_col``."""
        files = self.landing(name, folder + "/{ds}/{ts:%H}/")
        date_hour = F.format_string(
            "%s %02d", F.col("ds").cast("string"), F.zeroifnull(F.hour(timestamp_col))
        )
        df = self.read(name).withColumn("hour", date_hour).hint("rebalance", "hour")
        with storage.OwnFolder(self.spark, self.folder) as staging_dir:
            df.write.partitionBy("hour").parquet(staging_dir.path)
            for partition_dir in storage.list_subfolders(self.spark, staging_dir.path):
                relative_path = partition_dir.removeprefix("hour=").replace(" ", "/")
                staging_dir.hand_over(
                    partition_dir, f"{files.root}/{folder}/{relative_path}"
                )
        return files

    def land_in_turns(self, name: str, condition: Column) -> Iterator[Files]:
        """Land the rows matching ``condition``, then the rest, yielding after each batch."""
        files = self.landing(name)
        for batch_index, batch_filter in enumerate([condition, ~condition]):
            if name in FEED_FORMATS:
                self.land_objects(name, which=batch_filter)
            else:
                self.read(name).filter(batch_filter).write.parquet(
                    f"{files.root}/delivery-{batch_index}"
                )
            yield files

    def land_schema(self, key: str, schema: Schema) -> str:
        """Write a schema file to the landing area and return its path."""
        path = f"{self.folder}/landing/{key}"
        schema.write(self.spark, path)
        return path

    def land_schema_documents(self) -> str:
        """Restore the small set of archived schema files and return their root directory."""
        root = self.landing("schema_docs").root
        for key, text in self.read("schema_docs").collect():
            storage.write_text(self.spark, f"{root}/{key}", text)
        return root
