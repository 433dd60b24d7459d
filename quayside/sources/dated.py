"""A landing area of columnar files partitioned by run date, such as ``ds=2024-03-08``."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside import storage
from quayside.names import columns
from quayside.plans.schema import Schema
from quayside.sources.columnar import Columnar
from quayside.sources.files import Files
from quayside.sources.records import RUN_DATE, field_name


@dataclass(frozen=True)
class DatedFolders:
    """A date-partitioned source. The partition ``column`` takes its value from the folder name."""

    root: str
    column: str = "ds"
    format: Columnar = Columnar()

    def runs(self, spark: SparkSession) -> list[date]:
        """Return the partition dates in ascending order. Only the root folder is listed."""
        name_parts = (
            name.partition("=") for name in storage.list_subfolders(spark, self.root)
        )
        return [
            date.fromisoformat(value)
            for key, _, value in name_parts
            if key == self.column
        ]

    def between(
        self, spark: SparkSession, schema: Schema, start_date: date, end_date: date
    ) -> DataFrame:
        """Read partitions from ``start_date`` to ``end_date`` inclusive. No others are accessed."""
        root = storage.literal_path(self.root)
        runs = (run for run in self.runs(spark) if start_date <= run <= end_date)
        partition_paths = [f"{root}/{self.column}={run}" for run in runs]
        reader = spark.read.format(self.format.kind).schema(schema.to_spark())
        if partition_paths:
            reader = reader.option("basePath", self.root)
        return reader.load(partition_paths).select(columns(schema.names))

    def has_landed(self, spark: SparkSession, runs: Sequence[date] = ()) -> bool:
        return self._files().has_landed(spark, runs or self.runs(spark))

    def records(
        self, spark: SparkSession, schema: Schema, runs: Sequence[date] = ()
    ) -> DataFrame:
        runs = runs or self.runs(spark)
        records = self._files().records(spark, schema, runs)
        if runs and (partition_field := schema.find(self.column)):
            return records.withColumn(
                field_name(schema.fields.index(partition_field)), F.col(RUN_DATE)
            )
        return records

    def _files(self) -> Files:
        return Files(self.root, f"{self.column}={{ds}}/", self.format)
