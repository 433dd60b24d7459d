"""Support for catalog Parquet tables that another application created and still needs to read.

These tables keep their name, partitioning and bucketing, and get no loader metadata. Each changed
partition is rewritten in the warehouse and its location is updated; the others are left untouched.
The catalog is updated one partition at a time. Failed loads are rolled back, but readers may see
a partially applied load, and the table must have a single writer.
"""

from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from quayside import storage
from quayside.errors import DeclarationError
from quayside.names import to_sql_literal
from quayside.plans.definition import Layout, TableDefinition
from quayside.plans.schema import Schema
from quayside.plans.types import Field
from quayside.warehouse.catalog import CatalogName, column_sql, format_partition_spec
from quayside.warehouse.state import LOAD, Segment, TableState

_PLAIN = "plain"
# Metadata key where Spark records that a string column was declared as char(n) or varchar(n).
_CHAR_VARCHAR_METADATA_KEY = "__CHAR_VARCHAR_TYPE_STRING"


@dataclass(frozen=True)
class PlainState(TableState):
    """Plain table state: ``generation`` is the table, segments are partitions, ``edition`` is 0."""

    @classmethod
    def of(cls, name: CatalogName, catalog_entry) -> "PlainState":
        spark = name.spark
        if not (
            catalog_entry.provider().isDefined()
            and catalog_entry.provider().get().lower() == "parquet"
        ):
            raise name.taken_error()
        stored_schema = spark.table(name.sql()).schema
        schema = Schema(tuple(map(_to_declared_field, stored_schema)))
        layout = _get_catalog_layout(name, catalog_entry)
        if schema.to_spark().simpleString() != stored_schema.simpleString():
            raise DeclarationError(f"{name.sql()} has a type that no load can declare")
        partitions = [""]
        if layout.partition_by:
            partitions = [
                row.partition
                for row in spark.sql(f"SHOW PARTITIONS {name.sql()}").collect()
            ]
        segments = frozenset(
            Segment(_PLAIN, name.sql(), partition) for partition in partitions
        )
        return cls(
            0, name.sql(), segments, TableDefinition(schema, layout=layout), {}, spark
        )

    def stored_rows(self) -> DataFrame:
        return self.spark.table(self.generation).withColumn(LOAD, F.lit(_PLAIN))

    def switch_to(
        self,
        definition: TableDefinition,
        segments: frozenset[Segment],
        empty_folder: str,
    ) -> None:
        """Add any new columns and set each changed partition's location to its single new folder."""
        if new_fields := definition.schema.fields[len(self.definition.schema) :]:
            self._alter(f"ADD COLUMNS ({', '.join(map(column_sql, new_fields))})")
        storage.make_folder(self.spark, empty_folder)
        old_values, new_values = (
            {s.value for s in segment_set} for segment_set in (self.segments, segments)
        )
        location_updates = [
            (segment, segment.path) for segment in segments - self.segments
        ]
        # Dropping a partition of a managed table would delete files the loader does not own.
        location_updates += [
            (s, empty_folder) for s in self.segments if s.value not in new_values
        ]
        with ExitStack() as rollback:
            for segment, folder in location_updates:
                partition_clause = (
                    segment.slice
                    and f"PARTITION ({format_partition_spec(definition.layout, segment)})"
                )
                if segment.value not in old_values:
                    self._alter(
                        f"ADD {partition_clause} LOCATION {to_sql_literal(empty_folder)}"
                    )
                rollback.callback(
                    self._point, partition_clause, self._location(partition_clause)
                )
                self._point(partition_clause, folder)
            rollback.pop_all()

    def _location(self, partition_clause: str) -> str:
        description = self.spark.sql(
            f"DESCRIBE EXTENDED {self.generation} {partition_clause}"
        ).collect()
        details = description[
            [row[0].startswith("# Detailed") for row in description].index(True) :
        ]
        return next(value for name, value, _ in details if name == "Location")

    def _point(self, partition_clause: str, folder: str) -> None:
        self._alter(f"{partition_clause} SET LOCATION {to_sql_literal(folder)}")

    def _alter(self, clause: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.generation} {clause}")


def _to_declared_field(field: StructField) -> Field:
    if (
        isinstance(field.dataType, StringType)
        and _CHAR_VARCHAR_METADATA_KEY in field.metadata
    ):
        return Field.parse(field.name, field.metadata[_CHAR_VARCHAR_METADATA_KEY])
    return Field.from_spark(field)


def _get_catalog_layout(name: CatalogName, catalog_entry) -> Layout:
    def to_list(scala_seq) -> list[str]:
        return [scala_seq.apply(index) for index in range(scala_seq.size())]

    def get_single_column(column_names) -> str | None:
        if column_names.size() > 1:
            raise DeclarationError(
                f"{name.sql()} is partitioned or bucketed by several columns"
            )
        return next(iter(to_list(column_names)), None)

    partition_by = get_single_column(catalog_entry.partitionColumnNames())
    if not catalog_entry.bucketSpec().isDefined():
        return Layout(partition_by=partition_by)
    bucket_spec = catalog_entry.bucketSpec().get()
    bucket_by = get_single_column(bucket_spec.bucketColumnNames())
    sort_by = to_list(bucket_spec.sortColumnNames())
    return Layout(
        bucket_by, bucket_spec.numBuckets(), sort_by, partition_by=partition_by
    )
