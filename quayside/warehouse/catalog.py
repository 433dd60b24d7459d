"""Spark catalog entries for a table, which can be rebuilt from any of its snapshots."""

import re
from collections.abc import Collection

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from quayside import storage
from quayside.errors import DeclarationError
from quayside.names import quoted, to_sql_literal
from quayside.operators.layout import get_stored_sort_keys
from quayside.plans.definition import Layout, TableDefinition
from quayside.plans.types import Field
from quayside.warehouse.editions import Snapshot
from quayside.warehouse.state import (
    LOAD,
    NULL_PARTITION,
    Segment,
    get_stored_schema,
    drop_hidden_columns,
)

# Empty folder used as a generation table's location, since each partition sets its own location.
NO_FILES = "_no_files"
_MANAGED_VIEW_PATTERN = re.compile(r"__g[0-9a-f]+` WHERE ")


def new_generation_suffix() -> str:
    return f"__g{storage.generate_unique_name()}"


def column_sql(column: Field) -> str:
    default_clause = "" if column.default is None else f" DEFAULT {column.default_sql}"
    return f"{quoted(column.name)} {column.type_sql}{default_clause}"


def format_partition_spec(layout: Layout, segment: Segment) -> str:
    """Format a segment's partition column and value for a ``PARTITION`` clause."""
    value = "NULL" if segment.value == NULL_PARTITION else to_sql_literal(segment.value)
    return f"{quoted(layout.partition_by)} = {value}"


class CatalogName:
    """Manages the catalog entries for the table ``database.name`` stored in ``folder``."""

    def __init__(self, spark: SparkSession, database: str, name: str, folder: str):
        self.spark = spark
        self._database = database
        self._name = name
        self._folder = folder
        self._shown: Snapshot | None = None

    @property
    def generation(self) -> str | None:
        """The generation that the view was last pointed at."""
        return self._shown and self._shown.generation

    def sql(self, suffix: str = "") -> str:
        return f"{quoted(self._database)}.{quoted(self._name + suffix)}"

    def entry(self):
        """Return Spark's catalog metadata for the table or view with this name, or ``None``."""
        catalog = self.spark._jsparkSession.sharedState().externalCatalog()
        identifier = self._database, self._name
        exists = catalog.databaseExists(self._database) and catalog.tableExists(
            *identifier
        )
        return catalog.getTable(*identifier) if exists else None

    def taken_error(self) -> DeclarationError:
        return DeclarationError(
            f"{self.sql()} was not created by a load into {self._folder}"
        )

    def create_namespace(self) -> None:
        name = quoted(self._database)
        location = to_sql_literal(self._folder.rpartition("/")[0])
        self._create(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {location}")

    def show(self, snapshot: Snapshot) -> None:
        """Sync the catalog to ``snapshot``. Each step is idempotent, and any writer may run it."""
        if self.generation == snapshot.generation:
            self._add_partitions(snapshot, snapshot.segments - self._shown.segments)
        else:
            entry = self.entry()
            if entry is not None and not _MANAGED_VIEW_PATTERN.search(
                entry.viewText().toString()
            ):
                raise self.taken_error()
            if snapshot.definition is None:
                self.spark.sql(f"DROP VIEW IF EXISTS {self.sql()}")
            else:
                self._switch(snapshot, is_new=entry is None)
        self._shown = snapshot

    def retire(self, generation: str) -> None:
        """Drop a generation table that is no longer queried. No data files are deleted."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.sql(generation)}")

    def _switch(self, snapshot: Snapshot, is_new: bool) -> None:
        generation_table = self.sql(snapshot.generation)
        location = f"{self._folder}/{NO_FILES}"
        if is_new:
            self.create_namespace()
        storage.make_folder(self.spark, location)
        self._create(
            f"CREATE TABLE IF NOT EXISTS {generation_table} {_build_table_ddl(snapshot.definition)} "
            f"LOCATION {to_sql_literal(location)}"
        )
        self._add_partitions(snapshot, snapshot.segments)
        select_list = ", ".join(
            map(quoted, drop_hidden_columns(snapshot.definition.schema).names)
        )
        # A partition filter makes Spark estimate the table size from its files.
        query = f"SELECT {select_list} FROM {generation_table} WHERE {LOAD} IS NOT NULL"
        if not (is_new and self._create(f"CREATE VIEW {self.sql()} AS {query}")):
            self.spark.sql(f"ALTER VIEW {self.sql()} AS {query}")

    def _add_partitions(
        self, snapshot: Snapshot, segments: Collection[Segment]
    ) -> None:
        def build_partition_clause(segment: Segment) -> str:
            specs = [f"{LOAD} = {to_sql_literal(segment.load)}"]
            if segment.slice:
                specs.append(format_partition_spec(snapshot.definition.layout, segment))
            return f"PARTITION ({', '.join(specs)}) LOCATION {to_sql_literal(segment.path)}"

        if partition_clauses := " ".join(map(build_partition_clause, segments)):
            generation_table = self.sql(snapshot.generation)
            self.spark.sql(
                f"ALTER TABLE {generation_table} ADD IF NOT EXISTS {partition_clauses}"
            )

    def _create(self, statement: str) -> bool:
        """Run a ``CREATE`` statement. Return False if another application created it first."""
        try:
            self.spark.sql(statement)
        except AnalysisException as error:
            if "ALREADY_EXISTS" not in (error.getCondition() or ""):
                raise
            return False
        return True


def _build_table_ddl(definition: TableDefinition) -> str:
    """Build the schema, format, partitioning and bucketing clauses for ``CREATE TABLE``."""
    layout = definition.layout
    column_defs = map(column_sql, get_stored_schema(definition))
    partition_cols = (
        [LOAD, quoted(layout.partition_by)] if layout.partition_by else [LOAD]
    )
    clauses = [
        f"({', '.join(column_defs)}, {LOAD} string) USING parquet",
        f"PARTITIONED BY ({', '.join(partition_cols)})",
    ]
    if layout.bucket_by:
        clauses.append(f"CLUSTERED BY ({quoted(layout.bucket_by)})")
        if layout.sort_by:
            clauses.append(
                f"SORTED BY ({', '.join(map(quoted, get_stored_sort_keys(layout)))})"
            )
        clauses.append(f"INTO {layout.buckets} BUCKETS")
    return " ".join(clauses)
