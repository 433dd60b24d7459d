"""Manifests list a batch's objects explicitly, for cases where a prefix would match too many."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from os.path import commonprefix

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside import storage
from quayside.errors import DeclarationError
from quayside.plans.schema import Schema
from quayside.plans.templates import render, run_sql
from quayside.sources import selection
from quayside.sources.byte_reader import list_files
from quayside.sources.files import FileFormat
from quayside.sources.parts import get_source_object_key
from quayside.sources.records import RUN_DATE

_ENTRY_SCHEMA = "url string, mandatory boolean"


@dataclass(frozen=True)
class Manifest:
    """A source that reads the objects listed in the manifest at ``key``.

    When loading a single run date, ``key`` is a template.

    A manifest is either a JSON file of the form ``{"entries": [{"url": "...", "mandatory": true}]}``
    or a folder written by Spark with one such entry per line. Each ``url`` is a key or a full URI
    under ``root``. A missing object is skipped unless its entry is ``mandatory``.
    """

    root: str
    key: str
    format: FileFormat

    def write(self, keys: DataFrame) -> None:
        """Write the manifest from the single column of ``keys``, marking every entry mandatory."""
        entries = keys.toDF("url").withColumn("mandatory", F.lit(True))
        entries.write.json(f"{self.root}/{self.key}")

    def has_landed(self, spark: SparkSession, runs: Sequence[date] = ()) -> bool:
        path = self._path(runs)
        return storage.is_file(spark, path) or storage.is_file(
            spark, f"{path}/_SUCCESS"
        )

    def records(
        self, spark: SparkSession, schema: Schema, runs: Sequence[date] = ()
    ) -> DataFrame:
        if not self.has_landed(spark, runs):
            raise DeclarationError(f"there is no manifest at {self._path(runs)!r}")
        files = self.format.open(
            spark.read, self._landed_paths(spark, self._path(runs)), schema
        )
        scanned_df = self.format.scan(
            files, selection.get_relative_key(spark, self.root)
        )
        records = self.format.records(scanned_df, schema)
        return (
            records.withColumn(RUN_DATE, F.expr(run_sql(runs[0]))) if runs else records
        )

    def _path(self, runs: Sequence[date]) -> str:
        if len(runs) > 1:
            raise DeclarationError(
                "runs with manifests of their own have to be loaded one by one"
            )
        return f"{self.root}/{render(self.key, runs[0]) if runs else self.key}"

    def _entries(self, spark: SparkSession, path: str) -> DataFrame:
        """Return each entry's ``url``, ``mandatory`` and ``key`` (null for an invalid URL)."""
        escaped_path = storage.literal_path(path)
        if storage.is_file(spark, path):
            manifest_df = spark.read.json(
                escaped_path, f"entries array<struct<{_ENTRY_SCHEMA}>>", multiLine=True
            )
            entries = manifest_df.selectExpr("inline(coalesce(entries, array(NULL)))")
        else:
            entries = spark.read.json(escaped_path, _ENTRY_SCHEMA)
        root = storage.qualify_path(spark, self.root) + "/"
        url = F.regexp_replace("url", r"\A(\w+):///", "$1:/")
        key = F.when(url.startswith(root), F.substr(url, F.lit(len(root) + 1)))
        key = key.when(~url.contains(":/"), url)
        return entries.withColumn(
            "key", F.when(~key.rlike(r"(?:\A|/)\.{0,2}(?:/|\z)"), key)
        )

    @storage.scratch_scope()
    def _landed_paths(self, spark: SparkSession, path: str) -> list[str]:
        """Join the entries to a file listing, collecting only the paths to read to the driver."""
        entries = self._entries(spark, path)
        invalid_url_col = F.when(F.col("key").isNull(), F.coalesce("url", F.lit("")))
        invalid_url, *key_bounds = entries.agg(
            F.min(invalid_url_col), F.min("key"), F.max("key")
        ).first()
        if invalid_url is not None:
            raise DeclarationError(
                f"{path} is unreadable, or {invalid_url!r} is no object in {self.root}"
            )
        if None in key_bounds:
            return []

        globs = selection.build_reader_globs(
            spark, f"{self.root}/{commonprefix(key_bounds)}"
        )
        listing = list_files(
            spark.read.options(**selection.RECURSIVE_READ_OPTIONS), globs * 2
        )
        key = get_source_object_key(selection.get_relative_key(spark, self.root)).alias(
            "key"
        )
        joined_df = storage.materialize(
            entries.join(listing.select(key, "path"), "key", "left")
        )
        # Spark omits empty files from the listing, so an unmatched entry may still exist.
        for entry in joined_df.filter("mandatory AND path IS NULL").toLocalIterator():
            if not storage.is_file(spark, f"{self.root}/{entry.key}"):
                raise DeclarationError(
                    f"the mandatory manifest entry {entry.url!r} has not landed"
                )
        paths = (
            joined_df.filter("path IS NOT NULL")
            .select("path")
            .distinct()
            .toArrow()["path"]
        )
        return list(map(storage.literal_path, paths.to_pylist()))
