"""File and DataFrame sources for a load."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from quayside import storage
from quayside.errors import DeclarationError
from quayside.names import column, to_sql_literal
from quayside.plans.definition import coerce_to_tuple
from quayside.plans.schema import Schema
from quayside.plans.templates import render, run_sql
from quayside.sources import selection
from quayside.sources.columnar import Columnar
from quayside.sources.lines import LineFormat
from quayside.sources.records import POSITION, RUN_DATE, make_position

FileFormat = LineFormat | Columnar

# By default, file streams ignore files a week older than the newest. Accept all late arrivals.
_NO_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}


@dataclass(frozen=True)
class Files:
    """A source that recursively reads the objects under ``root`` whose key starts with ``prefix``.

    The prefix is literal and case-sensitive, and need not end at a folder boundary. When loading
    by run date it is a template, such as ``tickets/{ds}``. Objects whose base name starts with
    ``_`` or ``.`` are skipped as incomplete. Folders are skipped only if listed in
    ``skip_folders``; add ``_temporary`` if a Hadoop committer writes directly to the landing area.
    """

    root: str
    prefix: str
    format: FileFormat
    skip_folders: str | Sequence[str] = ()

    def __post_init__(self):
        folder_names = coerce_to_tuple(self.skip_folders, str, "skip_folders")
        object.__setattr__(self, "skip_folders", folder_names)

    def has_landed(self, spark: SparkSession, runs: Sequence[date] = ()) -> bool:
        root = storage.qualify_path(spark, self.root)
        return any(
            not set(path.removeprefix(root).split("/")[:-1]).intersection(
                self.skip_folders
            )
            for prefix in self._prefixes(runs)
            for path in selection.iter_visible_files(spark, self._start(prefix))
        )

    def scan(
        self,
        spark: SparkSession,
        schema: Schema | None = None,
        runs: Sequence[date] = (),
    ) -> DataFrame:
        """Read the lines or rows of the matching objects. Nothing outside the prefix is opened."""
        path_prefixes = map(self._start, self._prefixes(runs))
        paths = [
            path
            for prefix in path_prefixes
            for path in selection.build_reader_globs(spark, prefix)
        ]
        # Spark logs a stack trace for a single glob, so pass it twice. Files are still read once.
        return self._read(
            spark, spark.read, paths * 2 if len(paths) == 1 else paths, schema
        )

    def stream(
        self, spark: SparkSession, schema: Schema, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read objects as they land. This is the streaming equivalent of ``scan``."""
        reader = spark.readStream.options(**_NO_AGE_LIMIT_OPTIONS)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        glob = selection.build_stream_glob(spark, self._start(self.prefix))
        return self._read(spark, reader, glob, schema)

    def records(
        self, spark: SparkSession, schema: Schema, runs: Sequence[date] = ()
    ) -> DataFrame:
        records = self.format.records(self.scan(spark, schema, runs), schema)
        if not runs:
            return records
        prefixes = self._prefixes(runs)
        map_entries = (
            f"{to_sql_literal(p)}, {run_sql(run)}"
            for p, run in zip(prefixes, runs, strict=True)
        )
        run_by_prefix = f"map({', '.join(map_entries)})"
        prefix_lengths = set(map(len, prefixes))
        lookups = (
            F.expr(f"{run_by_prefix}[left({POSITION}.object_key, {length})]")
            for length in prefix_lengths
        )
        return records.withColumn(RUN_DATE, F.coalesce(*lookups))

    def _read(
        self,
        spark: SparkSession,
        reader: DataFrameReader | DataStreamReader,
        paths: str | list[str],
        schema: Schema | None,
    ) -> DataFrame:
        key = selection.get_relative_key(spark, self.root)
        df = self.format.open(
            reader.options(**selection.RECURSIVE_READ_OPTIONS), paths, schema
        )
        for name in self.skip_folders:
            df = df.filter(~F.concat(F.lit("/"), key).contains(f"/{name}/"))
        return self.format.scan(df, key)

    def _prefixes(self, runs: Sequence[date]) -> list[str]:
        prefixes = [render(self.prefix, run) for run in runs] or [self.prefix]
        if any(
            current.startswith(previous)
            for previous, current in pairwise(sorted(prefixes))
        ):
            raise DeclarationError(
                f"the prefix {self.prefix!r} gives several runs the same files"
            )
        return prefixes

    def _start(self, prefix: str) -> str:
        return f"{self.root.rstrip('/')}/{prefix}"


@dataclass(frozen=True)
class CombinedFiles:
    """A union of several file sources, each with its own format, loaded as one batch."""

    parts: Sequence[Files]

    def has_landed(self, spark: SparkSession, runs: Sequence[date] = ()) -> bool:
        return any(source.has_landed(spark, runs) for source in self.parts)

    def records(
        self, spark: SparkSession, schema: Schema, runs: Sequence[date] = ()
    ) -> DataFrame:
        sources = [
            source for source in self.parts if source.has_landed(spark, runs)
        ] or self.parts[:1]
        if len({isinstance(source.format, Columnar) for source in sources}) > 1:
            raise DeclarationError(
                "one batch cannot mix text files with columnar files"
            )
        return reduce(
            DataFrame.unionByName,
            (source.records(spark, schema, runs) for source in sources),
        )


@dataclass(frozen=True)
class Frame:
    """A source backed by an existing DataFrame of rows, or of raw lines if given a line format."""

    rows: DataFrame
    format: FileFormat = Columnar()

    @classmethod
    def numbered(cls, df: DataFrame, source_name: str, row_number_col: str) -> "Frame":
        """Create a source whose rejects are identified by ``source_name`` and ``row_number_col``."""
        return cls(
            df.withColumn(
                POSITION, make_position(F.lit(source_name), column(row_number_col))
            )
        )

    def has_landed(self, spark: SparkSession, runs: Sequence[date] = ()) -> bool:
        return True

    def records(
        self, spark: SparkSession, schema: Schema, runs: Sequence[date] = ()
    ) -> DataFrame:
        if runs:
            raise DeclarationError("only files can be selected by run date")
        return self.format.records(self.rows, schema)
