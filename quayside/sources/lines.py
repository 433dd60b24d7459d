"""Shared logic for line-based formats: scanning files and skipping headers and blank lines."""

import codecs
from abc import ABC, abstractmethod
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from quayside import sizes
from quayside.errors import DeclarationError
from quayside.functions.strings import is_not_blank
from quayside.plans.definition import choice
from quayside.plans.schema import Schema
from quayside.sources.byte_reader import ByteReader, list_files
from quayside.sources.parts import CODECS, get_source_object_key, get_part_line_offset
from quayside.sources.records import (
    REJECT_REASON,
    MALFORMED,
    POSITION,
    RAW,
    SKIPPED,
    field_name,
    make_position,
)

WELL_FORMED = "well_formed"
UTF8 = "utf-8"

_MIN_TASK_BYTES = 512 << 10


def encoding_name(encoding: str) -> str:
    """Return the canonical name of an encoding."""
    try:
        return codecs.lookup(encoding).name
    except (LookupError, TypeError) as error:
        raise DeclarationError(f"{encoding!r} is not an encoding") from error


class LineFormat(ABC):
    """Base class for text formats with one record per line.

    By default, files are UTF-8 and compression is inferred from each key's extension.

    A DataFrame of lines has ``object_key`` and ``raw_line``, plus either ``line_no`` or, when it
    comes directly from ``scan``, the ``part`` and the offset of the ``block`` the line starts in.
    """

    header_lines: int = 0
    line_end: str | None = None
    skip_blank_lines: bool = True
    compression: str | None = None
    encoding: str = UTF8

    @abstractmethod
    def split(self, lines: DataFrame, schema: Schema) -> DataFrame:
        """Add a string column for each declared field, and the ``WELL_FORMED`` flag."""

    def byte_reader(self) -> ByteReader | None:
        """Return a ``ByteReader`` for the files, or ``None`` if Spark's text reader suffices."""
        encoding = encoding_name(self.encoding)
        if encoding == UTF8 and not self.compression:
            return None
        codec = self.compression and choice(
            self.compression, list(CODECS.values()), "compression"
        )
        return ByteReader(codec, None if encoding == UTF8 else encoding)

    def open(
        self,
        reader: DataFrameReader | DataStreamReader,
        paths: str | list[str],
        schema: Schema | None,
    ) -> DataFrame:
        """Load ``paths`` as text, or as a file listing for ``ByteReader``, with ``_metadata``."""
        if not self.byte_reader():
            return reader.text(paths, lineSep=self.line_end)
        if self.line_end:
            raise DeclarationError(
                "line_end does not go with a declared compression or encoding"
            )
        return list_files(reader, paths)

    def scan(self, files: DataFrame, key: Column) -> DataFrame:
        """Read lines from the result of ``open``, identifying each file by ``key``."""
        if reader := self.byte_reader():
            return reader.scan(files, key, is_utf8=F.lit(True))
        return files.select(
            get_source_object_key(key).alias("object_key"),
            get_part_line_offset().alias("part"),
            F.col("_metadata.file_block_start").alias("block"),
            F.col("value").alias("raw_line"),
        )

    def marked(self, lines: DataFrame) -> DataFrame:
        """Add ``POSITION`` and ``is_record``, which is false for headers and skipped blank lines."""
        key, part, block = map(F.col, ("object_key", "part", "block"))
        is_record = (
            is_not_blank(F.col("raw_line")) if self.skip_blank_lines else F.lit(True)
        )
        if "line_no" in lines.columns:
            position = make_position(key, F.col("line_no"))
            if self.header_lines:
                is_record &= F.col("line_no") > self.header_lines
        else:
            lines = lines if self.byte_reader() else _coalesce_small_files(lines)
            position = make_position(key, F.monotonically_increasing_id(), part, block)
            if self.header_lines:
                is_leading_line = _is_in_first_n_of_run(
                    F.xxhash64(key, part, block), self.header_lines
                )
                is_record &= ~(is_leading_line & (part == 0) & (block == 0))
        return lines.select(
            key, "raw_line", position.alias(POSITION), is_record.alias("is_record")
        )

    def records(self, lines: DataFrame, schema: Schema) -> DataFrame:
        return self.split(self.marked(lines), schema).selectExpr(
            *(field_name(index) for index in range(len(schema))),
            POSITION,
            f"raw_line AS {RAW}",
            f"""CASE WHEN NOT is_record THEN '{SKIPPED}'
                     WHEN NOT ({WELL_FORMED} AND is_valid_utf8(raw_line)) THEN '{MALFORMED}'
                END AS {REJECT_REASON}""",
        )


def _coalesce_small_files(lines: DataFrame) -> DataFrame:
    """Coalesce the partitions of a small batch to avoid writing many small output files."""
    size_bytes = sizes.estimate_size_bytes(lines)
    if size_bytes > sizes.split_bytes(lines.sparkSession):
        return lines
    return lines.coalesce(size_bytes // _MIN_TASK_BYTES + 1)


def _is_in_first_n_of_run(value: Column, n: int) -> Column:
    """Flag the first ``n`` rows of each run of consecutive equal values, in scan order.

    Spark's text reader does not number lines, and a window function would shuffle every line to
    find the headers. This UDF transfers only eight bytes per line out of the JVM.
    """

    @F.arrow_udf("boolean")
    def flag_leading_rows(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        last_value, run_length = None, 0
        for batch in batches:
            values = batch.to_numpy()
            indices = np.arange(len(values))
            is_run_start = np.r_[values[0] != last_value, values[1:] != values[:-1]]
            index_in_run = indices - np.maximum.accumulate(
                np.where(is_run_start, indices, -run_length)
            )
            last_value = values[-1]
            run_length = index_in_run[-1] + 1
            yield pa.array(index_in_run < n)

    return flag_leading_rows.asNondeterministic()(value)
