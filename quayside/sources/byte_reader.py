"""Byte-level line reader for files that Spark's text reader cannot read, or cannot read exactly.

Spark's reader infers compression from the file name, supports only UTF-8, ends a record at every
line break, and does not report whether the last line was terminated.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from posixpath import splitext

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from quayside import sizes, storage
from quayside.shipping import ship_library
from quayside.sources.parts import (
    CODECS,
    infer_codec,
    get_source_object_key,
    get_part_line_offset,
)

_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_READ_BYTES = 4 << 20
_UTF8_BOM = "\ufeff".encode()


def list_files(
    reader: DataFrameReader | DataStreamReader, paths: str | list[str]
) -> DataFrame:
    """Return one row per non-empty file. Files are opened only if ``content`` is selected."""
    return reader.format("binaryFile").schema(_LISTING_SCHEMA).load(paths)


@dataclass(frozen=True)
class ByteReader:
    """Reader for lines terminated by LF, CRLF or end of file. Any other CR is treated as data.

    compression: the codec for all files; inferred from each key's extension by default.
    encoding:    the source encoding to transcode to UTF-8; bytes are left unchanged by default.
    record:      a regex matching one record without its terminator, for multiline records.

    Large files are split across tasks by byte range, unless any of these three options applies.
    """

    compression: str | None = None
    encoding: str | None = None
    record: bytes | None = None

    def scan(self, listing: DataFrame, key: Column, is_utf8: Column) -> DataFrame:
        """Read the lines of the listed files, stripping a leading BOM where ``is_utf8`` is true."""
        spark = listing.sparkSession
        file_size = F.col("length")
        ship_library(spark)
        splittable = (infer_codec(key) == "none") & (self == ByteReader())
        split_size = F.when(splittable, sizes.split_bytes(spark)).otherwise(
            file_size + 1
        )
        ranges = listing.select(
            get_source_object_key(key).alias("object_key"),
            get_part_line_offset().alias("part"),
            F.col("_metadata.file_path").alias("uri"),
            is_utf8.alias("is_utf8"),
            split_size.alias("step"),
            F.explode(
                F.sequence(F.lit(0), F.greatest(file_size - 1, F.lit(0)), split_size)
            ).alias("block"),
        )
        position_ddl = "line_no bigint" if self.record else "part bigint, block bigint"
        return (
            ranges.repartition(sizes.get_shuffle_partitions(spark), "uri", "block")
            .mapInArrow(
                self._read_ranges, f"object_key string, {position_ddl}, raw_line binary"
            )
            .withColumn("raw_line", F.col("raw_line").cast("string"))
        )

    def _read_ranges(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            line_offset = row["part"]
            strip_bom = row["is_utf8"] and not (row["part"] or row["block"])
            for records in self._records(
                row["uri"], row["block"], row["step"], strip_bom
            ):
                raw_records = pa.array(records, pa.binary())
                if self.record:
                    line_counts = (
                        pc.count_substring(raw_records, "\n")
                        .to_numpy()
                        .astype(np.int64)
                    )
                    position = {
                        "line_no": line_offset
                        + np.cumsum(line_counts)
                        - line_counts
                        + 1
                    }
                    line_offset += line_counts.sum()
                else:
                    position = {
                        name: np.full(len(raw_records), row[name])
                        for name in ("part", "block")
                    }
                keys = pa.repeat(row["object_key"], len(raw_records))
                yield pa.record_batch(
                    {
                        "object_key": keys,
                        **position,
                        "raw_line": _strip_line_endings(raw_records),
                    }
                )

    def _records(
        self, uri: str, start: int, length: int, strip_bom: bool
    ) -> Iterator[list]:
        """Yield batches of the records that start in the byte range, including terminators."""
        fs, path = storage.get_task_fs_and_path(uri)
        codec = self.compression or CODECS.get(splitext(path)[1])
        # Start one byte early to detect whether a line begins exactly at the start of the range.
        offset = max(start - 1, 0)
        skip_first_line = start > 0
        with fs.open_input_file(path) as stream:
            stream.seek(offset)
            if codec:
                stream = pa.CompressedInputStream(stream, codec.replace("bzip2", "bz2"))
            if self.encoding:
                stream = pa.transcoding_input_stream(stream, self.encoding, "utf-8")
            stop = np.inf if codec or self.encoding else start + length
            head = stream.read(len(_UTF8_BOM))
            if strip_bom and head == _UTF8_BOM:
                head, stop = b"", max(stop - len(_UTF8_BOM), 1)
            for records in self._split(head, stream):
                bounds = np.cumsum([offset, *map(len, records)])
                if records_in_range := records[
                    skip_first_line : np.searchsorted(bounds, stop)
                ]:
                    yield records_in_range
                offset, skip_first_line = bounds[-1], False
                if offset >= stop:
                    return

    def _split(self, remainder: bytes, stream: pa.NativeFile) -> Iterator[list[bytes]]:
        record_or_remainder = re.compile(
            b"(%s\n)|(?s:.+)" % (self.record or rb"[^\n]*+")
        )
        while chunk := stream.read(max(_READ_BYTES, len(remainder))):
            buffer = remainder + chunk
            records = list(filter(None, record_or_remainder.findall(buffer)))
            remainder = buffer[sum(map(len, records)) :]
            if records:
                yield records
        if remainder:
            yield [match[0] for match in record_or_remainder.finditer(remainder)]


def _strip_line_endings(lines: pa.Array) -> pa.Array:
    without_lf = pc.if_else(
        pc.ends_with(lines, "\n"), pc.binary_slice(lines, 0, -1), lines
    )
    return pc.if_else(
        pc.ends_with(lines, "\r\n"), pc.binary_slice(lines, 0, -2), without_lf
    )
