"""Find and hash records in plain or per-record gzipped WARC files, including corrupt ones."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator
from itertools import batched
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from quayside import storage
from quayside.shipping import ship_library

_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_id": pa.string(),
        "target_uri": pa.string(),
        "intact": pa.bool_(),
        "digest": pa.binary(),
    }
)
_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINE = b"WARC/"
_BLANK_LINE = b"\r\n\r\n"
_RECORD_START = re.compile(re.escape(_GZIP_MAGIC) + b"|" + _VERSION_LINE)
_HEADER_BYTES = 64 << 10
_READ_BYTES = 8 << 10
_WINDOW_BYTES = 4 << 20


def hash_records(
    spark: SparkSession, directory: str, split_bytes: int = 128 << 20
) -> DataFrame:
    """Return one row per WARC record under ``directory``, with the SHA-256 of its stored bytes.

    The columns are ``file`` (relative to the directory), ``offset``, ``length``, ``record_id``,
    ``target_uri``, ``intact`` and ``digest``. A record is intact if its framing is valid and it
    passes its gzip checksum or, when uncompressed, its block digest. Unparseable bytes up to the
    next record produce one non-intact row, so every byte is hashed. Empty files produce no rows.

    Files are read in splits of ``split_bytes``, and records of any size are streamed. Records are
    not deduplicated, missing headers are null, and the result is empty if there are no files.
    """
    ship_library(spark)
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files_df = reader.load(storage.literal_path(directory))
    last_byte = F.greatest(F.col("length") - 1, F.lit(0))
    split_offsets = F.sequence(F.lit(0).cast("long"), last_byte, F.lit(split_bytes))
    splits_df = files_df.select(
        "_metadata.file_path", F.explode(split_offsets).alias("start")
    )
    num_tasks = (files_df.agg(F.sum("length")).first()[0] or 0) // split_bytes
    root_uri = storage.uri(spark, directory)

    def scan_splits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        root = storage.get_task_fs_and_path(root_uri)[1].rstrip("/")
        for split in (row for batch in batches for row in batch.to_pylist()):
            file_system, path = storage.get_task_fs_and_path(split["file_path"])
            with file_system.open_input_file(path) as file:
                records = Scanner(file).records(
                    split["start"], split["start"] + split_bytes
                )
                rows = (
                    {"file": path[len(root) + 1 :], **record._asdict()}
                    for record in records
                )
                for chunk in batched(rows, 4_096):
                    yield pa.RecordBatch.from_pylist(list(chunk), _RECORD_SCHEMA)

    repartitioned_df = splits_df.repartition(
        max(num_tasks, spark.sparkContext.defaultParallelism)
    )
    return repartitioned_df.mapInArrow(scan_splits, from_arrow_schema(_RECORD_SCHEMA))


class Record(NamedTuple):
    offset: int
    length: int
    record_id: str | None
    target_uri: str | None
    intact: bool
    digest: bytes


class _Frame(NamedTuple):
    end: int
    headers: dict[str, str]
    intact: bool


class Scanner:
    """Scans a single WARC file using a bounded read buffer."""

    def __init__(self, file: pa.NativeFile):
        self._file, self._size = file, file.size()
        self._window, self._window_start = b"", 0

    def records(self, start: int, stop: int) -> Iterator[Record]:
        """Yield records starting in ``[start, stop)``, and any unparseable ranges after them."""
        offset = self._next_record(start) if start else 0
        while offset < self._size:
            frame = self._frame(offset)
            if frame and offset >= stop:
                return
            end, headers, intact = frame or _Frame(
                self._next_record(offset + 1), {}, False
            )
            id_and_uri = headers.get("warc-record-id"), headers.get("warc-target-uri")
            yield Record(
                offset,
                end - offset,
                *id_and_uri,
                intact,
                self._hash("sha256", offset, end),
            )
            offset = end

    def _next_record(self, offset: int) -> int:
        for start in range(offset, self._size, _READ_BYTES):
            for match in _RECORD_START.finditer(self._read(start, _READ_BYTES + 4)):
                if self._frame(start + match.start()):
                    return start + match.start()
        return self._size

    def _frame(self, offset: int) -> _Frame | None:
        is_gzipped = self._read(offset, len(_GZIP_MAGIC)) == _GZIP_MAGIC
        return self._gzip_member(offset) if is_gzipped else self._plain_record(offset)

    def _gzip_member(self, offset: int) -> _Frame | None:
        decompressor = zlib.decompressobj(wbits=31)
        head = b""
        while not decompressor.eof:
            if not (compressed := self._read(offset, _READ_BYTES)):
                return None
            offset += len(compressed)
            try:
                head += decompressor.decompress(compressed)[: _HEADER_BYTES - len(head)]
            except zlib.error:
                return None
        headers = _parse_headers(head)
        return (
            _Frame(offset - len(decompressor.unused_data), headers, True)
            if headers
            else None
        )

    def _plain_record(self, offset: int) -> _Frame | None:
        head = self._read(offset, _HEADER_BYTES)
        if not (headers := _parse_headers(head)):
            return None
        block_start = offset + head.index(_BLANK_LINE) + len(_BLANK_LINE)
        block_end = block_start + int(headers["content-length"])
        if self._read(block_end, len(_BLANK_LINE)) != _BLANK_LINE:
            return None
        algorithm, _, expected_digest = (
            headers.get("warc-block-digest", "").lower().partition(":")
        )
        intact = True
        if algorithm in ("md5", "sha1", "sha256", "sha512"):
            digest = self._hash(algorithm, block_start, block_end)
            encoded_digests = digest.hex(), base64.b32encode(
                digest
            ).decode().lower().rstrip("=")
            intact = expected_digest.rstrip("=") in encoded_digests
        return _Frame(block_end + len(_BLANK_LINE), headers, intact)

    def _hash(self, algorithm: str, start: int, end: int) -> bytes:
        hasher = hashlib.new(algorithm)
        for offset in range(start, end, _WINDOW_BYTES):
            hasher.update(self._read(offset, min(_WINDOW_BYTES, end - offset)))
        return hasher.digest()

    def _read(self, offset: int, size: int) -> bytes:
        if (size := min(size, self._size - offset)) <= 0:
            return b""
        if not 0 <= offset - self._window_start <= len(self._window) - size:
            self._window_start = offset
            self._window = self._file.read_at(
                min(_WINDOW_BYTES, self._size - offset), offset
            )
        return self._window[
            offset - self._window_start : offset - self._window_start + size
        ]


def _parse_headers(head: bytes) -> dict[str, str] | None:
    """Parse the WARC header fields, or return None if ``head`` does not start a record."""
    header_bytes, blank_line, _ = head.partition(_BLANK_LINE)
    if not (blank_line and header_bytes.startswith(_VERSION_LINE)):
        return None
    fields = (
        line.partition(":")
        for line in header_bytes.decode(errors="replace").split("\r\n")[1:]
    )
    headers = {name.lower(): value.strip() for name, _, value in fields}
    return (
        headers
        if re.fullmatch("[0-9]{1,18}", headers.get("content-length", ""))
        else None
    )
