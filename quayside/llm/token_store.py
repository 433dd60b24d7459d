"""Sharded storage for token ids, with each document compressed separately using a shared dictionary.

Short documents compress poorly on their own. A Zstandard dictionary, trained once on serialised id
arrays, compensates for this while still allowing any document to be read with a single seek.

A store directory contains:

- ``dictionary.zdict``: the compression dictionary;
- ``shards/*.ids``: one checksummed frame for each document in ascending ``doc_id`` order, then an
  index of ``INDEX_ENTRY`` records, then the dictionary's SHA-256, the record count and ``MAGIC``;
- ``manifest``: a Parquet table listing the shards in order.

Each task attempt writes to unique file names, and a shard is only committed once the manifest lists
it. Failed or duplicate task attempts are therefore safe, and no atomic rename is required.
"""

import hashlib
import struct
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside import sizes, storage
from quayside.errors import QuaysideError
from quayside.llm.tasks import sample_by_hash, iter_chunk_slices, sanitize_text
from quayside.llm.tokens import ENCODING_CHUNK_BYTES, ID_TYPE, encoder_of, tokenize
from quayside.shipping import ship_library

MAGIC = b"QSIDS\x00\x00\x01"
INDEX_ENTRY = np.dtype(
    [
        ("doc_id", "<i8"),
        ("has_id", "?"),
        ("offset", "<i8"),
        ("size", "<u4"),
        ("n_tokens", "<u4"),
    ]
)
_FOOTER = struct.Struct("<32sq8s")
_SHARD_SCHEMA = (
    "task int, number int, file string, first_doc_id long, last_doc_id long, "
    "n_docs long, n_tokens long"
)
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"
_MAX_SAMPLE_BYTES = 16 << 10
_BATCH_TOKENS = 1 << 21


class CorruptStoreError(QuaysideError):
    """Raised when a shard has an invalid footer or does not match the store's dictionary."""


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    *,
    dictionary_bytes: int = 64 << 10,
    dictionary_documents: int = 2_000,
    shard_bytes: int = 256 << 20,
    level: int = 3,
) -> "TokenStore":
    """Tokenize each ``text``, append ``end_id``, and write a new store at ``path``.

    The dictionary is trained on the short documents in a sample of ``dictionary_documents``, and is
    empty if there are too few to train on. A null or empty text is stored as just ``end_id``, and
    long texts are not truncated. Duplicate rows are preserved. The order of rows that share an id
    depends only on their texts, and null ids sort first. Empty input produces a store with no
    shards. Other columns are ignored.
    """
    spark = docs.sparkSession
    ship_library(spark)
    texts_df = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    store = TokenStore(spark, storage.qualify_path(spark, path))
    samples = _collect_short_samples(
        texts_df, tokenizer_path, end_id, dictionary_documents
    )
    dictionary = _train_dictionary(samples, dictionary_bytes, level)
    storage.write_bytes(spark, f"{store.path}/dictionary.zdict", dictionary)
    storage.make_folder(spark, f"{store.path}/shards")

    writer = _ShardWriter(
        store.uri, tokenizer_path, end_id, dictionary, level, shard_bytes
    )
    shards_df = _sort_globally(texts_df).mapInArrow(writer.write, _SHARD_SCHEMA)
    shard_window = Window.orderBy("task", "number")
    shards_df.select(
        F.row_number().over(shard_window).alias("shard"),
        *shards_df.drop("task", "number").columns,
        (F.sum("n_tokens").over(shard_window) - F.col("n_tokens")).alias("start"),
        F.lit(hashlib.sha256(dictionary).hexdigest()).alias("dictionary_sha256"),
    ).write.parquet(f"{store.path}/manifest")
    return store


@dataclass(frozen=True)
class TokenStore:
    spark: SparkSession
    path: str

    @property
    def uri(self) -> str:
        return storage.uri(self.spark, self.path)

    def manifest(self) -> DataFrame:
        return self.spark.read.parquet(storage.literal_path(f"{self.path}/manifest"))

    def read(self) -> DataFrame:
        """Read documents as ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``."""
        ship_library(self.spark)
        shards_df = self.manifest().select("file", "start")
        partitioned_df = shards_df.repartition(max(shards_df.count(), 1))
        return partitioned_df.mapInArrow(
            partial(_read_shards, self.uri), _DOCUMENT_SCHEMA
        )

    def document(self, doc_id: int) -> np.ndarray:
        """Look up a document's token ids, reading one shard index and one frame.

        Raises ``KeyError`` if ``doc_id`` is not in the store.
        """
        in_id_range = F.lit(doc_id).between(F.col("first_doc_id"), F.col("last_doc_id"))
        for row in self.manifest().filter(in_id_range).orderBy("shard").take(1):
            with _Shard(self.uri, row.file) as shard:
                matches = shard.index[
                    (shard.index["doc_id"] == doc_id) & shard.index["has_id"]
                ]
                if len(matches):
                    return np.frombuffer(shard.documents(matches[:1])[0], ID_TYPE)
        raise KeyError(doc_id)


def _sort_globally(texts_df: DataFrame) -> DataFrame:
    """Range-partition and sort. Rows that share an id, even exact duplicates, may span partitions."""
    keyed_df = texts_df.withColumns(
        {"text_hash": F.xxhash64("text"), "origin": F.spark_partition_id()}
    )
    n_partitions = sizes.get_shuffle_partitions(texts_df.sparkSession)
    partitioned_df = keyed_df.repartitionByRange(
        n_partitions, "doc_id", "text_hash", "origin"
    )
    return partitioned_df.sortWithinPartitions("doc_id", "text_hash", "text").select(
        "doc_id", "text"
    )


def _collect_short_samples(
    texts_df: DataFrame, tokenizer_path: str, end_id: int, count: int
) -> list[bytes]:
    sampled_ids_df = F.broadcast(
        sample_by_hash(texts_df.select("doc_id"), count, seed=0)
    )
    short_texts_df = texts_df.join(sampled_ids_df, "doc_id", "left_semi").filter(
        F.octet_length("text") <= _MAX_SAMPLE_BYTES
    )
    samples_df = tokenize(
        short_texts_df.orderBy("doc_id", "text").limit(count), tokenizer_path, end_id
    )
    return samples_df.toArrow()["ids"].to_pylist()


def _train_dictionary(samples: list[bytes], size: int, level: int) -> bytes:
    try:
        return zstandard.train_dictionary(
            size, samples, k=256, d=8, level=level
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


@dataclass(frozen=True)
class _ShardWriter:
    """Tokenizes a partition's texts and writes them to shard files, preserving row order."""

    store_uri: str
    tokenizer_path: str
    end_id: int
    dictionary: bytes
    level: int
    shard_bytes: int

    def write(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = storage.get_task_fs_and_path(self.store_uri)
        partition_id = TaskContext.get().partitionId()
        frames = self._frames(batches)
        shard_idx = 0
        while first := next(frames, None):
            name = f"shards/{partition_id:06}-{shard_idx:04}-{uuid.uuid4().hex}.ids"
            with fs.open_output_stream(f"{root}/{name}", buffer_size=1 << 20) as stream:
                index = self._write_shard(stream, first, frames)
            doc_ids = index["doc_id"][index["has_id"]].tolist() or [None]
            shard_stats = (
                doc_ids[0],
                doc_ids[-1],
                len(index),
                int(index["n_tokens"].sum()),
            )
            yield pa.record_batch(
                [
                    pa.array([partition_id], pa.int32()),
                    pa.array([shard_idx], pa.int32()),
                    pa.array([name]),
                ]
                + [pa.array([stat], pa.int64()) for stat in shard_stats],
                names=[field.split()[0] for field in _SHARD_SCHEMA.split(", ")],
            )
            shard_idx += 1

    def _frames(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[int | None, int, bytes]]:
        dictionary = zstandard.ZstdCompressionDict(self.dictionary)
        compressor = zstandard.ZstdCompressor(
            self.level, dictionary, write_checksum=True, write_dict_id=False
        )
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"], ENCODING_CHUNK_BYTES):
                encoded = encoder_of(self.tokenizer_path).encode(
                    batch["text"][chunk], self.end_id
                )
                doc_ids = batch["doc_id"][chunk].to_pylist()
                for doc_id, token_bytes in zip(
                    doc_ids, encoded.to_pylist(), strict=True
                ):
                    yield doc_id, len(
                        token_bytes
                    ) // ID_TYPE.itemsize, compressor.compress(token_bytes)

    def _write_shard(
        self, stream: pa.NativeFile, first: tuple, rest: Iterator
    ) -> np.ndarray:
        entries, offset, document = [], 0, first
        while document:
            doc_id, n_tokens, frame = document
            entries.append(
                (doc_id or 0, doc_id is not None, offset, len(frame), n_tokens)
            )
            offset += stream.write(frame)
            has_capacity = (
                offset + len(entries) * INDEX_ENTRY.itemsize < self.shard_bytes
            )
            document = next(rest, None) if has_capacity else None
        index = np.array(entries, INDEX_ENTRY)
        stream.write(index.tobytes())
        stream.write(
            _FOOTER.pack(hashlib.sha256(self.dictionary).digest(), len(index), MAGIC)
        )
        return index


class _Shard:
    """An open shard file, validated against the store's dictionary."""

    def __init__(self, store_uri: str, name: str):
        fs, root = storage.get_task_fs_and_path(store_uri)
        with fs.open_input_file(f"{root}/dictionary.zdict") as stream:
            dictionary = stream.read()
        self._decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(dictionary)
        )
        self._file = fs.open_input_file(f"{root}/{name}")
        index_end = max(self._file.size() - _FOOTER.size, 0)
        footer = self._file.read_at(_FOOTER.size, index_end).ljust(_FOOTER.size)
        digest, count, magic = _FOOTER.unpack(footer)
        if (magic, digest) != (MAGIC, hashlib.sha256(dictionary).digest()):
            self._file.close()
            raise CorruptStoreError(
                f"{name} is cut short or was written with another dictionary"
            )
        size = count * INDEX_ENTRY.itemsize
        self.index = np.frombuffer(
            self._file.read_at(size, index_end - size), INDEX_ENTRY
        )

    def documents(self, entries: np.ndarray) -> list[bytes]:
        """Return the serialised token ids for contiguous index entries, using a single read."""
        base_offset = int(entries["offset"][0])
        compressed = memoryview(
            self._file.read_at(int(entries["size"].sum()), base_offset)
        )
        spans = zip(
            (entries["offset"] - base_offset).tolist(),
            entries["size"].tolist(),
            strict=True,
        )
        return [
            self._decompressor.decompress(compressed[start : start + size])
            for start, size in spans
        ]

    def __enter__(self) -> "_Shard":
        return self

    def __exit__(self, *exc_info) -> None:
        self._file.close()


def _read_shards(
    store_uri: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for row in (row for batch in batches for row in batch.to_pylist()):
        with _Shard(store_uri, row["file"]) as shard:
            n_tokens = shard.index["n_tokens"].astype(np.int64)
            starts = row["start"] + np.cumsum(n_tokens) - n_tokens
            split_points = np.flatnonzero(np.diff(starts // _BATCH_TOKENS)) + 1
            for entry_idx in np.split(np.arange(len(starts)), split_points):
                entries = shard.index[entry_idx]
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(
                            entries["doc_id"].copy(), mask=~entries["has_id"]
                        ),
                        "start": starts[entry_idx],
                        "n_tokens": n_tokens[entry_idx],
                        "ids": pa.array(shard.documents(entries), pa.binary()),
                    }
                )
