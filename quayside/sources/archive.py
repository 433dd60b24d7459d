"""Line archives: tables that store objects as one row per line and can be restored to files."""

from collections.abc import Callable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from posixpath import splitext

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside import storage
from quayside.sources.parts import CODECS, PART_MARKER

Batches = Iterator[pa.RecordBatch]


def restore_objects(
    lines_df: DataFrame, root: str, lines_per_part: int = 100_000
) -> None:
    """Restore the objects archived in ``lines_df`` as files under ``root``.

    Each row has ``object_key``, ``line_no``, and either ``raw_line`` (text) or ``raw_bytes``
    (including the line terminator). Each file has a single writer, so large objects are split into
    ``parts`` to spread them across tasks. A gap in line numbers also starts a new part, so missing
    lines are never filled in.
    """
    spark = lines_df.sparkSession
    is_text = "raw_line" in lines_df.columns
    storage.make_folder(spark, root)
    line_bytes = (
        F.concat("raw_line", F.lit("\n")).cast("binary")
        if is_text
        else F.col("raw_bytes")
    )
    part_index = F.expr(f"greatest(line_no - 1, 0) DIV {lines_per_part}")
    (
        lines_df.select(
            "object_key",
            part_index.alias("part"),
            "line_no",
            line_bytes.alias("stored"),
        )
        .repartition("object_key", "part")
        .sortWithinPartitions("object_key", "line_no")
        .mapInArrow(_make_file_writer(storage.uri(spark, root), is_text), "key string")
        .write.format("noop")
        .mode("append")
        .save()
    )


def _make_file_writer(root: str, is_text: bool) -> Callable[[Batches], Batches]:
    """Build a ``mapInArrow`` function that writes sorted lines to one file per part.

    Spark's built-in writers do not allow custom file names. Each file is written to a hidden
    temporary path and then renamed, so readers never see a partial file. Existing files are
    skipped, which makes task retries idempotent. The functions are nested so that executors do
    not need this package installed.
    """
    codecs = {
        extension: codec.replace("bzip2", "bz2") for extension, codec in CODECS.items()
    }
    bom = "\ufeff".encode()

    def write_partition(batches: Batches) -> Batches:
        fs, base_path = FileSystem.from_uri(root)
        for key, chunks in groupby(iter_file_chunks(batches), key=itemgetter(0)):
            if {"", ".", ".."} & set(key.split("/")):
                raise ValueError(
                    f"the object key {key!r} is not a path inside the landing area"
                )
            if fs.get_file_info(f"{base_path}/{key}").is_file:
                continue
            folder, _, name = f"{base_path}/{key}".rpartition("/")
            temp_path = f"{folder}/.{name}.{TaskContext.get().taskAttemptId()}"
            fs.create_dir(folder)
            with fs.open_output_stream(
                temp_path, codecs.get(splitext(name)[1])
            ) as stream:
                for index, (_, chunk) in enumerate(chunks):
                    # Readers strip a leading BOM, so write an extra one to preserve the line's own.
                    if is_text and index == 0 and chunk[0].as_py().startswith(bom):
                        stream.write(bom)
                    line_list = pa.ListArray.from_arrays(
                        [0, len(chunk)], chunk.cast(pa.binary())
                    )
                    stream.write(pc.binary_join(line_list, b"")[0].as_buffer())
            fs.move(temp_path, f"{folder}/{name}")
            yield pa.record_batch({"key": [key]})

    def iter_file_chunks(batches: Batches) -> Iterator[tuple[str, pa.Array]]:
        expected_next = file_key = None
        for batch in batches:
            key_ids = batch["object_key"].dictionary_encode().indices.to_numpy()
            parts = batch["part"].to_numpy()
            line_nos = batch["line_no"].to_numpy()
            boundaries = (
                np.flatnonzero(
                    np.diff(key_ids) | np.diff(parts) | np.diff(line_nos) - 1
                )
                + 1
            )
            for start, end in pairwise([0, *boundaries, len(batch)]):
                key = batch["object_key"][start].as_py()
                if (key, parts[start], line_nos[start]) != expected_next:
                    file_key = build_part_key(key, line_nos[start] - 1)
                expected_next = key, parts[start], line_nos[end - 1] + 1
                yield file_key, batch["stored"][start:end]

    def build_part_key(key: str, line_offset: int) -> str:
        extension = next(
            (extension for extension in codecs if key.endswith(extension)), ""
        )
        return f"{key}{PART_MARKER}{line_offset}{extension}" if line_offset else key

    return write_partition
