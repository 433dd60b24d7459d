"""Shared helpers that corpus operators use to pass rows to Python tasks."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.shipping import ship_library

CHUNK_BYTES = 1 << 20
_CHUNK_ROWS = 1 << 13


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def iter_chunk_slices(
    values: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield slices of about ``chunk_bytes`` each, to bound task memory regardless of batch size.

    A string longer than ``chunk_bytes`` gets its own chunk and is never split.
    """
    end_offsets = np.cumsum(pc.binary_length(values).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(values):
        start_offset = end_offsets[start - 1] if start else 0
        stop_by_size = int(
            np.searchsorted(end_offsets, start_offset + chunk_bytes, side="right")
        )
        stop = min(max(stop_by_size, start + 1), start + _CHUNK_ROWS)
        yield slice(start, stop)
        start = stop
        # Arrow's pool would otherwise retain freed memory, leaving it unavailable to NumPy or the JVM.
        pa.default_memory_pool().release_unused()


def map_texts(
    function: Callable[[pa.Array], pa.Array],
    text: Column | str,
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``function`` to chunks of full texts as an Arrow UDF that returns one value per text."""
    ship_library(SparkSession.active())

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from (
                function(texts[chunk])
                for chunk in iter_chunk_slices(texts, chunk_bytes)
            )

    # Mark the UDF nondeterministic so that Spark does not re-evaluate it for each filter on its result.
    return F.arrow_udf(apply, return_type).asNondeterministic()(sanitize_text(text))


def sample_by_hash(df: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample up to ``size`` rows by a hash of their values, independently of partitioning."""
    row_hash = F.xxhash64(F.lit(seed), *df.columns)
    fraction = (2 * size + 100) / max(df.count(), 1)
    candidates_df = (
        df if fraction >= 1 else df.filter(row_hash < int((2 * fraction - 1) * 2**63))
    )
    return candidates_df.orderBy(row_hash).limit(size)
