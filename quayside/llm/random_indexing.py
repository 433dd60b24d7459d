"""Word vectors by random indexing (Kanerva, Kristofersson and Holst, 2000).

Every word has a sparse random index vector. Its context vector is the sum of the index vectors of
its adjacent words across the corpus. Words are hashed into a fixed number of buckets, so the size
of the vector table is independent of the size of the corpus.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.tasks import iter_chunk_slices, sanitize_text
from quayside.llm.words import Words, offsets_to_segment_ids
from quayside.shipping import ship_library

_NONZEROS = 4
_WORDS_PER_BATCH = 4_096


def learn_word_vectors(
    docs: DataFrame, buckets: int, dimensions: int, seed: int
) -> np.ndarray:
    """Learn a unit vector for each bucket from adjacent-word co-occurrences in ``text``.

    Each task pre-aggregates its texts, so it shuffles at most one row per bucket regardless of word
    frequency. The sums are integers, which makes them independent of partitioning. A word's own
    index vector is added to its context vector to distinguish words that have similar contexts.
    """
    ship_library(docs.sparkSession)
    dim_columns = [f"d{dimension}" for dimension in range(dimensions)]
    schema = ", ".join(f"{name} long" for name in ["bucket", *dim_columns])
    sums = (
        docs.select(sanitize_text().alias("text"))
        .mapInArrow(partial(_sum_contexts, buckets, dim_columns, seed), schema)
        .groupBy("bucket")
        .agg(*(F.sum(name).cast("float").alias(name) for name in dim_columns))
        .toArrow()
    )
    context_vectors, index_vectors = np.zeros((2, buckets, dimensions), np.float32)
    context_vectors[sums["bucket"].to_numpy()] = np.column_stack(
        [sums[name] for name in dim_columns]
    )
    for positions, signs in zip(
        *build_index_vectors(buckets, dimensions, seed), strict=True
    ):
        index_vectors[np.arange(buckets), positions] += signs
    return _l2_normalize(_l2_normalize(index_vectors) + _l2_normalize(context_vectors))


def build_index_vectors(
    buckets: int, dimensions: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and signs of each bucket's non-zeros, one per block of dimensions."""
    rng = np.random.default_rng(seed)
    block_size = dimensions // _NONZEROS
    positions = rng.integers(block_size, size=(_NONZEROS, buckets))
    positions += block_size * np.arange(_NONZEROS)[:, None]
    return positions, rng.choice([-1, 1], size=positions.shape)


def hash_words_to_buckets(
    texts: pa.Array, buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bucket of each lower-cased word or punctuation run, and each text's offsets."""
    words = Words.of(pc.ascii_lower(texts), split_marks=True)
    high_bits = words.hashes() >> np.uint64(32)
    return (high_bits * np.uint64(buckets) >> np.uint64(32)).view(
        np.int64
    ), words.bounds


def pool_word_vectors(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Return each text's mean word vector, its L2 norm, and the mean cosine of adjacent words.

    The last two features are higher for repetitive text. A text without words gives zeros.
    """
    bucket_ids, offsets = hash_words_to_buckets(texts, len(vectors))
    sums = np.zeros((len(texts), vectors.shape[1]))
    cosine_sums = np.zeros(len(texts))
    for text_idx, (start, end) in enumerate(pairwise(offsets.tolist())):
        for pos in range(start, end, _WORDS_PER_BATCH):
            batch = vectors.take(
                bucket_ids[pos : min(pos + _WORDS_PER_BATCH + 1, end)], axis=0
            )
            sums[text_idx] += np.einsum("ij->j", batch[:_WORDS_PER_BATCH])
            cosine_sums[text_idx] += np.einsum(
                "i,i", batch[1:].ravel(), batch[:-1].ravel()
            )
    word_counts = np.diff(offsets)
    means = sums / np.maximum(word_counts, 1)[:, None]
    norms = np.linalg.norm(means, axis=1)
    return np.column_stack([means, norms, cosine_sums / np.maximum(word_counts - 1, 1)])


def _sum_contexts(
    buckets: int, names: list[str], seed: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    all_positions, all_signs = build_index_vectors(buckets, len(names), seed)
    sums = np.zeros((len(names), buckets), np.int64)
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"]):
            bucket_ids, offsets = hash_words_to_buckets(batch["text"][chunk], buckets)
            same_text = np.diff(offsets_to_segment_ids(offsets)) == 0
            left = bucket_ids[:-1][same_text]
            right = bucket_ids[1:][same_text]
            for row_offsets, signs in zip(
                all_positions * buckets, all_signs, strict=True
            ):
                np.add.at(sums.ravel(), row_offsets[right] + left, signs[right])
                np.add.at(sums.ravel(), row_offsets[left] + right, signs[left])
    nonzero_idx = np.flatnonzero(sums.any(axis=0))
    yield pa.record_batch(
        [nonzero_idx, *(row[nonzero_idx] for row in sums)], names=["bucket", *names]
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
