"""Linear toxicity classifier over character n-grams scaled by naive Bayes log-count ratios.

This is the NB-weighted model of Wang and Manning (2012). The features are log n-gram counts plus
text length, so the model learns from the labels whether the presence or the density of insults
matters. An L1 penalty keeps the weights sparse, so benign words do not accumulate a high score.
"""

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside import storage
from quayside.llm.labels import sample_labelled_examples
from quayside.llm.network import sigmoid
from quayside.llm.tasks import iter_chunk_slices, map_texts, sanitize_text
from quayside.llm.words import (
    GOLDEN_GAMMA,
    Words,
    is_space,
    offsets_to_segment_ids,
    sorted_distinct,
)
from quayside.shipping import ship_library

NGRAM_LENGTHS = (3, 4, 5)
# A key packs the n-gram hash in its high bits and the text's index in the chunk in its low bits.
_TEXT_INDEX_BITS = np.uint64(16)
_TEXT_INDEX_MASK = np.uint64(0xFFFF)
_FILTER_BITS = 18
_GRAMS_AT_ONCE = 1 << 16
# Quantization levels per unit of log2(1 + count), chosen so that any count fits in one byte.
_LEVEL_STEPS = 8
_TYPICAL_TEXT_BYTES = 1_000


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted hashes of the selected n-grams (``grams``) and their scaled ``weights``."""

    grams: np.ndarray
    weights: np.ndarray
    bias: float
    length_weight: float = 0.0

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that the full text is toxic. Null text is treated as empty."""

        def predict_proba(texts: pa.Array) -> pa.Array:
            text_ids, features, levels = _compute_ngram_levels(texts, self.grams)
            logits = np.bincount(
                text_ids, self.weights[features] * levels / _LEVEL_STEPS, len(texts)
            )
            log_lengths = _log_length(pc.binary_length(texts).to_numpy())
            return pa.array(
                sigmoid(logits + self.bias + self.length_weight * log_lengths)
            )

        return map_texts(predict_proba, text, "double")


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "toxic",
    *,
    max_examples: int = 40_000,
    max_features: int = 1_024,
    penalty: float = 0.5,
    seed: int = 0,
) -> ToxicityModel:
    """Train on the full text of at most ``max_examples`` labelled documents.

    Executors count n-grams per class and select the ``max_features`` most discriminative ones.
    At most one byte per example and feature is then collected to the driver to fit the weights.

    Null text is treated as empty. Rows with a null ID or label, and IDs with conflicting labels,
    are excluded; duplicate IDs count once. Other columns are ignored. If the labels contain only
    one class, the model always predicts that class. If there are no labels, it always predicts 0.
    """
    ship_library(docs.sparkSession)
    examples = sample_labelled_examples(docs, labels, label_column, max_examples, seed)
    examples = storage.materialize(examples.withColumn("text", sanitize_text()))
    classes = [row.label for row in examples.select("label").distinct().collect()]
    if len(classes) < 2:
        bias = np.inf if 1 in classes else -np.inf
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), bias)
    ngrams, ratios = _select_top_ngrams(examples, max_features)

    def encode_features(texts: pa.Array) -> pa.Array:
        text_ids, features, levels = _compute_ngram_levels(texts, ngrams)
        rows = np.zeros((len(texts), len(ngrams)), np.uint8)
        rows[text_ids, features] = levels
        return pa.array([zlib.compress(row, 1) for row in rows], pa.binary())

    levels = map_texts(encode_features, "text", "binary").alias("levels")
    table = examples.select(
        "doc_id", "label", F.octet_length("text").alias("bytes"), levels
    )
    table = table.toArrow().sort_by("doc_id")
    compressed_rows = table["levels"].to_pylist()
    matrix = np.array(
        [np.frombuffer(zlib.decompress(row), np.uint8) for row in compressed_rows]
    )
    lengths = _log_length(table["bytes"].to_numpy())
    weights, intercepts = _fit_weights(
        matrix, ratios, lengths, table["label"].to_numpy(), penalty
    )
    return ToxicityModel(
        ngrams[weights != 0], (weights * ratios)[weights != 0], *intercepts
    )


def _select_top_ngrams(
    examples: DataFrame, top_k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top n-grams by G statistic, sorted by hash, and their log-count ratios."""
    counts = storage.materialize(
        examples.mapInArrow(_count_ngrams, "gram long, toxic long, clean long")
        .groupBy("gram")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    )
    toxic, clean = F.col("toxic"), F.col("clean")
    toxic_sum, clean_sum = (
        (n or 0) + 1 for n in counts.agg(F.sum(toxic), F.sum(clean)).first()
    )
    pooled_rate = (toxic + clean) / (toxic_sum + clean_sum)
    g_stat = sum(
        F.when(
            observed > 0, observed * F.log(observed / (pooled_rate * total))
        ).otherwise(0)
        for observed, total in ((toxic, toxic_sum), (clean, clean_sum))
    )
    ratio = F.log((toxic + 1) / toxic_sum) - F.log((clean + 1) / clean_sum)
    top_df = (
        counts.orderBy(g_stat.desc(), "gram")
        .limit(top_k)
        .select("gram", ratio.alias("ratio"))
    )
    table = top_df.toArrow().sort_by("gram")
    return table["gram"].to_numpy().astype(np.uint64), table["ratio"].to_numpy()


def _fit_weights(
    levels: np.ndarray,
    ratios: np.ndarray,
    lengths: np.ndarray,
    labels: np.ndarray,
    penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an elastic-net logistic regression by coordinate descent.

    Returns the weights of the scaled n-gram features, and an array of the bias and length weight.
    """
    postings = [np.flatnonzero(column).astype(np.int32) for column in levels.T]
    feature_order = np.argsort(
        -np.abs(ratios) * np.sqrt([len(rows) for rows in postings])
    )
    dense_features = np.column_stack([np.ones(len(labels)), lengths])
    weights = np.zeros(len(ratios))
    intercepts = np.zeros(2)
    logits = np.zeros(len(labels))
    for epoch in range(60):
        probs = sigmoid(logits)
        hessian = dense_features.T * (probs * (1 - probs)) @ dense_features + np.eye(2)
        newton_step = np.linalg.solve(
            hessian, dense_features.T @ (labels - probs) - intercepts
        )
        # Newton steps overshoot where the loss is flat, so clip each to about one logit.
        newton_step /= max(np.abs(newton_step).max(), 1)
        intercepts = intercepts + newton_step
        logits = logits + dense_features @ newton_step
        for feature in feature_order if epoch % 5 == 0 else np.flatnonzero(weights):
            rows, ratio, old_weight = (
                postings[feature],
                ratios[feature],
                weights[feature],
            )
            values = levels[rows, feature] * (ratio / _LEVEL_STEPS)
            probs = sigmoid(logits[rows])
            hessian = values**2 @ (probs * (1 - probs))
            rho = hessian * old_weight + values @ (labels[rows] - probs)
            target_weight = np.sign(rho) * max(abs(rho) - penalty, 0) / (hessian + 1)
            step = (target_weight - old_weight) / max(
                abs((target_weight - old_weight) * ratio), 1
            )
            weights[feature] += step
            logits[rows] += step * values
    return weights, intercepts


def _log_length(byte_lengths: np.ndarray) -> np.ndarray:
    return np.log2(1 + byte_lengths / _TYPICAL_TEXT_BYTES)


def _count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each n-gram's document frequency in toxic and clean texts, per chunk."""
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"]):
            window_keys = [
                sorted_distinct(keys) for keys in _iter_ngram_keys(batch["text"][chunk])
            ]
            keys = sorted_distinct(np.concatenate(window_keys))
            ngrams = (keys >> _TEXT_INDEX_BITS).view(np.int64)
            group_starts = np.flatnonzero(np.diff(ngrams, prepend=-1))
            labels = batch["label"][chunk].to_numpy().astype(np.int64)
            toxic = np.add.reduceat(labels[keys & _TEXT_INDEX_MASK], group_starts)
            clean = np.diff(group_starts, append=len(keys)) - toxic
            yield pa.record_batch(
                {"gram": ngrams[group_starts], "toxic": toxic, "clean": clean}
            )


def _compute_ngram_levels(
    texts: pa.Array, ngrams: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count ``ngrams`` in each text, returning text indices, n-gram indices and quantized counts."""
    slot_shift = np.uint64(64 - _FILTER_BITS)
    prefilter = np.zeros(1 << _FILTER_BITS, bool)
    prefilter[ngrams << _TEXT_INDEX_BITS >> slot_shift] = True
    candidates = [
        keys[prefilter.take((keys >> slot_shift).view(np.int64))]
        for keys in _iter_ngram_keys(texts)
    ]
    keys, counts = np.unique(np.concatenate(candidates), return_counts=True)
    ngram_indices = np.searchsorted(ngrams, keys >> _TEXT_INDEX_BITS).clip(
        max=len(ngrams) - 1
    )
    is_match = ngrams[ngram_indices] == keys >> _TEXT_INDEX_BITS
    levels = np.rint(_LEVEL_STEPS * np.log2(1 + counts[is_match]))
    return (
        (keys[is_match] & _TEXT_INDEX_MASK).view(np.int64),
        ngram_indices[is_match],
        levels,
    )


def _iter_ngram_keys(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield keys for the lowercased texts' character n-grams and whole words of any length."""
    lowercased = pc.utf8_lower(texts)
    words = Words.of(lowercased, split_marks=True)
    yield (words.hashes() & ~_TEXT_INDEX_MASK) | offsets_to_segment_ids(
        words.bounds
    ).view(np.uint64)

    padded = [f" {text} " for text in lowercased.to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    text_ids = np.repeat(
        np.arange(len(padded), dtype=np.uint16), list(map(len, padded))
    )
    for start in range(0, len(code_points), _GRAMS_AT_ONCE):
        window = slice(start, start + _GRAMS_AT_ONCE + max(NGRAM_LENGTHS))
        yield from _iter_window_keys(code_points[window], text_ids[window])


def _iter_window_keys(
    code_points: np.ndarray, text_ids: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield keys for the n-grams starting in a window's first ``_GRAMS_AT_ONCE`` characters."""
    code_points = np.where(is_space(code_points), ord(" "), code_points).astype(
        np.uint64
    )
    hashes = code_points * GOLDEN_GAMMA
    for length in range(2, max(NGRAM_LENGTHS) + 1):
        hashes = (hashes[:-1] + code_points[length - 1 :]) * GOLDEN_GAMMA
        if length in NGRAM_LENGTHS:
            end_text_ids = text_ids[length - 1 :]
            is_valid = end_text_ids == text_ids[: len(hashes)]
            is_valid[_GRAMS_AT_ONCE:] = False
            yield ((hashes & ~_TEXT_INDEX_MASK) | end_text_ids)[is_valid]
