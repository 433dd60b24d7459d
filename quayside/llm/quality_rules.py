"""Quality filtering with fixed limits on text statistics, followed by an isolation forest.

Anomaly detection is unsupervised. Labels are only used to calibrate the anomaly threshold.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside import storage
from quayside.llm.isolation_forest import IsolationForest
from quayside.llm.labels import get_valid_labels
from quayside.llm.tasks import sample_by_hash, map_texts
from quayside.llm.words import BYTE_KINDS, MARK, SPACE, to_byte_buffer

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3
SYMBOLS = b"#*$%&|<>"
UNCALIBRATED_THRESHOLD = 0.6
STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_capitals",
    "n_marks",
)
_SCORE_STEPS = 1_000
_BYTES = np.arange(256)
_COUNTED_BYTES = {
    "word_chars": (BYTE_KINDS != SPACE) & (_BYTES & 0xC0 != 0x80),
    "n_symbols": np.isin(_BYTES, list(SYMBOLS)),
    "n_capitals": (_BYTES >= ord("A")) & (_BYTES <= ord("Z")),
    "n_marks": BYTE_KINDS == MARK,
}


def rule_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, statistics for the full ``text``, and whether it fails the fixed limits.

    - ``n_words`` and ``word_chars``: words split on ASCII whitespace, and their total code points.
    - ``n_symbols``, ``n_capitals``, ``n_marks``: ``SYMBOLS``, A to Z, and all ASCII punctuation.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words in a trigram that occurs more than once.
    - ``base_failed``: fewer than 50 words, or more than half of them repeated.
    """
    schema = ", ".join(f"{name} long" for name in STATISTICS)
    counts_df = docs.select(
        "doc_id", map_texts(_compute_text_statistics, "text", schema).alias("counts")
    )
    n_words = F.col("n_words")
    fails_limits = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    return counts_df.select("doc_id", "counts.*").withColumn(
        "base_failed", fails_limits
    )


def apply_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    *,
    trees: int = 200,
    tree_rows: int = 128,
    max_good_loss: float = 0.01,
    seed: int = 0,
) -> DataFrame:
    """Return each row's ``rule_statistics`` with ``kept``, ``anomaly`` and ``threshold`` columns.

    Each tree is fitted on ``tree_rows`` documents sampled from those that pass the fixed limits.
    The threshold minimises misclassifications over all labelled passing documents, while rejecting
    at most a ``max_good_loss`` fraction of the good ones. If none is labelled good, it defaults to
    ``UNCALIBRATED_THRESHOLD``. A document is kept if it passes the limits and its anomaly score is
    below the threshold.

    Texts are read once, in full, and never shuffled. Null text is treated as empty and so rejected.
    The output has one row per input row, including duplicates and null ids, and identical texts get
    identical results. Empty input gives empty output. Other columns are ignored.
    """
    stats_df = storage.materialize(rule_statistics(docs))
    passing_df = stats_df.where(~F.col("base_failed"))
    sample = (
        sample_by_hash(passing_df, trees * tree_rows, seed)
        .select(*_build_rate_features())
        .toArrow()
    )
    forest = IsolationForest.fit(
        np.column_stack(sample.columns), trees, tree_rows, seed
    )

    def score_anomalies(*rates: pa.Array) -> pa.Array:
        return pa.array(forest.score(np.column_stack(rates)))

    scored_df = storage.materialize(
        stats_df.withColumn(
            "anomaly", F.arrow_udf(score_anomalies, "double")(*_build_rate_features())
        )
    )
    valid_labels_df = get_valid_labels(labels, label_column)
    labelled_df = scored_df.where(~F.col("base_failed")).join(valid_labels_df, "doc_id")
    threshold = _calibrate_threshold(labelled_df, max_good_loss)
    is_kept = ~F.col("base_failed") & (F.col("anomaly") < threshold)
    return scored_df.select(
        *stats_df.columns,
        is_kept.alias("kept"),
        "anomaly",
        F.lit(threshold).alias("threshold"),
    )


def _build_rate_features() -> list[Column]:
    """Build per-word rates for the forest. Length is excluded to avoid penalising long documents."""
    n_words = F.greatest("n_words", F.lit(1))
    return [
        (F.col(name) / n_words).alias(name) for name in STATISTICS if name != "n_words"
    ]


def _calibrate_threshold(labelled_df: DataFrame, max_good_loss: float) -> float:
    histogram = np.zeros((2, _SCORE_STEPS + 2), np.int64)
    score_bin = F.floor(F.col("anomaly") * _SCORE_STEPS)
    for label, bin_idx, count in (
        labelled_df.groupBy("label", score_bin).count().collect()
    ):
        histogram[label, bin_idx] = count
    bad_rejected, good_rejected = np.cumsum(histogram[:, ::-1], axis=1)[:, ::-1]
    if not good_rejected[0]:
        return UNCALIBRATED_THRESHOLD
    candidate_bins = np.flatnonzero(good_rejected <= max_good_loss * good_rejected[0])
    gain = (bad_rejected - good_rejected)[candidate_bins]
    best_bins = candidate_bins[gain == gain.max()]
    return float(best_bins[len(best_bins) // 2] / _SCORE_STEPS)


def _compute_text_statistics(texts: pa.Array) -> pa.Array:
    data, offsets = to_byte_buffer(texts)
    byte_counts = np.array(
        [np.bincount(text, minlength=256) for text in np.split(data, offsets[1:-1])]
    )
    counts = {
        name: byte_counts[:, mask].sum(axis=1) for name, mask in _COUNTED_BYTES.items()
    }

    word_codes, word_text_idx = _dictionary_encode_parts(
        pc.ascii_split_whitespace(texts)
    )
    line_codes, line_text_idx = _dictionary_encode_parts(pc.split_pattern(texts, "\n"))
    is_duplicate_line = pd.Index(_encode_pairs(line_text_idx, line_codes)).duplicated()
    for name, text_idx in (
        ("n_words", word_text_idx),
        ("n_dup_lines", line_text_idx[is_duplicate_line]),
        (
            "n_repeat_words",
            word_text_idx[_flag_repeated_ngrams(word_codes, word_text_idx)],
        ),
    ):
        counts[name] = np.bincount(text_idx, minlength=len(texts))
    return pa.StructArray.from_arrays([counts[name] for name in STATISTICS], STATISTICS)


def _dictionary_encode_parts(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the dictionary code and parent text index of each non-blank list element."""
    encoded = lists.flatten().dictionary_encode()
    is_non_blank = (
        pc.binary_length(pc.ascii_ltrim_whitespace(encoded.dictionary)).to_numpy() > 0
    )
    codes = encoded.indices.to_numpy()
    mask = is_non_blank[codes]
    return codes[mask], pc.list_parent_indices(lists).to_numpy()[mask]


def _encode_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine each pair of codes into a collision-free integer key."""
    return first.astype(np.int64) * (int(second.max(initial=0)) + 1) + second


def _flag_repeated_ngrams(word_codes: np.ndarray, text_idx: np.ndarray) -> np.ndarray:
    starts = np.flatnonzero(
        text_idx[REPEAT_WINDOW - 1 :] == text_idx[: 1 - REPEAT_WINDOW]
    )
    prefix_codes = text_idx[starts]
    # An n-gram can only repeat if its prefix does, so each iteration prunes the candidates.
    for offset in range(REPEAT_WINDOW):
        prefix_codes, _ = pd.factorize(
            _encode_pairs(prefix_codes, word_codes[starts + offset])
        )
        is_repeated = np.bincount(prefix_codes)[prefix_codes] > 1
        starts = starts[is_repeated]
        prefix_codes = prefix_codes[is_repeated]
    in_repeated_ngram = np.zeros(len(word_codes), bool)
    in_repeated_ngram[starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return in_repeated_ngram
