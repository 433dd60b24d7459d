"""Tests for rule statistics against a Python reference and the isolation forest on synthetic junk."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st

from quayside.llm import apply_quality_rules, quality_rules, rule_statistics
from quayside.llm.isolation_forest import IsolationForest
from quayside.llm.quality_rules import UNCALIBRATED_THRESHOLD
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    junk,
    make_labels_df,
    prose,
    words_of,
)
from tests.support import to_multiset, collect_rows


def compute_reference_statistics(text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def test_statistics_match_python_reference(spark):
    rng, parts = random.Random(1), ["a", "b", "é", "<#", " ", " ", "\n", "\r", " "]
    rows = [(n, "".join(rng.choices(parts, k=rng.randrange(400)))) for n in range(300)]
    rows += EDGE_CASE_ROWS
    stats_df = rule_statistics(documents(spark, rows)).drop("n_capitals", "n_marks")
    assert to_multiset(stats_df) == to_multiset(
        (doc_id, *compute_reference_statistics(text)) for doc_id, text in rows
    )


@given(st.lists(st.text("ab \t\n", max_size=12), min_size=1, max_size=4))
@example(["b\n\n \na", "b"])
@settings(deadline=None, max_examples=500)
def test_counts_are_independent_of_other_texts_in_chunk(texts):
    stats = quality_rules._compute_text_statistics(pa.array(texts)).to_pylist()
    assert [(*counts.values(),)[:5] for counts in stats] == [
        compute_reference_statistics(text)[:5] for text in texts
    ]


def test_drops_junk_and_keeps_prose_in_unlabelled_documents(spark):
    rng = random.Random(2)
    rows = [
        (n, (prose if n % 8 else junk)(rng, rng.randint(60, 400))) for n in range(800)
    ]
    labels = [(n, int(n % 8 != 0), 0) for n in range(400)] + [
        (None, 1, 0),
        (500, None, 0),
    ]
    result_df = apply_quality_rules(
        documents(spark, rows + EDGE_CASE_ROWS), make_labels_df(spark, labels)
    )
    predictions = collect_rows(result_df.select("doc_id", "kept", "base_failed"))
    kept_ids = {doc_id for doc_id, is_kept, _ in predictions if is_kept}
    assert len(predictions) == len(rows + EDGE_CASE_ROWS)
    assert (
        len({n for n in range(400, 800) if n % 8} ^ (kept_ids & set(range(400, 800))))
        <= 4
    )
    assert not any(is_kept and base_failed for _, is_kept, base_failed in predictions)
    assert 10_008 in kept_ids


def test_handles_empty_labels_and_empty_input(spark):
    empty_labels_df = make_labels_df(spark, [])
    text = prose(random.Random(3), 80)
    assert apply_quality_rules(documents(spark, []), empty_labels_df).count() == 0
    tied_df = apply_quality_rules(
        documents(spark, [(1, text), (2, text), (3, text)]), empty_labels_df
    )
    assert to_multiset(tied_df.select("kept", "threshold")) == {
        (True, UNCALIBRATED_THRESHOLD): 3
    }


def test_outlier_has_highest_anomaly_score():
    points = np.vstack([np.random.default_rng(0).normal(size=(255, 3)), [[9, 9, 9]]])
    scores = IsolationForest.fit(points, trees=50, tree_rows=256, seed=0).score(points)
    assert scores.argmax() == 255 and scores[-1] > 0.75 and np.median(scores) < 0.5
