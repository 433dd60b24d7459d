"""Test the quality and toxicity classifiers on held-out documents."""

import random

import numpy as np
import pyarrow as pa
import pytest

from quayside.llm import fit_quality, fit_toxicity, toxicity
from quayside.llm.labels import sample_labelled_examples
from quayside.llm.network import Network, sigmoid
from quayside.llm.random_indexing import learn_word_vectors, hash_words_to_buckets
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    insulting,
    junk,
    make_labels_df,
    prose,
)
from tests.support import to_multiset, collect_rows


@pytest.mark.parametrize(
    ("fit", "flawed", "flaw_label"),
    [(fit_quality, junk, 0), (fit_toxicity, insulting, 1)],
)
def test_classifies_held_out_documents_and_scores_edge_cases(
    spark, fit, flawed, flaw_label
):
    rng = random.Random(4)
    true_labels = {n: flaw_label if n % 5 == 0 else 1 - flaw_label for n in range(900)}
    rows = [
        (n, (flawed if n % 5 == 0 else prose)(rng, rng.randint(40, 300)))
        for n in true_labels
    ]
    label_rows = [(n, true_labels[n], true_labels[n]) for n in range(600)] + [
        (10_000, 1, 0),
        (None, 0, 1),
    ]
    docs_df = documents(spark, rows + EDGE_CASE_ROWS)
    scored_rows = collect_rows(
        docs_df.select(
            "doc_id", fit(docs_df, make_labels_df(spark, label_rows)).score()
        )
    )
    scores = dict(scored_rows)
    assert sum((scores[n] >= 0.7) != true_labels[n] for n in range(600, 900)) <= 3
    assert len(scored_rows) == len(rows + EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scored_rows
    )
    assert scores[10_000] == pytest.approx(scores[10_001])
    assert scores[10_003] == pytest.approx(scores[10_100])
    assert (scores[10_008] >= 0.7) != flaw_label


def test_detects_toxic_words_at_end_of_long_text_and_as_substrings(spark):
    rng = random.Random(5)
    rows = [(n, (insulting if n % 2 else prose)(rng, 100)) for n in range(200)]
    model = fit_toxicity(
        documents(spark, rows), make_labels_df(spark, [(n, 1, n % 2) for n, _ in rows])
    )
    toxic_suffix = " zorgwit blaxhead vrexling" * 10
    test_rows = [
        (1, LONG_TEXT + toxic_suffix),
        (2, "ZORGWITS and blaxheaded vrexlings!"),
    ]
    assert all(
        score > 0.7
        for (score,) in collect_rows(documents(spark, test_rows).select(model.score()))
    )


def test_ngram_keys_are_independent_of_chunk_size(monkeypatch):
    texts = pa.array(["", "ab", "é\tb c", prose(random.Random(0), 30)])
    expected = sorted(np.concatenate(list(toxicity._iter_ngram_keys(texts))))
    monkeypatch.setattr(toxicity, "_GRAMS_AT_ONCE", 7)
    assert sorted(np.concatenate(list(toxicity._iter_ngram_keys(texts)))) == expected


@pytest.mark.parametrize(
    ("fit", "unlabelled"), [(fit_quality, 1.0), (fit_toxicity, 0.0)]
)
def test_score_is_constant_with_fewer_than_two_classes(spark, fit, unlabelled):
    docs_df = documents(spark, [(1, "a"), (2, None)])
    label = 1 - int(unlabelled)
    single_class_df = make_labels_df(spark, [(1, label, label)])
    assert to_multiset(docs_df.select(fit(docs_df, single_class_df).score())) == {
        (label,): 2
    }
    assert to_multiset(
        docs_df.select(fit(documents(spark, []), single_class_df).score())
    ) == {(unlabelled,): 2}


@pytest.mark.parametrize("fit", [fit_quality, fit_toxicity])
def test_training_on_empty_texts_gives_neutral_scores(spark, fit):
    docs_df = documents(spark, [(1, ""), (2, None)])
    model = fit(docs_df, make_labels_df(spark, [(1, 0, 0), (2, 1, 1)]))
    assert all(
        0.3 < score < 0.7 for (score,) in collect_rows(docs_df.select(model.score()))
    )


def test_sampling_applies_limit_deduplicates_and_drops_conflicting_labels(spark):
    docs_df = documents(
        spark, [(1, "b"), (1, "a"), (2, "c"), (3, "d"), (4, "e"), (None, "f")]
    )
    label_rows = [
        (1, 1, 0),
        (1, 1, 0),
        (2, 0, 0),
        (2, 1, 0),
        (3, None, 0),
        (4, 0, 0),
        (9, 1, 0),
    ]
    examples_df = sample_labelled_examples(
        docs_df, make_labels_df(spark, label_rows), "quality", 5, seed=0
    )
    assert to_multiset(examples_df) == to_multiset([(1, 1, "a"), (4, 0, "e")])
    assert (
        sample_labelled_examples(
            docs_df, make_labels_df(spark, label_rows), "quality", 1, seed=0
        ).count()
        == 1
    )


def test_word_vectors_capture_context_similarity_regardless_of_partitioning(spark):
    rows = list(enumerate(["the cat sat", "the dog sat", "a fish swam"] * 4))
    vectors, repartitioned_vectors = (
        learn_word_vectors(documents(spark, rows, n), 4096, 64, 0) for n in (1, 5)
    )
    cat, dog, fish = vectors[hash_words_to_buckets(pa.array(["cat dog fish"]), 4096)[0]]
    assert (vectors == repartitioned_vectors).all() and cat @ dog > cat @ fish + 0.2


def test_calibration_recovers_true_temperature():
    rng = np.random.default_rng(0)
    inputs = rng.normal(0, 4, (20_000, 1))
    weights = np.array([1.0, -1.0])
    layers = weights[None], np.zeros(2), weights, np.zeros(1)
    identity_network = Network(np.zeros(1), np.ones(1), *layers)
    labels = (rng.random(20_000) < sigmoid(inputs[:, 0] / 3)).astype(int)
    assert identity_network.calibrated(inputs, labels).temperature == pytest.approx(
        3, rel=0.1
    )
