"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from quayside.llm import NearDuplicates
from quayside.llm.components import connected_components
from quayside.llm.superminhash import compute_intersection_sizes, compute_signatures
from quayside.llm.words import mix64, derive_salt
from quayside.session import create_local_df
from quayside.storage import materialize
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, documents, words_of
from tests.support import to_multiset, collect_rows, measure_shuffle


def find_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        merged = components[left] | components[right]
        components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def brute_force_duplicate_groups(rows) -> list[tuple]:
    shingles = {}
    for doc_id, text in (row for row in rows if row[0] is not None):
        words = words_of((text or "").encode().lower().decode())
        shingles[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }

    def meets_jaccard_threshold(left: set, right: set) -> bool:
        overlap = len(left & right)
        return overlap > 0 and 4 * overlap >= 3 * (len(left) + len(right) - overlap)

    component_ids = find_connected_components(
        shingles,
        (
            p
            for p in combinations(shingles, 2)
            if meets_jaccard_threshold(*map(shingles.get, p))
        ),
    )
    return [
        (
            doc_id,
            len(shingles[doc_id]),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id in shingles
    ]


def random_words(rng: random.Random, count: int) -> list[str]:
    return [f"w{rng.getrandbits(40)}" for _ in range(count)]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    words = list(words)
    for word in random_words(rng, num_edits):
        words[rng.randrange(len(words))] = word
    return words


@pytest.mark.parametrize("block_documents", [6, 128])
def test_groups_match_brute_force(spark, block_documents):
    rng = random.Random(9)
    original, shared_prefix, window_source = (
        random_words(rng, count) for count in (120, 80, 400)
    )
    texts = [apply_random_edits(rng, original, rng.randint(0, 5)) for _ in range(90)]
    texts += [shared_prefix + random_words(rng, rng.randint(5, 60)) for _ in range(70)]
    texts += [window_source[i : i + 74] for i in range(0, 200, 10)] + [
        window_source[201:275]
    ]
    texts += [random_words(rng, 30) for _ in range(20)] * 2
    rows = list(
        zip(rng.sample(range(-500, 500), len(texts)), map(" ".join, texts), strict=True)
    )
    rows += [
        *EDGE_CASE_ROWS,
        (600, LONG_TEXT[2_000:].upper()),
        (601, LONG_TEXT[9_000:]),
        (602, "ONE\n"),
    ]
    groups_df = NearDuplicates(block_documents=block_documents).groups(
        documents(spark, rows)
    )
    assert to_multiset(groups_df) == to_multiset(brute_force_duplicate_groups(rows))


def test_verification_cost_is_linear_for_shared_prefix_and_large_group(
    monkeypatch, spark
):
    rng = random.Random(10)
    shared_prefix = random_words(rng, 60)
    original = random_words(rng, 200)
    texts = [shared_prefix + random_words(rng, 25) for _ in range(600)]
    texts += [apply_random_edits(rng, original, 1) for _ in range(600)]
    candidate_counts = []
    original_verify = NearDuplicates._verify

    def verify_spy(self, tiles_df, texts_df):
        candidate_counts.append(tiles_df.count())
        return original_verify(self, tiles_df, texts_df)

    monkeypatch.setattr(NearDuplicates, "_verify", verify_spy)
    docs_df = documents(spark, list(enumerate(map(" ".join, texts))))
    assert (
        NearDuplicates(block_documents=8).groups(docs_df).filter("kept").count() == 601
    )
    assert sum(candidate_counts) < 8 * len(texts)


def test_skewed_doc_id_matches_on_all_its_texts_without_inflating_tiles(
    monkeypatch, spark
):
    rng = random.Random(13)
    texts = [random_words(rng, 100) for _ in range(300)]
    rows = [(7, words) for words in texts] + [(5, random_words(rng, 100))]
    rows += [
        (3, apply_random_edits(rng, texts[0], 1)),
        (9, apply_random_edits(rng, texts[-1], 1)),
    ]
    tile_sizes = []
    original_verify = NearDuplicates._verify

    def verify_spy(self, tiles_df, texts_df):
        grouped_by_tile = tiles_df.join(
            texts_df, texts_df.drop("text").columns
        ).groupBy("bucket", "row", "column")
        tile_sizes.extend(count for *_, count in collect_rows(grouped_by_tile.count()))
        return original_verify(self, tiles_df, texts_df)

    monkeypatch.setattr(NearDuplicates, "_verify", verify_spy)
    groups_df = NearDuplicates().groups(
        documents(spark, [(n, " ".join(words)) for n, words in rows])
    )
    assert to_multiset(groups_df.select("doc_id", "component_id")) == to_multiset(
        [(3, 3), (5, 5), (7, 3), (9, 3)]
    )
    assert max(tile_sizes) == 2


def test_large_joins_shuffle_only_candidate_texts_and_keys(
    as_if_large, monkeypatch, spark
):
    rng = random.Random(14)
    texts = [random_words(rng, 800) for _ in range(400)]
    texts += [apply_random_edits(rng, words, 1) for words in texts[:10]]
    rows = list(enumerate(map(" ".join, texts)))
    rows += rows[:3] * 2
    shuffle_metrics = Counter()

    def materialize_spy(df):
        shuffle_metrics.update(measure_shuffle(df))
        return materialize(df)

    monkeypatch.setattr("quayside.llm.near_duplicates.materialize", materialize_spy)
    groups_df = NearDuplicates().groups(materialize(documents(spark, rows)))
    assert to_multiset(groups_df) == to_multiset(brute_force_duplicate_groups(rows))
    assert 0 < shuffle_metrics["bytes"] < sum(len(text) for _, text in rows) / 3
    assert 0 < shuffle_metrics["rows"] < 1.5 * NearDuplicates.bands * len(rows)


def test_deduplication_keeps_one_full_row_per_group(spark):
    rows = [(3, "a b"), (2, "A  b"), (2, "A  b"), (4, None), (5, ""), (None, "a b")]
    rows += [(6, "y"), (6, "x")]
    docs_df = documents(spark, rows)
    deduplicated_df = NearDuplicates().deduplicated(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_multiset(deduplicated_df.select("doc_id", "text")) == to_multiset(
        [*rows[2:6], (6, "x")]
    )
    assert NearDuplicates().deduplicated(documents(spark, [])).isEmpty()


def test_connected_components_merges_chain_and_star_graphs_across_tasks(spark):
    rng = random.Random(11)
    edges = [(n, n + 1) for n in range(150)] + [(2_000, n) for n in range(1_000, 1_150)]
    edges += [(rng.randrange(-99, 0), rng.randrange(-99, 0)) for _ in range(60)]
    components_df = connected_components(
        create_local_df(spark, edges, "a long, b long"), links_per_task=50
    )
    assert dict(collect_rows(components_df)) == find_connected_components(
        set(sum(edges, ())), edges
    )


def test_signatures_with_early_stopping_match_full_permutations():
    sets = [mix64(np.arange(count, dtype=np.uint64)) for count in (1, 3, 40, 300)]

    def compute_reference_signature(elements: np.ndarray) -> list[int]:
        signature = [2**64] * 16
        for element in elements:
            order = list(range(16))
            for rank in range(16):
                hash_value = int(mix64(np.array([element]) + derive_salt(5, rank))[0])
                swap_index = rank + ((hash_value >> 40) * (16 - rank) >> 24)
                order[rank], order[swap_index] = order[swap_index], order[rank]
                signature[order[rank]] = min(
                    signature[order[rank]], (rank << 40) + hash_value % 2**40
                )
        return signature

    assert compute_signatures(sets, 16, seed=5).tolist() == list(
        map(compute_reference_signature, sets)
    )


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    elements = mix64(np.arange(40, dtype=np.uint64))
    pair = [elements[:30], elements[10:]]
    estimates = [
        np.equal(*compute_signatures(pair, 128, seed)).mean() for seed in range(300)
    ]
    assert np.mean(estimates) == pytest.approx(0.5, abs=0.01)
    assert np.var(estimates) < 0.7 * 0.25 / 128


def test_intersections_are_exact_across_column_blocks():
    rng = np.random.default_rng(0)
    sets = [np.unique(rng.integers(30_000, size=size)) for size in range(0, 900, 3)]
    sizes = compute_intersection_sizes(sets)
    assert all(
        sizes[i, -1] == len(np.intersect1d(sets[i], sets[-1])) for i in range(299)
    )
