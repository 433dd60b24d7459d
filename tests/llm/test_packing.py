"""Tests that packing places every token ID exactly once, with no gaps and little padding."""

import os
import random
import subprocess
import sys
from collections import defaultdict
from itertools import accumulate, product

import numpy as np
import pytest

from quayside.llm import assemble_sequences, cut_pieces, pack_pieces, tokenize
from quayside.llm.cutting_stock import find_best_patterns, plan_cuts
from quayside.llm.tokens import ID_TYPE
from quayside.session import create_local_df
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose
from tests.support import to_multiset, collect_rows

PIECES_SCHEMA = "doc_id long, start long, length long"


def test_sequences_preserve_all_document_token_ids(spark, word_vocabulary, ids_of):
    rng = random.Random(6)
    rows = [(n, prose(rng, rng.randint(1, 200))) for n in range(300)] + EDGE_CASE_ROWS
    pieces_df = cut_pieces(tokenize(documents(spark, rows), word_vocabulary, 2), 256)
    packed_df = pack_pieces(pieces_df, 256)
    sequences = {
        sequence_id: (np.frombuffer(ids, ID_TYPE).tolist(), lengths)
        for sequence_id, ids, lengths in collect_rows(
            assemble_sequences(packed_df, 256, pad_id=9)
        )
    }
    assert sorted(sequences) == list(range(len(sequences)))
    for ids, lengths in sequences.values():
        assert ids[sum(lengths) :] == [9] * (256 - sum(lengths))
    unpacked = (
        (doc_id, start, total, *sequences[sequence_id][0][offset : offset + length])
        for doc_id, start, length, total, sequence_id, offset in collect_rows(
            packed_df.drop("ids")
        )
    )
    assert to_multiset(unpacked) == to_multiset(
        (doc_id, start, len(ids_of(text)), *ids_of(text)[start : start + 256])
        for doc_id, text in rows
        for start in range(0, len(ids_of(text)), 256)
    )


def test_packing_is_dense_and_independent_of_partitioning(spark):
    lengths = (
        np.random.default_rng(0).lognormal(6.5, 0.9, 6_000).astype(int) % 4_096 + 1
    )
    lengths[::3] = 700
    pieces_df = create_local_df(
        spark, [(n, 0, size) for n, size in enumerate(lengths.tolist())], PIECES_SCHEMA
    )
    pieces_df = pieces_df.selectExpr("*", "7 AS offset")
    first_df, second_df = (pack_pieces(pieces_df.repartition(n), 4_096) for n in (1, 5))
    assert to_multiset(first_df) == to_multiset(second_df)
    placements_by_sequence = defaultdict(list)
    for sequence_id, offset, length in sorted(
        collect_rows(first_df.select("sequence_id", "offset", "length"))
    ):
        placements_by_sequence[sequence_id].append((offset, length))
    for placements in placements_by_sequence.values():
        *starts, end = accumulate((length for _, length in placements), initial=0)
        assert starts == [offset for offset, _ in placements] and end <= 4_096
    assert lengths.sum() > 0.99 * 4_096 * len(placements_by_sequence)


def test_empty_input_produces_no_pieces(spark, word_vocabulary):
    pieces_df = cut_pieces(tokenize(documents(spark, []), word_vocabulary, 2), 64)
    assert pack_pieces(pieces_df, 64).isEmpty()


@pytest.mark.parametrize("length", [None, 0, 65])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(
            create_local_df(spark, [(1, 0, 5), (2, 0, length)], PIECES_SCHEMA), 64
        )


def test_column_generation_is_near_optimal_on_first_fit_worst_case():
    demand = np.zeros(101, np.int64)
    demand[[51, 27, 26, 23]] = np.array([6, 6, 6, 12]) * 10**9
    plan = plan_cuts(demand)
    assert (plan.copies @ plan.patterns == demand).all()
    assert (plan.patterns @ np.arange(101) <= 100).all()
    assert 9 * 10**9 <= plan.copies.sum() <= 9 * 10**9 + 1


def test_planning_does_not_hang_after_fork():
    script = """
import subprocess, numpy
from quayside.llm.cutting_stock import plan_cuts
subprocess.run(["true"], preexec_fn=lambda: None)
plan_cuts(numpy.arange(513) % 4 // 3)
"""
    multithreaded_env = os.environ | {
        "OMP_NUM_THREADS": "8",
        "PYTHONPATH": os.pathsep.join(sys.path),
    }
    subprocess.run(
        [sys.executable, "-c", script], env=multithreaded_env, check=True, timeout=120
    )


def test_pricing_finds_highest_value_patterns():
    sizes = np.array([2, 3, 7, 9])
    prices = np.array([0.1, 0.17, 0.41, -0.2])
    patterns = np.array([p for p in product(range(11), repeat=4) if sizes @ p <= 20])
    max_values = [(patterns[patterns[:, i] > 0] @ prices).max() for i in range(4)]
    assert find_best_patterns(sizes, prices, 20) @ prices == pytest.approx(max_values)
