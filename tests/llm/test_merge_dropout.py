"""Test BPE merge dropout against SentencePiece and against its own sequential implementation."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from quayside.llm import decode_pieces, encode_pieces, merge_dropout, vocabulary_path
from quayside.llm.jobs import PIECE_MODEL
from quayside.llm.piece_vocabulary import vocabulary_of
from quayside.session import create_local_df
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose
from tests.support import to_multiset, collect_rows

MODEL_PATH = vocabulary_path(PIECE_MODEL)
REFERENCE_TOKENIZER = SentencePieceProcessor(model_file=MODEL_PATH)
FRAGMENTS = [
    *" \n\0aeté1.=😀漢ß",
    "  ",
    "the",
    "ing",
    "internationalization",
    "=" * 30,
    "<s>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1
)


def encode(texts: list[str], dropout: float) -> list[list[int]]:
    keys = np.arange(len(texts))
    return merge_dropout.encode(
        vocabulary_of(MODEL_PATH), pa.array(texts), keys, dropout
    ).to_pylist()


@given(TEXTS)
@settings(deadline=None)
def test_ids_match_sentencepiece_without_dropout(texts):
    texts = [text.replace("▁", "_") for text in texts]
    assert encode(texts, 0) == REFERENCE_TOKENIZER.encode(texts)


@given(TEXTS, st.floats(0, 1))
@settings(deadline=None)
def test_sentencepiece_decodes_every_segmentation(texts, dropout):
    texts = [*texts, "a▁ ▁b"]
    assert list(map(REFERENCE_TOKENIZER.decode, encode(texts, dropout))) == texts


def test_vectorized_merges_match_sequential_merges(monkeypatch):
    texts = [prose(random.Random(n), 300) + " " * n for n in range(20)]
    vectorized_ids = encode(texts, 0.3)
    monkeypatch.setattr(merge_dropout, "_LONGEST_IN_STEP", 1)
    assert encode(texts, 0.3) == vectorized_ids


@pytest.mark.parametrize("dropout", [0.1, 0.5, 1.0])
def test_merge_skip_rate_matches_dropout_probability(dropout):
    (ids,) = encode([" ".join("a" * 20_000)], dropout)
    assert len(ids) / 20_000 - 1 == pytest.approx(dropout, abs=0.01)


def test_encoding_is_deterministic_per_seed_and_round_trips(spark):
    rows = [(n, prose(random.Random(0), 50)) for n in range(20)] + EDGE_CASE_ROWS

    def sample_encodings(seed: int, num_partitions: int) -> set:
        encoded_df = encode_pieces(
            documents(spark, rows, num_partitions), MODEL_PATH, 0.1, seed
        )
        return {
            (doc_id, tuple(ids))
            for doc_id, ids, lossless in collect_rows(encoded_df)
            if lossless
        }

    baseline = sample_encodings(1, 1)
    assert baseline == sample_encodings(1, 4) != sample_encodings(2, 4)
    assert (
        len(baseline) == len(set(rows))
        and len({dict(baseline)[n] for n in range(20)}) == 20
    )
    decoded_df = decode_pieces(
        encode_pieces(documents(spark, rows), MODEL_PATH, 0.1), MODEL_PATH
    )
    assert to_multiset(decoded_df) == to_multiset(
        (doc_id, text or "") for doc_id, text in rows
    )
    assert encode_pieces(documents(spark, []), MODEL_PATH, 0.1).isEmpty()


def test_decoding_handles_nulls_control_tokens_and_invalid_utf8(spark):
    word_id, invalid_byte_id = REFERENCE_TOKENIZER.piece_to_id(["▁the", "<0xFF>"])
    rows = [(1, None), (2, [1, word_id, None, 2]), (3, [invalid_byte_id])]
    decoded_df = decode_pieces(
        create_local_df(spark, rows, "doc_id long, ids array<int>"), MODEL_PATH
    )
    assert to_multiset(decoded_df) == to_multiset([(1, ""), (2, "the"), (3, "�")])
