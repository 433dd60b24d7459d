"""Tests for the vectorised text helpers against plain Python references."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quayside.llm import vocabulary_path
from quayside.llm.tasks import sample_by_hash, iter_chunk_slices
from quayside.llm.tokens import ID_TYPE, Encoder
from quayside.llm.words import Words
from tests.llm.corpus import words_of
from tests.support import to_multiset

FRAGMENTS = [*" \t\n\x0b\x1c\x00.,'sAz1é́ Σ😀", "abcdefgh", "x" * 64, "<|endoftext|>"]
TEXTS = st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1)


@given(TEXTS)
@settings(deadline=None)
def test_word_hashes_are_consistent_and_do_not_collide(texts):
    words = Words.of(pa.array(["skipped", *texts])[1:])
    expected = list(map(words_of, texts))
    assert np.diff(words.bounds).tolist() == list(map(len, expected))
    pairs = set(zip(sum(expected, []), words.hashes().tolist(), strict=True))
    assert len(pairs) == len(dict(pairs)) == len({digest for _, digest in pairs})


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_cache_does_not_change_token_ids(name):
    reference_tokenizer, encoder = (
        Tokenizer.from_file(vocabulary_path(name)) for _ in range(2)
    )
    encoder = Encoder(encoder)

    @given(TEXTS)
    @settings(deadline=None, max_examples=300)
    def assert_matches_reference(texts):
        encoded = encoder.encode(pa.array(texts), 7).to_pylist()
        expected = [
            [*reference_tokenizer.encode(text, add_special_tokens=False).ids, 7]
            for text in texts
        ]
        assert [np.frombuffer(ids, ID_TYPE).tolist() for ids in encoded] == expected

    assert_matches_reference()


def test_chunks_cover_each_text_once_without_splitting():
    texts = pa.array(["", "abc", "de", "x" * 20, "", "f"])
    assert [(chunk.start, chunk.stop) for chunk in iter_chunk_slices(texts, 5)] == [
        (0, 3),
        (3, 4),
        (4, 6),
    ]


def test_hash_sample_is_bounded_and_independent_of_partitioning(spark):
    first, second = (
        to_multiset(sample_by_hash(spark.range(0, 5_000, 1, n), 40, 1)) for n in (1, 7)
    )
    assert first == second and len(first) == 40
