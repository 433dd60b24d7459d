"""Tokenize full documents using a tokenizer file from the ``tokenizers`` library."""

import os
import string
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from tokenizers import Tokenizer

from quayside.llm.tasks import map_texts
from quayside.llm.words import from_byte_buffer, to_byte_buffer, is_space

# Token IDs are serialized as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")
ENCODING_CHUNK_BYTES = 4 << 20
_MAX_CACHED_SEGMENTS = 600_000
_MAX_CACHED_SEGMENT_LENGTH = 32
_SEGMENTS_PER_CALL = 2_000
_PROBE_TEXT = "It's 12 o'Clock,  isn't it... \n\n\tÉté, (x).y 漢字 end. "


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path to ``name`` in ``directory``, which defaults to ``$TOKENIZER_DIR``.

    The file must also be available on the executors.
    """
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def tokenize(docs: DataFrame, tokenizer_path: str, eos_id: int) -> DataFrame:
    """Return ``doc_id`` and ``ids``, the full text's serialized token IDs followed by ``eos_id``.

    Produces one row per input row, including rows with a duplicate or null ``doc_id``. Null or
    empty text yields only ``eos_id``. No special tokens are added, and other columns are ignored.
    """
    return docs.select(
        "doc_id", tokenize_to_bytes("text", tokenizer_path, eos_id).alias("ids")
    )


def tokenize_to_bytes(text: Column | str, tokenizer_path: str, eos_id: int) -> Column:
    def encode(texts: pa.Array) -> pa.Array:
        return encoder_of(tokenizer_path).encode(texts, eos_id).cast(pa.binary())

    return map_texts(encode, text, "binary", ENCODING_CHUNK_BYTES)


@lru_cache(maxsize=1)
def encoder_of(tokenizer_path: str) -> "Encoder":
    """Return one shared encoder per worker process, so its cache is reused across tasks."""
    # Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(Tokenizer.from_file(tokenizer_path))


class Encoder:
    """Caching tokenizer wrapper that returns the same IDs but encodes each distinct word once.

    Texts are split into segments before whitespace, and between a letter and a period or comma.
    If the tokenizer allows tokens to span those boundaries, texts are encoded unsplit instead.
    """

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        self._known_segments = self._known_ids = pa.array([], pa.large_binary())
        segments, _ = _split_segments(pa.array([_PROBE_TEXT]))
        (unsplit_ids,) = self._through_pipeline([_PROBE_TEXT.encode()])
        self._may_cut = (
            b"".join(self._through_pipeline(segments.to_pylist())) == unsplit_ids
        )
        probes = [
            f"{prefix}{string.ascii_letters}".encode()
            for prefix in ("", string.whitespace)
        ]
        self._folds_words = self._through_pipeline(probes) == self._through_model(
            probes
        )

    def encode(self, texts: pa.Array, eos_id: int) -> pa.Array:
        """Return the serialized token IDs for each text, with ``eos_id`` appended."""
        if self._may_cut:
            segments, text_offsets = _split_segments(texts)
        else:
            segments = texts.cast(pa.large_binary())
            text_offsets = np.arange(len(texts) + 1)
        encoded = segments.dictionary_encode()
        data, byte_offsets = to_byte_buffer(
            self._look_up(encoded.dictionary).take(encoded.indices)
        )
        offsets = byte_offsets[text_offsets] // ID_TYPE.itemsize
        with_eos = np.insert(data.view(ID_TYPE), offsets[1:], eos_id)
        return from_byte_buffer(
            with_eos, (offsets + np.arange(len(offsets))) * ID_TYPE.itemsize
        )

    def _look_up(self, segments: pa.Array) -> pa.Array:
        """Return token IDs for distinct segments, caching them in arrays to save memory."""
        positions = pc.index_in(self._known_segments, segments)
        indices = np.full(len(segments), -1)
        indices[positions.drop_null().to_numpy()] = np.flatnonzero(positions.is_valid())
        misses = segments.filter(indices < 0)
        indices[indices < 0] = len(self._known_ids) + np.arange(len(misses))
        batches = (
            misses[i : i + _SEGMENTS_PER_CALL]
            for i in range(0, len(misses), _SEGMENTS_PER_CALL)
        )
        ids = pa.concat_arrays([self._known_ids, *map(self._ask, batches)])
        if len(self._known_ids) < _MAX_CACHED_SEGMENTS:
            seen = pa.concat_arrays([self._known_segments, misses])
            is_short = pc.less_equal(pc.binary_length(seen), _MAX_CACHED_SEGMENT_LENGTH)
            self._known_segments, self._known_ids = seen.filter(is_short), ids.filter(
                is_short
            )
        return ids.take(indices)

    def _ask(self, segments: pa.Array) -> pa.Array:
        values = segments.to_numpy(zero_copy_only=False)
        use_model = np.array(
            [self._folds_words and value.lstrip().isalpha() for value in values]
        )
        ids = self._through_model(values[use_model]) + self._through_pipeline(
            values[~use_model]
        )
        encode_order = np.argsort(~use_model, kind="stable")
        return pa.array(ids, pa.large_binary()).take(np.argsort(encode_order))

    def _through_pipeline(self, segments: Iterable[bytes]) -> list[bytes]:
        texts = [segment.decode() for segment in segments]
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(encoding.ids, ID_TYPE).tobytes() for encoding in encodings]

    def _through_model(self, words: Iterable[bytes]) -> list[bytes]:
        """Encode words directly with the tokenizer's model.

        Skips normalization and pre-tokenization, which at most lowercase a word of ASCII letters.
        """
        tokenize_word = self._model.tokenize
        tokenized = (tokenize_word(word.lstrip().lower().decode()) for word in words)
        return [
            np.array([token.id for token in tokens], ID_TYPE).tobytes()
            for tokens in tokenized
        ]


def _split_segments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat array of segments, and return it with each text's offsets."""
    data, offsets = to_byte_buffer(texts)
    is_whitespace = is_space(data)
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_punct = (data == ord(".")) | (data == ord(","))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (is_whitespace[1:] & ~is_whitespace[:-1]) | (
        is_punct[1:] & is_letter[:-1]
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return from_byte_buffer(data, boundaries), np.searchsorted(boundaries, offsets)
