"""SentencePiece BPE encoding with seeded merge dropout (Provilkov et al., 2020), and decoding.

The encoder keeps a priority queue of mergeable adjacent symbols and always takes the pair with the
highest score, leftmost first. A keyed hash drops some merges, so a word's segmentation varies with
its position and the seed but is reproducible.
"""

import heapq
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.piece_vocabulary import (
    NO_MERGE,
    PIECE_MASK,
    PLACE_MASK,
    PLACE_SHIFT,
    Vocabulary,
    vocabulary_of,
)
from quayside.llm.tasks import iter_chunk_slices, sanitize_text
from quayside.llm.words import (
    GOLDEN_GAMMA,
    from_byte_buffer,
    counts_to_offsets,
    to_byte_buffer,
    mix64,
)
from quayside.shipping import ship_library

_CHUNK_BYTES = 2 << 20
_LONGEST_IN_STEP = 24
_MERGE_BATCH_SYMBOLS = 1 << 16
_DECODE_BATCH_ROWS = 256


def encode_pieces(
    docs: DataFrame, model_path: str, dropout: float, seed: int = 0
) -> DataFrame:
    """Encode each full ``text`` and return ``doc_id``, piece ``ids`` and a ``lossless`` flag.

    Each candidate merge is dropped with probability ``dropout``, based on a hash of the seed,
    document id, position and piece. Without dropout the ids match SentencePiece's, except that
    U+2581 is encoded as bytes so that it does not decode to a space. ``lossless`` is the result of
    a round-trip check on each row.

    A null or empty text produces no ids. There is one output row per input row; duplicate rows get
    the same ids, and rows with a null id are keyed by the seed alone. Other columns are ignored.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout is a probability")
    ship_library(docs.sparkSession)

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = vocabulary_of(model_path)
        for batch in batches:
            for chunk in (
                batch[span] for span in iter_chunk_slices(batch["text"], _CHUNK_BYTES)
            ):
                ids = encode(
                    vocabulary, chunk["text"], chunk["key"].to_numpy(), dropout
                )
                lossless = pc.equal(
                    decode(vocabulary, ids), chunk["text"].cast(pa.large_binary())
                )
                yield pa.record_batch(
                    {"doc_id": chunk["doc_id"], "ids": ids, "lossless": lossless}
                )

    doc_id = F.col("doc_id").cast("long")
    keyed = docs.select(
        doc_id, sanitize_text().alias("text"), F.xxhash64(F.lit(seed), doc_id)
    )
    return keyed.toDF("doc_id", "text", "key").mapInArrow(
        encode_batches, "doc_id long, ids array<int>, lossless boolean"
    )


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode ``ids``, regardless of segmentation, and return ``doc_id`` and ``text``.

    Null ids and control pieces decode to an empty string, and invalid UTF-8 becomes U+FFFD.
    """
    ship_library(encoded.sparkSession)

    def decode_batch(ids: pa.Array) -> pa.Array:
        vocabulary = vocabulary_of(model_path)
        batch_size = _DECODE_BATCH_ROWS
        texts = [
            decode(vocabulary, ids[i : i + batch_size])
            for i in range(0, len(ids), batch_size)
        ]
        return pa.concat_arrays(texts).cast(pa.binary())

    text = F.make_valid_utf8(F.arrow_udf(decode_batch, "binary")("ids").cast("string"))
    return encoded.select("doc_id", text.alias("text"))


def encode(
    vocabulary: Vocabulary, texts: pa.Array, keys: np.ndarray, dropout: float
) -> pa.Array:
    """Encode each text as token ids, using its 64-bit key to seed dropout.

    Texts are split into runs wherever no piece can span two adjacent characters. Runs are
    independent, so those of equal length are merged in vectorized batches.
    """
    prefixed = [text and f" {text}" for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(prefixed).encode("utf-32-le"), np.uint32)
    text_offsets = counts_to_offsets(np.array([len(text) for text in prefixed]))
    symbols = vocabulary.symbols.take(code_points)
    is_boundary = np.ones(len(symbols) + 1, bool)
    is_boundary[1:-1] = ~vocabulary.may_join(symbols)
    is_boundary[text_offsets] = True
    run_offsets = np.flatnonzero(is_boundary)
    starts = run_offsets[:-1]
    lengths = np.diff(run_offsets)
    # A character's key is its text's key plus a multiple of its position in that text.
    base_keys = keys.view(np.uint64) - text_offsets[:-1].view(np.uint64) * GOLDEN_GAMMA
    base_keys = np.repeat(base_keys, np.diff(np.searchsorted(starts, text_offsets)))
    drop_threshold = int(dropout * 2**32)

    for length in range(2, _LONGEST_IN_STEP + 1):
        runs, batch_size = (
            np.flatnonzero(lengths == length),
            _MERGE_BATCH_SYMBOLS // length,
        )
        for batch in (
            runs[i : i + batch_size] for i in range(0, len(runs), batch_size)
        ):
            positions = starts[batch] + np.arange(length)[:, None]
            pos_keys = mix64(
                base_keys[batch] + positions.view(np.uint64) * GOLDEN_GAMMA
            )
            symbols[positions] = _merge_runs_vectorized(
                vocabulary, symbols[positions], pos_keys, drop_threshold
            )
    for run in np.flatnonzero(lengths > _LONGEST_IN_STEP):
        positions = starts[run] + np.arange(lengths[run])
        pos_keys = mix64(
            base_keys[run] + positions.view(np.uint64) * GOLDEN_GAMMA
        ).tolist()
        symbols[positions] = _merge_run(
            vocabulary, symbols[positions].tolist(), pos_keys, drop_threshold
        )
    return _to_token_ids(vocabulary, symbols, code_points, text_offsets)


def decode(vocabulary: Vocabulary, ids: pa.Array) -> pa.Array:
    """Decode each list of ids to bytes, stripping the leading space added by the encoder."""
    data, piece_offsets = to_byte_buffer(vocabulary.spellings.take(ids.flatten()))
    counts = pc.list_value_length(ids).fill_null(0).to_numpy()
    texts = from_byte_buffer(data, piece_offsets[counts_to_offsets(counts)])
    return pc.if_else(
        pc.starts_with(texts, " "), pc.binary_replace_slice(texts, 0, 1, b""), texts
    )


def _survives_dropout(pos_keys, pieces, drop_threshold: int):
    """Check if merges are kept, using multiply-shift hashing. Accepts integers or uint64 arrays."""
    return (pos_keys * (2 * pieces + 1) >> 32 & 0xFFFFFFFF) >= drop_threshold


def _merge_runs_vectorized(
    vocabulary: Vocabulary, runs: np.ndarray, pos_keys: np.ndarray, drop_threshold: int
) -> np.ndarray:
    """Apply merges to equal-length runs, one per column. Each merge sets its right symbol to -1."""
    width = runs.shape[1]
    sentinels = np.full(width, vocabulary.unknown)
    symbols = np.concatenate([sentinels, runs.ravel(), sentinels])
    pos_keys = pos_keys.ravel()
    positions = np.arange(len(symbols))
    prev_pos = positions - width
    next_pos = positions + width
    candidates = np.full(len(symbols), NO_MERGE)
    left_slice = slice(width, -2 * width)
    right_slice = slice(2 * width, -width)
    candidates[left_slice] = vocabulary.entries(
        symbols[left_slice], symbols[right_slice]
    )
    candidates |= positions << PLACE_SHIFT
    while True:
        best = candidates[left_slice].reshape(-1, width).min(axis=0)
        best = best[best != NO_MERGE]
        if not len(best):
            return symbols[width:-width].reshape(runs.shape)
        pos = best >> PLACE_SHIFT & PLACE_MASK
        piece = best & PIECE_MASK
        candidates[pos] = NO_MERGE
        accepted = np.flatnonzero(
            _survives_dropout(
                pos_keys[pos - width], piece.view(np.uint64), drop_threshold
            )
        )
        pos, piece = pos[accepted], piece[accepted]
        before, right_pos = prev_pos[pos], next_pos[pos]
        after = next_pos[right_pos]
        symbols[pos], symbols[right_pos], candidates[right_pos] = piece, -1, NO_MERGE
        next_pos[pos], prev_pos[after] = after, pos
        candidates[pos] = vocabulary.entries(piece, symbols[after]) | pos << PLACE_SHIFT
        candidates[before] = (
            vocabulary.entries(symbols[before], piece) | before << PLACE_SHIFT
        )


def _merge_run(
    vocabulary: Vocabulary, symbols: list[int], pos_keys: list[int], drop_threshold: int
) -> list[int]:
    """Apply merges to a single long run, using a heap to keep the cost at O(n log n)."""
    num_symbols, heap = len(symbols), []
    symbols.append(vocabulary.unknown)
    prev_pos = list(range(-1, num_symbols))
    next_pos = list(range(1, num_symbols + 1))

    def push_candidate(left: int, right: int) -> None:
        pair = symbols[left], symbols[right]
        if (piece := vocabulary.merges.get(pair)) is not None:
            heapq.heappush(heap, (int(vocabulary.ranks[piece]), left, piece, pair))

    for pos in range(num_symbols - 1):
        push_candidate(pos, pos + 1)
    while heap:
        _, pos, piece, pair = heapq.heappop(heap)
        right_pos = next_pos[pos]
        if (symbols[pos], symbols[right_pos]) == pair and _survives_dropout(
            pos_keys[pos], piece, drop_threshold
        ):
            after = next_pos[right_pos]
            symbols[pos], symbols[right_pos] = piece, -1
            next_pos[pos], prev_pos[after] = after, pos
            push_candidate(prev_pos[pos], pos)
            push_candidate(pos, after)
    return symbols[:num_symbols]


def _to_token_ids(
    vocabulary: Vocabulary,
    symbols: np.ndarray,
    code_points: np.ndarray,
    text_offsets: np.ndarray,
) -> pa.Array:
    """Return the remaining symbols per text, with UTF-8 byte fallback for unknown characters."""
    positions = np.flatnonzero(symbols >= 0)
    ids = symbols[positions]
    offsets = np.searchsorted(positions, text_offsets)
    is_unknown = ids == vocabulary.unknown
    if is_unknown.any():
        unknown = code_points[positions[is_unknown]]
        widths = np.ones(len(ids), np.intp)
        widths[is_unknown] += np.searchsorted(
            [0x80, 0x800, 0x10000], unknown, side="right"
        )
        ids = np.repeat(ids, widths)
        offsets = counts_to_offsets(widths)[offsets]
        utf8_bytes = np.frombuffer(
            unknown.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        ids[ids == vocabulary.unknown] = vocabulary.byte_ids[utf8_bytes]
    return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)
