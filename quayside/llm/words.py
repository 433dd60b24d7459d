"""Vectorized word splitting and hashing for chunks of texts, with no Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SPACE, LETTER, MARK = 0, 1, 2
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

# Character class of each UTF-8 byte. Digits and all non-ASCII bytes count as letters.
BYTE_KINDS = np.array(
    [
        (
            SPACE
            if byte.isspace()
            else LETTER if byte.isalnum() or not byte.isascii() else MARK
        )
        for byte in map(int.to_bytes, range(256))
    ],
    dtype=np.uint8,
)
_LONG_WORD_BYTES = 64
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a uint64 bijection with full avalanche."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def derive_salt(*numbers: int) -> np.uint64:
    """Hash ``numbers`` into a 64-bit salt."""
    return np.uint64(xxhash.xxh3_64_intdigest(",".join(map(str, numbers)).encode()))


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the strings as one contiguous byte buffer, along with their offsets into it."""
    binary = values.cast(pa.large_binary())
    _, offset_buffer, data = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a buffer and offsets. Inverse of ``to_byte_buffer``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment containing each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the integer sum of each segment. Empty segments sum to 0."""
    return np.diff(counts_to_offsets(values)[offsets])


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate values. Many times faster than ``np.unique`` on 64-bit hashes."""
    ordered = np.sort(values)
    return ordered[
        np.concatenate([[True], ordered[1:] != ordered[:-1]])[: len(ordered)]
    ]


@dataclass(frozen=True)
class Words:
    """Word spans in ``data``. Text ``i`` has the word indices ``[bounds[i], bounds[i + 1])``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, split_marks: bool = False) -> "Words":
        """Split on ASCII whitespace. ``split_marks`` also separates punctuation from letters."""
        separator = pa.scalar(" ", texts.type)
        empty = pa.scalar("", texts.type)
        data, text_offsets = to_byte_buffer(
            pc.binary_join_element_wise(texts, empty, separator)
        )
        kinds = BYTE_KINDS.take(data) if split_marks else ~is_space(data)
        boundaries = np.flatnonzero(kinds[1:] != kinds[:-1]) + 1
        starts = np.concatenate([[0], boundaries])[:-1]
        is_word = kinds[starts] != SPACE
        starts = starts[is_word]
        return cls(
            data, starts, boundaries[is_word], np.searchsorted(starts, text_offsets)
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, processing eight bytes at a time."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        blocks = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix64(blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        active = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = lengths[active] - offset
            block = (
                blocks[self.starts[active] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[active] = mix64(hashes[active] + GOLDEN_GAMMA ^ block)
            active = active[remaining > 8]
        for i in active:
            hashes[i] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[i] : self.ends[i]]
            )
        return hashes + lengths.view(np.uint64) * GOLDEN_GAMMA


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a whitespace mask (space, or tab through carriage return) for unsigned codes."""
    return (data == 0x20) | (data - data.dtype.type(0x09) <= 0x04)
