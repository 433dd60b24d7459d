"""Array-backed lookup tables for the pieces and merges of a SentencePiece BPE model."""

from functools import lru_cache

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

# A merge candidate is packed into one integer, so that the minimum is the next merge. From high to
# low bits: the merged piece's score rank, the left symbol's position, and the merged piece's id.
RANK_SHIFT, PLACE_SHIFT = 44, 20
PLACE_MASK = (1 << RANK_SHIFT - PLACE_SHIFT) - 1
PIECE_MASK = (1 << PLACE_SHIFT) - 1
NO_MERGE = np.iinfo(np.int64).max
WORD_MARK = "▁"
_HASH_FACTOR = 0x2545F4914F6CDD1D


class Vocabulary:
    """Vocabulary of a lossless model, which must have byte fallback and normalise only spaces."""

    def __init__(self, model_path: str):
        model = SentencePieceProcessor(model_file=model_path)
        ids = range(model.get_piece_size())
        self.byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        if (
            not model.is_byte(int(self.byte_ids[0]))
            or model.normalize(" ﬁ  A") != "▁▁ﬁ▁▁A"
        ):
            raise ValueError(f"{model_path} lacks byte fallback or normalises text")
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        pieces = {
            model.id_to_piece(piece).replace(WORD_MARK, " "): piece
            for piece in ids
            if not any(check(piece) for check in special_checks)
        }

        # Symbol for out-of-vocabulary characters, including a literal WORD_MARK in the input.
        self.unknown = len(ids)
        self.symbols = np.full(0x110000, self.unknown, np.int32)
        for text, piece in pieces.items():
            if len(text) == 1:
                self.symbols[ord(text)] = piece

        self.ranks = np.unique(
            [-model.get_score(piece) for piece in ids], return_inverse=True
        )[1]
        self.merges = {
            (pieces[text[:split]], pieces[text[split:]]): piece
            for text, piece in pieces.items()
            for split in range(1, len(text))
            if text[:split] in pieces and text[split:] in pieces
        }
        self._index_merges()
        self._index_neighbours(
            {pair for text in pieces for pair in zip(text, text[1:])}
        )

        piece_bytes = dict.fromkeys(ids, b"")
        piece_bytes |= {piece: text.encode() for text, piece in pieces.items()}
        piece_bytes |= {
            piece: bytes([byte]) for byte, piece in enumerate(self.byte_ids)
        }
        self.spellings = pa.array(piece_bytes.values(), pa.large_binary())

    def entries(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each symbol pair's packed merge candidate (position unset), or ``NO_MERGE``."""
        pairs = left << PLACE_SHIFT | right
        slots = self._slot(pairs)
        rows = self._table.take(slots)
        collided = np.flatnonzero((self._pairs.take(rows) != pairs) & (rows != 0))
        while len(collided):
            slots[collided] += 1
            rows[collided] = probed = self._table.take(slots[collided])
            collided = collided[
                (self._pairs.take(probed) != pairs[collided]) & (probed != 0)
            ]
        return self._entries.take(rows)

    def may_join(self, symbols: np.ndarray) -> np.ndarray:
        """Return whether each pair of adjacent characters occurs as a bigram in any piece."""
        char_ids = self._alphabet.take(symbols)
        return self._neighbours.take(
            char_ids[:-1] * len(self._neighbours) + char_ids[1:]
        )

    def _index_merges(self) -> None:
        """Build an open-addressing hash table of row indices, where row 0 means no merge."""
        pairs = [left << PLACE_SHIFT | right for left, right in self.merges]
        merged_ids = np.array(list(self.merges.values()))
        self._pairs = np.array([-1, *pairs])
        self._entries = np.append(
            NO_MERGE, self.ranks[merged_ids] << RANK_SHIFT | merged_ids
        )
        self._slot_mask = (8 << len(pairs).bit_length()) - 1
        self._table = np.zeros(self._slot_mask + len(pairs) + 2, np.int32)
        for row, slot in enumerate(self._slot(self._pairs[1:]).tolist(), start=1):
            while self._table[slot]:
                slot += 1
            self._table[slot] = row

    def _slot(self, pairs: np.ndarray) -> np.ndarray:
        return pairs * _HASH_FACTOR >> 40 & self._slot_mask

    def _index_neighbours(self, bigrams: set[tuple[str, str]]) -> None:
        symbols = self.symbols[[[ord(left), ord(right)] for left, right in bigrams]]
        unique_symbols = np.unique(symbols)
        self._alphabet = np.zeros(self.unknown + 1, np.intp)
        self._alphabet[unique_symbols] = np.arange(len(unique_symbols)) + 1
        self._neighbours = np.zeros(
            (len(unique_symbols) + 1, len(unique_symbols) + 1), bool
        )
        self._neighbours[*self._alphabet[symbols].T] = True


@lru_cache(maxsize=1)
def vocabulary_of(model_path: str) -> Vocabulary:
    return Vocabulary(model_path)
