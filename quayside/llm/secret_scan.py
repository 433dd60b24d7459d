"""Secret detection using regex patterns and tokenizer compression ratio.

A byte-pair encoding (BPE) tokenizer encodes natural language and code identifiers at several
characters per token, but random keys at only one or two.
"""

import base64
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache, cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

from quayside.llm.tasks import map_texts

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "random")
_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})

# Secret patterns: credential assignments, cloud access keys and long hex strings.
_ASSIGNMENT_PATTERN = r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
_ACCESS_KEY_PATTERN = r"AKIA[A-Z0-9]{16,}"
_HEX_PATTERN = r"[0-9a-f]{24,}"
_MIN_VALUE_LENGTH = 6
# Tokenization time is quadratic in word length, so long candidates are encoded in chunks.
_CHARACTERS_PER_CALL = 512

# Strings that compress badly but are public by design.
_KNOWN_FORMATS = re.compile(
    r"""
      (?:0x)?(?:[0-9A-Fa-f]{8}){4,16}                             # hex digests, MD5 to SHA-512
    | [0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}        # UUIDs
    | (?:md5|sha1|sha256|sha384|sha512)-[A-Za-z0-9+/]{22,}={0,2}  # subresource integrity
    | Qm[1-9A-HJ-NP-Za-km-z]{44}                                  # content identifiers
    | [0-7][0-9A-HJKMNP-TV-Z]{25}                                 # ULIDs
    """,
    re.VERBOSE,
)
_KNOWN_FORMAT_SUBSTRING = re.compile(
    f"(?<![A-Za-z0-9])(?:{_KNOWN_FORMATS.pattern})(?![A-Za-z0-9])", re.VERBOSE
)
_DIGEST_LABEL = re.compile(r"(?i)(?:md5|sha-?\d+|checksum|digest|etag)\W{1,4}\Z")
# Delimited words and numbers, such as identifiers, paths and dates.
_IDENTIFIER = re.compile(
    r"(?:(?:[A-Z]?[a-z]{1,15}|[A-Z]{1,15})?\d*+(?:T\d++Z?)?(?:[+/_=-]|\Z))*+"
)
# The pre-tokenization pattern used by public byte-level BPE vocabularies.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


class Secret(NamedTuple):
    """A match over ``[start, end)``, in code points. ``value_start`` skips an assignment's name."""

    kind: str
    start: int
    end: int
    value_start: int


@dataclass(frozen=True)
class SecretScanner:
    """Scans full texts for secrets, row by row and without a shuffle.

    In addition to ``PATTERN_KINDS``, a run of at least ``min_length`` Base64 characters is flagged
    as ``random`` if it averages at most ``max_chars_per_token`` under the tiktoken ranks at
    ``ranks_path``. Known digest and identifier formats are excluded, as are runs fully covered by
    pattern matches.

    A null or empty text has no secrets. Results are column expressions that depend only on the
    text, so identical texts get identical results regardless of ids or other columns.
    """

    ranks_path: str
    max_chars_per_token: float = 1.7
    min_length: int = 20

    def spans(self, text: Column | str = "text") -> Column:
        """Return an array of ``(kind, start, end)`` structs, sorted by start, then ``KINDS`` order.

        Spans of the same kind are leftmost, non-overlapping matches. Different kinds may overlap.
        """

        def find_spans(texts: pa.Array) -> pa.Array:
            spans_by_text = self._for_suspects(
                texts, lambda text: [s[:3] for s in self.find(text)]
            )
            return pa.array(
                [spans or [] for spans in spans_by_text], pa.list_(_SPAN_TYPE)
            )

        return map_texts(
            find_spans, text, "array<struct<kind string, start long, end long>>"
        )

    def redacted(self, text: Column | str = "text", mask: str = "[SECRET]") -> Column:
        """Replace each secret with ``mask``, merging overlapping spans. Nulls are preserved."""

        def redact(text: str) -> str | None:
            parts, cursor = [], 0
            for start, end in sorted(
                (secret.value_start, secret.end) for secret in self.find(text)
            ):
                if start >= cursor:
                    parts += [text[cursor:start], mask]
                cursor = max(cursor, end)
            return "".join([*parts, text[cursor:]]) if parts else None

        def redact_batch(texts: pa.Array) -> pa.Array:
            return pa.array(self._for_suspects(texts, redact), pa.string())

        return F.coalesce(map_texts(redact_batch, text, "string"), text)

    def find(self, text: str) -> list[Secret]:
        secrets = list(_find_pattern_matches(text))
        covered = np.zeros(len(text), bool)
        for secret in secrets:
            covered[secret.start : secret.end] = True
        for match in re.finditer(self._candidate, text):
            start, end = match.span()
            digest_label = _DIGEST_LABEL.search(text, max(start - 16, 0), start)
            if (
                not digest_label
                and not covered[start:end].all()
                and self._is_random(match[0])
            ):
                secrets.append(Secret("random", start, end, start))
        return sorted(
            secrets, key=lambda secret: (secret.start, KINDS.index(secret.kind))
        )

    @cached_property
    def _candidate(self) -> str:
        return f"[A-Za-z0-9+/_-]{{{self.min_length},}}={{0,2}}"

    def _is_random(self, candidate: str) -> bool:
        remainder = _KNOWN_FORMAT_SUBSTRING.sub("", candidate)
        if len(remainder) < self.min_length or _IDENTIFIER.fullmatch(remainder):
            return False
        encode = _load_encoding(self.ranks_path).encode_ordinary
        step = _CHARACTERS_PER_CALL
        n_tokens = sum(
            len(encode(remainder[i : i + step])) for i in range(0, len(remainder), step)
        )
        return len(remainder) <= self.max_chars_per_token * n_tokens

    def _for_suspects(self, texts: pa.Array, function: Callable[[str], object]) -> list:
        """Apply ``function`` to texts that match a fast regex prefilter; return None for the rest."""
        prefilter = "|".join(
            [_ASSIGNMENT_PATTERN, _ACCESS_KEY_PATTERN, _HEX_PATTERN, self._candidate]
        )
        results = [None] * len(texts)
        for i in np.flatnonzero(pc.match_substring_regex(texts, prefilter)):
            results[i] = function(texts[i].as_py())
        return results


def _find_pattern_matches(text: str) -> Iterator[Secret]:
    for match in re.finditer(_ASSIGNMENT_PATTERN, text, re.ASCII):
        if len(match[1]) >= _MIN_VALUE_LENGTH:
            yield Secret("assign", *match.span(), match.start(1))
    for kind, pattern in (("access", _ACCESS_KEY_PATTERN), ("hex", _HEX_PATTERN)):
        for match in re.finditer(pattern, text):
            yield Secret(kind, *match.span(), match.start())


@cache
def _load_encoding(ranks_path: str) -> tiktoken.Encoding:
    with open(ranks_path, "rb") as lines:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, lines)
        }
    return tiktoken.Encoding(
        ranks_path,
        pat_str=_PRETOKENIZE_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )
