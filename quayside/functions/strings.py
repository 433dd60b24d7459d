"""String helpers. Widths are in UTF-8 bytes, matching warehouse ``varchar(n)`` columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Well-formed UTF-8 byte sequences, as defined by the Unicode standard.
_UTF8_SEQUENCES = (
    r"[\x00-\x7F]",
    r"[\xC2-\xDF][\x80-\xBF]",
    r"\xE0[\xA0-\xBF][\x80-\xBF]",
    r"[\xE1-\xEC\xEE\xEF][\x80-\xBF]{2}",
    r"\xED[\x80-\x9F][\x80-\xBF]",
    r"\xF0[\x90-\xBF][\x80-\xBF]{2}",
    r"[\xF1-\xF3][\x80-\xBF]{3}",
    r"\xF4[\x80-\x8F][\x80-\xBF]{2}",
)


def is_not_blank(text: Column) -> Column:
    """Return whether ``text`` contains a non-space character, or null for null input."""
    return F.trim(text) != ""


def truncate_to_bytes(text: Column, max_bytes: int) -> Column:
    """Truncate ``text`` to at most ``max_bytes`` bytes without splitting a code point."""
    # Of the characters that start within max_bytes + 1 bytes, only the last exceeds the limit.
    num_chars = F.length(
        F.substring(text.cast("binary"), 1, max_bytes + 1).cast("string")
    )
    return F.when(
        F.octet_length(text) > max_bytes, F.left(text, num_chars - 1)
    ).otherwise(text)


def escape_regex(text: str) -> str:
    """Escape ``text`` for use as a literal in a Java regex, including in a character class."""
    return "".join(
        c if c.isascii() and c.isalnum() else f"\\x{{{ord(c):x}}}" for c in text
    )


def replace_invalid(raw_bytes: Column, replacement: str) -> Column:
    """Decode bytes as UTF-8, substituting an ASCII ``replacement`` for each invalid byte."""
    latin1_text = F.decode(raw_bytes, "ISO-8859-1")
    invalid_byte_re = rf"\G((?:{'|'.join(_UTF8_SEQUENCES)})*+)[\x80-\xFF]"
    repaired = F.regexp_replace(
        latin1_text, invalid_byte_re, "$1" + (replacement and f"\\{replacement}")
    )
    return F.encode(repaired, "ISO-8859-1").cast("string")
