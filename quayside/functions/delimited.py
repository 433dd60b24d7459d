"""Split, unquote and escape the fields of a delimited line.

Each line is parsed strictly and independently, so malformed quoting is detected and affects only
one record. Spark's CSV reader would attempt a best-effort parse instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayside.functions.strings import escape_regex


def split_fields(line: Column, delimiter: str, quote: str | None) -> Column:
    """Split ``line`` into fields, keeping their quotes. Return null if the quoting is malformed.

    A field must either be fully quoted, with embedded quotes doubled, or contain no quotes.
    """
    delim_re = escape_regex(delimiter)
    simple_split = F.split(line, delim_re, -1)
    if quote is None:
        return simple_split
    quote_re = escape_regex(quote)
    field_re = f"(?>{quote_re}(?:[^{quote_re}]++|{quote_re}{quote_re})*+{quote_re}|[^{quote_re}{delim_re}]*+)"
    is_well_formed = line.rlike(rf"\A{field_re}(?:{delim_re}{field_re})*+\z")
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(delimiter)), F.lit(f"({field_re}){delim_re}"), 1
    )
    return F.when(~line.contains(quote), simple_split).when(is_well_formed, fields)


def unquote(field: Column, quote: str) -> Column:
    inner = F.substring(field, 2, F.length(field) - 2)
    unescaped = F.replace(inner, F.lit(quote * 2), F.lit(quote))
    return F.when(field.startswith(quote), unescaped).otherwise(field)


def escape(text: Column, delimiter: str) -> Column:
    """Escape backslashes, line breaks and the delimiter as octal codes such as ``\\012``.

    This keeps each record on one line and stops values from colliding with markers like ``\\N``.
    """
    for character, code in _get_octal_escapes(delimiter):
        text = F.replace(text, F.lit(character), F.lit(code))
    return text


def unescape(text: Column, delimiter: str) -> Column:
    """Decode the octal codes written by ``escape``."""
    for character, code in reversed(_get_octal_escapes(delimiter)):
        text = F.replace(text, F.lit(code), F.lit(character))
    return text


def _get_octal_escapes(delimiter: str) -> list[tuple[str, str]]:
    """Return (character, octal escape) pairs.

    The byte order mark is included because readers strip it from the start of a file.
    """
    characters = ["\\", "\n", "\r", "\ufeff", delimiter]
    return [(c, "".join(f"\\{byte:03o}" for byte in c.encode())) for c in characters]
