"""DuckDB reference queries for the ``calls`` jobs. Bytes are represented as hex digit pairs."""

from itertools import accumulate

from quayside.helpdesk.declarations import CALL_FORMAT, CALL_RECORD
from quayside.helpdesk.records_sql import (
    VISIBLE_OBJECT_FILTER,
    validate_records_sql,
    names,
)
from quayside.plans.types import Field

_CONTINUATION_BYTE = "[89AB]."
_UTF8_CHAR_PATTERN = (
    f"[0-7].|(?:C[2-9A-F]|D.){_CONTINUATION_BYTE}|(?:E0[AB].|E[1-9ABCEF]{_CONTINUATION_BYTE}|ED[89].){_CONTINUATION_BYTE}"
    f"|(?:F0[9AB].|F[1-3]{_CONTINUATION_BYTE}|F48.){_CONTINUATION_BYTE}{_CONTINUATION_BYTE}"
)
_FIELD_OFFSETS = list(accumulate(CALL_FORMAT.widths, initial=0))
_REPAIRABLE_COLUMNS = ("agent", "remark")

_LINES = f"""(
    SELECT *, len(digits) <> {2 * _FIELD_OFFSETS[-1]} AS malformed
    FROM (SELECT object_key, line_no, starts_with(object_key, 'calls/latin1/') AS latin1,
                 regexp_replace(hex(raw_bytes), '(0D)?0A$', '') AS unended,
                 if(line_no = 1 AND NOT latin1, regexp_replace(unended, '^EFBBBF', ''), unended)
                     AS digits
          FROM call_lines WHERE {VISIBLE_OBJECT_FILTER})
    WHERE NOT regexp_full_match(digits, '(20)*'))"""


def _field_hex_sql(name: str) -> str:
    index = CALL_RECORD.names.index(name)
    return f"digits[{2 * _FIELD_OFFSETS[index] + 1}:{2 * _FIELD_OFFSETS[index + 1]}]"


def _utf8_chars_sql(name: str) -> str:
    """Build SQL listing a field's valid UTF-8 characters, with an empty string per invalid byte."""
    return f"[coalesce(c, '') FOR c IN regexp_extract_all({_field_hex_sql(name)}, '({_UTF8_CHAR_PATTERN})|..', 1)]"


def _invalid_byte_count_sql(name: str) -> str:
    return f"if(latin1, 0, len([u FOR u IN {_utf8_chars_sql(name)} IF u = '']))::int"


def _decode_field_sql(_: int, field: Field) -> str:
    latin1_chars = f"[chr(('0x' || b)::int) FOR b IN regexp_extract_all({_field_hex_sql(field.name)}, '..')]"
    repaired_chars = (
        f"[if(u = '', '?', decode(unhex(u))) FOR u IN {_utf8_chars_sql(field.name)}]"
    )
    return f"nullif(rtrim(array_to_string(if(latin1, {latin1_chars}, {repaired_chars}), ''), ' '), '')"


_PASSTHROUGH_COLUMNS = "object_key, line_no, latin1, digits, malformed"
_RECORDS = validate_records_sql(
    _LINES, CALL_RECORD, _decode_field_sql, truncate=False, carried=_PASSTHROUGH_COLUMNS
)

DECODABLE_CALLS = f"""
    SELECT {names(CALL_RECORD)}, object_key FROM {_RECORDS}
    WHERE reason IS NULL AND {" + ".join(map(_invalid_byte_count_sql, _REPAIRABLE_COLUMNS))} = 0"""

REPAIRED_VALUES = " UNION ALL ".join(
    f"""SELECT object_key, line_no, '{name}' AS column_name, call_id, {name} AS loaded_value,
               {_invalid_byte_count_sql(name)} AS replaced_bytes, {_field_hex_sql(name)} AS original_hex
        FROM {_RECORDS} WHERE reason IS NULL AND {_invalid_byte_count_sql(name)} > 0"""
    for name in _REPAIRABLE_COLUMNS
)
