"""Row-by-row Python reference implementation of the loader's rules, used to verify Spark results."""

import json
import math
import re
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal, localcontext

_NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_BOOLEAN_VALUES = dict.fromkeys(["true", "t", "yes", "y", "1"], True)
_BOOLEAN_VALUES |= dict.fromkeys(["false", "f", "no", "n", "0"], False)


class RejectError(Exception):
    """Raised when a value or record is rejected. The argument is the reject reason."""


def parse_value(text: str | None, declared_type: str, truncate: bool = False):
    declared_type = declared_type.lower()
    base_type = declared_type.removesuffix(" not null")
    if text is not None and not base_type.startswith(("text", "varchar")):
        text = text.strip(" ") or None
    if text is None:
        if base_type != declared_type:
            raise RejectError("missing")
        return None
    type_name, *type_args = re.split(r"[(,]", base_type.rstrip(")"))
    if type_name in ("text", "varchar"):
        if not type_args or len(text.encode()) <= int(type_args[0]):
            return text
        if not truncate:
            raise RejectError("too_long")
        return text.encode()[: int(type_args[0])].decode(errors="ignore")
    try:
        return _parse(text, type_name, *map(int, type_args))
    except (ValueError, ArithmeticError, LookupError) as error:
        raise RejectError("invalid") from error


def parse_json_fields(line: str) -> dict[str, str | None]:
    """Return top-level fields with strings decoded, nulls as None and other values as raw JSON."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        _require(isinstance(json.loads(line, parse_constant=reject_constant), dict))
    except ValueError as error:
        raise RejectError("malformed") from error
    decode = json.JSONDecoder().raw_decode
    fields = {}
    end = 0
    while (start := line.find('"', end)) >= 0:
        name, end = decode(line, start)
        start = end + re.match(r"\s*:\s*", line[end:]).end()
        value, end = decode(line, start)
        fields[name] = value if isinstance(value, str | None) else line[start:end]
    return fields


def parse_delimited_fields(
    line: str, field_count: int, delimiter: str = ",", quote: str | None = '"'
) -> list:
    fields, field, state = [], "", "start"
    for char in line:
        if state == "quoted":
            state, field = ("closed", field) if char == quote else (state, field + char)
        elif char == delimiter:
            fields.append(field)
            field, state = "", "start"
        elif char == quote and state != "plain":
            field, state = field + quote * (state == "closed"), "quoted"
        elif char == quote or state == "closed":
            raise RejectError("malformed")
        else:
            field, state = field + char, "plain"
    if state == "quoted" or len(fields) + 1 != field_count:
        raise RejectError("malformed")
    return [None if text in ("", "\\N") else text for text in [*fields, field]]


def upsert(table: list, batch: list, key=0, version=1) -> list:
    def supersedes(candidate, other) -> bool:
        comparable = None not in (
            candidate[key],
            other[key],
            candidate[version],
            other[version],
        )
        return (
            comparable
            and candidate[key] == other[key]
            and candidate[version] >= other[version]
        )

    retained_rows = [
        row for row in table if not any(supersedes(new, row) for new in batch)
    ]
    return retained_rows + [
        new for new in batch if not any(supersedes(row, new) for row in retained_rows)
    ]


def _require(condition) -> None:
    if not condition:
        raise ValueError


def _parse(text: str, type_name: str, precision: int = 0, scale: int = 0):
    _require(text.isascii())
    match type_name:
        case "int2" | "int4" | "int8":
            limit = 2 ** (8 * int(type_name[-1]) - 1)
            _require(re.fullmatch(r"[+-]?\d+", text) and -limit <= int(text) < limit)
            return int(text)
        case "float8":
            _require(re.fullmatch(_NUMBER_PATTERN, text) and math.isfinite(float(text)))
            return float(text)
        case "numeric":
            _require(re.fullmatch(_NUMBER_PATTERN, text))
            with localcontext(prec=precision):
                return Decimal(text).quantize(Decimal(1).scaleb(-scale), ROUND_HALF_UP)
        case "bool":
            return _BOOLEAN_VALUES[text.lower()]
        case "date":
            _require(re.fullmatch(r"\d{4}-\d\d-\d\d", text))
            return date.fromisoformat(text)
    return _parse_timestamp(text)


def _parse_timestamp(text: str) -> datetime:
    if parts := re.fullmatch(r"(\d\d)/(\d\d)/(\d{4}) (\d\d):(\d\d):(\d\d)", text):
        return datetime(*map(int, parts.group(3, 1, 2, 4, 5, 6)))
    if parts := re.fullmatch(r"(\d{4})(\d\d)(\d\d) (\d\d)(\d\d)(\d\d)", text):
        return datetime(*map(int, parts.groups()))
    time_pattern = r"[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)?"
    _require(re.fullmatch(rf"\d{{4}}-\d\d-\d\d({time_pattern})?", text))
    timestamp = datetime.fromisoformat(text)
    offset = timestamp.utcoffset() or timedelta()
    _require(abs(offset) <= timedelta(hours=18))
    return timestamp.replace(tzinfo=None) - offset
