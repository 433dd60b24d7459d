"""Strict parsing of one JSON object per line, preserving the raw text of each value.

Spark's parser validates the JSON, but on its own it silently loses data: it ignores anything after
the first object, converts decimals through a double, and reformats nested values.
``parse_with_sentinel`` detects trailing content. ``member`` and ``element`` avoid the other two
problems by extracting raw values from text that has already been validated.
"""

import json
import re
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from quayside.errors import DeclarationError
from quayside.functions.strings import escape_regex
from quayside.names import hidden

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_SENTINEL_FIELD = hidden("seal")
_STRING = r'"(?:[^"\\]++|\\.)*+"'
# Text up to and including the next bracket or comma that is not inside a string.
_TOKEN = rf'\G(?:{_STRING}|[^"\[\]{{}},]++)*+[\[\]{{}},]'
# A value with no nested arrays or objects.
_FLAT_VALUE = rf'{_STRING}|[^\s,"\[\]{{}}]++|[\[{{](?:[^"\[\]{{}}]++|{_STRING})*+[\]}}]'
_WHITE_SPACE = " \t\r\n"
_PATH_STEP = re.compile(r"""\.([^.\[\]]+)|\[(\d+)\]|\['([^']*)'\]|\["([^"]*)"\]""")


def parse_with_sentinel(line: Column, names: list[str] | None = None) -> Column:
    """Parse ``line`` with a sentinel object appended; see ``is_single_json_object``.

    The first element of the result holds the top-level values as strings: a struct of ``names``,
    or a map of all fields if ``names`` is None.
    """
    if names is None:
        element_type = MapType(StringType(), StringType())
    else:
        element_type = StructType(
            [StructField(name, StringType()) for name in [*names, _SENTINEL_FIELD]]
        )
    wrapped = F.concat(
        F.lit("["),
        line,
        F.lit(f',{{"{_SENTINEL_FIELD}":'),
        _compute_sentinel(line),
        F.lit("}]"),
    )
    return F.from_json(wrapped, ArrayType(element_type), STRICT_JSON_OPTIONS)


def is_single_json_object(line: Column, parsed: Column) -> Column:
    """Check that ``line`` is exactly one JSON object, i.e. the sentinel is the second element."""
    return F.get(parsed, 0).isNotNull() & F.get(parsed, 1)[_SENTINEL_FIELD].eqNullSafe(
        _compute_sentinel(line)
    )


def _compute_sentinel(line: Column) -> Column:
    """Hash the line to get its sentinel value, so the input cannot spoof it."""
    return F.xxhash64(line).cast("string")


def member(document: Column, name: str, ignore_case: bool = False) -> Column:
    """Return the raw JSON of the last field called ``name``, or null if there is none."""
    name_re = "".join(_build_char_pattern(character, ignore_case) for character in name)
    field = _find_last_child(
        document, lambda token, _: token.rlike(rf'\A\s*+"{name_re}"\s*+:')
    )
    return F.regexp_replace(field, rf"\A{_STRING}\s*+:\s*+", "")


def element(document: Column, index: int) -> Column:
    """Return the raw JSON of the array element at zero-based ``index``; null or empty if absent."""
    return F.when(
        document.startswith("["), _find_last_child(document, lambda _, n: n == index)
    )


def _find_last_child(
    document: Column, wanted: Callable[[Column, Column], Column]
) -> Column:
    """Return the raw text of the last child for which ``wanted(first_token, index)`` is true.

    Child boundaries are found by tracking bracket depth, in linear time at any nesting level.
    """

    def make_state(**fields: Column | int) -> Column:
        return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))

    def update_state(acc: Column, token: Column) -> Column:
        position = acc["at"]
        depth = acc["depth"]
        is_child_start = acc["begins"]
        start, end = acc["first"], acc["end"]
        opens_bracket = token.endswith("[") | token.endswith("{")
        return make_state(
            at=position + 1,
            depth=depth
            + F.when(token.endswith(","), 0).when(opens_bracket, 1).otherwise(-1),
            begins=(depth == 0) | ((depth == 1) & token.endswith(",")),
            children=acc["children"] + is_child_start.cast("int"),
            first=F.when(
                is_child_start & wanted(token, acc["children"]), position
            ).otherwise(start),
            end=F.when(is_child_start & (end <= start), position).otherwise(end),
        )

    def scan_tokens(tokens: Column) -> Column:
        def extract_match(state: Column) -> Column:
            start = state["first"]
            end = F.when(state["end"] > start, state["end"]).otherwise(state["at"])
            with_terminator = F.array_join(F.slice(tokens, start, end - start), "")
            trimmed = F.btrim(
                F.regexp_replace(with_terminator, r".\z", ""), F.lit(_WHITE_SPACE)
            )
            return F.when(start > 0, trimmed)

        initial_state = make_state(
            at=1, depth=0, begins=False, children=0, first=0, end=0
        )
        return F.aggregate(tokens, initial_state, update_state, extract_match)

    # Wrap the tokens in a one-element array so they are evaluated once, not once per reference.
    return F.get(
        F.transform(
            F.array(F.regexp_extract_all(document, F.lit(_TOKEN), 0)), scan_tokens
        ),
        0,
    )


def extract_raw_field(document: Column, name: str, ignore_case: bool = False) -> Column:
    """Return the raw JSON of a field known to exist, if it is a number, array or object.

    Usually the key occurs once, cannot also appear in escaped form, and has a flat value. A regex
    fast path handles that case several times faster than scanning the fields.
    """
    key = json.dumps(name, ensure_ascii=False)
    search_text, search_key = (
        (F.lower(document), key.lower()) if ignore_case else (document, key)
    )
    key_bytes = F.octet_length(search_text) - F.octet_length(
        F.replace(search_text, F.lit(search_key))
    )
    code_units = sorted(
        set((name + name.swapcase()).encode("utf-16-be").hex(" ", 2).split())
    )
    may_be_escaped = document.contains("\\") & document.rlike(
        rf"\\(?:/|u(?i:{'|'.join(code_units)}))"
    )
    is_unique_key = (key_bytes == len(search_key.encode())) & ~may_be_escaped
    field_re = rf"(?{'i' * ignore_case}:{escape_regex(key)})\s*+:\s*+({_FLAT_VALUE})"
    fast_match = F.when(
        is_unique_key, F.get(F.regexp_extract_all(document, F.lit(field_re), 1), 0)
    )
    raw_value = F.coalesce(fast_match, member(document, name, ignore_case))
    return F.get(F.regexp_extract_all(raw_value, F.lit(r"(?s)\A[-\d\[{].*"), 0), 0)


def unquote_json_value(value: Column) -> Column:
    """Decode a JSON string. JSON null and empty text become null; other values are unchanged."""
    unescaped = F.get(
        F.from_json(F.concat(F.lit("["), value, F.lit("]")), "array<string>"), 0
    )
    unquoted = F.when(value.contains("\\"), unescaped).otherwise(
        F.btrim(value, F.lit('"'))
    )
    return F.when(value.startswith('"'), unquoted).when(~value.isin("", "null"), value)


def parse_json_path(path: str) -> tuple[str | int, ...]:
    """Parse a path such as ``meta.agent.id``, ``tags[0]`` or ``$['a.b']`` into keys and indexes."""
    normalized = path[1:] if path.startswith(("$.", "$[")) else f".{path}"
    steps = list(_PATH_STEP.finditer(normalized))
    if "".join(step[0] for step in steps) != normalized or steps[0][2]:
        raise DeclarationError(
            f"{path!r} is not a name followed by names and array indexes"
        )
    return tuple(int(step[2]) if step[2] else step[step.lastindex] for step in steps)


def _build_char_pattern(character: str, ignore_case: bool) -> str:
    """Build a regex matching every literal or escaped form of a character in a JSON key."""
    patterns = ["\\\\/"] if character == "/" else []
    fold_case = ignore_case and character.isascii()
    for variant in sorted(
        {character, character.swapcase() if fold_case else character}
    ):
        code_units = variant.encode("utf-16-be").hex(" ", 2).split()
        patterns.append(escape_regex(json.dumps(variant, ensure_ascii=False)[1:-1]))
        patterns.append("".join(rf"\\u(?i:{unit})" for unit in code_units))
    return f"(?:{'|'.join(patterns)})"
