"""Tests for strict parsing of line-based formats. All malformed lines here are synthetic."""

import itertools
import random
from decimal import Decimal

import pytest

from quayside import DeclarationError, Delimited, FixedWidth, JsonLines, Schema
from quayside.operators.conform import conform_to_schema, get_error_reason
from quayside.session import create_local_df
from tests import model
from tests.support import collect_rows

TWO_TEXT_COLUMNS_SCHEMA = Schema.of(a="text", b="text")

JSON_LINES = [
    '{"a":"x","b":null}',
    ' { "b" : [1, 2.50, "\\u00e9"] , "a" : { "k" : "}" } } ',
    '{"a":1.10,"b":1e2}',
    '{"a":-0,"b":1e999}',
    '{"a":true,"b":123456789012345678901234567890}',
    '{"a":"[1, 2]","b":"1.5"}',
    '{"a":[1],"a":[ 2 ],"b":1.50,"b":null}',
    '{"z":{"a":[ 9 ]},"a":[ 1 ],"y":"\\"a\\":[3]"}',
    '{"\\u0061":[ 1 ],"z":{"a":[2]},"A":5}',
    '{"a":"\\ud83d\\ude00 \\n \\\\","b":""}',
    "{}",
    '{"a":1}{"a":2}',
    '{"a":1},{"a":2}',
    '{"a":1}]',
    '{"a":1} x',
    '{"a":1,}',
    '{"a":NaN}',
    '{"z":01}',
    '{"z":"\t"}',
    "{'a':1}",
    '[{"a":1}]',
    "null",
    '""',
    "5",
    "\t",
]


def read(spark, lines, line_format, schema=TWO_TEXT_COLUMNS_SCHEMA) -> list:
    """Return the parsed values or the error reason for each line."""
    numbered_lines = [("key", line_no, line) for line_no, line in enumerate(lines, 1)]
    lines_df = create_local_df(
        spark, numbered_lines, "object_key string, line_no bigint, raw_line string"
    )
    typed_df = conform_to_schema(line_format.records(lines_df, schema), schema)
    return [
        row[0] or row[1:]
        for row in collect_rows(typed_df.select(get_error_reason(), *schema.names))
    ]


def parse_with_model(parse_line, line):
    try:
        return tuple(parse_line(line)) if line.strip(" ") else "skipped"
    except model.RejectError as error:
        return str(error)


def test_json_parsing_matches_reference_model(spark):
    rng = random.Random(3)
    seed_lines = [line for line in JSON_LINES if "\\ud" not in line]
    spliced_lines = [
        first[: rng.randrange(len(first) + 1)] + second[rng.randrange(len(second)) :]
        for first, second in (rng.choices(seed_lines, k=2) for _ in range(4000))
    ]
    lines = JSON_LINES + spliced_lines

    def parse_line(line):
        return map(model.parse_json_fields(line).get, "ab")

    actual = dict(zip(lines, read(spark, lines, JsonLines()), strict=True))
    assert actual == {line: parse_with_model(parse_line, line) for line in lines}


def test_json_numbers_preserve_decimal_precision(spark):
    numbers = [
        "12345678901234567890.12",
        "1.00499999999999999999",
        "1.005",
        "2e22",
        "7",
    ]
    rows = read(
        spark,
        [f'{{"n":{n}}}' for n in numbers],
        JsonLines(),
        Schema.of(n="numeric(30,2)"),
    )
    assert rows == [(Decimal(n),) for n in (numbers[0], "1.00", "1.01", "2e22", "7")]


def test_json_paths_return_null_on_structure_mismatch(spark):
    json_format = JsonLines({"a": "m.k", "b": "$['t'][1].k"})
    cases = {
        '{"m":{"k":1.50},"t":[0,{"k":"q\\"x"}]}': ("1.50", 'q"x'),
        '{"m":{"k":1,"k":[ 2 ]},"t":[[{"k":1},2],{"k":""}]}': ("[ 2 ]", ""),
        '{"m":{"k":1},"m":{"K":2},"t":[{"k":1}]}': (None, None),
        '{"m":"{\\"k\\":1}","t":{"1":{"k":1}}}': (None, None),
        '{"m":[{"k":1}],"t":[0,null]}': (None, None),
        '{"x":{"m":{"k":1}},"m":{"x":{"k":2},"k":null}}': (None, None),
        '{"m":{"k":1}': "malformed",
    }
    assert read(spark, cases, json_format) == list(cases.values())


def test_deeply_nested_and_long_json_is_not_truncated(spark):
    nested_array = "[" * 200 + "]" * 200
    long_text = 'x\\"' * 100_000
    lines = [
        f'{{"a":{nested_array},"m":{{"z":{nested_array},"k":5}}}}',
        f'{{"a":["{long_text}"],"m":{{"k":"{long_text}"}}}}',
    ]
    expected = [(nested_array, "5"), (f'["{long_text}"]', 'x"' * 100_000)]
    assert read(spark, lines, JsonLines({"b": "m.k"})) == expected


def test_json_nesting_depth_does_not_affect_values(spark):
    schema = Schema.of(tags="text", charge="numeric(12,2)", k="text")
    lines, expected = [], []
    for depth in (1, 2, 23, 24, 25, 30, 400):
        tags = "[" * depth + "1.50" + "]" * depth
        nested_object = '{"charge":' * depth + "9" + "}" * depth
        duplicate_key_object = f'{{"k":1,"z":{nested_object},"k":2.50}}'
        charge = "0.00499999999999999999"
        lines.append(
            f'{{"tags":[0],"x":{nested_object},"charge":{charge},"m":{duplicate_key_object},"tags":{tags}}}'
        )
        expected.append((tags, Decimal("0.00"), "2.50"))
    assert read(spark, lines, JsonLines({"k": "m.k"}), schema) == expected


def test_json_ignore_case_applies_only_to_ascii(spark):
    cases = {
        '{"A":"x","k":1}': ("x", "1"),
        '{"a":1,"A":{ "A" : 1.50 },"K":2,"k":null}': ('{ "A" : 1.50 }', None),
        '{"a":[0],"\\u0041":1.50,"\u212a":3}': ("1.50", None),
        '{"K":[ 1 ]}': (None, "[ 1 ]"),
        "{}": (None, None),
        '{"A":1}{"A":2}': "malformed",
    }
    schema = Schema.of(a="text", k="text")
    assert read(spark, cases, JsonLines(ignore_case=True), schema) == list(
        cases.values()
    )


@pytest.mark.parametrize("path", ["", "a..b", "a[x]", "$[0]"])
def test_rejects_invalid_json_path(spark, path):
    with pytest.raises(DeclarationError):
        read(spark, [], JsonLines({"a": path}))


@pytest.mark.parametrize(("delimiter", "quote"), [(",", '"'), ("|", None), ("^", "]")])
def test_delimited_parsing_matches_reference_model_for_all_short_lines(
    spark, delimiter, quote
):
    fragments = [delimiter, quote or '"', "é", " ", "\\N"]
    lines = [
        "".join(line)
        for n in range(6)
        for line in itertools.product(fragments, repeat=n)
    ]

    def parse_line(line):
        return model.parse_delimited_fields(line, 2, delimiter, quote)

    actual = dict(
        zip(lines, read(spark, lines, Delimited(delimiter, quote)), strict=True)
    )
    assert actual == {line: parse_with_model(parse_line, line) for line in lines}


def test_long_quoted_field_is_not_truncated(spark):
    assert read(spark, ['1,"' + 'a,""' * 100_000 + '"'], Delimited()) == [
        ("1", 'a,"' * 100_000)
    ]


def test_delimited_settings(spark):
    dialect = Delimited(
        header_lines=2, null_marker="NULL", empty_is_null=False, fill_record=True
    )
    lines = ["title", "a,b", "NULL,", "short", "1,2,3"]
    expected = ["skipped", "skipped", (None, ""), ("short", None), "malformed"]
    assert read(spark, lines, dialect) == expected


def test_fixed_width_counts_bytes(spark):
    lines = ["ab  7", "é 12", "    1", "ab 7", "abé1"]
    rows = read(spark, lines, FixedWidth([3, 2]), Schema.of(a="text", b="int4"))
    assert rows == [("ab", 7), ("é", 12), (None, 1), "malformed", "invalid"]
