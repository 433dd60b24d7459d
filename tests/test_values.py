"""Tests for strict value parsing and casting. All edge-case and corrupt inputs are synthetic."""

import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quayside import Frame, Schema, ValueRules
from quayside.functions.strings import truncate_to_bytes
from quayside.operators.cleaning import normalize_timestamp
from quayside.operators.conform import (
    align_to_schema,
    conform_to_schema,
    count_validation_errors,
    get_error_reason,
    get_error_column,
)
from quayside.session import create_local_df
from quayside.sources.records import REJECT_REASON
from tests import model
from tests.support import to_multiset, collect_rows

INSTANT = datetime(2024, 3, 10, 2, tzinfo=UTC)
BLANKS = [None, "", "  ", "\t", "\n"]
INTEGERS = "7|+7|-0| 7 |007|3.0|1e3|0x1F|7 7|1,204|٧|7\n|\t7|7L|-".split("|")
INTEGERS += ["32767", "32768", "-32768", "-32769"]
LARGE_INTEGERS = [
    "9223372036854775807",
    "9223372036854775808",
    "-9223372036854775808",
    "0" * 50 + "1",
]
NUMBERS = "1.005|-1.005|.5|5.|.|1e2|1E+2|1e|--4|NaN|Infinity|1e999|1d|1f|999.994|999.995".split(
    "|"
)
EXTREME_NUMBERS = [
    "1e-999999999",
    "1e999999999",
    "0e999",
    "1.00499999999999999999999999999999999999999",
]
BOOLEANS = "true|T|Yes|y|1|FALSE|f|nO|N|0| t |on|2|ye|yeſ".split("|")
TIMES = [
    "2024-02-29",
    "2023-02-29",
    "0001-01-01",
    "0000-01-01",
    "1582-10-10",
    "2024-3-1",
    "2024",
    "17:45:10",
    " 2024-03-10 02:30:00 ",
    "2024-03-10T02:30:00.5Z",
    "2024-11-03T01:30:00.123456-08:00",
    "2024-03-01 10:00:00.1234567",
    "2024-03-01 10:00:00.",
    "2024-03-01 10:00",
    "2024-03-01 24:00:00",
    "2024-03-01 23:59:60",
    "2024-03-01T10:00:00+18:00",
    "2024-03-01T10:00:00+18:01",
    "2024-03-01T10:00:00+05:60",
    "2024-03-01T10:00:00+0100",
    "2024-03-01Z",
    "9999-12-31 23:59:59.999999",
    "9999-12-31 23:59:59-01:00",
    "02/03/2024 04:05:06",
    "13/01/2024 04:05:06",
    "20240310 023000",
    "20240230 000000",
    "1709251200",
]


def parse_with_spark(
    spark, values, target_type, rules=ValueRules(), stored="string"
) -> list:
    """Return each value cast to the target type, or its reject reason if validation fails."""
    schema = Schema.of(value=target_type)
    records = Frame(create_local_df(spark, zip(values), f"value {stored}")).records(
        spark, schema
    )
    typed_df = conform_to_schema(records, schema, rules)
    reason_col = (
        get_error_reason()
        if REJECT_REASON in typed_df.columns
        else F.lit(None).cast("string")
    )
    return [
        reason or value
        for value, reason in collect_rows(typed_df.select("value", reason_col))
    ]


def parse_with_model(text, target_type, truncate=False):
    try:
        return model.parse_value(text, target_type, truncate)
    except model.RejectError as error:
        return str(error)


def with_typos(texts: list[str], count: int = 400) -> list[str]:
    rng = random.Random(5)

    def add_typo(text: str) -> str:
        pos = rng.randrange(len(text))
        return (
            text[:pos]
            + rng.choice("0123456789+-.:/ TZe")
            + text[pos + rng.randrange(2) :]
        )

    return texts + [add_typo(rng.choice(texts)) for _ in range(count)]


@pytest.mark.parametrize(
    ("declared", "texts"),
    [
        ("int2", INTEGERS),
        ("int8 NOT NULL", INTEGERS + LARGE_INTEGERS),
        ("numeric(5,2)", INTEGERS + NUMBERS + EXTREME_NUMBERS + LARGE_INTEGERS),
        ("numeric(38,10)", NUMBERS + EXTREME_NUMBERS + LARGE_INTEGERS),
        ("float8", INTEGERS + NUMBERS + EXTREME_NUMBERS),
        ("bool", BOOLEANS),
        ("date", TIMES),
        ("timestamp", TIMES),
    ],
)
def test_parsing_matches_reference_model(spark, declared, texts):
    texts = BLANKS + with_typos(texts)
    actual = dict(zip(texts, parse_with_spark(spark, texts, declared), strict=True))
    assert actual == {text: parse_with_model(text, declared) for text in texts}


def test_varchar_length_is_measured_in_bytes(spark):
    texts = ["abcdefg", "ééé", "ab😀", "日本語", "abcde", " ", "", None]
    within_limit = ["abcde", " ", "", None]
    assert (
        parse_with_spark(spark, texts, "varchar(5)") == ["too_long"] * 4 + within_limit
    )
    truncated = parse_with_spark(
        spark, texts, "varchar(5)", ValueRules(truncate_strings=True)
    )
    assert truncated == ["abcde", "éé", "ab", "日", *within_limit]


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text(st.characters(codec="utf-8")), min_size=20), st.integers(1, 12))
def test_truncation_keeps_longest_prefix_within_byte_limit(spark, texts, max_bytes):
    truncated_df = create_local_df(spark, zip(texts), "text string").select(
        truncate_to_bytes(F.col("text"), max_bytes)
    )
    assert collect_rows(truncated_df) == [
        (parse_with_model(text, f"varchar({max_bytes})", True),) for text in texts
    ]


def test_blanks_can_be_trimmed_or_read_as_null(spark):
    texts = [" a  ", "  ", ""]
    assert parse_with_spark(
        spark, texts, "varchar(2)", ValueRules(trim_blanks=True)
    ) == [" a", "", ""]
    assert parse_with_spark(spark, texts, "text", ValueRules(blank_is_null=True)) == [
        " a  ",
        None,
        None,
    ]


def test_custom_time_formats_take_precedence_over_defaults(spark):
    rules = ValueRules(
        time_formats=["dd/MM/yyyy HH:mm:ss", "epoch_seconds", "yyyy.MM.dd HH:mmXX"]
    )
    texts = ["10/03/2024 02:30:00", "-1", "2024.03.01 10:00+0100", "2024-03-01", "soon"]
    assert parse_with_spark(spark, texts, "timestamp", rules) == [
        datetime(2024, 3, 10, 2, 30),
        datetime(1969, 12, 31, 23, 59, 59),
        datetime(2024, 3, 1, 9),
        datetime(2024, 3, 1),
        "invalid",
    ]
    date_rules = ValueRules(date_formats="dd.MM.yyyy")
    dates = parse_with_spark(spark, ["01.03.2024", "1.3.2024x"], "date", date_rules)
    assert dates == [date(2024, 3, 1), "invalid"]


def test_epoch_millis_must_be_within_years_1_to_9999(spark):
    texts = [
        "253402300799999",
        "253402300800000",
        "-62135596800001",
        LARGE_INTEGERS[0],
        "2024-03-01",
        " ",
    ]
    df = create_local_df(spark, zip(texts), "ms string")
    parsed_df = normalize_timestamp(df, "ms", "at", "state", ["epoch_millis"]).select(
        "at", "state"
    )
    max_timestamp = datetime(9999, 12, 31, 23, 59, 59, 999000)
    assert collect_rows(parsed_df) == [
        (max_timestamp, "ok"),
        *[(None, "invalid")] * 4,
        (None, "null"),
    ]


@pytest.mark.parametrize(
    ("stored", "declared", "values", "wanted"),
    [
        ("int", "int2", [7, 40000, None], [7, "invalid", None]),
        ("double", "int4", [2.0, 2.5, float("nan")], [2, "invalid", "invalid"]),
        ("double", "numeric(4,2)", [1.005, 100.0], [Decimal("1.01"), "invalid"]),
        ("bigint", "varchar(2)", [12, 123], ["12", "too_long"]),
        ("bigint", "timestamp", [5], ["invalid"]),
        ("date", "timestamp", [date(2024, 3, 10)], [datetime(2024, 3, 10)]),
        ("timestamp", "timestamp", [INSTANT], [INSTANT.replace(tzinfo=None)]),
        ("array<int>", "text", [[1, None]], ["[1,null]"]),
        (
            "string",
            "array<int>",
            ["[1, 2]", '["a"]', "[1"],
            [[1, 2], "invalid", "invalid"],
        ),
        ("string", "struct<a:int,b:int>", ['{"a":1,"b":"x"}'], ["invalid"]),
        ("string", "bytea", ["\\x00ff", "0"], [b"\0\xff", "invalid"]),
        ("string", "interval day", ["3", "soon"], [timedelta(3), "invalid"]),
        ("string", "timestamptz", ["2024-03-10 02:00:00"], [INSTANT]),
    ],
)
def test_values_are_cast_or_rejected(spark, stored, declared, values, wanted):
    assert parse_with_spark(spark, values, declared, stored=stored) == wanted


def test_reject_reports_first_invalid_column_but_validation_counts_all(spark):
    schema = Schema.of(**{"a:b": "int4", "c": "varchar(1) NOT NULL"})
    rows = [(1, "x", None), (2, "1", "long"), (3, None, "k")]
    source = Frame.numbered(
        create_local_df(spark, rows, "n int, `a:b` string, c string"), "rows", "n"
    )
    records = source.records(spark, schema)
    errors_df = conform_to_schema(records, schema).select(
        get_error_reason(), get_error_column()
    )
    assert collect_rows(errors_df) == [
        ("invalid", "a:b"),
        ("too_long", "c"),
        (None, None),
    ]
    expected_counts = [("a:b", 1, 1, 0, 1, 0, 1), ("c", 1, 0, 1, 0, 1, 1)]
    assert to_multiset(count_validation_errors(records, schema)) == to_multiset(
        expected_counts
    )


def test_defaults_fill_missing_columns_but_not_nulls(spark):
    schema = Schema.of(a="text DEFAULT 'it''s'", b="int4 DEFAULT 5", c="date")
    assert collect_rows(
        align_to_schema(create_local_df(spark, [(None,)], "B int"), schema)
    ) == [("it's", None, None)]
