"""Strict conversion of values to a declared type.

Spark's casts are too lenient for a loader: they accept ``NaN`` as a number and truncate ``1.5`` to
an integer. These conversions return null for invalid values and never raise.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    FractionalType,
    IntegerType,
    IntegralType,
    LongType,
    MapType,
    NullType,
    NumericType,
    ShortType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from quayside.functions.times import from_epoch, parse_date, parse_timestamp, to_micros

# Accepted boolean literals (case-insensitive).
TRUE_VALUES = ("true", "t", "yes", "y", "1")
FALSE_VALUES = ("false", "f", "no", "n", "0")

INTEGER = r"\A[+-]?\d++\z"
NUMBER = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
HEX_BYTES = r"\A(?:\\x)?((?:\p{XDigit}{2})*+)\z"

# Decimal precision needed to represent every value of each integer type.
_INTEGER_DIGITS = {ByteType(): 3, ShortType(): 5, IntegerType(): 10, LongType(): 19}


def parse_text(
    text: Column,
    data_type: DataType,
    time_formats: Sequence[str] = (),
    date_formats: Sequence[str] = (),
) -> Column:
    """Parse ``text`` as ``data_type``, trimming surrounding spaces for non-string types."""
    trimmed = F.trim(text)
    match data_type:
        case StringType():
            return text
        case IntegralType():
            return F.when(trimmed.rlike(INTEGER), trimmed.try_cast(data_type))
        case DecimalType():
            return F.when(
                trimmed.rlike(NUMBER),
                _flush_underflow_to_zero(trimmed).try_cast(data_type),
            )
        case FractionalType():
            return F.when(
                trimmed.rlike(NUMBER), _finite_or_null(trimmed.try_cast(data_type))
            )
        case BooleanType():
            return F.when(_matches_any_word(trimmed, TRUE_VALUES), True).when(
                _matches_any_word(trimmed, FALSE_VALUES), False
            )
        case DateType():
            return parse_date(text, date_formats)
        case TimestampNTZType():
            return parse_timestamp(text, time_formats)
        case TimestampType():
            return F.timestamp_micros(to_micros(parse_timestamp(text, time_formats)))
        case BinaryType():
            return F.when(
                trimmed.rlike(HEX_BYTES),
                F.unhex(F.regexp_extract(trimmed, HEX_BYTES, 1)),
            )
        case ArrayType() | MapType() | StructType():
            return _parse_nested(trimmed, data_type)
    return trimmed.try_cast(data_type)


def is_widening_cast(source: DataType, target: DataType) -> bool:
    """Return whether every ``source`` value fits ``target``, so the cast needs no validation."""
    if source == target or isinstance(source, NullType):
        return True
    if source in _INTEGER_DIGITS and target in _INTEGER_DIGITS:
        return _INTEGER_DIGITS[source] <= _INTEGER_DIGITS[target]
    if source in _INTEGER_DIGITS and isinstance(target, DecimalType):
        return _INTEGER_DIGITS[source] <= target.precision - target.scale
    return (source, target) == (FloatType(), DoubleType())


def convert(value: Column, source: DataType, target: DataType) -> Column:
    """Convert a typed ``value`` to ``target``, returning null if it does not fit."""
    if is_widening_cast(source, target):
        return value.cast(target)
    match source, target:
        case TimestampType(), _:
            return convert(from_epoch(F.unix_micros(value)), TimestampNTZType(), target)
        case TimestampNTZType() | DateType(), TimestampType():
            return F.timestamp_micros(to_micros(value.cast("timestamp_ntz")))
        case TimestampNTZType() | DateType(), TimestampNTZType() | DateType():
            return value.cast(target)
        case NumericType(), IntegralType():
            int_value = value.try_cast(target)
            return F.when(int_value == value, int_value)
        case BinaryType(), _:
            return parse_text(F.try_validate_utf8(value.cast("string")), target)
        case ArrayType() | MapType() | StructType(), _:
            return _convert_nested(value, source, target)
    return parse_text(value.cast("string"), target)


def _convert_nested(value: Column, source: DataType, target: DataType) -> Column:
    if source.simpleString() == target.simpleString():
        return value.cast(target)
    return parse_text(to_json_text(value), target)


def to_json_text(value: Column) -> Column:
    """Serialize a struct, map or array to JSON, preserving nulls and microsecond precision."""
    options = {
        "ignoreNullFields": "false",
        "timeZone": "UTC",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    }
    return F.to_json(value, options)


def _parse_nested(text: Column, data_type: DataType) -> Column:
    wrapper_schema = StructType().add("value", data_type).add("fault", StringType())
    options = {"columnNameOfCorruptRecord": "fault", "timeZone": "UTC"}
    parsed = F.from_json(
        F.concat(F.lit('{"value":'), text, F.lit("}")), wrapper_schema, options
    )
    # Filter a one-element array so Spark does not parse the two fields separately, which would
    # hide corrupt records.
    return F.get(F.filter(F.array(parsed), lambda result: result["fault"].isNull()), 0)[
        "value"
    ]


def _flush_underflow_to_zero(number: Column) -> Column:
    """Zero for the likes of ``1e-999999999``, which would take minutes to bring to a scale."""
    has_exponent = number.contains("e") | number.contains("E")
    return F.when(
        has_exponent & (F.abs(number.try_cast("double")) < 1e-40), "0"
    ).otherwise(number)


def _finite_or_null(number: Column) -> Column:
    return F.when(F.abs(number) < float("inf"), number)


def _matches_any_word(text: Column, words: Sequence[str]) -> Column:
    return text.rlike(rf"\A(?i:{'|'.join(words)})\z")
