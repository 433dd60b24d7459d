"""Order-preserving numeric encodings and Z-order bit interleaving for interleaved sort keys."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    FractionalType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from quayside.errors import DeclarationError
from quayside.functions.times import from_epoch, to_micros
from quayside.names import quoted

_LEADING_BYTES = 7
_LONG_DIGITS = 18


def has_ordinal(data_type: DataType) -> bool:
    temporal_types = DateType | TimestampNTZType | TimestampType
    return isinstance(
        data_type, NumericType | BooleanType | StringType | temporal_types
    )


def ordinal_type(data_type: DataType) -> str:
    """Return ``bigint`` if it can represent every ordinal exactly, otherwise ``double``."""
    if isinstance(data_type, DecimalType):
        return "bigint" if data_type.precision <= _LONG_DIGITS else "double"
    return "double" if isinstance(data_type, FractionalType) else "bigint"


def to_ordinal(value: Column, data_type: DataType) -> Column:
    """Map ``value`` to a monotonically non-decreasing number. Strings use their leading bytes."""
    match data_type:
        case DateType():
            value = F.unix_date(value)
        case TimestampNTZType():
            value = to_micros(value)
        case TimestampType():
            value = F.unix_micros(value)
        case StringType():
            prefix = F.rpad(value.cast("binary"), _LEADING_BYTES, F.lit(b"\0"))
            value = F.conv(F.hex(prefix), 16, 10)
        case DecimalType() if data_type.precision <= _LONG_DIGITS:
            value = value * 10**data_type.scale
    return value.cast(ordinal_type(data_type))


def from_ordinal(ordinal: Column, data_type: DataType) -> Column:
    """Convert an ordinal back to a number, date or timestamp."""
    match data_type:
        case DateType():
            return F.date_from_unix_date(ordinal.cast("int"))
        case TimestampNTZType():
            return from_epoch(ordinal)
        case TimestampType():
            return F.timestamp_micros(ordinal)
        case StringType():
            raise DeclarationError("a string cannot be recovered from its ordinal")
        case DecimalType() if data_type.precision <= _LONG_DIGITS:
            return (ordinal.cast("decimal(18,0)") / 10**data_type.scale).cast(data_type)
    return ordinal.cast(data_type)


def interleave(bin_columns: Sequence[str], bits: int) -> Column:
    """Interleave bin numbers into a Z-value. The first column is most significant at each bit."""
    num_cols = len(bin_columns)
    terms = [
        f"shiftleft(bigint(bit_get({quoted(name)}, {bit})), {bit * num_cols + num_cols - 1 - i})"
        for i, name in enumerate(bin_columns)
        for bit in range(bits)
    ]
    return F.expr(" | ".join(terms))


def deinterleave(z_column: str, num_cols: int, bits: int) -> list[Column]:
    """Split a Z-value built by ``interleave`` back into its ``num_cols`` bin numbers."""

    def extract_bin(i: int) -> Column:
        terms = [
            f"shiftleft(bit_get({quoted(z_column)}, {bit * num_cols + num_cols - 1 - i}), {bit})"
            for bit in range(bits)
        ]
        return F.expr(" | ".join(terms))

    return [extract_bin(i) for i in range(num_cols)]
