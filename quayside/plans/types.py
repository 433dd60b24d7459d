"""Warehouse column declarations, such as ``varchar(16) NOT NULL``, and their Spark types."""

import re
from dataclasses import dataclass, replace
from datetime import date, datetime
from decimal import Decimal

from pyspark.errors import PySparkException
from pyspark.sql.types import (
    AtomicType,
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
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from quayside.errors import DeclarationError
from quayside.functions.parsing import FALSE_VALUES, TRUE_VALUES
from quayside.names import to_sql_literal

# Warehouse aliases for each non-parameterized type. The first is used when writing schemas.
TYPE_NAMES = {
    ShortType(): ("int2", "smallint"),
    IntegerType(): ("int4", "int", "integer"),
    LongType(): ("int8", "bigint"),
    FloatType(): ("float4", "real"),
    DoubleType(): ("float8", "float", "double precision"),
    BooleanType(): ("bool", "boolean"),
    StringType(): ("text", "varchar", "character varying"),
    DateType(): ("date",),
    TimestampNTZType(): ("timestamp", "timestamp without time zone"),
    TimestampType(): ("timestamptz", "timestamp with time zone"),
    BinaryType(): ("bytea",),
}
INTEGER_BITS = {ByteType(): 8, ShortType(): 16, IntegerType(): 32, LongType(): 64}
MAX_PRECISION = 38

_TYPES_BY_NAME = {
    name: data_type for data_type, names in TYPE_NAMES.items() for name in names
}
_SIZED_TEXT = re.compile(r"(?:varchar|character varying|character|char) ?\( ?(\d+) ?\)")
_NUMERIC = re.compile(r"(?:numeric|decimal) ?\( ?(\d+) ?(?:, ?(\d+) ?)?\)")
_SPARK_DDL = re.compile(r"(?:array|map|struct) ?<|interval ")
_SUFFIX = re.compile(
    r"\s+(?:(?P<required>not\s+null)|default\s+(?P<default>'(?:[^']|'')*'|[^\s']+))\s*$",
    re.I,
)


@dataclass(frozen=True)
class Field:
    """A column definition. ``width`` is in UTF-8 bytes; ``declared`` is the type as written."""

    name: str
    declared: str
    data_type: DataType
    width: int | None = None
    required: bool = False
    default: str | None = None

    @classmethod
    def parse(cls, name: str, declaration: str) -> "Field":
        """Parse a type with optional ``NOT NULL`` and ``DEFAULT <literal>``, in either order."""
        if not (isinstance(name, str) and name and isinstance(declaration, str)):
            raise DeclarationError(
                f"a column needs a name and a type, got {name!r}: {declaration!r}"
            )
        type_text = declaration
        required = False
        default = None
        while suffix := _SUFFIX.search(type_text):
            type_text = type_text[: suffix.start()]
            if suffix["required"]:
                required = True
            else:
                default = _parse_literal(suffix["default"])
        data_type, width = _parse_type(name, type_text)
        if default is not None and not _is_valid_default(default, data_type, width):
            raise DeclarationError(
                f"column {name!r}: the default of {declaration!r} does not fit"
            )
        return cls(name, declaration, data_type, width, required, default)

    @classmethod
    def from_spark(cls, field: StructField) -> "Field":
        return cls.parse(field.name, get_type_name(field.dataType))

    def within(self, other: "Field") -> "Field":
        """Return a copy that also applies the width and ``NOT NULL`` constraints of ``other``."""
        widths = (
            [self.width, other.width] if isinstance(self.data_type, StringType) else []
        )
        width = min(filter(None, widths), default=None)
        return replace(self, width=width, required=self.required or other.required)

    @property
    def type_form(self) -> str:
        """The generic form of the declared type, without ``NOT NULL``, such as ``numeric(p,s)``."""
        normalized = " ".join(self.declared.lower().split()).removesuffix(" not null")
        return re.sub(r"\(\d+, ?\d+\)", "(p,s)", re.sub(r"\(\d+\)", "(n)", normalized))

    @property
    def type_sql(self) -> str:
        return _to_ddl(self.data_type)

    @property
    def default_sql(self) -> str:
        """The SQL expression for the default value, used when a row omits this column."""
        value = "NULL" if self.default is None else to_sql_literal(self.default)
        return f"CAST({value} AS {self.type_sql})"


def get_type_name(data_type: DataType) -> str:
    """Return the warehouse type name for a Spark type."""
    if isinstance(data_type, DecimalType):
        return f"numeric({data_type.precision},{data_type.scale})"
    if isinstance(data_type, ByteType):
        return "int2"
    return TYPE_NAMES[data_type][0] if data_type in TYPE_NAMES else _to_ddl(data_type)


def _to_ddl(data_type: DataType) -> str:
    if isinstance(data_type, AtomicType):
        return data_type.simpleString()
    return StructType().add("c", data_type).toNullable().toDDL().removeprefix("c ")


def _parse_type(name: str, text: str) -> tuple[DataType, int | None]:
    normalized = " ".join(text.lower().split())
    if normalized in _TYPES_BY_NAME:
        return _TYPES_BY_NAME[normalized], None
    if (text_match := _SIZED_TEXT.fullmatch(normalized)) and int(text_match[1]) > 0:
        return StringType(), int(text_match[1])
    if numeric_match := _NUMERIC.fullmatch(normalized):
        precision = int(numeric_match[1])
        scale = int(numeric_match[2] or 0)
        if 0 < precision <= MAX_PRECISION and scale <= precision:
            return DecimalType(precision, scale), None
    if _SPARK_DDL.match(normalized):
        try:
            return DataType.fromDDL(text), None
        except PySparkException as error:
            raise DeclarationError(
                f"column {name!r} has the unknown type {text!r}"
            ) from error
    raise DeclarationError(f"column {name!r} has the unknown type {text!r}")


def _parse_literal(literal: str) -> str | None:
    if literal.startswith("'"):
        return literal[1:-1].replace("''", "'")
    if literal.lower() == "null":
        return None
    if not re.fullmatch(r"true|false|[-+.0-9][-+.0-9e]*", literal, re.I):
        raise DeclarationError(f"a default must be a literal, got {literal!r}")
    return literal


def _is_valid_default(default: str, data_type: DataType, width: int | None) -> bool:
    try:
        match data_type:
            case StringType():
                return width is None or len(default.encode()) <= width
            case BooleanType():
                return default.lower() in TRUE_VALUES + FALSE_VALUES
            case IntegralType():
                limit = 1 << (INTEGER_BITS[data_type] - 1)
                return -limit <= int(default) < limit
            case DecimalType():
                return abs(Decimal(default)) < 10 ** (
                    data_type.precision - data_type.scale
                )
            case FractionalType():
                return Decimal(default).is_finite()
            case DateType():
                return bool(date.fromisoformat(default))
            case TimestampNTZType() | TimestampType():
                return bool(datetime.fromisoformat(default))
    except (ValueError, ArithmeticError):
        pass
    return False
