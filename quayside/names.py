"""Helpers for SQL quoting and internal column names."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Columns with this prefix are internal to the library and hidden from table readers.
HIDDEN_PREFIX = "_qs_"


def hidden(name: str) -> str:
    """Return an internal column name that cannot collide with a declared column."""
    return HIDDEN_PREFIX + name


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def to_sql_literal(value: str) -> str:
    """Escape ``value`` as a SQL string literal, also preventing ``${...}`` substitution."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    return f"'{escaped}'"


def column(name: str) -> Column:
    """Return the top-level column ``name``, even if the name contains dots or spaces."""
    return F.col(quoted(name))


def columns(names: Iterable[str]) -> list[Column]:
    return [column(name) for name in names]
