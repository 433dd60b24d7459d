"""The loader's timestamp and truncation repairs as standalone transforms with audit columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.strings import truncate_to_bytes, is_not_blank
from quayside.functions.times import parse_by_formats, parse_timestamp
from quayside.names import column


def normalize_timestamp(
    df: DataFrame,
    source_col: str,
    target_col: str,
    state: str,
    formats: Sequence[str] = (),
) -> DataFrame:
    """Parse the strings in ``source_col`` into UTC timestamps in ``target_col``.

    All supported formats are tried unless ``formats`` is given. The ``state`` column is set to
    ``ok``, ``null`` for a null or blank value, or ``invalid`` for an unparseable one.
    """
    text = column(source_col)
    parsed = parse_by_formats(text, formats) if formats else parse_timestamp(text)
    unparsed_status = F.when(is_not_blank(text), "invalid").otherwise("null")
    status = F.when(column(target_col).isNotNull(), "ok").otherwise(column(state))
    return df.withColumns({target_col: parsed, state: unparsed_status}).withColumn(
        state, status
    )


def truncate_to_width(
    df: DataFrame, col_name: str, max_bytes: int, bytes_removed_col: str
) -> DataFrame:
    """Truncate ``col_name`` to ``max_bytes`` and count removed bytes in ``bytes_removed_col``."""
    text = column(col_name)
    truncated_df = df.withColumns(
        {col_name: truncate_to_bytes(text, max_bytes), bytes_removed_col: _size(text)}
    )
    return truncated_df.withColumn(
        bytes_removed_col, column(bytes_removed_col) - _size(text)
    )


def _size(text: Column) -> Column:
    return F.coalesce(F.octet_length(text), F.lit(0))
