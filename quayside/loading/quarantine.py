"""Companion tables that store each target table's rejected records and repair log."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from quayside.names import column
from quayside.operators.conform import get_error_reason, get_error_column
from quayside.plans.schema import Schema
from quayside.session import create_local_df
from quayside.sources.records import (
    REJECT_REASON,
    POSITION,
    RAW,
    REPAIRS,
    SKIPPED,
    with_line_numbers,
)
from quayside.warehouse.tables import Table

# A record's source location, first error and raw text (the original line, or JSON for a typed row).
REJECT_SCHEMA = Schema.of(
    object_key="text",
    line_no="int8",
    reason="text",
    column_name="text",
    raw_line="text",
    load_id="text",
)


def get_quarantine_table(table: Table) -> Table:
    """Return the table of rejects from loads that continued without them."""
    return table.companion("rejects")


def get_failures_table(table: Table) -> Table:
    """Return the table of rejects that caused their load to fail.

    These are not retried, because the entire batch still has to be loaded.
    """
    return table.companion("failures")


def read_rejects(table: Table) -> DataFrame:
    """Read the rejects from all loads into ``table``, including failed loads."""
    dfs = [
        t.read()
        for t in (get_quarantine_table(table), get_failures_table(table))
        if t.exists()
    ]
    if not dfs:
        return create_local_df(table.spark, [], REJECT_SCHEMA.to_spark())
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def build_reject_rows(
    excluded_df: DataFrame, staged_df: DataFrame, load_id: str
) -> DataFrame:
    """Build quarantine rows for ``excluded_df``, numbering lines against the full ``staged_df``.

    Formats that read bytes rather than text also preserve the exact bytes in ``raw_bytes``.
    """
    is_binary = isinstance(excluded_df.schema[RAW].dataType, BinaryType)
    rejects_df = excluded_df.filter(F.col(REJECT_REASON) != SKIPPED).select(
        POSITION, REJECT_REASON, RAW
    )
    return with_line_numbers(rejects_df, staged_df).select(
        "object_key",
        "line_no",
        get_error_reason().alias("reason"),
        get_error_column().alias("column_name"),
        F.make_valid_utf8(F.col(RAW).cast("string")).alias("raw_line"),
        F.lit(load_id).alias("load_id"),
        *([F.col(RAW).alias("raw_bytes")] if is_binary else []),
    )


def get_repairs_table(table: Table) -> Table:
    """Return the audit table of values that were repaired so their records could be loaded."""
    return table.companion("repairs")


def build_repair_rows(staged_df: DataFrame, key: str | None, load_id: str) -> DataFrame:
    """Build an audit row per repaired value in the full ``staged_df``, with its record's ``key``."""
    repaired_df = staged_df.filter(
        F.col(REJECT_REASON).isNull() & (F.size(REPAIRS) > 0)
    )
    record = F.struct(F.lit(load_id).alias("load_id"), *([column(key)] if key else []))
    numbered_df = with_line_numbers(
        repaired_df.select(POSITION, REPAIRS, record.alias("record")), staged_df
    )
    return numbered_df.select("object_key", "line_no", F.inline(REPAIRS), "record.*")
