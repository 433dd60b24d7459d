"""The common record schema that every source produces.

A records DataFrame has one column per declared column, named by ``field_name`` and not yet cast,
plus these internal columns:

``POSITION``       the record's position in the source; see ``make_position``.
``RAW``            the original text or bytes, for the quarantine.
``REJECT_REASON``  null, ``MALFORMED``, or ``SKIPPED`` for a header or blank line. Omitted by
                   sources whose records are always well formed.
``RUN_DATE``       the run that the record belongs to, when loading specific runs.
``REPAIRS``        the values that the format repaired, if repairs are enabled.
"""

from collections.abc import Sequence
from datetime import date
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.names import hidden
from quayside.plans.schema import Schema

POSITION = hidden("place")
RAW = hidden("raw")
REJECT_REASON = hidden("fault")
RUN_DATE = hidden("run_date")
REPAIRS = hidden("repairs")

SKIPPED = "skipped"
MALFORMED = "malformed"
INVALID = "invalid"

_BLOCK_COLUMNS = ["object_key", "part", "block"]


class Source(Protocol):
    def records(
        self, spark: SparkSession, schema: Schema, runs: Sequence[date] = ()
    ) -> DataFrame:
        """Read the fields in ``schema`` for the given runs, or for all records by default."""

    def has_landed(self, spark: SparkSession, runs: Sequence[date] = ()) -> bool:
        """Return whether any input is available, without reading it."""


def field_name(index: int) -> str:
    return hidden(f"field_{index}")


def make_position(
    key: Column,
    position: Column,
    part_offset: Column | None = None,
    block_offset: Column | None = None,
) -> Column:
    """Build a record position struct that sorts in storage order: by object, then by line.

    Without ``block_offset``, ``position`` is the line number. A task reading one block of a large
    file cannot know absolute line numbers, so it passes the number of lines before the file as
    ``part_offset``, the ``block_offset``, and a row counter with any start value as ``position``.
    """
    return F.struct(
        key.cast("string").alias("object_key"),
        F.lit(part_offset).cast("bigint").alias("part"),
        F.lit(block_offset).cast("bigint").alias("block"),
        position.cast("bigint").alias("position"),
    )


def place() -> Column:
    """Return the record's position, for use in task stamps to break ties by the later line."""
    return F.col(POSITION)


def object_key() -> Column:
    """Return the key of the record's source object, for use in task stamps."""
    return F.col(f"{POSITION}.object_key")


def run_date() -> Column:
    """Return the date or time of the run that delivered the record, for use in task stamps."""
    return F.col(RUN_DATE)


def with_line_numbers(subset_df: DataFrame, all_lines_df: DataFrame) -> DataFrame:
    """Add ``object_key`` and ``line_no`` columns to ``subset_df``.

    ``all_lines_df`` must contain every line of the same scan. Only one row per block is shuffled
    to compute the line offsets.
    """
    block_stats_df = (
        all_lines_df.select(f"{POSITION}.*")
        .filter("block IS NOT NULL")
        .groupBy(*_BLOCK_COLUMNS)
        .agg(F.min("position").alias("first"), F.count("*").alias("lines"))
    )
    window = Window.partitionBy("object_key", "part").orderBy("block")
    line_offset = (
        F.col("part")
        + F.sum("lines").over(window)
        - F.col("lines")
        - F.col("first")
        + 1
    )
    offsets_df = block_stats_df.select(*_BLOCK_COLUMNS, line_offset.alias("shift"))
    return (
        subset_df.select("*", f"{POSITION}.*")
        .join(offsets_df, _BLOCK_COLUMNS, "left")
        .withColumn("line_no", F.expr("position + coalesce(shift, 0)"))
        .drop("part", "block", "position", "shift")
    )
