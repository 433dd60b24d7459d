"""Integrity checks for primary and foreign keys, which loads record but do not enforce."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.names import column, columns, hidden
from quayside.operators.skew import join_lookup, with_exists_flag
from quayside.plans.definition import ForeignKey, coerce_to_tuple

_COPIES = hidden("copies")
_KNOWN = hidden("known")
_IS_DUPLICATE = hidden("repeated")


def flag_duplicate_keys(df: DataFrame, key: str, flag_col: str) -> DataFrame:
    """Add a boolean ``flag_col`` marking rows whose key is null or duplicated.

    Only the key column is shuffled, which avoids shuffling the full rows that have unique keys.
    """
    duplicate_keys_df = (
        df.groupBy(column(key))
        .agg(F.count("*").alias(_COPIES))
        .filter(f"{_COPIES} > 1")
    )
    flagged_df = with_exists_flag(
        df, key, duplicate_keys_df.select(column(key)), flag_col
    )
    return flagged_df.withColumn(flag_col, column(flag_col) | column(key).isNull())


def find_key_violations(df: DataFrame, key: str) -> DataFrame:
    """Return the primary key values that are duplicated or null.

    ``row_count`` is the number of rows with that value, and ``distinct_rows`` is the number of
    distinct rows among them.
    """
    return (
        flag_duplicate_keys(df, key, _IS_DUPLICATE)
        .filter(_IS_DUPLICATE)
        .groupBy(columns(df.columns))
        .agg(F.count("*").alias(_COPIES))
        .groupBy(column(key))
        .agg(F.sum(_COPIES).alias("row_count"), F.count("*").alias("distinct_rows"))
    )


def orphan_flag(key: ForeignKey) -> str:
    """Return the name of the flag column that ``flag_orphans`` adds for ``key``."""
    return f"unknown_{key.column}"


def flag_orphans(
    df: DataFrame,
    foreign_keys: Sequence[ForeignKey],
    parent_dfs: Mapping[str, DataFrame],
) -> DataFrame:
    """Add a flag per foreign key marking non-null values that have no matching parent row."""
    for key in foreign_keys:
        flag_col = orphan_flag(key)
        already_flagged = column(flag_col) if flag_col in df.columns else F.lit(False)
        parent_keys_df = parent_dfs[key.parent].select(column(key.parent_column))
        is_unmatched = column(key.column).isNotNull() & ~F.col(_KNOWN)
        df = with_exists_flag(df, key.column, parent_keys_df, _KNOWN)
        df = df.withColumn(flag_col, already_flagged | is_unmatched).drop(_KNOWN)
    return df


def is_orphan(foreign_keys: Sequence[ForeignKey]) -> Column:
    """Return whether a row violates any of ``foreign_keys``. Apply ``flag_orphans`` first."""
    return reduce(or_, columns(map(orphan_flag, foreign_keys)), F.lit(False))


def find_orphans(
    df: DataFrame,
    id_col: str,
    foreign_keys: ForeignKey | Sequence[ForeignKey],
    parent_dfs: Mapping[str, DataFrame],
) -> DataFrame:
    """Return one row per child row and violated foreign key, with ``id_col`` as ``child_id``."""

    def find_violations(key: ForeignKey) -> DataFrame:
        children_df = df.select(
            F.lit(key.column).alias("column_name"),
            F.lit(key.parent).alias("parent_table"),
            column(id_col).alias("child_id"),
            column(key.column).alias("missing_value"),
        ).filter("missing_value IS NOT NULL")
        parent_keys_df = parent_dfs[key.parent].select(column(key.parent_column))
        return with_exists_flag(
            children_df, "missing_value", parent_keys_df, _KNOWN
        ).filter(~F.col(_KNOWN))

    violation_dfs = map(
        find_violations, coerce_to_tuple(foreign_keys, ForeignKey, "keys")
    )
    return reduce(DataFrame.unionByName, violation_dfs).drop(_KNOWN)


def find_early_arrivals(
    df: DataFrame, key: str, run_date_col: str, parents_df: DataFrame
) -> DataFrame:
    """Return rows that arrived before their parent, adding ``released_on`` and ``days_held``.

    ``parents_df`` has two columns: a key and a date on which it existed (null if it always has).
    ``run_date_col`` holds each row's arrival date. Both added columns are null if the parent never
    arrived.
    """
    first_seen_df = (
        parents_df.toDF(key, "since")
        .groupBy(column(key))
        .agg(
            F.bool_or(F.isnull("since")).alias(_KNOWN),
            F.min("since").alias("released_on"),
        )
    )
    parent_available = F.col(_KNOWN) | (F.col("released_on") <= column(run_date_col))
    return (
        join_lookup(df.filter(column(key).isNotNull()), first_seen_df, [key])
        .filter(~parent_available.eqNullSafe(True))
        .select(
            *columns(df.columns),
            "released_on",
            F.datediff("released_on", column(run_date_col)).alias("days_held"),
        )
    )
