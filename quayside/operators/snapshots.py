"""Compare full extracts with each other or with a table.

Keys are compared by their sets of distinct rows, so duplicate rows do not count as changes. The two
sides are unioned and aggregated rather than joined, which avoids fan-out on duplicate keys.
"""

from collections.abc import Sequence
from itertools import chain, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.names import column, columns, hidden

_IS_NEW = hidden("is_new")
_OLD_ROWS = hidden("old_rows")
_NEW_ROWS = hidden("new_rows")
_DIFFERS = hidden("differs")


def reconcile(
    table: DataFrame, extract: DataFrame, key: str, compare_cols: Sequence[str]
) -> DataFrame:
    """Return the keys that differ between a table and a full extract of its source.

    ``finding`` is ``missing_in_table``, ``gone_from_source`` (a deletion, which upserts do not
    propagate) or ``differs``.
    """
    table, extract = (
        df.select(columns([key, *compare_cols])) for df in (table, extract)
    )
    combined_df = table.withColumn(_IS_NEW, F.lit(False)).union(
        extract.withColumn(_IS_NEW, F.lit(True))
    )
    return _find_differing_keys(combined_df, [key], compare_cols).select(
        column(key),
        _classify_change("missing_in_table", "gone_from_source", "differs").alias(
            "finding"
        ),
        F.col(_OLD_ROWS).alias("table_rows"),
        F.col(_NEW_ROWS).alias("source_rows"),
    )


def diff_extracts(
    extracts: DataFrame, key: str, version: str, compare_cols: Sequence[str], run: str
) -> DataFrame:
    """Return the keys inserted, updated or deleted by each extract after the first.

    ``run`` names the extract date column. An update is ``silent`` if its version did not increase,
    so a version-based incremental load would miss it.
    """
    run_column = column(run)
    dates = sorted(
        row[0] for row in extracts.select(run_column).distinct().dropna().collect()
    )
    next_date_map = F.create_map(*map(F.lit, chain.from_iterable(pairwise(dates))))
    extract_date = F.when(run_column.isin(dates[1:]), run_column)
    next_date = next_date_map[run_column] if dates[1:] else F.lit(None)
    # Each row is the new side of its own extract's comparison and the old side of the next one's.
    comparison_sides = F.array(
        F.struct(extract_date.alias(run), F.lit(True).alias(_IS_NEW)),
        F.struct(next_date.alias(run), F.lit(False).alias(_IS_NEW)),
    )
    compare_cols = list(dict.fromkeys([*compare_cols, version]))
    combined_df = extracts.select(
        *columns([key, *compare_cols]), F.inline(comparison_sides)
    )

    def get_max_version(count_col: str) -> Column:
        return F.max(F.when(F.col(count_col) > 0, column(version)))

    version_aggs = get_max_version(_OLD_ROWS).alias("old_version"), get_max_version(
        _NEW_ROWS
    ).alias("new_version")
    return (
        _find_differing_keys(combined_df, [run, key], compare_cols, *version_aggs)
        .withColumn("change_type", _classify_change("insert", "delete", "update"))
        .select(
            *columns([run, key, "change_type", "old_version", "new_version"]),
            F.expr(
                "change_type = 'update' AND (new_version > old_version) IS NOT TRUE AS silent"
            ),
        )
    )


def _find_differing_keys(
    combined_df: DataFrame,
    keys: Sequence[str],
    compare_cols: Sequence[str],
    *extra_aggs: Column
) -> DataFrame:
    for key in columns(keys):
        combined_df = combined_df.filter(key.isNotNull())
    is_new = F.col(_IS_NEW)
    return (
        combined_df.groupBy(columns([*keys, *compare_cols]))
        .agg(F.count_if(~is_new).alias(_OLD_ROWS), F.count_if(is_new).alias(_NEW_ROWS))
        .groupBy(columns(keys))
        .agg(
            F.bool_or(F.least(_OLD_ROWS, _NEW_ROWS) == 0).alias(_DIFFERS),
            *extra_aggs,
            F.sum(_OLD_ROWS).alias(_OLD_ROWS),
            F.sum(_NEW_ROWS).alias(_NEW_ROWS),
        )
        .filter(_DIFFERS)
    )


def _classify_change(insert_label: str, delete_label: str, update_label: str) -> Column:
    is_insert = F.col(_OLD_ROWS) == 0
    is_delete = F.col(_NEW_ROWS) == 0
    return (
        F.when(is_insert, insert_label)
        .when(is_delete, delete_label)
        .otherwise(update_label)
    )
