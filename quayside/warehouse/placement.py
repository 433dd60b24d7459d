"""Layout-aware table reads: physical row positions, data skipping and co-located joins."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.errors import DeclarationError
from quayside.functions.ordinals import ordinal_type, to_ordinal
from quayside.functions.times import to_micros
from quayside.names import column, columns, hidden
from quayside.operators.layout import Z_VALUE, get_integer_sort_columns
from quayside.operators.skew import find_hot_values, join_lookup
from quayside.warehouse.state import TableState
from quayside.warehouse.writes import PART

# Spark names files part-<task>-<job>, with a _<bucket> suffix in bucketed tables.
_TASK_ID_PATTERN = r"/part-(\d+)-[^/]*$"
_PART_AND_FILENAME_PATTERN = rf"/{PART}=[^/]*|/[^/]*$"
_FILE = hidden("file")
_GROUP = hidden("group")


def read_with_bucket(state: TableState) -> DataFrame:
    """Read a bucketed table's stored columns, plus the ``bucket`` ID of each row's file."""
    bucket = F.expr(
        "int(substring_index(substring_index(_metadata.file_name, '.', 1), '_', -1))"
    )
    return state.stored_rows().select(
        *_get_stored_columns(state), bucket.alias("bucket")
    )


def read_with_position(state: TableState) -> DataFrame:
    """Read the stored columns, plus ``file_no`` in write order and ``row_no`` within the file."""
    df = state.stored_rows()
    load_partition_path = F.regexp_replace(_FILE, _PART_AND_FILENAME_PATTERN, "")
    task_id = F.regexp_extract(_FILE, _TASK_ID_PATTERN, 1).try_cast("int")
    file_number = (
        F.row_number().over(Window.orderBy(load_partition_path, task_id, _FILE)) - 1
    )
    paths_df = df.select(F.col("_metadata.file_path").alias(_FILE)).distinct()
    files_df = paths_df.withColumn("file_no", file_number)
    indexed_df = df.select(
        *_get_stored_columns(state),
        F.col("_metadata.file_path").alias(_FILE),
        F.col("_metadata.row_index").alias("row_no"),
    )
    return join_lookup(indexed_df, files_df, [_FILE]).select(
        *_get_stored_columns(state), "file_no", "row_no"
    )


def read_range(
    state: TableState, column_name: str, low: Column, high: Column
) -> DataFrame:
    """Read the rows where the column is between ``low`` (inclusive) and ``high`` (exclusive).

    If the column is a sort key, row groups and pages outside the range are skipped.
    """
    field = state.schema.require(column_name)
    low = low.cast(field.data_type)
    high = high.cast(field.data_type)
    df = state.stored_rows().filter(
        (column(column_name) >= low) & (column(column_name) < high)
    )
    integer_sort_columns = get_integer_sort_columns(
        state.definition.schema.to_spark(), state.definition.layout
    )
    if field.name in integer_sort_columns:
        # Adopted files lack the integer sort column, so it reads as null.
        micros = column(integer_sort_columns[field.name])
        df = df.filter(
            micros.isNull() | ((micros >= to_micros(low)) & (micros < to_micros(high)))
        )
    return df.select(columns(state.schema.names))


def build_data_skipping_report(
    state: TableState, probes: Mapping[str, Sequence]
) -> DataFrame:
    """Report how much of a table an equality filter on each column scans, on average.

    ``probes`` maps each column to the ordinals of the values to filter on. As with Parquet
    statistics, a file counts as scanned if the value is within its min/max range.
    """
    schema = state.definition.schema

    def compute_hit_rate(column_name: str) -> Column:
        data_type = schema.require(column_name).data_type
        ordinal = to_ordinal(column(column_name), data_type)
        values = F.lit(list(probes[column_name])).cast(
            f"array<{ordinal_type(data_type)}>"
        )
        hits = F.filter(
            values, lambda value: value.between(F.min(ordinal), F.max(ordinal))
        )
        rate = F.size(hits) / max(len(probes[column_name]), 1)
        return F.struct(
            F.lit(column_name).alias("filter_column"), rate.alias("hit_rate")
        )

    return (
        state.stored_rows()
        .groupBy("_metadata.file_path", "_metadata.file_size")
        .agg(
            F.count("*").alias("rows"),
            F.array(*map(compute_hit_rate, probes)).alias("rates"),
        )
        .select("rows", "file_size", F.inline("rates"))
        .groupBy("filter_column")
        .agg(
            F.expr("count(*) AS files"),
            F.expr("sum(hit_rate) AS files_read"),
            F.expr("sum(hit_rate * rows) / sum(rows) AS share_of_rows_read"),
            F.expr("sum(hit_rate * file_size) / sum(file_size) AS share_of_bytes_read"),
        )
    )


def summarize_children(
    parent: TableState, child: TableState, *measures: Column
) -> DataFrame:
    """Left join each parent row to ``measures`` aggregated over the child rows with its key.

    Both tables must be bucketed with the same bucket count, so each bucket can be aggregated and
    joined without a shuffle. Hot keys would overload the single task that reads their bucket, so
    that task filters them out, which skips their row groups if the child is also sorted by the
    key. They are aggregated in a second scan that is split by size.
    """
    layouts = parent.definition.layout, child.definition.layout
    if (
        not all(layout.bucket_by for layout in layouts)
        or layouts[0].buckets != layouts[1].buckets
    ):
        raise DeclarationError(
            "both tables need a distribution key and as many buckets"
        )
    parent_key, child_key = (layout.bucket_by for layout in layouts)

    def summarize_by_bucket(parent_df: DataFrame, child_df: DataFrame) -> DataFrame:
        summary_df = child_df.groupBy(column(child_key).alias(parent_key)).agg(
            *measures
        )
        return parent_df.join(summary_df.hint("merge"), parent_key, "left")

    def summarize_hot_keys(parent_df: DataFrame, child_df: DataFrame) -> DataFrame:
        # Wrapping the key in a struct disables the bucketed scan, so Spark splits by size instead.
        struct_key = F.struct(column(child_key).alias(parent_key)).alias(_GROUP)
        summary_df = (
            child_df.groupBy(struct_key)
            .agg(*measures)
            .select(f"{_GROUP}.*", "*")
            .drop(_GROUP)
        )
        return parent_df.join(F.broadcast(summary_df), parent_key, "left")

    parent_df = parent.rows()
    child_df = child.rows().filter(column(child_key).isNotNull())
    hot_keys = find_hot_values(child_df, column(child_key))
    if not hot_keys:
        return summarize_by_bucket(parent_df, child_df)
    is_hot_parent = column(parent_key).isin(hot_keys).eqNullSafe(True)
    is_hot_child = column(child_key).isin(hot_keys)
    return summarize_by_bucket(
        parent_df.filter(~is_hot_parent), child_df.filter(~is_hot_child)
    ).union(
        summarize_hot_keys(
            parent_df.filter(is_hot_parent), child_df.filter(is_hot_child)
        )
    )


def _get_stored_columns(state: TableState) -> list[Column]:
    return columns(state.schema.names + [Z_VALUE] * state.definition.layout.interleaved)
