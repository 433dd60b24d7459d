"""Exact and approximate column statistics, and skew metrics for choosing a distribution key."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    AtomicType,
    BinaryType,
    DataType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from quayside.functions.parsing import convert
from quayside.functions.sketches import estimate_distinct_count, build_hll_sketch
from quayside.names import column, columns
from quayside.session import create_local_df

_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def compute_exact_statistics(df: DataFrame) -> DataFrame:
    """Compute exact statistics for each column.

    Reports row, null and distinct counts, the minimum and maximum as strings, and the maximum
    string length in bytes.

    A single scan unpivots the data into one value column per type, preserving each type's sort
    order. Values are counted before the shuffle, and all statistics are derived from those counts.
    """
    comparable_cols = {field.name: _to_comparable(field) for field in df.schema}
    types = list(dict.fromkeys(data_type for _, data_type in comparable_cols.values()))
    value_cols = [f"slot_{index}" for index in range(len(types))]

    def build_unpivot_struct(name: str) -> Column:
        value, value_type = comparable_cols[name]
        typed_values = (
            value if t == value_type else F.lit(None).cast(t) for t in types
        )
        struct_fields = (
            expr.alias(c) for expr, c in zip(typed_values, value_cols, strict=True)
        )
        return F.struct(F.lit(name).alias("column_name"), *struct_fields)

    def aggregate_as_string(agg_func: Callable[[str], Column]) -> Column:
        return F.coalesce(
            *(
                _cast_to_string(agg_func(c), t)
                for c, t in zip(value_cols, types, strict=True)
            )
        )

    unpivoted_df = df.select(
        F.inline(F.array(*map(build_unpivot_struct, comparable_cols)))
    )
    value_counts = unpivoted_df.groupBy("column_name", *value_cols).agg(
        F.count("*").alias("rows")
    )
    has_value = F.expr(" OR ".join(f"{c} IS NOT NULL" for c in value_cols))
    string_cols = [
        c for c, t in zip(value_cols, types, strict=True) if isinstance(t, StringType)
    ]
    max_bytes = F.max(
        F.octet_length(F.coalesce(*string_cols, F.lit(None).cast("string")))
    )
    return (
        _add_placeholder_rows(value_counts, df.columns)
        .groupBy("column_name")
        .agg(
            _sum_or_zero(F.col("rows")).alias("row_count"),
            _sum_or_zero(F.when(~has_value, F.col("rows"))).alias("null_count"),
            F.count_if(has_value).alias("distinct_count"),
            aggregate_as_string(F.min).alias("min_value"),
            aggregate_as_string(F.max).alias("max_value"),
            max_bytes.alias("max_bytes"),
        )
    )


def estimate_statistics(df: DataFrame) -> DataFrame:
    """Compute each column's exact row and null counts, and its distinct count to within about 1%.

    Takes a single scan and shuffles only one small sketch per task and column.
    """
    summaries = (
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(column(field.name).isNull()).alias("null_count"),
            estimate_distinct_count(build_hll_sketch(_to_comparable(field)[0])).alias(
                "distinct_estimate"
            ),
        )
        for field in df.schema
    )
    return df.agg(F.array(*summaries).alias("summaries")).select(F.inline("summaries"))


def count_nulls(df: DataFrame) -> dict[str, tuple[int, int]]:
    """Return the non-null and null counts for each column."""
    total, *non_null_counts = df.agg(
        F.count("*"), *map(F.count, columns(df.columns))
    ).first()
    return {
        name: (count, total - count)
        for name, count in zip(df.columns, non_null_counts, strict=True)
    }


def find_frequent_values(
    df: DataFrame, col_names: Sequence[str], share: float = 0.01
) -> DataFrame:
    """Find the non-null values that occur in at least ``share`` of the rows.

    The columns must have the same type. The first pass finds a bounded set of candidates with no
    false negatives. The second counts only those candidates, so the counts are exact and rare
    values are never shuffled.
    """
    keys_df = df.select(columns(col_names)).toDF(
        *(f"key_{index}" for index in range(len(col_names)))
    )
    candidates = keys_df.freqItems(keys_df.columns, share / 2).first()
    candidates_df = keys_df.select(
        [
            F.when(F.col(key).isin(values), F.col(key)).alias(name)
            for key, values, name in zip(
                keys_df.columns, candidates, col_names, strict=True
            )
        ]
    )
    return (
        _count_values(candidates_df, col_names)
        .selectExpr("*", "sum(rows) OVER (PARTITION BY column_name) AS table_rows")
        .filter(f"value IS NOT NULL AND rows >= table_rows * {share}BD")
    )


def measure_key_skew(
    df: DataFrame, col_names: Sequence[str], num_buckets: int
) -> DataFrame:
    """Compare candidate distribution keys of the same type by their most frequent value.

    Equal values go to the same bucket, as do nulls. ``least_skew`` is therefore a lower bound on
    the ratio of largest to average bucket size when distributing by the column.
    """
    has_value = F.col("value").isNotNull()
    count = F.col("rows")
    most_frequent = F.min(F.when(has_value, F.struct((-count).alias("fewer"), "value")))
    top_count = F.coalesce(-most_frequent["fewer"], F.lit(0))
    null_count = _sum_or_zero(F.when(~has_value, count))
    skew = F.try_divide(F.greatest(top_count, null_count) * num_buckets, F.sum(count))
    return (
        _add_placeholder_rows(_count_values(df, col_names), col_names)
        .groupBy("column_name")
        .agg(
            F.count("value").alias("distinct_values"),
            null_count.alias("null_rows"),
            most_frequent["value"].alias("top_value"),
            top_count.alias("top_rows"),
            F.greatest(skew, F.lit(1.0)).alias("least_skew"),
        )
    )


def _count_values(df: DataFrame, col_names: Sequence[str]) -> DataFrame:
    unpivoted_df = df.unpivot([], columns(col_names), "column_name", "value")
    return unpivoted_df.groupBy("column_name", "value").agg(F.count("*").alias("rows"))


def _add_placeholder_rows(counts: DataFrame, col_names: Sequence[str]) -> DataFrame:
    """Add a row of nulls per column so that every column is reported even if the table is empty."""
    placeholders_df = create_local_df(
        counts.sparkSession, zip(col_names), "column_name string"
    )
    return counts.unionByName(placeholders_df, allowMissingColumns=True)


def _sum_or_zero(count: Column) -> Column:
    return F.coalesce(F.sum(count), F.lit(0))


def _to_comparable(field: StructField) -> tuple[Column, DataType]:
    """Return a comparable column and its type, serializing nested values to JSON strings."""
    if isinstance(field.dataType, AtomicType):
        return column(field.name), field.dataType
    return convert(column(field.name), field.dataType, StringType()), StringType()


def _cast_to_string(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, TimestampType | TimestampNTZType):
        # Unlike date_format, to_csv does not apply the session time zone to the value.
        utc = convert(value, data_type, TimestampNTZType())
        text = F.to_csv(F.struct(utc), {"timestampNTZFormat": _TIMESTAMP_FORMAT})
        return F.when(value.isNotNull(), text)
    if isinstance(data_type, BinaryType):
        return F.hex(value)
    return value.try_cast("string")
