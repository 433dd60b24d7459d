"""Joins that handle skewed keys by broadcasting or salting."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside import storage
from quayside.names import column, columns, hidden
from quayside.sizes import (
    get_broadcast_threshold,
    fits_broadcast,
    get_shuffle_partitions,
)

# Session config key and default for the minimum row count of a hot key.
HOT_KEY_SETTING = "spark.quayside.hotKeyRows"
HOT_KEY_ROWS = 50_000

# Count column of a pre-aggregated DataFrame: the number of source rows that each row represents.
TALLY = hidden("tally")

_HOT_KEYS_PER_TASK = 4
_SAMPLES_PER_HOT_KEY = 50
_SALT = hidden("salt")


def check_broadcastable(df: DataFrame) -> tuple[DataFrame, bool]:
    """Return ``df``, possibly materialized, and whether it can be broadcast.

    Size estimates ignore how much data filters and aggregations remove. A DataFrame that looks too
    large is therefore materialized and measured, which often avoids shuffling the other join side.
    """
    if get_broadcast_threshold(df.sparkSession) <= 0:
        return df, False
    if fits_broadcast(df):
        return df, True
    materialized_df = storage.materialize(df)
    return materialized_df, fits_broadcast(materialized_df)


def find_hot_values(df: DataFrame, expr: Column) -> list:
    """Return the values of ``expr`` that are frequent enough to overload a task.

    A hot value must reach both the ``HOT_KEY_SETTING`` row count and a quarter of the average rows
    per task, so there are at most four per shuffle partition regardless of table size. Counts are
    estimated from a sample unless ``df`` has a ``TALLY`` column. Sampling only affects how work is
    partitioned, never query results.
    """
    spark = df.sparkSession
    min_hot_rows = int(spark.conf.get(HOT_KEY_SETTING, str(HOT_KEY_ROWS)))
    if TALLY in df.columns:
        weighted_df = df.select(expr.alias("value"), TALLY)
    else:
        fraction = min(1.0, _SAMPLES_PER_HOT_KEY / min_hot_rows)
        weighted_df = df.select(expr.alias("value"), F.lit(1 / fraction).alias(TALLY))
        weighted_df = weighted_df.sample(fraction, seed=0)
    counts = weighted_df.groupBy("value").agg(F.sum(TALLY).alias("rows"))
    relative_threshold = F.sum("rows") / (
        _HOT_KEYS_PER_TASK * get_shuffle_partitions(spark)
    )
    threshold = counts.agg(F.greatest(relative_threshold, F.lit(min_hot_rows))).scalar()
    return [row.value for row in counts.filter(F.col("rows") >= threshold).collect()]


def build_hot_key_condition(df: DataFrame, keys: Sequence[Column]) -> Column | None:
    """Return a predicate that matches the hot keys in ``df``, or ``None`` if there are none."""
    key_hash = F.xxhash64(*keys)
    hot_hashes = find_hot_values(df, key_hash)
    return key_hash.isin(hot_hashes) if hot_hashes else None


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    can_broadcast: bool | None = None,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Left-join ``df`` to ``lookup_df``, which has at most one row per key. Nulls never match.

    A lookup within the broadcast threshold is broadcast, so ``df`` is not shuffled. Pass
    ``can_broadcast`` if its size has already been checked. Otherwise, rows with hot keys (including
    null) are salted by input partition, and the matching lookup row is replicated for every salt.
    Adaptive query execution alone is not enough, as it does not split a skewed join if one side is
    bucketed or has just been aggregated. Pass ``key_counts``, the keys of ``df`` with a ``TALLY``
    column, to avoid scanning ``df`` for hot keys.
    """
    join_keys = list(join_keys)
    if can_broadcast is None:
        lookup_df, can_broadcast = check_broadcastable(lookup_df)
    if can_broadcast:
        return df.join(F.broadcast(lookup_df), join_keys, "left")

    common_schema = (
        df.select(columns(join_keys)).union(lookup_df.select(columns(join_keys))).schema
    )
    coerced_keys = [column(key.name).cast(key.dataType) for key in common_schema]
    is_hot = build_hot_key_condition(
        df if key_counts is None else key_counts, coerced_keys
    )
    if is_hot is None:
        return df.join(lookup_df, join_keys, "left")

    num_salts = F.when(is_hot, get_shuffle_partitions(df.sparkSession)).otherwise(1)
    salted_df = df.withColumn(_SALT, F.pmod(F.spark_partition_id(), num_salts))
    replicated_df = lookup_df.withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*join_keys, _SALT], "left").drop(_SALT)


def with_exists_flag(
    df: DataFrame, key: str, values_df: DataFrame, flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` that is true if ``key`` exists in the single-column ``values_df``."""
    lookup_df = values_df.toDF(key).distinct().withColumn(flag_col, F.lit(True))
    joined_df = join_lookup(df, lookup_df, [key])
    return joined_df.select(
        *columns(df.columns), column(flag_col).isNotNull().alias(flag_col)
    )
