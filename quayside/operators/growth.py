"""Low-cost estimates of key cardinality growth and overlap across runs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside import storage
from quayside.functions.sketches import estimate_distinct_count, build_hll_sketch
from quayside.names import column
from quayside.operators.skew import join_lookup, with_exists_flag
from quayside.session import create_local_df

# Keys sampled per batch. Keeps the standard error of the overlap below 0.8% of the batch.
SAMPLED_KEYS = 4096


def summarize_runs(df: DataFrame, key: str, run: str) -> DataFrame:
    """Return a compact, storable summary per run: a ``rows`` count and an HLL key ``sketch``."""
    aggregations = F.count("*").alias("rows"), build_hll_sketch(column(key)).alias(
        "sketch"
    )
    return df.groupBy(column(run)).agg(*aggregations)


def compute_running_totals(summaries_df: DataFrame, run: str) -> DataFrame:
    """Compute per-run and cumulative row counts and distinct key estimates from summaries alone.

    A run may have multiple summaries. The window has one row per run, regardless of table size.
    """
    runs_df = summaries_df.groupBy(column(run)).agg(
        F.sum("rows").alias("rows"), F.hll_union_agg("sketch").alias("sketch")
    )
    window = Window.orderBy(column(run)).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return runs_df.select(
        column(run),
        F.col("rows").alias("run_rows"),
        F.sum("rows").over(window).alias("total_rows"),
        estimate_distinct_count(F.col("sketch")).alias("run_keys"),
        estimate_distinct_count(F.hll_union_agg("sketch").over(window)).alias(
            "total_keys"
        ),
    )


def estimate_overlap(
    table_df: DataFrame, batches_df: DataFrame, key: str, run: str
) -> DataFrame:
    """Estimate distinct key counts for each batch, the table and their intersection.

    Low overlap suggests an append, high overlap an upsert, and near-total table coverage a
    rebuild. With sketch intersection, a large table's error would dominate the estimate for a
    small batch. Instead, a fixed-size sample of each batch's keys is looked up in the table, whose
    key column is scanned but not shuffled.
    """
    batches_df = batches_df.select(column(run).alias("run"), column(key).alias("key"))
    table_df = table_df.select(column(key).alias("key"))
    distinct_count = estimate_distinct_count(build_hll_sketch(F.col("key")))
    (table_key_count,) = table_df.agg(distinct_count).first()
    counts_df = batches_df.groupBy("run").agg(
        F.count("*").alias("rows"), distinct_count.alias("keys")
    )
    counts_df = create_local_df(
        table_df.sparkSession, counts_df.collect(), counts_df.schema
    )

    # Hash-based sampling selects each key with equal probability, regardless of its row count.
    is_sampled = (
        F.pmod(F.xxhash64("run", "key"), F.greatest("keys", F.lit(1))) < SAMPLED_KEYS
    )
    sample_df = join_lookup(
        batches_df.filter("key IS NOT NULL"), counts_df, ["run"]
    ).filter(is_sampled)
    sample_df = storage.materialize(sample_df.select("run", "key").distinct())
    matched_df = (
        with_exists_flag(table_df, "key", sample_df.select("key"), "drawn")
        .filter("drawn")
        .distinct()
    )
    overlap_df = (
        sample_df.join(matched_df, "key", "left")
        .groupBy("run")
        .agg((F.count("drawn") / F.count("*")).alias("share"))
    )
    shared_key_count = F.round(F.coalesce("share", F.lit(0)) * F.col("keys")).cast(
        "bigint"
    )
    return counts_df.join(overlap_df, "run", "left").select(
        F.col("run").alias(run),
        F.col("rows").alias("batch_rows"),
        F.col("keys").alias("batch_keys"),
        F.lit(table_key_count).cast("bigint").alias("table_keys"),
        F.least(shared_key_count, F.lit(table_key_count)).alias("shared_keys"),
    )
