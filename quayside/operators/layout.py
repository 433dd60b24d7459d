"""Partition and order rows for a table's layout in a single shuffle while avoiding skew."""

import math
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StructType, TimestampNTZType

from quayside import sizes
from quayside.functions.ordinals import interleave
from quayside.functions.times import to_micros
from quayside.names import column, columns, hidden
from quayside.operators import quantiles
from quayside.plans.definition import Layout

# Interleaved tables store their Z-order value because Spark sorts buckets only by stored columns.
Z_VALUE = hidden("z_value")

_BUCKET = hidden("bucket")
_SALT = hidden("spread")
_SMALL_BATCH_TASKS = 32
# Spark samples about a million rows to compute range bounds. Past this cap, files get larger.
_MAX_RANGES = 50_000


def repartition_for_layout(
    rows: DataFrame,
    layout: Layout,
    max_files: int | None = None,
    carried: DataFrame | None = None,
) -> DataFrame:
    """Repartition ``rows`` to match ``layout`` once each task sorts by ``get_stored_sort_keys``.

    ``carried`` holds additional rows read from files already in this layout, which skip the
    shuffle. Without a layout, rows are shuffled only if ``max_files`` requests fewer, larger files.
    """
    if layout.interleaved:
        rows = with_z_value(rows, layout)
    rows = _distribute_rows(rows, layout, max_files)
    if carried is not None:
        rows = rows.union(carried.select(columns(rows.columns)))
    if micros_cols := get_integer_sort_columns(rows.schema, layout):
        rows = rows.withColumns(
            {name: to_micros(column(key)) for key, name in micros_cols.items()}
        )
    return rows


def get_stored_sort_keys(layout: Layout) -> list[str]:
    """Return the stored columns by which each file is sorted."""
    return [Z_VALUE] if layout.interleaved else list(layout.sort_by)


def get_integer_sort_columns(schema: StructType, layout: Layout) -> dict[str, str]:
    """Map each TIMESTAMP_NTZ sort key to the column that also stores it as an integer.

    Spark does not push TIMESTAMP_NTZ predicates down to Parquet, so sorting by such a key would
    not enable data skipping. Predicates on the equivalent microsecond value are pushed down.
    """
    ntz_keys = (
        key
        for key in layout.sort_by
        if isinstance(schema[key].dataType, TimestampNTZType)
    )
    return {key: hidden(f"micros_{key}") for key in ntz_keys}


def compute_bucket_id(layout: Layout) -> Column:
    """Return the ID of the bucket that Spark assigns to each row."""
    return F.pmod(F.hash(column(layout.bucket_by)), F.lit(layout.buckets))


def with_bins(rows: DataFrame, layout: Layout) -> Layout:
    """Return ``layout``, with bins computed from ``rows`` if it is interleaved and has none yet."""
    if layout.bins or not layout.interleaved:
        return layout
    if layout.binning == "range":
        return replace(layout, bins=quantiles.compute_min_max(rows, layout.sort_by))
    cuts = quantiles.compute_quantile_cuts(rows, layout.sort_by, 1 << layout.bin_bits)
    return replace(layout, bins=[cut.ordinals for cut in cuts])


def with_z_value(rows: DataFrame, layout: Layout) -> DataFrame:
    """Add ``Z_VALUE``, the position on a Z-order curve that weights all sort keys about equally."""
    bin_cols = {hidden(f"bin_{index}"): key for index, key in enumerate(layout.sort_by)}
    use_quantiles = layout.binning == "quantile"
    assign_bins = (
        quantiles.with_quantile_bins if use_quantiles else quantiles.with_range_bins
    )
    binned_df = assign_bins(
        rows, bin_cols, layout.bin_bits, with_bins(rows, layout).bins
    )
    return binned_df.withColumn(
        Z_VALUE, interleave(list(bin_cols), layout.bin_bits)
    ).drop(*bin_cols)


def _distribute_rows(
    rows: DataFrame, layout: Layout, max_files: int | None
) -> DataFrame:
    partition_cols = _get_partition_columns(layout)
    if layout.bucket_by:
        bucketed_df = rows.withColumn(_BUCKET, compute_bucket_id(layout))
        return _repartition_by_group(
            bucketed_df, [*partition_cols, F.col(_BUCKET)]
        ).drop(_BUCKET)
    if layout.sort_by:
        # Add a salt as the last range key so rows with a hot key can span multiple files.
        range_cols = [*partition_cols, *columns(get_stored_sort_keys(layout)), _SALT]
        salted_df = rows.withColumn(_SALT, _build_deterministic_salt(rows))
        num_files = _estimate_file_count(rows, layout)
        return salted_df.repartitionByRange(
            min(num_files, max_files or num_files), *range_cols
        ).drop(_SALT)
    if partition_cols:
        return _repartition_by_group(rows, partition_cols)
    return rows.hint("rebalance") if max_files else rows


def _repartition_by_group(rows: DataFrame, group_cols: list[Column]) -> DataFrame:
    """Co-locate the rows of each group, since each group is written to its own files.

    A rebalance lets Spark split a skewed group across tasks. It would also coalesce a small batch
    into one task that writes all files sequentially, so small batches use a plain repartition.
    """
    if sizes.fits_broadcast(rows):
        num_partitions = min(
            sizes.get_shuffle_partitions(rows.sparkSession), _SMALL_BATCH_TASKS
        )
        return rows.repartition(num_partitions, *group_cols)
    return rows.hint("rebalance", *group_cols)


def _get_partition_columns(layout: Layout) -> list[Column]:
    return [column(layout.partition_by)] if layout.partition_by else []


def _build_deterministic_salt(rows: DataFrame) -> Column:
    """Build a salt that distinguishes rows, including duplicates in different input partitions.

    Unlike a random salt, it is stable across task retries.
    """
    hashable_cols = [
        field.name for field in rows.schema if isinstance(field.dataType, AtomicType)
    ]
    return F.xxhash64(F.spark_partition_id(), *columns(hashable_cols))


def _estimate_file_count(rows: DataFrame, layout: Layout) -> int:
    """Estimate the file count that makes each file about the size of one input split."""
    spark = rows.sparkSession
    size_bytes = sizes.estimate_size_bytes(rows)
    if size_bytes >= sizes.UNKNOWN_BYTES:
        num_files = sizes.get_shuffle_partitions(spark)
    else:
        num_files = math.ceil(size_bytes / sizes.split_bytes(spark))
    return max(min(num_files, _MAX_RANGES), layout.min_files)
