"""Compact distinct-count sketches that can be stored and merged without rescanning the data."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A HyperLogLog sketch of 2 ** 14 registers takes 16 KB and has a standard error of 0.8%.
SKETCH_BITS = 14


def build_hll_sketch(value: Column) -> Column:
    """Aggregate non-null values into an HLL sketch, hashing them first to support any type."""
    return F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), SKETCH_BITS)


def estimate_distinct_count(sketch: Column) -> Column:
    return F.hll_sketch_estimate(sketch)
