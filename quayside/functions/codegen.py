"""Expression caching and codegen helpers that speed up wide projections."""

from collections.abc import Callable
from functools import lru_cache, wraps

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F


def cached_expression(builder: Callable) -> Callable:
    """Memoize an expression builder, since a schedule reads the same columns on every run.

    Building an expression takes many JVM calls. The result is only valid for the lifetime of that
    JVM, so the Py4J gateway is part of the cache key.
    """
    cached = lru_cache(maxsize=4096)(lambda gateway, *args: builder(*args))
    return wraps(builder)(lambda *args: cached(SparkContext._gateway, *args))


def without_whole_stage_codegen(value: Column) -> Column:
    """Return ``value`` unchanged, but exclude its projection from whole-stage codegen.

    Whole-stage codegen compiles a projection into a single Java method. Parsing just eight columns
    exceeds the JVM's 8000-byte JIT limit and halves load throughput. A higher-order function forces
    the projection to be compiled column by column, regardless of the session's
    ``spark.sql.codegen.hugeMethodLimit``.
    """
    return F.get(F.transform(F.array(value), lambda x: x), 0)
