"""Helpers for Spark sessions, concurrent jobs and small local DataFrames."""

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Result = TypeVar("Result")

# These settings speed up loads and reduce file sizes; they do not affect results.
SUGGESTED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def session_builder(app_name: str = "quayside") -> SparkSession.Builder:
    """Return a session builder with the suggested settings; ``spark-submit`` sets the master."""
    return SparkSession.builder.appName(app_name).config(map=SUGGESTED_SETTINGS)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small metadata DataFrame via Arrow, so reading it needs no Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_in_parallel(
    spark: SparkSession,
    funcs: Sequence[Callable[[], Result]],
    max_workers: int | None = None,
) -> list[Result]:
    """Run functions that submit Spark jobs concurrently, and return their results in order.

    They start in order and inherit the caller's job group, so cancelling the group stops them too.
    """
    with ThreadPoolExecutor(max_workers or len(funcs) or 1) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func)) for func in funcs
        ]
        return [future.result() for future in futures]
