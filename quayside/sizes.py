"""DataFrame size estimates and the session thresholds they are compared against."""

from pyspark.sql import DataFrame, SparkSession

# Spark reports at least this many bytes when a DataFrame's size is unknown.
UNKNOWN_BYTES = 1 << 56


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``, capped at the total size of its inputs.

    The cap corrects overestimates for joins, and is valid as long as no join fans out.
    """
    plan = df._jdf.queryExecution().optimizedPlan()
    leaves = plan.collectLeaves()
    leaf_sizes = [
        leaves.apply(index).stats().sizeInBytes() for index in range(leaves.size())
    ]
    return min(int(plan.stats().sizeInBytes()), sum(map(int, leaf_sizes)))


def count_input_files(df: DataFrame) -> int:
    """Count the input files of ``df`` without transferring their paths out of the JVM."""
    return len(df._jdf.inputFiles())


def fits_broadcast(df: DataFrame) -> bool:
    return estimate_size_bytes(df) <= get_broadcast_threshold(df.sparkSession)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold``, in bytes."""
    return _get_sql_conf(spark).autoBroadcastJoinThreshold()


def split_bytes(spark: SparkSession) -> int:
    """``spark.sql.files.maxPartitionBytes``, in bytes."""
    return _get_sql_conf(spark).filesMaxPartitionBytes()


def get_shuffle_partitions(spark: SparkSession) -> int:
    return _get_sql_conf(spark).numShufflePartitions()


def _get_sql_conf(spark: SparkSession):
    return spark._jsparkSession.sessionState().conf()
