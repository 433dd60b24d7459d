"""Hourly volume anomaly detection, to catch incomplete or inflated extracts."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.names import column

_SLOT_COLUMNS = ["hour_of_day", "weekend"]


def compute_hourly_volumes(
    df: DataFrame, time_col: str, id_col: str, start_date: date, end_date: date
) -> DataFrame:
    """Count distinct IDs for every hour from ``start_date`` to ``end_date``, inclusive."""
    start_ts = F.expr(f"TIMESTAMP_NTZ '{start_date} 00:00:00'")
    num_hours = 24 * ((end_date - start_date).days + 1)
    hour_offset = F.call_function(
        "div", column(time_col) - start_ts, F.expr("INTERVAL 1 HOUR")
    )
    counts_df = (
        df.filter((column(time_col) >= start_ts) & (hour_offset < num_hours))
        .groupBy(hour_offset.alias("hour"))
        .agg(F.count_distinct(column(id_col)).alias("volume"))
    )
    hour_spine_df = df.sparkSession.range(0, num_hours, numPartitions=1).selectExpr(
        "id", "0L"
    )
    return (
        counts_df.union(hour_spine_df)
        .groupBy(F.timestamp_add("HOUR", F.col("hour"), start_ts).alias("hour_start"))
        .agg(F.sum("volume").alias("volume"))
    )


def fit_volume_model(volumes_df: DataFrame) -> DataFrame:
    """Fit the ``expected`` volume per hour of day and day type (weekday or weekend).

    The model is an hour factor times a day-type factor. The input must cover whole days, which
    gives the Poisson maximum likelihood estimate a closed form: the hour's share of total volume
    times the day type's mean daily volume.
    """
    slots = _with_slot(volumes_df).groupBy(_SLOT_COLUMNS)
    slots = slots.agg(F.sum("volume").alias("volume"), F.count("*").alias("days"))
    hour_window = Window.partitionBy("hour_of_day")
    day_type_window = Window.partitionBy("weekend")
    slots = slots.withColumn("hour_volume", F.sum("volume").over(hour_window))
    hour_share = F.try_divide("hour_volume", F.sum("hour_volume").over(day_type_window))
    daily_mean = F.sum("volume").over(day_type_window) / F.col("days")
    return slots.select(
        *_SLOT_COLUMNS,
        F.coalesce(hour_share * daily_mean, F.lit(0.0)).alias("expected"),
    )


def score_volumes(
    volumes_df: DataFrame,
    model_df: DataFrame,
    rel_tolerance: float = 0.5,
    num_stddevs: float = 3.0,
) -> DataFrame:
    """Flag hours that deviate by more than ``rel_tolerance`` plus ``num_stddevs`` Poisson sigmas."""
    actual = F.col("volume")
    expected = F.coalesce("expected", F.lit(0.0))
    threshold = rel_tolerance * expected + num_stddevs * F.sqrt(expected)
    # The model has at most 48 rows, so it is safe to broadcast.
    return (
        _with_slot(volumes_df)
        .join(F.broadcast(model_df), _SLOT_COLUMNS, "left")
        .select(
            "hour_start",
            actual.alias("actual"),
            expected.alias("expected"),
            (F.abs(actual - expected) > threshold).alias("abnormal"),
        )
    )


def _with_slot(volumes_df: DataFrame) -> DataFrame:
    return volumes_df.selectExpr(
        "*",
        "hour(hour_start) AS hour_of_day",
        "weekday(date(hour_start)) >= 5 AS weekend",
    )
