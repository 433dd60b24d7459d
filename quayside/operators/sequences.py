"""Skew-aware row numbering per key, with hot keys split across multiple tasks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.names import column, columns, hidden
from quayside.operators.quantiles import compute_quantile_cuts, with_quantile_bins
from quayside.operators.skew import build_hot_key_condition
from quayside.sizes import get_shuffle_partitions

_SPAN = hidden("span")
_ROW_COUNT = hidden("rows")
_FIRST = hidden("first")
_BEFORE = hidden("before")
_NEXT = hidden("next")
_MAX_SPAN_BITS = 12


def with_row_number_and_lead(
    df: DataFrame,
    key: str,
    order_by: str,
    row_number_col: str,
    lead_col: str,
    stats_source_df: DataFrame | None = None,
) -> DataFrame:
    """Add each row's 1-based row number and the next ``order_by`` value within its key.

    ``key`` and ``order_by`` must be non-null and unique in combination. Hot keys are split into
    spans at quantiles of ``order_by``. Each span is numbered independently, then joined to a
    summary row holding its offset and the next span's first value. Pass ``stats_source_df`` to
    compute hot keys and quantiles from a cheaper DataFrame with a similar distribution.
    """
    stats_source_df = df if stats_source_df is None else stats_source_df
    key_column = column(key)
    order_column = column(order_by)
    is_hot = build_hot_key_condition(stats_source_df, [key_column])
    if is_hot is None:
        key_window = Window.partitionBy(key_column).orderBy(order_column)
        row_number = F.row_number().over(key_window)
        next_value = F.lead(order_column).over(key_window)
        return df.withColumns(
            {row_number_col: row_number.cast("bigint"), lead_col: next_value}
        )

    bits = min(get_shuffle_partitions(df.sparkSession).bit_length() + 1, _MAX_SPAN_BITS)
    (cuts,) = compute_quantile_cuts(
        stats_source_df.filter(is_hot), [order_by], 1 << bits
    )
    binned_df = with_quantile_bins(df, {_SPAN: order_by}, bits, [cuts.ordinals])
    binned_df = binned_df.withColumn(_SPAN, F.when(is_hot, F.col(_SPAN)).otherwise(0))

    summary_window = Window.partitionBy(key_column).orderBy(_SPAN)
    span_summaries = (
        binned_df.filter(is_hot)
        .groupBy(key_column, _SPAN)
        .agg(F.count("*").alias(_ROW_COUNT), F.min(order_column).alias(_FIRST))
        .select(
            key_column,
            _SPAN,
            (F.sum(_ROW_COUNT).over(summary_window) - F.col(_ROW_COUNT)).alias(_BEFORE),
            F.lead(_FIRST).over(summary_window).alias(_NEXT),
        )
    )
    span_window = Window.partitionBy(key_column, _SPAN).orderBy(order_column)
    return binned_df.join(span_summaries, [key, _SPAN], "left").select(
        *columns(df.columns),
        (F.row_number().over(span_window) + F.coalesce(_BEFORE, F.lit(0))).alias(
            row_number_col
        ),
        F.coalesce(F.lead(order_column).over(span_window), _NEXT).alias(lead_col),
    )
