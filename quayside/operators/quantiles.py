"""Equal-width binning, and equal-frequency binning based on mergeable quantile sketches."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.ordinals import from_ordinal, ordinal_type, to_ordinal
from quayside.names import column, hidden, quoted
from quayside.session import create_local_df

# KLL sketch size. Gives a rank error of about 0.04% and uses less than a megabyte.
SKETCH_SIZE = 8192


class QuantileCuts(NamedTuple):
    """A column's non-null count and its quantile cut points as ordinals."""

    value_count: int
    ordinals: list


def compute_quantile_cuts(
    rows: DataFrame, col_names: Sequence[str], ranges: int
) -> list[QuantileCuts]:
    """Compute cut points that split each column into ``ranges`` bins with similar row counts.

    Takes a single pass and does not sort.
    """
    probabilities = ", ".join(f"{step / ranges}D" for step in range(1, ranges))
    sql_types = [ordinal_type(_get_column_type(rows, name)) for name in col_names]
    ordinals_df = rows.select(
        [
            _get_ordinal_column(rows, name).alias(f"c{i}")
            for i, name in enumerate(col_names)
        ]
    )
    agg_exprs = (
        f"""struct(count(c{i}), if(count(c{i}) = 0, array(), kll_sketch_get_quantile_{sql_type}(
                kll_sketch_agg_{sql_type}(c{i}, {SKETCH_SIZE}), CAST(array({probabilities}) AS array<double>))))
        """
        for i, sql_type in enumerate(sql_types)
    )
    return [
        QuantileCuts(*summary) for summary in ordinals_df.selectExpr(*agg_exprs).first()
    ]


def compute_range_boundaries(rows: DataFrame, name: str, ranges: int) -> DataFrame:
    """Return the boundary values that split a column into ``ranges`` bins with similar row counts."""
    data_type = _get_column_type(rows, name)
    (cuts,) = compute_quantile_cuts(rows, [name], ranges)
    schema = f"boundary_no int, ordinal {ordinal_type(data_type)}"
    return create_local_df(
        rows.sparkSession, enumerate(cuts.ordinals, 1), schema
    ).select(
        "boundary_no",
        from_ordinal(F.col("ordinal"), data_type).alias("boundary"),
        F.lit(cuts.value_count).cast("bigint").alias("value_count"),
    )


def with_quantile_bins(
    rows: DataFrame, bins: Mapping[str, str], bits: int, cuts: Sequence[Sequence]
) -> DataFrame:
    """Add approximately equal-frequency bin numbers below ``2 ** bits``. Nulls go in bin 0.

    ``bins`` maps each output column to its input column, and ``cuts`` holds each column's ordinals
    from ``compute_quantile_cuts``. Bins are assigned by binary search, one bit per step.
    """
    input_cols = list(bins.values())
    ordinal_cols = [hidden(f"ordinal_{index}") for index in range(len(bins))]
    rows = rows.withColumns(
        {
            ordinal_col: _get_ordinal_column(rows, name)
            for ordinal_col, name in zip(ordinal_cols, input_cols, strict=True)
        }
        | dict.fromkeys(bins, F.lit(0))
    )
    boundary_arrays = [
        F.split(F.lit(",".join(map(repr, cut_points))), ",").try_cast(
            f"array<{ordinal_type(_get_column_type(rows, name))}>"
        )
        for cut_points, name in zip(cuts, input_cols, strict=True)
    ]
    for step in (1 << bit for bit in reversed(range(bits))):
        updated_bins = {}
        for output_col, ordinal_col, boundaries in zip(
            bins, ordinal_cols, boundary_arrays, strict=True
        ):
            current_bin = column(output_col)
            exceeds_boundary = F.col(ordinal_col) > F.get(
                boundaries, current_bin + (step - 1)
            )
            updated_bins[output_col] = F.when(
                exceeds_boundary, current_bin + step
            ).otherwise(current_bin)
        rows = rows.withColumns(updated_bins)
    return rows.drop(*ordinal_cols)


def compute_min_max(rows: DataFrame, col_names: Sequence[str]) -> list[tuple]:
    """Return the minimum and maximum finite ordinal of each column."""

    def build_min_max(name: str) -> Column:
        value = _get_ordinal_column(rows, name)
        if ordinal_type(_get_column_type(rows, name)) == "double":
            value = F.when(F.abs(value) < float("inf"), value)
        return F.struct(F.min(value), F.max(value))

    return list(map(tuple, rows.select(*map(build_min_max, col_names)).first()))


def with_range_bins(
    rows: DataFrame, bins: Mapping[str, str], bits: int, ranges: Sequence[Sequence]
) -> DataFrame:
    """Add equal-width bin numbers from 0 to ``2 ** bits - 1`` across each column's range.

    ``ranges`` holds the bounds, as returned by ``compute_min_max``. Integer, decimal and temporal
    values are binned with exact arithmetic. Out-of-range values are clamped to the first or last
    bin, and nulls go in bin 0.
    """
    max_bin = (1 << bits) - 1
    rows = rows.withColumns(
        {
            output_col: _get_ordinal_column(rows, name)
            for output_col, name in bins.items()
        }
    )
    exact_flags = [
        ordinal_type(_get_column_type(rows, name)) == "bigint" for name in bins.values()
    ]

    def compute_bin(name: str, is_exact: bool, low, high) -> Column:
        if low == high:
            return F.lit(0).cast("bigint")
        if is_exact:
            clamped = f"least(greatest({name}, {low}BD), {high}BD)"
            scaled = f"(CAST({clamped} AS decimal(19)) - {low}BD) * {max_bin}BD DIV {high - low}BD"
        else:
            normalized = f"({name} / 2 - {low / 2!r}D) / {high / 2 - low / 2!r}D"
            scaled = f"floor(least(greatest({normalized}, 0), 1) * {max_bin})"
        return F.expr(f"coalesce({scaled}, 0)")

    return rows.withColumns(
        {
            output_col: compute_bin(quoted(output_col), is_exact, *bounds)
            for output_col, is_exact, bounds in zip(
                bins, exact_flags, ranges, strict=True
            )
        }
    )


def _get_column_type(rows: DataFrame, name: str):
    return rows.select(column(name)).schema[0].dataType


def _get_ordinal_column(rows: DataFrame, name: str) -> Column:
    return to_ordinal(column(name), _get_column_type(rows, name))
