"""JSON Lines format: one object per line, mapped to columns by name or by declared paths."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DatetimeType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
)

from quayside.functions import json_text
from quayside.functions.codegen import cached_expression, without_whole_stage_codegen
from quayside.plans.schema import Schema
from quayside.plans.types import Field
from quayside.sources.lines import UTF8, WELL_FORMED, LineFormat
from quayside.sources.records import field_name

# Matches values that Spark's JSON parser may have reformatted: an array or object,
# a number with a fraction or exponent, or a negative zero.
_REFORMATTED_VALUE_PATTERN = r'\A(?:[\[{]|(?:0|-?\d+\.\d+(?:E-?\d+)?|"-?Infinity")\z)'
# The number of decimal digits guaranteed to round-trip through a double.
_DOUBLE_DIGITS = 14

JsonPathSteps = tuple[str | int, ...]


@dataclass(frozen=True)
class JsonLines(LineFormat):
    """Newline-delimited JSON. Duplicate keys take the last value, and missing fields are null.

    ``paths`` maps columns to JSON paths such as ``meta.agent.id`` or ``tags[0]``. A path resolves
    to null if a step does not find the expected object or array. Other columns are matched by name.
    With ``ignore_case``, top-level keys are matched case-insensitively (ASCII only). See
    ``Delimited`` for the other options.
    """

    paths: Mapping[str, str] = field(default_factory=dict)
    line_end: str | None = None
    ignore_case: bool = False
    compression: str | None = None
    encoding: str = UTF8

    def split(self, lines: DataFrame, schema: Schema) -> DataFrame:
        declared_paths = {
            schema.require(name, "column with a path"): json_text.parse_json_path(path)
            for name, path in self.paths.items()
        }
        paths = [declared_paths.get(column, (column.name,)) for column in schema]
        parsed_df = self._parse(lines, list(dict.fromkeys(steps[0] for steps in paths)))
        parsed_df, nested_cols = _resolve_json_paths(
            parsed_df, [s for s in paths if len(s) > 1], self.ignore_case
        )

        def extract_text(column: Field, steps: JsonPathSteps) -> Column:
            if steps in nested_cols:
                return nested_cols[steps]
            return _extract_top_level_field(*steps, column.data_type, self.ignore_case)

        field_cols = {
            field_name(index): value
            for index, value in enumerate(map(extract_text, schema, paths))
        }
        well_formed = json_text.is_single_json_object(
            F.col("raw_line"), F.col("sealed")
        )
        return parsed_df.withColumns(
            {**field_cols, WELL_FORMED: without_whole_stage_codegen(well_formed)}
        )

    def _parse(self, lines: DataFrame, names: list[str]) -> DataFrame:
        """Add ``sealed`` (the line parsed with a sentinel) and ``parsed`` (values of ``names``)."""
        line = F.col("raw_line")
        json_object = F.get("sealed", 0)
        parse_result = json_text.parse_with_sentinel(
            line, None if self.ignore_case else names
        )
        if not self.ignore_case:
            return lines.withColumn("sealed", parse_result).withColumn(
                "parsed", json_object
            )

        def to_ascii_lower(name: Column) -> Column:
            return F.translate(name, ascii_uppercase, ascii_lowercase)

        def get_last_value(name: str) -> Column:
            position_from_end = F.array_position(
                "names", to_ascii_lower(F.lit(name))
            ).cast("int")
            return F.get(
                F.map_values(json_object), F.size("names") - position_from_end
            ).alias(name)

        return (
            lines.withColumn("sealed", parse_result)
            .withColumn(
                "names", F.reverse(F.transform(F.map_keys(json_object), to_ascii_lower))
            )
            .withColumn("parsed", F.struct(*map(get_last_value, names)))
        )


def _get_parsed_field(name: str) -> Column:
    return F.col("parsed")[name]


@cached_expression
def _extract_top_level_field(
    name: str, data_type: DataType, ignore_case: bool
) -> Column:
    """Return a top-level field's text, rescanning the raw line only if reformatting may matter."""
    parsed_value = _get_parsed_field(name)
    match data_type:
        case IntegralType() | FloatType() | DoubleType() | DatetimeType():
            return parsed_value
        case DecimalType(scale=scale) if scale < _DOUBLE_DIGITS:
            # A double within this digit limit and the declared scale is safe to use as parsed.
            integer_digits = _DOUBLE_DIGITS - scale
            needs_raw_value = ~parsed_value.rlike(
                rf"\A-?\d{{1,{integer_digits}}}(?:\.\d{{0,{scale}}})?\z"
            )
        case DecimalType():
            needs_raw_value = parsed_value.isNotNull()
        case _:
            needs_raw_value = parsed_value.rlike(_REFORMATTED_VALUE_PATTERN)
    raw_value = json_text.extract_raw_field(F.col("raw_line"), name, ignore_case)
    return F.coalesce(F.when(needs_raw_value, raw_value), parsed_value)


def _resolve_json_paths(
    lines: DataFrame, paths: list[JsonPathSteps], ignore_case: bool
) -> tuple[DataFrame, dict[JsonPathSteps, Column]]:
    """Resolve all paths one level at a time, so that each shared prefix is evaluated once."""
    line, col_by_path = F.col("raw_line"), {}

    def resolve_step(steps: JsonPathSteps) -> Column:
        *parent_steps, step = steps
        if not parent_steps:
            return F.when(
                _get_parsed_field(step).isNotNull(),
                json_text.extract_raw_field(line, step, ignore_case),
            )
        extract = json_text.element if isinstance(step, int) else json_text.member
        return extract(F.col(col_by_path[tuple(parent_steps)]), step)

    for depth in range(1, max(map(len, paths), default=0) + 1):
        prefixes = list(
            dict.fromkeys(path[:depth] for path in paths if len(path) >= depth)
        )
        col_by_path |= {
            steps: f"step_{depth}_{index}" for index, steps in enumerate(prefixes)
        }
        lines = lines.withColumns(
            {col_by_path[steps]: resolve_step(steps) for steps in prefixes}
        )
    return lines, {
        steps: json_text.unquote_json_value(F.col(col_by_path[steps]))
        for steps in paths
    }
