"""Conform records to a declared schema and report validation errors."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

from quayside.functions.codegen import cached_expression, without_whole_stage_codegen
from quayside.functions.parsing import convert, parse_text, is_widening_cast
from quayside.functions.strings import truncate_to_bytes, is_not_blank
from quayside.names import hidden, quoted, to_sql_literal
from quayside.plans.schema import Schema
from quayside.plans.task import ValueRules
from quayside.plans.types import Field
from quayside.session import create_local_df
from quayside.sources.records import (
    REJECT_REASON,
    INVALID,
    POSITION,
    RAW,
    REPAIRS,
    RUN_DATE,
    field_name,
)

TOO_LONG = "too_long"
MISSING = "missing"


class _ParsedField(NamedTuple):
    """A field's typed value expression and the SQL condition for each possible validation error."""

    value: Column
    faults: dict[str, str]


def conform_to_schema(
    df: DataFrame, schema: Schema, rules: ValueRules = ValueRules()
) -> DataFrame:
    """Return the declared columns cast to their types, followed by the internal metadata columns.

    ``REJECT_REASON`` is set to ``reason:column`` for the first invalid column in schema order. It
    is omitted if the types alone guarantee that every record is valid.
    """
    typed_df, parsed_fields = _parse_fields(df, schema, rules)
    cases = (
        [f"WHEN {REJECT_REASON} IS NOT NULL THEN {REJECT_REASON}"]
        if REJECT_REASON in df.columns
        else []
    )
    cases += [
        f"WHEN {condition} THEN {to_sql_literal(f'{reason}:{field.name}')}"
        for field, parsed in zip(schema, parsed_fields, strict=True)
        for reason, condition in parsed.faults.items()
    ]
    return typed_df.selectExpr(
        *(
            f"{_value_column_name(index)} AS {quoted(name)}"
            for index, name in enumerate(schema.names)
        ),
        *(name for name in (POSITION, RAW, RUN_DATE, REPAIRS) if name in df.columns),
        *([f"CASE {' '.join(cases)} END AS {REJECT_REASON}"] if cases else []),
    )


def get_error_reason() -> Column:
    return F.substring_index(REJECT_REASON, ":", 1)


def get_error_column() -> Column:
    """Return the name of the column that failed validation, or null for a record-level error."""
    return F.get(F.split(REJECT_REASON, ":", 2), 1)


def count_validation_errors(
    df: DataFrame, schema: Schema, rules: ValueRules = ValueRules()
) -> DataFrame:
    """Validate every value in the well-formed records without loading them.

    Return one row per declared column, with counts of valid, null and failing values and its
    ``first_bad_row``. A record with multiple errors is counted in each affected column.
    """
    typed_df, parsed_fields = _parse_fields(df, schema, rules)
    status_exprs = []
    for index, (field, parsed) in enumerate(zip(schema, parsed_fields, strict=True)):
        conditions = {**parsed.faults, "null": f"{_value_column_name(index)} IS NULL"}
        cases = " ".join(
            f"WHEN {condition} THEN '{status}'"
            for status, condition in conditions.items()
        )
        name = to_sql_literal(field.name)
        status_exprs.append(
            f"struct({name} AS column_name, CASE {cases} ELSE 'valid' END AS verdict)"
        )
    is_well_formed = (
        f"{REJECT_REASON} IS NULL" if REJECT_REASON in df.columns else "true"
    )
    statuses_df = typed_df.selectExpr(
        POSITION,
        f"inline(if({is_well_formed}, array({', '.join(status_exprs)}), NULL))",
    )
    column_names_df = create_local_df(
        df.sparkSession, zip(schema.names), "column_name string"
    )
    status = F.col("verdict")
    counts = (
        F.count_if(status == name).alias(f"{name}_rows")
        for name in ("valid", "null", MISSING, INVALID, TOO_LONG)
    )
    first_error_position = F.min(
        F.when(status.isin(MISSING, INVALID, TOO_LONG), F.col("position"))
    )
    return (
        statuses_df.select("column_name", "verdict", f"{POSITION}.position")
        .unionByName(column_names_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(*counts, first_error_position.alias("first_bad_row"))
    )


def align_to_schema(df: DataFrame, schema: Schema, *extra_cols: str) -> DataFrame:
    """Select and cast the columns of ``schema`` by name, followed by ``extra_cols``.

    Missing columns are filled with their default, or null if none. Existing nulls are preserved.
    """
    existing_cols = {name.lower() for name in df.columns}

    def build_field_sql(field: Field) -> str:
        if field.name.lower() in existing_cols:
            return f"CAST({quoted(field.name)} AS {field.type_sql})"
        return field.default_sql

    return df.selectExpr(
        *(f"{build_field_sql(field)} AS {quoted(field.name)}" for field in schema),
        *map(quoted, extra_cols),
    )


def _value_column_name(index: int) -> str:
    return hidden(f"value_{index}")


def _parse_fields(
    df: DataFrame, schema: Schema, rules: ValueRules
) -> tuple[DataFrame, list[_ParsedField]]:
    source_schema = df.schema
    parsed_fields = [
        _reading(index, field, source_schema[field_name(index)].dataType, rules)
        for index, field in enumerate(schema)
    ]
    value_exprs = {
        _value_column_name(index): parsed.value
        for index, parsed in enumerate(parsed_fields)
    }
    fallible_cols = [
        name
        for name, parsed in zip(value_exprs, parsed_fields, strict=True)
        if INVALID in parsed.faults
    ]
    if fallible_cols:
        value_exprs[fallible_cols[0]] = without_whole_stage_codegen(
            value_exprs[fallible_cols[0]]
        )
    return df.withColumns(value_exprs), parsed_fields


@cached_expression
def _reading(
    index: int, field: Field, source_type: DataType, rules: ValueRules
) -> _ParsedField:
    raw_col = field_name(index)
    typed_col = _value_column_name(index)
    error_conditions = {}
    if isinstance(source_type, StringType):
        value = parse_text(
            F.col(raw_col), field.data_type, rules.time_formats, rules.date_formats
        )
        has_value = f"trim({raw_col}) <> ''"
    else:
        value = convert(F.col(raw_col), source_type, field.data_type)
        has_value = f"{raw_col} IS NOT NULL"
    if not is_widening_cast(source_type, field.data_type):
        error_conditions[INVALID] = f"{typed_col} IS NULL AND {has_value}"
    if isinstance(source_type, StringType) and isinstance(field.data_type, StringType):
        value = F.rtrim(value) if rules.trim_blanks else value
        value = F.when(is_not_blank(value), value) if rules.blank_is_null else value
    if field.width is not None and rules.truncate_strings:
        value = truncate_to_bytes(value, field.width)
    elif field.width is not None:
        error_conditions[TOO_LONG] = f"octet_length({typed_col}) > {field.width}"
    if field.required:
        error_conditions[MISSING] = f"{typed_col} IS NULL"
    return _ParsedField(value, error_conditions)
