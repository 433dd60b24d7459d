"""Bind a task to its table's current state, validating all declarations before any write."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.errors import DeclarationError
from quayside.functions.times import EPOCH_UNITS
from quayside.operators.conform import MISSING, conform_to_schema
from quayside.operators.merge import MergeSpec
from quayside.plans.definition import TableDefinition
from quayside.plans.schema import Schema, resolve_schema
from quayside.plans.task import LoadTask, ValueRules
from quayside.plans.templates import render
from quayside.plans.types import Field
from quayside.sources.files import Frame
from quayside.sources.records import REJECT_REASON
from quayside.warehouse.state import TableState


@dataclass(frozen=True)
class Binding:
    """The read plan for a task's batch and the resulting table definition.

    declared:   the schema used to read the source.
    columns:    the batch's columns with the table's names and types, including audit columns.
    definition: the table definition after the batch is loaded.
    match:      the merge spec for upserts, using the table's column names.
    records:    the typed records and their validation errors. Lazy; no data has been read yet.
    """

    declared: Schema
    columns: Schema
    definition: TableDefinition
    match: MergeSpec
    records: DataFrame

    @property
    def arranged_columns(self) -> Schema:
        """The batch's columns plus any additional layout keys of the table."""
        keys = self.definition.layout.keys
        return self.definition.schema.select(
            *dict.fromkeys([*self.columns.names, *keys])
        )

    def reads_like(self, other: "Binding") -> bool:
        """Return whether a batch staged with ``other`` can be reused for this binding."""
        return self._reading() == other._reading()

    def _reading(self) -> tuple:
        missing_column = _find_missing_required_column(
            self.definition.schema, self.columns
        )
        return self.declared.names, self.arranged_columns, missing_column


def bind_task(spark: SparkSession, task: LoadTask, state: TableState | None) -> Binding:
    _check_time_formats(spark, task.rules)
    declared = resolve_declared_schema(spark, task, state)
    if task.schema is not None and task.allowed_types is not None:
        _check_types(declared, task.allowed_types)
    existing = state.definition if state and task.mode != "rebuild" else None
    if existing and task.mode == "truncate":
        existing = existing.without_bins()
    target = _apply_stored_schema(declared, existing)
    records = _read_typed_records(spark, task, declared, target)

    columns = target
    if task.stamps:
        audit_df = records.select(
            [expr.alias(name) for name, expr in task.stamps.items()]
        )
        audit_schema = _apply_stored_schema(
            Schema.from_spark(audit_df.schema), existing
        )
        columns = Schema(target.fields + audit_schema.fields)
        audit_columns = zip(audit_schema, task.stamps.values(), strict=True)
        records = records.withColumns(
            {f.name: expr.cast(f.type_sql) for f, expr in audit_columns}
        )

    definition = TableDefinition(columns, task.key, task.foreign_keys, task.layout)
    merge_spec = MergeSpec(
        definition.primary_key,
        (
            None
            if task.version is None
            else columns.require(task.version, "version column").name
        ),
        [columns.require(name, "tie-breaker").name for name in task.tie_breakers],
    )
    if existing:
        definition = existing.extended_by(columns)
    if task.mode == "replace_slices" and not definition.layout.partition_by:
        raise DeclarationError(
            f"{task.table} has no partition column, so it has no slices"
        )

    if missing_column := _find_missing_required_column(definition.schema, columns):
        prior_reasons = [REJECT_REASON] if REJECT_REASON in records.columns else []
        missing_reason = F.lit(f"{MISSING}:{missing_column.name}")
        records = records.withColumn(
            REJECT_REASON, F.coalesce(*prior_reasons, missing_reason)
        )
    return Binding(declared, columns, definition, merge_spec, records)


def resolve_declared_schema(
    spark: SparkSession, task: LoadTask, state: TableState | None
) -> Schema:
    """Resolve the task's declared schema, falling back to the existing table's schema."""
    if task.schema is None:
        if state is None:
            raise DeclarationError(
                f"{task.table} does not exist, so the load needs a schema"
            )
        return state.schema.without(*filter(state.schema.find, task.stamps))
    if not (isinstance(task.schema, str) and task.runs):
        return resolve_schema(spark, task.schema)
    paths = {render(task.schema, run) for run in task.runs}
    if len(paths) > 1:
        raise DeclarationError(
            "runs with schema files of their own have to be loaded one by one"
        )
    return resolve_schema(spark, paths.pop())


def _check_types(declared: Schema, allowed_types: Sequence[str]) -> None:
    for column in declared:
        if column.type_form not in allowed_types:
            raise DeclarationError(
                f"column {column.name!r} may not be declared {column.declared}"
            )


def _check_time_formats(spark: SparkSession, rules: ValueRules) -> None:
    for pattern in {*rules.time_formats, *rules.date_formats} - EPOCH_UNITS.keys():
        try:
            spark.sql("SELECT try_to_timestamp('', ?)", [pattern]).collect()
        except PySparkException as error:
            raise DeclarationError(
                f"{pattern!r} is not a Spark datetime pattern"
            ) from error


def _apply_stored_schema(schema: Schema, existing: TableDefinition | None) -> Schema:
    """Use the table's column name and type for each column that already exists in it."""
    return schema.redeclared(existing.schema) if existing else schema


def _read_typed_records(
    spark: SparkSession, task: LoadTask, declared: Schema, target: Schema
) -> DataFrame:
    source = Frame(task.source) if isinstance(task.source, DataFrame) else task.source
    field_pairs = list(zip(target, declared, strict=True))
    read_schema = Schema(tuple(replace(dst, name=src.name) for dst, src in field_pairs))
    records = source.records(spark, read_schema, task.runs)
    if task.rules.declared_limits:
        target = Schema(tuple(dst.within(src) for dst, src in field_pairs))
    if task.reject_unmatchable:
        merge_cols = {target.find(task.key), target.find(task.version)}
        target = Schema(
            tuple(replace(c, required=True) if c in merge_cols else c for c in target)
        )
    return conform_to_schema(records, target, task.rules)


def _find_missing_required_column(target: Schema, source: Schema) -> Field | None:
    """Return the first required ``target`` column with no default that ``source`` lacks."""
    missing = (
        c
        for c in target
        if c.required and c.default is None and not source.find(c.name)
    )
    return next(missing, None)
