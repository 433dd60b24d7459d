"""Format for self-describing files and DataFrames. Columns are matched by name, ignoring case."""

from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, FloatType, IntegralType, StructType
from pyspark.sql.streaming import DataStreamReader

from quayside.functions.parsing import to_json_text
from quayside.names import quoted
from quayside.plans.definition import choice
from quayside.plans.schema import Schema
from quayside.plans.types import MAX_PRECISION, Field
from quayside.sources.records import POSITION, RAW, field_name, make_position

# Spark's error conditions for a batch with no files and for files with conflicting types.
_SCHEMA_INFERENCE_ERRORS = ("UNABLE_TO_INFER_SCHEMA", "CANNOT_MERGE_")


@dataclass(frozen=True)
class Columnar:
    """Parquet or ORC. Undeclared columns are not read; missing ones get their default or null."""

    kind: str = "parquet"

    def __post_init__(self):
        object.__setattr__(
            self, "kind", choice(self.kind, ("parquet", "orc"), "a columnar format")
        )

    def open(
        self,
        reader: DataFrameReader | DataStreamReader,
        paths: str | list[str],
        schema: Schema,
    ) -> DataFrame:
        reader = reader.format(self.kind)
        if isinstance(reader, DataStreamReader):
            return reader.schema(schema.to_spark()).load(paths)
        read_schema = (
            _infer_stored_schema(reader, paths)
            or widen_numeric_types(schema).to_spark()
        )
        return reader.schema(read_schema).load(paths, ignoreCorruptFiles=False)

    def scan(self, df: DataFrame, key: Column) -> DataFrame:
        row_number = (
            F.col("_metadata.row_index") + 1 if self.kind == "parquet" else F.lit(None)
        )
        return df.withColumn(POSITION, make_position(key, row_number))

    def records(self, df: DataFrame, schema: Schema) -> DataFrame:
        source_cols = {name.lower(): quoted(name) for name in df.columns}
        fields = [
            F.expr(
                f"{source_cols.get(column.name.lower(), column.default_sql)} AS {field_name(index)}"
            )
            for index, column in enumerate(schema)
        ]
        matched_cols = [
            source_cols[name.lower()]
            for name in schema.names
            if name.lower() in source_cols
        ]
        raw_json = to_json_text(F.expr(f"struct({', '.join(matched_cols)})"))
        position = (
            F.col(POSITION)
            if POSITION in source_cols
            else make_position(F.lit(None), F.lit(None))
        )
        return df.select(*fields, position.alias(POSITION), raw_json.alias(RAW))


def widen_numeric_types(schema: Schema) -> Schema:
    """Return ``schema`` with each numeric column widened to the largest type in its family.

    Spark's readers upcast to these types, so files with mixed widths can be read together. A value
    that overflows its declared column is then rejected instead of failing the read.
    """

    def widen_field(column: Field) -> Field:
        match column.data_type:
            case IntegralType():
                return Field.parse(column.name, "int8")
            case FloatType():
                return Field.parse(column.name, "float8")
            case DecimalType(scale=scale):
                return Field.parse(column.name, f"numeric({MAX_PRECISION},{scale})")
        return column

    return Schema(tuple(map(widen_field, schema)))


def _infer_stored_schema(
    reader: DataFrameReader, paths: str | list[str]
) -> StructType | None:
    """Return the merged schema of the files, or ``None`` if it cannot be inferred or merged.

    Corrupt files are ignored here because they may be in a skipped folder. If not, the scan fails.
    """
    if not paths:
        return None
    try:
        return reader.load(paths, mergeSchema=True, ignoreCorruptFiles=True).schema
    except (PySparkException, Py4JJavaError) as error:
        if any(condition in str(error) for condition in _SCHEMA_INFERENCE_ERRORS):
            return None
        raise
