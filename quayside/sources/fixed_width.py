"""Fixed-width text format. Each field occupies a fixed number of bytes."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from quayside.errors import DeclarationError
from quayside.functions.codegen import without_whole_stage_codegen
from quayside.functions.strings import replace_invalid
from quayside.names import to_sql_literal
from quayside.plans.schema import Schema
from quayside.sources.byte_reader import ByteReader
from quayside.sources.lines import UTF8, WELL_FORMED, LineFormat, encoding_name
from quayside.sources.records import (
    REJECT_REASON,
    INVALID,
    MALFORMED,
    POSITION,
    RAW,
    REPAIRS,
    SKIPPED,
    field_name,
)

_LATIN1 = "ISO-8859-1"


@dataclass(frozen=True)
class FixedWidth(LineFormat):
    """A fixed-width record layout. Fields are sliced by byte offset and then decoded.

    Lines end with LF or CRLF, and a line of the wrong length is malformed. Trailing spaces are
    trimmed as padding, and a blank field is null. A field that cannot be decoded is invalid.

    widths:          the field widths in bytes, one per declared column.
    encoding:        UTF-8 or ISO-8859-1.
    encodings:       encoding overrides by key prefix; the longest matching prefix applies.
    replace_invalid: an ASCII character that replaces each undecodable byte in string columns. The
                     load logs every repaired value in the table's ``repairs``.
    """

    widths: Sequence[int]
    header_lines: int = 0
    encoding: str = UTF8
    encodings: Mapping[str, str] = field(default_factory=dict)
    replace_invalid: str | None = None
    compression: str | None = None

    def __post_init__(self):
        declared_encodings = set(
            map(encoding_name, [self.encoding, *self.encodings.values()])
        )
        if not declared_encodings <= {UTF8, encoding_name(_LATIN1)}:
            raise DeclarationError(
                f"fixed-width text is UTF-8 or {_LATIN1}, got {declared_encodings}"
            )
        if self.replace_invalid is not None and len(self.replace_invalid.encode()) != 1:
            raise DeclarationError(
                "a replacement is one ASCII character, so that widths hold"
            )

    def byte_reader(self) -> ByteReader:
        return replace(super().byte_reader() or ByteReader(), encoding=None)

    def scan(self, files: DataFrame, key: Column) -> DataFrame:
        return self.byte_reader().scan(files, key, self._is_utf8(key))

    def split(self, lines: DataFrame, schema: Schema) -> DataFrame:
        if len(self.widths) != len(schema) or min(self.widths) < 1:
            raise DeclarationError(
                f"{len(schema)} positive widths are needed, got {self.widths}"
            )
        starts = accumulate(self.widths, initial=1)
        is_utf8 = self._is_utf8(F.col("object_key"))
        field_cols, repairs = {}, []
        for index, (column, start, width) in enumerate(
            zip(schema, starts, self.widths)
        ):
            field_bytes = F.substring(F.col("raw_line").cast("binary"), start, width)
            text = F.when(is_utf8, field_bytes.cast("string")).otherwise(
                F.decode(field_bytes, _LATIN1)
            )
            if self.replace_invalid and isinstance(column.data_type, StringType):
                is_invalid = ~F.is_valid_utf8(text)
                repairs.append(
                    F.when(is_invalid, self._repair(column.name, field_bytes))
                )
                repaired_text = replace_invalid(field_bytes, self.replace_invalid)
                text = F.when(is_invalid, repaired_text).otherwise(text)
            field_cols[field_name(index)] = F.nullif(F.rtrim(text), F.lit(""))
        if repairs:
            field_cols[REPAIRS] = F.array_compact(F.array(*repairs))
        has_valid_length = F.octet_length("raw_line") == sum(self.widths)
        return lines.withColumns(
            {**field_cols, WELL_FORMED: without_whole_stage_codegen(has_valid_length)}
        )

    def records(self, lines: DataFrame, schema: Schema) -> DataFrame:
        if "raw_bytes" in lines.columns:
            lines = lines.withColumn("raw_line", F.col("raw_bytes").cast("string"))
        parsed_df = self.split(self.marked(lines), schema)
        field_names = [field_name(index) for index in range(len(schema))]
        invalid_utf8_cases = (
            f"WHEN NOT is_valid_utf8({col_name}) THEN {to_sql_literal(f'{INVALID}:{declared_name}')}"
            for col_name, declared_name in zip(field_names, schema.names, strict=True)
        )
        return parsed_df.selectExpr(
            *(
                f"try_validate_utf8({col_name}) AS {col_name}"
                for col_name in field_names
            ),
            *({REPAIRS} & set(parsed_df.columns)),
            POSITION,
            f"binary(raw_line) AS {RAW}",
            f"""CASE WHEN NOT is_record THEN '{SKIPPED}' WHEN NOT {WELL_FORMED} THEN '{MALFORMED}'
                     {" ".join(invalid_utf8_cases)}
                END AS {REJECT_REASON}""",
        )

    def _is_utf8(self, key: Column) -> Column:
        prefix_encodings = sorted(
            {"": self.encoding, **self.encodings}.items(), reverse=True
        )
        cases = (
            F.when(key.startswith(prefix), encoding_name(e) == UTF8)
            for prefix, e in prefix_encodings
        )
        return F.coalesce(*cases)

    def _repair(self, column_name: str, field_bytes: Column) -> Column:
        replaced_count = F.length(field_bytes) - F.octet_length(
            replace_invalid(field_bytes, "")
        )
        return F.struct(
            F.lit(column_name).alias("column_name"),
            F.rtrim(replace_invalid(field_bytes, self.replace_invalid)).alias(
                "loaded_value"
            ),
            replaced_count.alias("replaced_bytes"),
            F.hex(field_bytes).alias("original_hex"),
        )
