"""Delimited text format. Fields are mapped to the declared columns by position."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.errors import DeclarationError
from quayside.functions.codegen import cached_expression, without_whole_stage_codegen
from quayside.functions.delimited import split_fields, unescape, unquote
from quayside.plans.schema import Schema
from quayside.sources.lines import UTF8, WELL_FORMED, LineFormat
from quayside.sources.records import field_name


@dataclass(frozen=True)
class Delimited(LineFormat):
    """A delimited text dialect. Lines with invalid quoting or the wrong field count are malformed.

    quote:            the character that may enclose a field, or ``None`` for no quoting.
    header_lines:     the number of lines to skip at the start of every file.
    skip_blank_lines: whether to skip lines that are empty or contain only spaces.
    null_marker:      the string that represents null.
    empty_is_null:    whether an empty field is also null, rather than an empty string.
    quoted_nulls:     whether ``null_marker`` and ``empty_is_null`` also apply to quoted fields.
    fill_record:      whether to accept short lines and pad the trailing columns with nulls.
    escaped:          whether fields contain the octal escapes that ``export_table`` writes.
    line_end:         the line terminator; any of LF, CRLF and CR by default.
    compression:      ``gzip``, ``bzip2`` or ``zstd``, if the key's extension does not identify it.
    encoding:         the character encoding of all files.
    """

    delimiter: str = ","
    quote: str | None = '"'
    header_lines: int = 0
    skip_blank_lines: bool = True
    null_marker: str = "\\N"
    empty_is_null: bool = True
    fill_record: bool = False
    escaped: bool = False
    line_end: str | None = None
    quoted_nulls: bool = True
    compression: str | None = None
    encoding: str = UTF8

    def __post_init__(self):
        special_chars = (
            [self.delimiter] if self.quote is None else [self.delimiter, self.quote]
        )
        if (
            any(len(char) != 1 for char in special_chars)
            or self.delimiter == self.quote
        ):
            raise DeclarationError(
                "the delimiter and the quote are different single characters"
            )
        if self.escaped and (self.delimiter.isalnum() or self.delimiter == "\\"):
            raise DeclarationError(
                "an escaped format cannot be delimited by part of an escape"
            )

    def split(self, lines: DataFrame, schema: Schema) -> DataFrame:
        fields, well_formed = _split_line(self, len(schema))
        field_cols = {
            field_name(index): _extract_field_text(self, index)
            for index in range(len(schema))
        }
        return lines.withColumn("fields", fields).withColumns(
            {**field_cols, WELL_FORMED: well_formed}
        )


@cached_expression
def _split_line(dialect: Delimited, num_fields: int) -> tuple[Column, Column]:
    """Return expressions for a line's ``fields`` array and whether its field count is valid."""
    has_valid_count = F.array_size("fields").between(
        1 if dialect.fill_record else num_fields, num_fields
    )
    fields = split_fields(F.col("raw_line"), dialect.delimiter, dialect.quote)
    return fields, without_whole_stage_codegen(has_valid_count.eqNullSafe(True))


@cached_expression
def _extract_field_text(dialect: Delimited, index: int) -> Column:
    field = F.get("fields", index)
    null_markers = (
        [dialect.null_marker, ""] if dialect.empty_is_null else [dialect.null_marker]
    )
    text = field
    if dialect.quote is not None:
        if dialect.quoted_nulls:
            null_markers += [
                f"{dialect.quote}{marker}{dialect.quote}" for marker in null_markers
            ]
        text = unquote(text, dialect.quote)
    if dialect.escaped:
        text = unescape(text, dialect.delimiter)
    return F.when(~field.isin(null_markers), text)
