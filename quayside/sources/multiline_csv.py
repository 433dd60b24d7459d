"""Standard CSV format with support for line breaks inside quoted fields."""

import re
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from quayside.errors import DeclarationError
from quayside.plans.schema import Schema
from quayside.sources.byte_reader import ByteReader
from quayside.sources.delimited import Delimited
from quayside.sources.lines import UTF8, LineFormat


@dataclass(frozen=True)
class MultilineCsv(LineFormat):
    """CSV format that preserves line breaks in fields. Parsing and options follow ``Delimited``.

    Prefer ``Delimited`` for single-line records. Quote state can only be tracked from the start of
    a file, so each file is streamed through a single task, and an unclosed quote consumes all lines
    up to the next quote. A rejected record is reported with the number of its first line.
    """

    delimiter: str = ","
    quote: str = '"'
    header: bool = False
    null_marker: str = "\\N"
    encoding: str = UTF8
    quoted_nulls: bool = True
    compression: str | None = None

    def __post_init__(self):
        if not (self._fields().quote and (self.delimiter + self.quote).isascii()):
            raise DeclarationError("the delimiter and the quote are ASCII characters")

    @property
    def header_lines(self) -> int:
        return int(self.header)

    def byte_reader(self) -> ByteReader:
        delimiter = re.escape(self.delimiter)
        quote = re.escape(self.quote)
        quoted_pattern = f"{quote}(?:[^{quote}]++|{quote}{quote})*+{quote}"
        field_pattern = f"(?>(?:{quoted_pattern}|(?!{quote}))[^{delimiter}\n]*+)"
        record_pattern = f"{field_pattern}(?:{delimiter}{field_pattern})*+"
        return replace(
            super().byte_reader() or ByteReader(), record=record_pattern.encode()
        )

    def split(self, lines_df: DataFrame, schema: Schema) -> DataFrame:
        return self._fields().split(lines_df, schema)

    def _fields(self) -> Delimited:
        null_options = {
            "null_marker": self.null_marker,
            "quoted_nulls": self.quoted_nulls,
        }
        return Delimited(self.delimiter, self.quote, **null_options)
