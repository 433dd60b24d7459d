"""Export DataFrames as delimited files that can be reloaded losslessly."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DatetimeType,
    NumericType,
    StringType,
)

from quayside import storage
from quayside.functions.delimited import escape
from quayside.functions.parsing import convert
from quayside.names import column
from quayside.plans.schema import Schema
from quayside.plans.types import Field
from quayside.sources.delimited import Delimited
from quayside.sources.files import Files
from quayside.sources.multiline_csv import MultilineCsv

# Escapes instead of quotes keep every record on one line, so large files can be read in parallel.
EXPORT_FORMAT = Delimited(
    "|",
    quote=None,
    skip_blank_lines=False,
    empty_is_null=False,
    escaped=True,
    line_end="\n",
)
# monotonically_increasing_id() starts each partition at a multiple of this value.
_IDS_PER_TASK = 1 << 33


def export_table(
    df: DataFrame, folder: str, schema: Schema | None = None, compression: str = "gzip"
) -> None:
    """Write ``df`` to a new ``folder``. The schema file is written last, as a completion marker.

    All values round-trip except non-finite floats, which loads do not accept as text.
    """
    schema = schema or Schema.from_spark(df.schema)
    line = F.concat_ws(EXPORT_FORMAT.delimiter, *map(_serialize_field, schema))
    df.select(line).write.text(f"{folder}/data", compression=compression)
    schema.write(df.sparkSession, get_export_schema_path(folder))


def get_export_source(folder: str) -> Files:
    """Return a source for loading the export in ``folder``."""
    return Files(folder, "data/", EXPORT_FORMAT)


def get_export_schema_path(folder: str) -> str:
    """Return the path of an export's schema file."""
    return f"{folder}/schema.json"


def export_csv(
    df: DataFrame, folder: str, compression: str | None = "gzip"
) -> MultilineCsv:
    """Write ``df`` to ``folder`` as standard CSV for external tools, and return its format.

    Each task writes one file with a header and no file extension. Records end in CRLF. All strings
    are quoted, so an empty field always means null and embedded line breaks are preserved.
    Files are staged in a sibling folder with the suffix ``.drafts``.
    """
    schema = Schema.from_spark(df.schema)

    def quote(text: Column) -> Column:
        return F.concat(
            F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"')
        )

    def to_csv_field(field: Field) -> Column:
        is_unquoted = isinstance(
            field.data_type, NumericType | BooleanType | DatetimeType
        )
        return F.coalesce(
            _cast_to_string(field) if is_unquoted else quote(_cast_to_string(field)),
            F.lit(""),
        )

    header = F.concat_ws(",", *(quote(F.lit(name)) for name in schema.names))
    partition_header = F.when(
        F.monotonically_increasing_id() % _IDS_PER_TASK == 0, header
    )
    records = df.select(
        F.concat_ws(
            "\r\n", partition_header, F.concat_ws(",", *map(to_csv_field, schema))
        )
    )
    with storage.OwnFolder(df.sparkSession, f"{folder}.drafts") as staging:
        writer = records.write.option("maxRecordsPerFile", 0)
        writer.text(staging.path, compression=compression, lineSep="\r\n")
        glob = f"{storage.literal_path(staging.path)}/part-*"
        part_paths = storage.list_matching_paths(df.sparkSession, glob)
        for index, path in enumerate(part_paths):
            staging.hand_over(
                path.rpartition("/")[2], f"{folder}/{staging.name}-{index:05}"
            )
    return MultilineCsv(
        header=True, null_marker="", quoted_nulls=False, compression=compression
    )


def _cast_to_string(field: Field) -> Column:
    if isinstance(field.data_type, BinaryType):
        return F.concat(F.lit("\\x"), F.hex(column(field.name)))
    return convert(column(field.name), field.data_type, StringType())


def _serialize_field(field: Field) -> Column:
    escaped = escape(_cast_to_string(field), EXPORT_FORMAT.delimiter)
    return F.coalesce(escaped, F.lit(EXPORT_FORMAT.null_marker))
