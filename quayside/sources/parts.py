"""Multipart objects, which let a very large object be written and decompressed in parallel.

The first part uses the object's key. Each later part appends a marker, its line offset and the key's
compression extension, so line numbers can be computed even when a part is read on its own.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

PART_MARKER = ".quayside-part-"

# Compression codec for each file extension.
CODECS = {".gz": "gzip", ".bz2": "bzip2", ".zst": "zstd"}


def infer_codec(key: Column) -> Column:
    """Return the compression codec for an object key's extension, or ``none``."""
    codec_cases = (
        F.when(key.endswith(extension), codec) for extension, codec in CODECS.items()
    )
    return F.coalesce(*codec_cases, F.lit("none"))


def get_source_object_key(part_key: Column) -> Column:
    """Return the key of the object that a part file belongs to."""
    return F.substring_index(part_key, PART_MARKER, 1)


def get_part_line_offset() -> Column:
    """Return the number of lines in the object before each row's file. Requires a file scan."""
    name_col = "_metadata.file_name"
    offset_sql = f"bigint(substring_index(substring_index({name_col}, '{PART_MARKER}', -1), '.', 1))"
    return F.expr(f"if(contains({name_col}, '{PART_MARKER}'), {offset_sql}, 0)")
