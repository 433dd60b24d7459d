"""Recursive selection of the objects under a key prefix, excluding hidden files.

By default, Spark also skips every folder whose name starts with ``_`` or ``.``. It does read such a
folder when given its path explicitly, so hidden folders are passed in with one glob per depth.
"""

from collections.abc import Iterator
from itertools import count, islice, takewhile

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from quayside import storage
from quayside.names import to_sql_literal

RECURSIVE_READ_OPTIONS = {"recursiveFileLookup": "true", "pathGlobFilter": "[!_.]*"}

_HIDDEN_CHILD_GLOB = "/[_.]*"
# Extra nesting a landing area may gain while a stream runs. Deeper paths need a stream restart.
_EXTRA_GLOB_LEVELS = 3


def is_hidden(key: Column) -> Column:
    """Return whether a key refers to an in-progress or metadata file, which all loads skip."""
    return key.rlike(r"(?:\A|/)[_.][^/]*\z")


def get_relative_key(spark: SparkSession, root: str) -> Column:
    """Return each row's object key in a file scan: the decoded file URI relative to ``root``."""
    root = storage.get_encoded_path(spark, root) + "/"
    uri_col = "_metadata.file_path"
    key_sql = (
        f"substring({uri_col}, instr({uri_col}, {to_sql_literal(root)}) + {len(root)})"
    )
    return F.expr(
        f"if(contains({uri_col}, '%'), url_decode(replace({key_sql}, '+', '%2B')), {key_sql})"
    )


def build_reader_globs(spark: SparkSession, prefix: str) -> list[str]:
    """Build globs that cover every path with ``prefix`` when using ``RECURSIVE_READ_OPTIONS``."""
    if not (level_globs := list(_iter_nonempty_level_globs(spark, prefix))):
        return []
    base_path = storage.literal_path(prefix.removesuffix("/"))
    roots, parents = (
        ([base_path], [base_path, *level_globs])
        if prefix.endswith("/")
        else (level_globs[:1], level_globs)
    )
    hidden_globs = (parent + _HIDDEN_CHILD_GLOB for parent in parents[:-1])
    return roots + [glob for glob in hidden_globs if storage.has_matches(spark, glob)]


def build_stream_glob(spark: SparkSession, prefix: str) -> str:
    """Build a single-glob equivalent of ``build_reader_globs`` that also covers future files."""
    depth = len(list(_iter_nonempty_level_globs(spark, prefix))) + _EXTRA_GLOB_LEVELS
    hidden_globs = (
        glob + _HIDDEN_CHILD_GLOB for glob in islice(_iter_level_globs(""), depth - 2)
    )
    return f"{storage.literal_path(prefix)}{{*,{','.join(hidden_globs)}}}"


def iter_visible_files(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Yield the non-hidden files under ``prefix`` in breadth-first order."""
    for glob in _iter_nonempty_level_globs(spark, prefix):
        for path in storage.iter_matching_files(spark, glob):
            if not path.rpartition("/")[2].startswith(("_", ".")):
                yield path


def _iter_level_globs(prefix: str) -> Iterator[str]:
    return (storage.literal_path(prefix) + "*" + "/*" * depth for depth in count())


def _iter_nonempty_level_globs(spark: SparkSession, prefix: str) -> Iterator[str]:
    return takewhile(
        lambda glob: storage.has_matches(spark, glob), _iter_level_globs(prefix)
    )
