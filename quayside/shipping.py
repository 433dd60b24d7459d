"""Distributes this package to executors that do not have it installed."""

import io
import zipfile
from collections.abc import Iterator
from functools import cache
from importlib.resources import files
from importlib.resources.abc import Traversable

from pyspark import SparkContext
from pyspark.sql import SparkSession

from quayside import storage


def ship_library(spark: SparkSession) -> None:
    """Make the package importable in the application's Python tasks."""
    _ship_once(spark.sparkContext)


@cache
def _ship_once(sc: SparkContext) -> None:
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for name, source in _iter_module_sources(files("quayside"), "quayside"):
            archive.writestr(name, source)
    spark = SparkSession.active()
    path = f"{storage.create_scratch_folder(spark).path}.zip"
    storage.write_bytes(spark, path, zip_buffer.getvalue())
    sc.addPyFile(storage.uri(spark, path))


def _iter_module_sources(
    folder: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_module_sources(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
