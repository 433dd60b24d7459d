"""Helpers for building inputs and comparing results."""

from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa

from quayside import Delimited, Files


def collect_rows(df) -> list[tuple]:
    table = df.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def to_multiset(rows) -> Counter:
    """Count occurrences of each row in a DataFrame or list for order-independent comparison."""
    return Counter(collect_rows(rows) if hasattr(rows, "toArrow") else map(tuple, rows))


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def measure_shuffle(df) -> Counter:
    """Execute ``df`` and return the total shuffled ``rows`` and uncompressed ``bytes``."""
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        nodes = [df.select("*")._jdf.queryExecution().executedPlan()]
        nodes[0].execute().count()
    metrics = Counter()
    while nodes:
        node = nodes.pop()
        nodes += map(node.children().apply, range(node.children().size()))
        if node.nodeName() == "Exchange":
            metrics["rows"] += node.longMetric("shuffleRecordsWritten").value()
            metrics["bytes"] += node.longMetric("dataSize").value()
    return metrics


def list_parquet_files(warehouse) -> set[Path]:
    return set(Path(warehouse.root.removeprefix("file:")).rglob("*.parquet"))


@contextmanager
def settings(spark, overrides: dict):
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


@contextmanager
def stopping(monkeypatch, table, when: str):
    """Patch ``table.publish`` to raise ``SimulatedCrash`` either ``before`` or ``after`` it commits."""
    original_publish = table.publish

    def crashing_publish(*args):
        if when == "after":
            original_publish(*args)
        raise SimulatedCrash

    with monkeypatch.context() as patch:
        patch.setattr(table, "publish", crashing_publish)
        yield


class LandingZone:
    """A fake object store backed by a local directory."""

    def __init__(self, folder: Path):
        folder.mkdir()
        self.folder = folder
        self.root = str(folder)

    def put(self, key: str, *lines: str | bytes) -> str:
        """Write an object and return its path. Compression is inferred from the key's extension."""
        path = self.folder / key
        path.parent.mkdir(parents=True, exist_ok=True)
        with pa.output_stream(str(path)) as stream:
            for line in lines:
                stream.write(
                    (line if isinstance(line, bytes) else line.encode()) + b"\n"
                )
        return str(path)

    def files(self, prefix: str = "", file_format=Delimited()) -> Files:
        return Files(self.root, prefix, file_format)
