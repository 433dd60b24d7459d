"""Tests that streaming results are independent of file arrival order and query restarts.

All malformed records are synthetic.
"""

import time

import pytest
from pyspark.errors import StreamingQueryException

from quayside import (
    Columnar,
    DeclarationError,
    Delimited,
    Files,
    LoadTask,
    Schema,
    StreamSettings,
    load_new_files,
    place,
    read_rejects,
    start_loading,
    storage,
)
from quayside.names import hidden
from quayside.operators.merge import MergeSpec
from quayside.session import create_local_df
from quayside.streaming.feeds import start_delivery_log, start_snapshot_refresh
from quayside.streaming.metrics import start_folder_metrics
from tests.support import to_multiset, collect_rows, stopping

SCHEMA = Schema.of(id="int4", version="int4", tag="text")


@pytest.fixture
def checkpoint(tmp_path):
    return str(tmp_path / "checkpoint")


def make_input_stream(spark, landing, *rows):
    df = create_local_df(spark, rows, SCHEMA.to_spark()).coalesce(1)
    df.write.parquet(f"{landing.root}/{storage.generate_unique_name()}")
    return landing.files("", Columnar()).stream(spark, SCHEMA)


@pytest.mark.parametrize("when", ["before", "after"])
def test_append_is_exactly_once_across_restarts(
    monkeypatch, warehouse, landing, checkpoint, when
):
    table = warehouse.table("d.t")
    files = Files(
        landing.root, "in/", Delimited(header_lines=1), skip_folders="_temporary"
    )
    task = LoadTask("d.t", files, SCHEMA)
    assert load_new_files(warehouse, task, checkpoint) == [] and table.read().isEmpty()
    landing.put("in/a", "header", "1,1,a", "1,1,a", "bad")
    with stopping(monkeypatch, table, when), pytest.raises(StreamingQueryException):
        load_new_files(warehouse, task, checkpoint)
    landing.put("in/day/_late/b", "header", "2,1,b")
    landing.put("in/_temporary/c", "header", "3,1,unfinished")
    load_new_files(warehouse, task, checkpoint)
    assert to_multiset(table.read()) == to_multiset(
        [(1, 1, "a"), (1, 1, "a"), (2, 1, "b")]
    )
    assert collect_rows(read_rejects(table).select("object_key", "line_no")) == [
        ("in/a", 4)
    ]


def test_new_checkpoint_reprocesses_all_files(warehouse, landing, checkpoint):
    landing.put("a", "1,1,a")
    for name in ("first", "second"):
        load_new_files(
            warehouse, LoadTask("d.t", landing.files(), SCHEMA), f"{checkpoint}/{name}"
        )
    assert warehouse.read("d.t").count() == 2


@pytest.mark.parametrize("deliveries", [["abc"], ["c", "ab"], ["b", "c", "a"]])
def test_upsert_is_independent_of_arrival_order(
    warehouse, landing, checkpoint, deliveries
):
    objects = {
        "a": ["1,9,newest", "2,1,tied", ",1,no key"],
        "b": ["2,1,tied", "2,1,last tie", "3,,no version"],
        "c": ["1,1,late", "3,1,only"],
    }
    origin_col = hidden("origin")
    task = LoadTask("d.t", landing.files(), SCHEMA, "upsert", "id", "version")
    task = task.but(stamps={origin_col: place()}, tie_breakers=origin_col)
    for keys in deliveries:
        for key in keys:
            landing.put(key, *objects[key])
        load_new_files(warehouse, task, checkpoint)
    assert to_multiset(warehouse.read("d.t")) == to_multiset(
        [(1, 9, "newest"), (2, 1, "last tie"), (3, 1, "only")]
    )
    rejects = read_rejects(warehouse.table("d.t")).select("reason", "column_name")
    assert to_multiset(rejects) == to_multiset(
        [("missing", "id"), ("missing", "version")]
    )


def test_table_is_readable_while_stream_is_running(warehouse, landing, checkpoint):
    results = []
    settings = StreamSettings(checkpoint, every="100 milliseconds", files_per_batch=1)
    task = LoadTask("d.t", landing.files(), SCHEMA)
    query = start_loading(warehouse, task, settings, results.append)
    try:
        for count in (1, 2):
            landing.put("_draft", "1,1,a")
            (landing.folder / "_draft").rename(landing.folder / str(count))
            deadline = time.monotonic() + 60
            while len(results) < count and time.monotonic() < deadline:
                time.sleep(0.1)
            assert warehouse.read("d.t").count() == count
    finally:
        query.stop()


def test_stream_rejects_truncate_mode(warehouse, landing, checkpoint):
    with pytest.raises(DeclarationError):
        load_new_files(
            warehouse, LoadTask("d.t", landing.files(), SCHEMA, "truncate"), checkpoint
        )


def test_snapshot_refresh_keeps_only_latest_snapshot(
    spark, warehouse, landing, checkpoint
):
    table = warehouse.table("d.t")
    settings = StreamSettings(checkpoint)

    def refresh_and_get_tags(*rows) -> list:
        stream_df = make_input_stream(spark, landing, *rows)
        start_snapshot_refresh(table, stream_df, "version", settings).awaitTermination()
        return sorted(row.tag for row in table.read().collect())

    assert refresh_and_get_tags((1, 1, "old"), (1, 2, "a")) == ["a"]
    assert refresh_and_get_tags((2, 1, "late")) == ["a"]
    assert refresh_and_get_tags((1, 2, "a"), (3, 1, "late")) == ["a", "a"]
    assert refresh_and_get_tags((None, 3, "new")) == ["new"]


def test_redeliveries_are_counted_exactly_once(
    monkeypatch, spark, warehouse, landing, checkpoint
):
    table = warehouse.table("d.t")
    settings = StreamSettings(checkpoint)

    def ingest(stream_df):
        start_delivery_log(
            table, stream_df, "id", "version", settings
        ).awaitTermination()

    ingest(
        make_input_stream(
            spark, landing, (1, 5, "again"), (1, 5, "again"), (2, 5, "once")
        )
    )
    stream_df = make_input_stream(spark, landing, (1, 2, "first"), (3, 2, None))
    with stopping(monkeypatch, table, "after"), pytest.raises(StreamingQueryException):
        ingest(stream_df)
    ingest(stream_df)
    assert to_multiset(table.read()) == to_multiset(
        [(1, 2, "first", 3), (2, 5, "once", 1), (3, 2, None, 1)]
    )


def test_folder_metrics_accumulate_across_micro_batches(warehouse, landing, checkpoint):
    landing.put("x/y/1", "1,5,a", "bad", "")
    landing.put("x/y/2", ",3,a", "z,9,a")
    landing.put("blank/1", " ")
    landing.put("top", "1,,a")
    table = warehouse.table("d.t")
    settings = StreamSettings(checkpoint, files_per_batch=2)
    query = start_folder_metrics(
        table, landing.files(), SCHEMA, MergeSpec("id", "version"), settings
    )
    query.awaitTermination()
    assert to_multiset(table.read()) == to_multiset(
        [("x/y", 4, 1, 1, 2, 1, 3, 5), ("", 1, 0, 0, 1, 1, None, None)]
    )
