"""Tests for selecting, reading, restoring and exporting files. All corrupt content is synthetic."""

import gzip
import json
from dataclasses import replace
from datetime import UTC, date, datetime
from decimal import Decimal

import pyarrow as pa
import pytest

from quayside import (
    BatchError,
    Columnar,
    DatedFolders,
    DeclarationError,
    Delimited,
    Files,
    FixedWidth,
    LoadTask,
    Manifest,
    MultilineCsv,
    Schema,
    load,
    load_new_files,
    object_key,
    read_rejects,
    retry_rejects,
)
from quayside.loading.quarantine import get_repairs_table
from quayside.operators.objects import find_original_uploads, measure_objects
from quayside.session import create_local_df
from quayside.sources.archive import restore_objects
from quayside.sources.export import (
    export_csv,
    export_table,
    get_export_source,
    get_export_schema_path,
)
from tests.support import LandingZone, to_multiset, collect_rows, settings

NUMBER_SCHEMA = Schema.of(n="int4")
LINES_SCHEMA = "object_key string, line_no bigint, raw_line string"


def keys(spark, files: Files) -> set[str]:
    return {row.object_key for row in files.scan(spark).collect()}


def test_prefix_matches_literally_and_recursively(spark, landing):
    nested = {"p/day2/x/y", "p/day2/_late/.again/z", "p/day2/_temporary/0/part"}
    selected = {"p/day", "p/day.1", "p/day-late/k=v/z", *nested}
    hidden = {"p/day2/_h", "p/day2/.h", "p/day2/_k=v", "p/day2/_late/_h"}
    for key in selected | hidden | {"p/Day", "p/other", "q/day"}:
        landing.put(key, "1")
    assert to_multiset(
        landing.files("p/day").scan(spark).select("object_key")
    ) == to_multiset(zip(selected))
    assert keys(spark, landing.files("p/day2/")) == nested
    assert (
        keys(spark, landing.files("p/d*"))
        == keys(spark, landing.files("absent/"))
        == set()
    )


@pytest.mark.parametrize(("prefix", "count"), [("p/", 2), ("p/", 40), ("p/part", 40)])
def test_file_selection_is_independent_of_file_count(spark, landing, prefix, count):
    selected = {*(f"p/part-{i}" for i in range(count)), "p/part/_try=1/x"}
    for key in [*selected, "p/_temporary/part", "p/part/_temporary/x", "q"]:
        landing.put(key, "1")
    committed = replace(landing.files(prefix), skip_folders="_temporary")
    assert keys(spark, committed) == selected
    assert committed.has_landed(spark) and landing.files("p/_").has_landed(spark)
    assert not replace(committed, prefix="p/_").has_landed(spark)


def test_key_with_colon_raises_error_naming_the_key(spark, landing):
    landing.put("t/2024-03-01T10:00:00.json", "1")
    with pytest.raises(DeclarationError, match="2024-03-01T10:00:00.json"):
        landing.files("t/").scan(spark)


def test_keys_and_roots_support_special_characters(spark, tmp_path):
    landing = LandingZone(tmp_path / "land [a] é+%41")
    special_keys = {"a b/c+d%20é", "a b/{x,y}[1]*?#"}
    for key in special_keys:
        landing.put(key, "1")
    assert keys(spark, landing.files("a b")) == special_keys
    assert keys(spark, landing.files("a b/{x,y}[1]")) == {"a b/{x,y}[1]*?#"}


def test_files_outside_the_prefix_are_not_opened(spark, landing):
    landing.put("good/a.gz", "1")
    (landing.folder / "bad.gz").write_bytes(b"not gzip")
    assert keys(spark, landing.files("good")) == {"good/a.gz"}


@pytest.mark.parametrize("split_bytes", ["700", "128m"])
def test_headers_and_line_numbers_are_correct_across_splits(
    spark, warehouse, landing, split_bytes
):
    lines = [
        "n",
        *("" if n % 7 == 0 else "n" if n % 50 == 0 else str(n) for n in range(2, 600)),
    ]
    names = ["a", "b.gz", "c.bz2", "d.zst", "e"]
    for name in names:
        landing.put(name, *lines)
    read_conf = {
        "spark.sql.files.maxPartitionBytes": split_bytes,
        "spark.sql.files.openCostInBytes": "1",
        "spark.sql.files.minPartitionNum": "1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
    }
    task = LoadTask(
        "d.t",
        landing.files("", Delimited(header_lines=1)),
        NUMBER_SCHEMA,
        max_rejects=None,
    )
    with settings(spark, read_conf):
        load(warehouse, task)
    assert to_multiset(warehouse.read("d.t")) == to_multiset(
        [(int(n),) for n in lines if n.isdigit()] * 5
    )
    expected_rejects = [
        (name, n)
        for name in names
        for n, line in enumerate(lines, 1)
        if line == "n" and n > 1
    ]
    assert to_multiset(
        read_rejects(warehouse.table("d.t")).select("object_key", "line_no")
    ) == to_multiset(expected_rejects)


def test_handles_line_endings_bom_and_invalid_utf8(warehouse, landing):
    landing.put("a", b"\xef\xbb\xbffirst\r", b"caf\xe9", b"last")
    load(
        warehouse, LoadTask("d.t", landing.files(), Schema.of(a="text"), max_rejects=1)
    )
    assert to_multiset(warehouse.read("d.t")) == to_multiset([("first",), ("last",)])
    rejects = read_rejects(warehouse.table("d.t")).select(
        "line_no", "reason", "raw_line"
    )
    assert collect_rows(rejects) == [(2, "malformed", "caf\ufffd")]


def test_multiline_csv_parses_quoted_line_breaks(warehouse, landing):
    landing.put(
        "a.gz",
        "n,a",
        '1," two',
        '""lines"", \\"',
        '2,""',
        'x,"bad',
        'one"',
        "3,b,c",
        "4",
    )
    files = landing.files("", MultilineCsv(header=True))
    load(
        warehouse, LoadTask("d.t", files, Schema.of(n="int4", a="text"), max_rejects=3)
    )
    assert to_multiset(warehouse.read("d.t")) == to_multiset(
        [(1, ' two\n"lines", \\'), (2, None)]
    )
    rejects = read_rejects(warehouse.table("d.t")).select(
        "line_no", "reason", "raw_line"
    )
    expected_rejects = [
        (5, "invalid", 'x,"bad\none"'),
        (7, "malformed", "3,b,c"),
        (8, "malformed", "4"),
    ]
    assert sorted(collect_rows(rejects)) == expected_rejects


def test_reads_with_explicit_compression_and_encoding(warehouse, landing):
    compressed = gzip.compress("name\r\né€\nlast".encode("utf-16"))
    (landing.folder / "no ending é%").write_bytes(compressed)
    files = landing.files(
        "", Delimited(header_lines=1, compression="GZIP", encoding="UTF-16")
    )
    load(warehouse, LoadTask("d.t", files, Schema.of(a="text")))
    assert to_multiset(warehouse.read("d.t")) == to_multiset([("é€",), ("last",)])


@pytest.mark.parametrize("split_bytes", ["2", "7", "128m"])
def test_fixed_width_preserves_raw_bytes_for_any_split_size(
    spark, landing, split_bytes
):
    for key in ("latin1", "utf8"):
        (landing.folder / key).write_bytes(
            b"\xef\xbb\xbfa\r\n\nb\rc\n\xef\xbb\xbf\xff\r\r\nlast\r"
        )
    files = landing.files("", FixedWidth([1], encodings={"lat": "ISO-8859-1"}))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        lines = to_multiset(
            files.scan(spark).selectExpr("object_key", "binary(raw_line)")
        )
    other_lines = [b"", b"b\rc", b"\xef\xbb\xbf\xff\r", b"last\r"]
    first_lines = {"latin1": b"\xef\xbb\xbfa", "utf8": b"a"}
    assert lines == to_multiset(
        (key, line)
        for key, first in first_lines.items()
        for line in [first, *other_lines]
    )


def test_undecodable_records_keep_raw_bytes_and_can_be_repaired(warehouse, landing):
    fields = list(
        map(bytes.fromhex, ["EFBFBD20", "C0AF6120", "EDA08024", "F4908080", "C3A9E282"])
    )
    lines = [b"%d" % number + field for number, field in enumerate(fields, 1)] + [
        b"\xff\xff   "
    ]
    landing.put("a", *lines)
    table = warehouse.table("d.t")
    layout = FixedWidth([1, 4])
    schema = Schema.of(n="int4", a="text")
    load(warehouse, LoadTask("d.t", landing.files("", layout), schema, max_rejects=5))
    assert to_multiset(read_rejects(table).select("raw_bytes")) == to_multiset(
        zip(lines[1:])
    )

    retry_rejects(table, replace(layout, replace_invalid="$"))
    values = ["\ufffd", "$$a", "$$$$", "$$$$", "é$$"]
    assert to_multiset(table.read()) == to_multiset(enumerate(values, 1))
    expected_repairs = zip(
        range(2, 6), values[1:], [2, 3, 4, 2], (f.hex().upper() for f in fields[1:])
    )
    assert to_multiset(
        get_repairs_table(table).read().drop("object_key", "column_name", "load_id")
    ) == to_multiset(expected_repairs)
    rejects = read_rejects(table).select("line_no", "reason", "column_name")
    assert collect_rows(rejects) == [(6, "invalid", "n")]


def test_csv_export_round_trips(spark, warehouse, landing):
    texts = [None, "", " ", "\\N", '"', '""\n,"', "\\", "a\rb", "a\nb", "a\r\n\r\nb\r"]
    texts.append("é\n" * 2_000_000)
    df = create_local_df(
        spark, [(text, None) for text in texts] + [("x", 1)], "s string, n int"
    )
    files = landing.files("out/", export_csv(df.repartition(3), f"{landing.root}/out"))
    part_files = list((landing.folder / "out").glob("[!.]*"))
    assert len(part_files) == 3 and not any(path.suffix for path in part_files)
    assert all(
        gzip.decompress(path.read_bytes()).startswith(b'"s","n"\r\n')
        for path in part_files
    )
    load(warehouse, LoadTask("d.t", files, df.schema))
    assert to_multiset(warehouse.read("d.t")) == to_multiset(df)


def test_manifest_selects_only_listed_files(warehouse, landing):
    paths = [landing.put(f"day/{n}", str(n)) for n in range(3)]
    entries = [
        {"url": "day/0", "mandatory": True},
        {"url": f"file://{paths[2]}"},
        {"url": "day/9"},
    ]
    landing.put("2024-03-01.json", json.dumps({"entries": entries}))
    manifest = Manifest(landing.root, "{ds}.json", Delimited())
    task = LoadTask(
        "d.t",
        manifest,
        NUMBER_SCHEMA,
        stamps={"k": object_key()},
        runs=date(2024, 3, 1),
    )
    load(warehouse, task)
    assert to_multiset(warehouse.read("d.t")) == to_multiset(
        [(0, "day/0"), (2, "day/2")]
    )


@pytest.mark.parametrize(
    "entry", [{"url": "gone", "mandatory": True}, {"url": "../out"}, {}]
)
def test_invalid_manifest_raises(warehouse, landing, entry):
    landing.put("list", json.dumps({"entries": [entry]}))
    with pytest.raises(DeclarationError):
        load(
            warehouse,
            LoadTask("d.t", Manifest(landing.root, "list", Delimited()), NUMBER_SCHEMA),
        )


@pytest.mark.parametrize("kind", ["parquet", "orc"])
def test_columnar_batch_supports_mixed_schemas(spark, warehouse, landing, kind):
    create_local_df(spark, [(1, "x")], "N smallint, a string").write.save(
        f"{landing.root}/1", kind
    )
    wider_df = create_local_df(spark, [("y", 0, 2)], "b string, z int, n int")
    wider_df.write.save(f"{landing.root}/2", kind)
    schema = Schema.of(b="text", n="int8", a="text")
    load(warehouse, LoadTask("d.t", landing.files("", Columnar(kind)), schema))
    assert to_multiset(warehouse.read("d.t")) == to_multiset(
        [(None, 1, "x"), ("y", 2, None)]
    )


@pytest.mark.parametrize("streamed", [False, True])
def test_source_type_can_be_wider_than_target_type(
    spark, warehouse, landing, tmp_path, streamed
):
    create_local_df(spark, [(1,)], "n int").write.parquet(f"{landing.root}/1")
    create_local_df(spark, [(2,), (2**40,)], "n bigint").write.parquet(
        f"{landing.root}/2"
    )
    task = LoadTask("d.t", landing.files("", Columnar()), NUMBER_SCHEMA, max_rejects=1)
    if streamed:
        load_new_files(warehouse, task, str(tmp_path / "checkpoint"))
    else:
        load(warehouse, task)
    assert to_multiset(warehouse.read("d.t")) == to_multiset([(1,), (2,)])
    assert read_rejects(warehouse.table("d.t")).count() == 1


def test_incomplete_columnar_file_fails_load_unless_skipped(spark, warehouse, landing):
    create_local_df(spark, [(1,)], "n int").write.parquet(f"{landing.root}/a")
    landing.put("a/_temporary/0/part-1.parquet", "half a file")
    files = landing.files("a/", Columnar())
    with pytest.raises(Exception, match="part-1.parquet"):
        load(warehouse, LoadTask("d.t", files, NUMBER_SCHEMA))
    load(
        warehouse,
        LoadTask("d.t", replace(files, skip_folders="_temporary"), NUMBER_SCHEMA),
    )
    assert collect_rows(warehouse.read("d.t")) == [(1,)]


def test_out_of_range_columnar_value_is_rejected(spark, warehouse, landing):
    create_local_df(spark, [(1,), (2**40,)], "n bigint").coalesce(1).write.parquet(
        f"{landing.root}/a"
    )
    load(
        warehouse,
        LoadTask("d.t", landing.files("a", Columnar()), NUMBER_SCHEMA, max_rejects=1),
    )
    rejects = read_rejects(warehouse.table("d.t")).select(
        "line_no", "column_name", "raw_line"
    )
    assert collect_rows(rejects) == [(2, "n", f'{{"n":{2**40}}}')]


@pytest.mark.parametrize("prefix", ["absent", "unfinished/"])
def test_columnar_batch_without_files_raises_no_records(warehouse, landing, prefix):
    landing.put("unfinished/_part", "")
    with pytest.raises(BatchError, match="no records"):
        load(
            warehouse, LoadTask("d.t", landing.files(prefix, Columnar()), NUMBER_SCHEMA)
        )


def test_date_range_prunes_partitions(spark, landing):
    rows = [(day, date(2024, 3, day)) for day in (1, 2, 4)]
    create_local_df(spark, rows, "n int, ds date").write.parquet(
        landing.root, "append", "ds"
    )
    landing.put("ds=2024-03-05/part.parquet", "not parquet")
    folders = DatedFolders(landing.root)
    schema = Schema.of(n="int4", ds="date")
    assert to_multiset(
        folders.between(spark, schema, date(2024, 3, 2), date(2024, 3, 4))
    ) == to_multiset(rows[1:])
    assert folders.between(spark, schema, date(2024, 3, 3), date(2024, 3, 3)).isEmpty()


def test_archived_objects_are_restored_byte_for_byte(spark, tmp_path):
    landing = LandingZone(tmp_path / "land é%20")
    names = ["x/plain", "x/y z/a.gz", "b.bz2", "c.zst", "_hidden"]
    lines = [(name, n, f" é{n}\r") for name in names for n in range(40, 0, -1)]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        for _ in range(2):
            restore_objects(create_local_df(spark, lines, LINES_SCHEMA), landing.root)
    expected_text = "".join(f" é{n}\r\n" for n in range(1, 41))
    restored_paths = [path for path in landing.folder.rglob("*") if path.is_file()]
    contents = {
        path: pa.input_stream(str(path)).read().decode() for path in restored_paths
    }
    assert contents == {landing.folder / name: expected_text for name in names}


@pytest.mark.parametrize("key", ["p/long.csv", "p/long.csv.gz"])
def test_large_object_is_restored_in_parts_and_read_as_single_object(
    spark, warehouse, landing, key
):
    lines = [(key, n, "n" if n in (1, 11, 115) else str(n)) for n in range(1, 121)]
    restore_objects(
        create_local_df(spark, lines, LINES_SCHEMA), landing.root, lines_per_part=10
    )
    assert len(list(landing.folder.glob("p/*"))) == 12

    file_format = Delimited(header_lines=1)
    manifest = Manifest(landing.root, "list", file_format)
    manifest.write(create_local_df(spark, [(key,)], "key string"))
    for name, source in {
        "d.prefix": landing.files(key, file_format),
        "d.list": manifest,
    }.items():
        load(warehouse, LoadTask(name, source, NUMBER_SCHEMA, max_rejects=2))
        assert warehouse.read(name).count() == 117
        rejects = read_rejects(warehouse.table(name)).select("object_key", "line_no")
        assert to_multiset(rejects) == to_multiset([(key, 11), (key, 115)])


def test_restored_files_match_archive_with_line_gaps_and_boms(
    spark, warehouse, landing
):
    lines = [("a", 1, "\ufeff1"), ("a", 5, "x"), ("a", 6, "6"), ("b", 3, "\ufeff3")]
    archive_df = create_local_df(spark, lines, LINES_SCHEMA)
    restore_objects(archive_df, landing.root)
    dfs = archive_df, landing.files().scan(spark)
    metrics = [measure_objects(df, Delimited()) for df in dfs]
    assert (
        to_multiset(metrics[0])
        == to_multiset(metrics[1])
        == to_multiset([("a", 3, 3, 9), ("b", 1, 1, 5)])
    )
    load(warehouse, LoadTask("d.t", landing.files(), NUMBER_SCHEMA, max_rejects=3))
    rejects = read_rejects(warehouse.table("d.t")).select(
        "object_key", "line_no", "raw_line"
    )
    assert to_multiset(rejects) == to_multiset(lines[:2] + lines[3:])


def test_part_files_preserve_line_numbers_across_micro_batches(
    spark, warehouse, landing, tmp_path
):
    lines = [("a", n, "bad" if n == 15 else "1") for n in range(1, 21)]
    restore_objects(
        create_local_df(spark, lines, LINES_SCHEMA), landing.root, lines_per_part=10
    )
    task = LoadTask("d.t", landing.files(), NUMBER_SCHEMA)
    assert (
        len(
            load_new_files(
                warehouse, task, str(tmp_path / "progress"), files_per_batch=1
            )
        )
        == 2
    )
    assert collect_rows(read_rejects(warehouse.table("d.t")).select("line_no")) == [
        (15,)
    ]


def test_original_uploads_exclude_full_and_truncated_duplicates(spark):
    contents = {
        "a": "hxyz",
        "b": "hxyz",
        "c": "hxy",
        "d": "hQy",
        "e": "h",
        "f": "hQ",
        "g": "hxyQ",
    }
    lines = [
        (key, n, line)
        for key, text in contents.items()
        for n, line in enumerate(text, 1)
    ]
    assert to_multiset(
        find_original_uploads(create_local_df(spark, lines, LINES_SCHEMA))
    ) == to_multiset("adg")


def test_restore_rejects_path_traversal(spark, landing):
    with pytest.raises(Exception, match="not a path inside"):
        restore_objects(
            create_local_df(spark, [("../out", 1, "")], LINES_SCHEMA), landing.root
        )


def test_table_export_round_trips(spark, warehouse, landing):
    texts = [
        None,
        "",
        " ",
        "\\N",
        "\\134",
        "a|b",
        '"',
        "\\",
        "\n\r\n",
        "\ufeffx",
        "\0😀\u2028",
    ]
    other_values = (
        Decimal("-0.000000010"),
        datetime(1, 1, 1, 2, 30, 0, 1),
        datetime(2024, 11, 3, 9, 30, tzinfo=UTC),
        1e-320,
        b"",
        False,
    )
    source_df = create_local_df(
        spark,
        [(text, *other_values) for text in texts * 2] + [(None,) * 7],
        "s string, d decimal(20,9), t timestamp_ntz, z timestamp, f double, x binary, b boolean",
    )
    for name, df in {"all": source_df, "one": source_df.select("s")}.items():
        folder = f"{landing.root}/{name}"
        export_table(df, folder)
        load(
            warehouse,
            LoadTask(
                f"d.{name}", get_export_source(folder), get_export_schema_path(folder)
            ),
        )
        assert warehouse.read(f"d.{name}").dtypes == df.dtypes
        assert to_multiset(warehouse.read(f"d.{name}")) == to_multiset(df)
