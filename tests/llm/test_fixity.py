"""Test that the replica audit locates corruption. All records and corruption are synthetic."""

import base64
import gzip
import random
from hashlib import sha1, sha256
from itertools import accumulate

import pytest

from quayside.llm import MerkleForest, audit_replicas, hash_records
from tests.support import to_multiset


def record(record_id: int, size: int = 300) -> bytes:
    block = random.Random(record_id).randbytes(size) + b"\r\n\r\nWARC/1.1\r\n" * (
        size > 0
    )
    digest = base64.b32encode(sha1(block).digest()).decode()
    fields = f"WARC-Record-ID: <{record_id}>\r\nWARC-Block-Digest: sha1:{digest}\r\n"
    header = f"WARC/1.1\r\n{fields}Content-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


UNCOMPRESSED_RECORDS = [record(record_id) for record_id in range(40)]
GZIPPED_RECORDS = [
    gzip.compress(raw_record, mtime=0) for raw_record in UNCOMPRESSED_RECORDS
]


def corrupt_record(records: list[bytes], index: int) -> list[bytes]:
    corrupted = bytearray(records[index])
    corrupted[len(corrupted) // 2] ^= 1
    return [*records[:index], bytes(corrupted), *records[index + 1 :]]


def get_record_offset(records: list[bytes], index: int) -> int:
    return sum(map(len, records[:index]))


@pytest.fixture
def replica(tmp_path):
    def write_replica(name: str, files: dict[str, list[bytes]]) -> str:
        (tmp_path / name / "sub é").mkdir(parents=True)
        for relative_path, records in files.items():
            (tmp_path / name / relative_path).write_bytes(b"".join(records))
        return str(tmp_path / name)

    return write_replica


@pytest.mark.parametrize("split_bytes", [100_003, 1 << 27])
def test_records_and_unparseable_ranges_cover_every_byte_once(
    spark, replica, split_bytes
):
    large_record = record(99, 5 << 20)
    parts = [
        b"debris",
        record(1, 0),
        large_record,
        UNCOMPRESSED_RECORDS[2],
        UNCOMPRESSED_RECORDS[2],
        b"\0" * 250_000,
    ]
    parts += [gzip.compress(large_record), *GZIPPED_RECORDS, GZIPPED_RECORDS[0][:50]]
    hashes_df = hash_records(
        spark, replica("a b", {"sub é/x%20.warc": parts, "none": []}), split_bytes
    )
    assert to_multiset(
        hashes_df.select("file", "offset", "length", "intact", "digest")
    ) == to_multiset(
        (
            "sub é/x%20.warc",
            offset,
            len(part),
            index not in (0, 5, 47),
            sha256(part).digest(),
        )
        for index, (part, offset) in enumerate(
            zip(parts, accumulate(map(len, parts), initial=0))
        )
    )


def test_audit_locates_damaged_unmatched_and_moved_records(spark, replica):
    intact_files = {
        "a.warc": UNCOMPRESSED_RECORDS,
        "b.warc.gz": GZIPPED_RECORDS,
        "c.warc": UNCOMPRESSED_RECORDS[:3],
        "d.warc": UNCOMPRESSED_RECORDS[:1],
    }
    corrupted_files = {
        "a.warc": corrupt_record(UNCOMPRESSED_RECORDS, 7),
        "b.warc.gz": corrupt_record(GZIPPED_RECORDS, 30),
        "c.warc": UNCOMPRESSED_RECORDS[:3:2],
    }
    replica_dirs = {name: replica(name, intact_files) for name in "xy"} | {
        "z": replica("z", corrupted_files)
    }
    findings_df = audit_replicas(spark, replica_dirs, range_bytes=1_000).filter(
        "replica != 'y'"
    )
    columns = (
        "replica",
        "file",
        "offset",
        "record_id",
        "finding",
        "array_join(missing_from, '')",
    )
    assert to_multiset(findings_df.selectExpr(*columns)) == to_multiset(
        [
            (
                "x",
                "a.warc",
                get_record_offset(UNCOMPRESSED_RECORDS, 7),
                "<7>",
                "unmatched",
                "z",
            ),
            (
                "z",
                "a.warc",
                get_record_offset(UNCOMPRESSED_RECORDS, 7),
                "<7>",
                "damaged",
                "xy",
            ),
            (
                "x",
                "b.warc.gz",
                get_record_offset(GZIPPED_RECORDS, 30),
                "<30>",
                "unmatched",
                "z",
            ),
            (
                "z",
                "b.warc.gz",
                get_record_offset(GZIPPED_RECORDS, 30),
                None,
                "damaged",
                "xy",
            ),
            (
                "x",
                "c.warc",
                get_record_offset(UNCOMPRESSED_RECORDS, 1),
                "<1>",
                "unmatched",
                "z",
            ),
            (
                "x",
                "c.warc",
                get_record_offset(UNCOMPRESSED_RECORDS, 2),
                "<2>",
                "moved",
                "",
            ),
            (
                "z",
                "c.warc",
                get_record_offset(UNCOMPRESSED_RECORDS, 1),
                "<2>",
                "moved",
                "",
            ),
            ("x", "d.warc", 0, "<0>", "unmatched", "z"),
        ]
    )


def test_single_bit_flip_causes_one_mismatch_per_merkle_level(spark, replica):
    files = {f"{index}.warc": UNCOMPRESSED_RECORDS for index in range(30)}
    replicas = {
        "x": files,
        "y": files | {"17.warc": corrupt_record(UNCOMPRESSED_RECORDS, 20)},
    }
    hash_dfs = {
        name: hash_records(spark, replica(name, replica_files))
        for name, replica_files in replicas.items()
    }
    hash_dfs["x"] = hash_dfs["x"].selectExpr(
        "*", "1 AS aisle", "2 AS finding", "3 AS replica"
    )
    forest = MerkleForest.build(hash_dfs, range_bytes=1_000)
    assert len(set(forest.roots().values())) == 2
    assert [level_df.count() for level_df in forest.mismatches()] == [1] * 6


@pytest.mark.parametrize("files", [{}, {"a.warc.gz": GZIPPED_RECORDS}])
def test_identical_replicas_skip_merkle_tree_traversal(
    monkeypatch, spark, replica, files
):
    monkeypatch.delattr(MerkleForest, "mismatches")
    assert audit_replicas(
        spark, {name: replica(name, files) for name in "xy"}
    ).isEmpty()
