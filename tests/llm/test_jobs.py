"""Test the jobs and the pipeline on the sample tables and on a synthetic corpus of known cases."""

import hashlib
import os
import random
import zlib

import duckdb
import numpy as np
import pytest

import corpus_pipeline
from quayside.llm import jobs, jobs_sql
from quayside.llm.tokens import ID_TYPE
from quayside.storage import materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    insulting,
    junk,
    make_labels_df,
    prose,
)
from tests.support import to_multiset, collect_rows

DATA_DIR = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="module")
def query():
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "labels"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{DATA_DIR}/{name}.parquet'"
            )
        yield lambda sql: connection.sql(sql).fetchall()


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, ID_TYPE).tobytes())


def test_near_duplicate_groups_match_reference_sql(spark, query):
    groups_df = jobs.group_near_duplicates(spark, DATA_DIR)
    assert to_multiset(groups_df) == to_multiset(query(jobs_sql.NEAR_DUPLICATE_GROUPS))


def test_neighbour_recall_is_at_least_90_percent(spark, query):
    expected = {row[:2]: row[2] for row in query(jobs_sql.EXACT_NEIGHBOURS)}
    actual = {
        row[:2]: row[2]
        for row in collect_rows(jobs.find_neighbours(spark, DATA_DIR).drop("rank"))
    }
    matched_pairs = expected.keys() & actual.keys()
    assert len(actual) == len(expected) and len(matched_pairs) >= 0.9 * len(expected)
    assert all(
        actual[pair] == pytest.approx(expected[pair], abs=1e-12)
        for pair in matched_pairs
    )


@pytest.mark.parametrize(
    ("job", "label", "folds", "fold"),
    [(jobs.score_quality, "quality", 4, 2), (jobs.score_toxicity, "toxic", 3, 1)],
)
def test_held_out_labels_are_predicted(spark, query, job, label, folds, fold):
    scored_rows = collect_rows(job(spark, DATA_DIR))
    true_labels = dict(query(f"SELECT doc_id, {label} FROM labels"))
    assert all(
        held_out == (zlib.crc32(b"%d" % n) % folds == fold)
        for n, held_out, _, _ in scored_rows
    )
    assert (
        np.mean(
            [
                predicted == true_labels[n]
                for n, held_out, _, predicted in scored_rows
                if held_out and n in true_labels
            ]
        )
        > 0.93
    )


def test_quality_rules_agree_with_labels(spark, query):
    true_labels = dict(query("SELECT doc_id, quality FROM labels"))
    screened_df = (
        jobs.screen_by_rules(spark, DATA_DIR)
        .filter("NOT base_failed")
        .select("doc_id", "kept")
    )
    assert (
        np.mean(
            [
                passed == true_labels[n]
                for n, passed in collect_rows(screened_df)
                if n in true_labels
            ]
        )
        > 0.98
    )


def test_stored_and_packed_ids_match_reference_tokenizer(spark, query, ids_of):
    rows = query("SELECT doc_id, text FROM documents ORDER BY doc_id")
    ids_by_doc = {doc_id: ids_of(text) for doc_id, text in rows}
    offsets = np.cumsum([0, *map(len, ids_by_doc.values())]).tolist()
    expected = (
        (n, offset, len(ids), checksum(ids))
        for (n, ids), offset in zip(ids_by_doc.items(), offsets)
    )
    assert to_multiset(jobs.store_tokens(spark, DATA_DIR)) == to_multiset(expected)
    assert to_multiset(
        jobs.pack_documents(spark, DATA_DIR).select("doc_id", "start", "ids_crc32")
    ) == to_multiset(
        (n, start, checksum(ids[start : start + 4096]))
        for n, ids in ids_by_doc.items()
        for start in range(0, len(ids), 4096)
    )


def test_secret_counts_and_digests_match_spans(spark):
    rows = collect_rows(jobs.scan_secrets(spark, DATA_DIR))
    for _, *counts, digest, spans in rows:
        matches = ",".join(
            span for span in spans.split(",") if not span.startswith("random")
        )
        assert counts == [spans.count(kind) for kind in ("assign", "access", "hex")]
        assert digest == hashlib.sha256(matches.encode()).hexdigest()
    assert 0 < sum(bool(spans) for *_, spans in rows) < len(rows) / 10


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    rng = random.Random(12)
    text_generators = [insulting, junk, prose, prose, prose]
    rows = [(n, text_generators[n % 5](rng, rng.randint(80, 200))) for n in range(500)]
    # The password is a dummy value for this test.
    rows += [(600, rows[2][1] + " ber"), (601, f"{prose(rng, 300)} password=hunter22")]
    labels_df = make_labels_df(
        spark, [(n, int(n % 5 != 1), int(n % 5 == 0)) for n in range(400)]
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    input_df = documents(spark, rows + EDGE_CASE_ROWS).selectExpr(
        "*", "bigint(NULL) AS n_chars"
    )
    stage_dfs = [input_df]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], str(tmp_path))))

    doc_ids = [
        set(df.filter("doc_id < 1000").toArrow()["doc_id"].to_pylist())
        for df in stage_dfs
    ]
    dropped_ids = [before - after for before, after in zip(doc_ids, doc_ids[1:])]
    assert dropped_ids == [
        set(range(0, 500, 5)),
        set(range(1, 500, 5)),
        {600},
        set(),
        set(),
    ]
    assert all(df.dtypes == input_df.dtypes for df in stage_dfs[:-1])
    ((text, n_chars),) = collect_rows(
        stage_dfs[-2].filter("doc_id = 601").select("text", "n_chars")
    )
    assert text.endswith("password=[SECRET]") and n_chars == len(text)
    assert stage_dfs[-1].filter("start = 0").count() == stage_dfs[-2].count()


def test_pipeline_runs_on_empty_tables(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    make_labels_df(spark, []).write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
