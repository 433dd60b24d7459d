"""Round-trip tests for the token store. All file corruption here is simulated."""

import random
from itertools import accumulate

import numpy as np
import pytest
import zstandard

from quayside.llm import write_token_store
from quayside.llm.token_store import INDEX_ENTRY, CorruptStoreError
from quayside.llm.tokens import ID_TYPE
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose
from tests.support import collect_rows

SHORT_ROWS = [(n * 7 - 500, prose(random.Random(n), 25)) for n in range(1_500)]


@pytest.fixture
def write(spark, tmp_path, word_vocabulary):
    def write_store(rows, **options):
        path = str(tmp_path / "a store")
        return write_token_store(
            documents(spark, rows), path, word_vocabulary, 2, **options
        )

    return write_store


def test_documents_round_trip_in_doc_id_order(write, ids_of):
    rows = SHORT_ROWS + EDGE_CASE_ROWS
    store = write(rows, shard_bytes=8_000)
    sorted_rows = sorted(rows, key=lambda row: (row[0] is not None, row[0]))
    starts = accumulate((len(ids_of(text)) for _, text in sorted_rows), initial=0)
    expected = [
        (doc_id, start, len(ids_of(text)), np.array(ids_of(text), ID_TYPE).tobytes())
        for (doc_id, text), start in zip(sorted_rows, starts)
    ]
    assert sorted(collect_rows(store.read()), key=lambda row: row[1]) == expected
    assert store.manifest().count() > 16
    assert store.document(-493).tolist() == ids_of(SHORT_ROWS[1][1])
    with pytest.raises(KeyError):
        store.document(0)


@pytest.mark.parametrize(("doc_id", "distinct_texts"), [(None, 300), (4, 300), (4, 1)])
def test_skewed_doc_id_is_split_across_write_tasks(
    write, ids_of, doc_id, distinct_texts
):
    texts = [SHORT_ROWS[n % distinct_texts][1] for n in range(300)]
    store = write([(doc_id, text) for text in texts])
    _, starts, lengths, ids = zip(
        *collect_rows(store.read().orderBy("start")), strict=True
    )
    assert sorted(ids) == sorted(
        np.array(ids_of(text), ID_TYPE).tobytes() for text in texts
    )
    assert starts == tuple(accumulate(lengths[:-1], initial=0))
    assert max(collect_rows(store.manifest().select("n_docs"))) < (150,)


def test_dictionary_improves_compression_of_short_documents(write, tmp_path, ids_of):
    write(SHORT_ROWS)
    stored_bytes = sum(path.stat().st_size for path in tmp_path.rglob("*.ids"))
    baseline_frames = (
        zstandard.compress(np.array(ids_of(text), ID_TYPE)) for _, text in SHORT_ROWS
    )
    assert stored_bytes - len(SHORT_ROWS) * INDEX_ENTRY.itemsize < 0.8 * sum(
        map(len, baseline_frames)
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_stores_input_too_small_to_train_dictionary(write, rows):
    assert collect_rows(write(rows).read()) == [(1, 0, 1, b"\x02\0\0\0")] * len(rows)


def test_ignores_orphaned_shard_and_detects_dictionary_mismatch(write, tmp_path):
    store = write(SHORT_ROWS[:5])
    (tmp_path / "a store/shards/000000-0000-lost.ids").write_bytes(b"half a shard")
    assert store.read().count() == 5
    (tmp_path / "a store/dictionary.zdict").write_bytes(b"another dictionary")
    with pytest.raises(CorruptStoreError):
        store.document(-500)
