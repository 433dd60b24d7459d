"""Tests for recursive foreign key traversal, compared with plain Python graph searches."""

import random
from collections import defaultdict
from unittest.mock import Mock

import pytest

from quayside import DeclarationError, ForeignKey
from quayside.operators import paths
from quayside.operators.hierarchy import compute_load_levels, compute_orphan_distances
from quayside.session import create_local_df
from tests.support import to_multiset

PARENT_FOREIGN_KEYS = {"t": [ForeignKey("parent", "t", "id")]}


def make_edge_case_hierarchy() -> list[tuple]:
    """Build edges with chains, a high-fan-out parent, multiple or missing parents, and cycles."""
    rng = random.Random(11)
    rows = [
        (None, 1),
        (500, 501),
        (501, 500),
        (502, 502),
        (503, 504),
        (504, 503),
        (504, 999),
    ]
    for key in [*range(200), *rng.choices(range(200), k=50)]:
        nearby_key = key - rng.randint(1, 4)
        rows.append(
            (key, rng.choice([nearby_key] * 14 + [0, 0, 0, None, key + 2, 900 + key]))
        )
    return rows


def compute_expected_waves(rows) -> list[tuple]:
    parents = {key: set() for key, _ in rows if key is not None}
    for key, parent in rows:
        if key in parents and parent in parents and parent != key:
            parents[key].add(parent)
    levels = {}
    while ready := [
        key for key in parents.keys() - levels.keys() if parents[key] <= levels.keys()
    ]:
        levels |= dict.fromkeys(ready, max(levels.values(), default=-1) + 1)
    return [
        (key, len(parent_ids), levels.get(key), key not in levels)
        for key, parent_ids in parents.items()
    ]


def compute_expected_distances(rows) -> list[tuple]:
    children = defaultdict(set)
    for key, parent in rows:
        if None not in (key, parent):
            children[parent].add(key)
    frontier, distances = children.keys() - {key for key, _ in rows}, {}
    while (
        frontier := set().union(*(children[parent] for parent in frontier))
        - distances.keys()
    ):
        distances |= dict.fromkeys(frontier, max(distances.values(), default=0) + 1)
    return [("t", key, distance) for key, distance in distances.items()]


def test_load_levels_match_reference(spark):
    rows = make_edge_case_hierarchy()
    levels_df = compute_load_levels(
        create_local_df(spark, rows, "id int, parent int"), "id", "parent"
    )
    assert to_multiset(levels_df) == to_multiset(compute_expected_waves(rows))


@pytest.mark.usefixtures("as_if_large")
def test_orphan_distances_match_reference(spark):
    rows = make_edge_case_hierarchy()
    tables = {"t": create_local_df(spark, rows, "id int, parent int")}
    distances_df = compute_orphan_distances(tables, PARENT_FOREIGN_KEYS, "id")
    assert to_multiset(distances_df) == to_multiset(compute_expected_distances(rows))


def test_long_chain_and_cycle_converge_in_few_iterations(spark, monkeypatch):
    advance_spy = Mock(wraps=paths._advance)
    monkeypatch.setattr(paths, "_advance", advance_spy)
    df = spark.range(4000).selectExpr("id", "if(id = 2000, 3999, id - 1) AS parent")
    levels_df = compute_load_levels(df, "id", "parent").select("id", "wave")
    assert to_multiset(levels_df) == to_multiset(
        (n, n if n < 2000 else None) for n in range(4000)
    )
    assert advance_spy.call_count <= 14


def test_rejects_circular_foreign_keys_between_tables(spark):
    df = spark.range(1).selectExpr("id", "id AS parent")
    foreign_keys = {
        "a": [ForeignKey("parent", "b", "id")],
        "b": [ForeignKey("parent", "a", "id")],
    }
    with pytest.raises(DeclarationError):
        compute_orphan_distances({"a": df, "b": df}, foreign_keys, "id")


def test_deep_graph_iterations_process_only_unresolved_edges(monkeypatch, spark):
    rows = [(key, key - offset) for key in range(8) for offset in (1, 2)]
    rows += [(key, 0) for key in range(100, 600)]
    edge_counts, original_advance = [], paths._advance

    def advance_spy(edges, longest):
        edge_counts.append(edges.count())
        return original_advance(edges, longest)

    monkeypatch.setattr(paths, "_advance", advance_spy)
    levels_df = compute_load_levels(
        create_local_df(spark, rows, "id int, parent int"), "id", "parent"
    )
    assert to_multiset(levels_df) == to_multiset(compute_expected_waves(rows))
    assert len(edge_counts) > 4 and max(edge_counts[2:]) < 20
