"""Traverse foreign key hierarchies within self-referencing tables and across tables."""

from collections.abc import Mapping, Sequence
from functools import reduce
from graphlib import CycleError, TopologicalSorter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside import storage
from quayside.errors import DeclarationError
from quayside.names import column
from quayside.operators.paths import longest_paths, shortest_paths
from quayside.operators.skew import join_lookup, with_exists_flag
from quayside.plans.definition import ForeignKey


def compute_load_levels(df: DataFrame, key: str, parent_col: str) -> DataFrame:
    """Assign load levels to the keys of a self-referencing table so parents precede children.

    A key's parents are the other existing keys referenced by any of its rows. ``wave`` is 0 for
    root keys, and otherwise the highest parent level plus one. Keys in or downstream of a cycle
    are ``blocked``.
    """
    references_df = df.select(
        column(key).alias("node"), column(parent_col).alias("target")
    )
    references_df = references_df.filter("node IS NOT NULL")
    edges_df = with_exists_flag(
        references_df, "target", references_df.select("node"), "exists"
    ).selectExpr(
        "node", "if(`exists` AND target <> node, target, NULL) AS target", "1L AS hops"
    )
    edges_df = storage.materialize(edges_df.distinct())
    parent_counts_df = edges_df.groupBy("node").agg(F.count("target").alias("parents"))
    return parent_counts_df.join(longest_paths(edges_df), "node").select(
        F.col("node").alias(key),
        F.col("parents").cast("int").alias("parent_count"),
        (F.col("hops") - 1).cast("int").alias("wave"),
        F.col("hops").isNull().alias("blocked"),
    )


def compute_orphan_distances(
    tables: Mapping[str, DataFrame],
    foreign_keys: Mapping[str, Sequence[ForeignKey]],
    key: str,
) -> DataFrame:
    """Return ``table_name``, ``key`` and ``distance`` for every direct or transitive orphan.

    The distance is 1 if the row itself violates a foreign key, and otherwise the minimum parent
    distance plus one. All foreign keys must reference the ``key`` column of their parent table.

    Tables are processed in topological order, so only self-referencing ones need multiple passes.
    """
    nodes_by_table: dict[str, DataFrame] = {}
    orphan_dfs = []
    for name in _sort_tables_topologically(tables, foreign_keys, key):
        df = tables[name].filter(column(key).isNotNull())
        nodes_df = df.select(
            column(key).alias("node"), F.lit(None).cast("bigint").alias("hops")
        )
        nodes_by_table[name] = nodes_df
        if table_fks := foreign_keys.get(name):
            edge_dfs = (
                _build_edges(df, key, fk, nodes_by_table[fk.parent], fk.parent == name)
                for fk in table_fks
            )
            grouped_edges = reduce(DataFrame.union, edge_dfs).groupBy("node", "target")
            distances_df = storage.materialize(
                grouped_edges.agg(F.min("hops").alias("hops"))
            )
            if any(fk.parent == name for fk in table_fks):
                distances_df = shortest_paths(distances_df)
            nodes_by_table[name] = nodes_df.union(distances_df.select("node", "hops"))
            orphan_dfs.append(
                distances_df.select(F.lit(name), "node", F.col("hops").cast("int"))
            )
    return reduce(DataFrame.union, orphan_dfs).toDF("table_name", key, "distance")


def _build_edges(
    df: DataFrame,
    key: str,
    fk: ForeignKey,
    parents_df: DataFrame,
    is_self_reference: bool,
) -> DataFrame:
    """Build weighted edges for a foreign key.

    A missing parent, or an orphaned parent in another table, yields a terminal edge (null target).
    For a self-reference, an existing parent yields an edge to that parent.
    """
    lookup_df = parents_df.groupBy(F.col("node").alias("target")).agg(
        F.min("hops").alias("distance"), F.lit(True).alias("found")
    )
    children_df = df.select(
        column(key).alias("node"), column(fk.column).alias("target")
    )
    joined_df = join_lookup(
        children_df.filter("target IS NOT NULL"), lookup_df, ["target"]
    )
    if is_self_reference:
        return joined_df.selectExpr(
            "node", "if(found, target, NULL) AS target", "1L AS hops"
        )
    null_target = F.lit(None).cast(children_df.schema["node"].dataType).alias("target")
    terminal_edges_df = joined_df.select(
        "node", null_target, F.expr("if(found, distance + 1, 1) AS hops")
    )
    return terminal_edges_df.filter("hops IS NOT NULL")


def _sort_tables_topologically(
    tables: Mapping[str, DataFrame],
    foreign_keys: Mapping[str, Sequence[ForeignKey]],
    key: str,
) -> list[str]:
    all_fks = [fk for table_fks in foreign_keys.values() for fk in table_fks]
    if not all_fks or any(
        fk.parent not in tables or fk.parent_column != key for fk in all_fks
    ):
        raise DeclarationError(
            f"foreign keys are needed, each to {key!r} in one of {list(tables)}"
        )
    dependencies = {
        name: {fk.parent for fk in foreign_keys.get(name, ())} - {name}
        for name in tables
    }
    try:
        return list(TopologicalSorter(dependencies).static_order())
    except CycleError as error:
        raise DeclarationError(
            f"these tables refer to each other: {error.args[1]}"
        ) from error
