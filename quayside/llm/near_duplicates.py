"""Near-duplicate detection with SuperMinHash, LSH banding, Jaccard verification and union-find.

Candidate pairs are never enumerated. Identical shingle sets are merged first, and only one
representative of each is banded. Every bucket member is then verified against the bucket's first
document (the pivot), which resolves most buckets in linear time. In the remaining buckets, members
outside the largest component are verified block by block against all members, so no edge between
two documents in the same bucket is missed.

Each row is a separate node, so a heavily duplicated id does not skew the distribution of texts.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.bloom import apply_bloom_filter
from quayside.llm.components import connected_components, union_find
from quayside.llm.superminhash import (
    compute_band_keys,
    compute_intersection_sizes,
    build_shingle_sets,
    compute_signatures,
)
from quayside.llm.tasks import map_texts, sanitize_text
from quayside.names import hidden
from quayside.storage import materialize, materialize_result

_ROW_KEY_COLUMNS = ["doc_id", "text_hash"]
_TILE_KEY_COLUMNS = ["bucket", "row", "column"]


@dataclass(frozen=True)
class NearDuplicates:
    """Links documents whose sets of word shingles have a Jaccard similarity of ``percent`` or more.

    With the default bands, the false negative rate is about 1 in 50,000 at the threshold and 1 in
    ten million at 80% similarity. A task verifies two blocks at a time, each limited to about
    ``block_documents`` documents or ``block_shingles`` shingles, whichever is reached first.

    Texts are not truncated, and shingles are compared by their 64-bit hashes. A text that is null
    or has no words never matches. Rows that share an id count as one document with the edges of
    all those rows. Empty input produces empty output.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 40
    band_rows: int = 5
    seed: int = 0
    block_documents: int = 128
    block_shingles: int = 1 << 18

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` (the group's min id) and ``kept``.

        There is one row per id. Rows with a null id are dropped, and other columns are ignored.
        """
        docs = docs.select(F.col("doc_id").cast("long"), "text").filter(
            "doc_id IS NOT NULL"
        )
        return materialize_result(docs.sparkSession, lambda: self._groups(docs))

    def deduplicated(self, docs: DataFrame) -> DataFrame:
        """Keep the full row with the smallest id in each group, breaking ties by smallest text.

        All rows with a null id are retained.
        """
        rank_col = hidden("place")
        retained_ids = self.groups(docs).filter("kept").select("doc_id")
        rank = F.row_number().over(
            Window.partitionBy("doc_id").orderBy(F.asc_nulls_last("text"))
        )
        ranked = docs.join(retained_ids, "doc_id", "left_semi").withColumn(
            rank_col, rank
        )
        return docs.filter("doc_id IS NULL").unionByName(
            ranked.filter(F.col(rank_col) == 1).drop(rank_col)
        )

    def _groups(self, docs: DataFrame) -> DataFrame:
        docs = docs.withColumn("text_hash", F.xxhash64("text"))
        sketch = map_texts(
            self._sketch, "text", "n_shingles long, digest binary, keys array<long>"
        )
        sketched = docs.select(*_ROW_KEY_COLUMNS, sketch.alias("of")).select(
            *_ROW_KEY_COLUMNS, "of.*"
        )
        # Materialize so that node ids stay stable across task retries.
        sketches = materialize(
            sketched.withColumn("node", F.monotonically_increasing_id())
        )

        nodes = _with_components(sketches, self._components(docs, sketches))
        max_shingles = F.max("n_shingles").alias("n_shingles")
        doc_components = materialize(
            nodes.groupBy("doc_id", "component").agg(max_shingles)
        )
        min_doc_ids = _min_per_duplicate_key(
            doc_components, "component", "doc_id", "least"
        )
        return (
            doc_components.join(min_doc_ids, "component", "left")
            .select(
                "doc_id",
                "n_shingles",
                F.coalesce("least", "doc_id").alias("component_id"),
            )
            .withColumn("kept", F.col("doc_id") == F.col("component_id"))
        )

    def _components(self, docs: DataFrame, sketches: DataFrame) -> DataFrame:
        """Return the connected ``component`` of each ``node`` that has at least one edge."""
        duplicate_edges, members = _find_candidates(sketches.filter("n_shingles > 0"))
        texts = _fetch_node_texts(
            sketches.join(members.select("node").distinct(), "node"), docs
        )

        edges = duplicate_edges.union(_build_edges_by_key(sketches, "doc_id"))
        edges = edges.union(self._verify(self._around_pivots(members), texts))
        components = connected_components(edges)
        unresolved = materialize(
            _find_cross_component_buckets(_with_components(members, components))
        )
        if unresolved.isEmpty():
            return components
        tiles = self._strays_against_all(self._without_hopeless(unresolved, texts))
        return connected_components(components.union(self._verify(tiles, texts)))

    def _sketch(self, texts: pa.Array) -> pa.Array:
        sets = build_shingle_sets(texts, self.shingle_words)
        keys = compute_band_keys(
            compute_signatures(sets, self.bands * self.band_rows, self.seed), self.bands
        )
        fields = {
            "n_shingles": pa.array(map(len, sets), pa.int64()),
            "digest": pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
            "keys": pa.array(list(keys), pa.list_(pa.int64())),
        }
        return pa.StructArray.from_arrays(fields.values(), list(fields))

    def _blocks_for(self, condition: Column) -> Column:
        """Return an aggregate for the number of blocks needed by rows matching ``condition``."""
        weight = F.greatest(
            "n_shingles", F.lit(self.block_shingles // self.block_documents)
        )
        return F.coalesce(
            F.ceil(F.sum(F.when(condition, weight)) / self.block_shingles), F.lit(1)
        )

    def _around_pivots(self, members: DataFrame) -> DataFrame:
        """Build tiles that each contain a pivot and one block of the documents in its buckets."""
        non_pivots = (
            members.filter("node != pivot")
            .select("pivot", "node", "n_shingles")
            .distinct()
        )
        non_pivots = materialize(non_pivots)
        block_counts = materialize(
            non_pivots.groupBy("pivot").agg(self._blocks_for(F.lit(True)).alias("n"))
        )
        member_rows = non_pivots.join(block_counts, "pivot").select(
            "pivot", _assign_block("n"), "node"
        )
        pivot_rows = block_counts.select(
            "pivot", _explode_range(F.lit(0), F.col("n") - 1), "pivot"
        )
        return (
            member_rows.union(pivot_rows)
            .toDF("bucket", "row", "node")
            .withColumn("column", F.lit(0))
        )

    def _without_hopeless(self, members: DataFrame, texts: DataFrame) -> DataFrame:
        """Prune buckets with several blocks of ``stray`` rows, whose tile count is quadratic.

        Such buckets arise when many documents quote the same passage. Documents in different
        components can only share shingles that occur in multiple components, so a document with too
        few of these cannot gain a new edge and is safe to drop.
        """
        bucket_stats = members.groupBy("bucket").agg(
            self._blocks_for(F.col("stray")).alias("strays"),
            F.min("n_shingles").alias("smallest"),
        )
        hot_buckets = materialize(
            bucket_stats.filter("strays > 1").select("bucket", "smallest")
        )
        if hot_buckets.isEmpty():
            return members

        def hash_shingles(chunk: pa.Array) -> pa.Array:
            sets = build_shingle_sets(chunk, self.shingle_words)
            return pa.array(
                [hashes.view(np.int64) for hashes in sets], pa.list_(pa.int64())
            )

        hot_members = materialize(members.join(hot_buckets, "bucket"))
        hot_texts = (
            hot_members.select("node", "component").distinct().join(texts, "node")
        )
        sets = materialize(
            hot_texts.withColumn(
                "text", map_texts(hash_shingles, "text", "array<long>")
            )
        )
        occurrences = sets.select(
            "node", "component", F.explode("text").alias("shingle")
        )
        is_shared = (F.min("component") != F.max("component")).alias("spans")
        shared = materialize(
            occurrences.groupBy("shingle")
            .agg(is_shared)
            .filter("spans")
            .select("shingle")
        )
        counts = (
            occurrences.join(shared, "shingle", "left_semi").groupBy("node").count()
        )
        max_overlap = F.col("count")
        size = F.col("n_shingles")
        min_union = F.greatest(size, size + F.col("smallest") - max_overlap)
        candidates = hot_members.join(counts, "node").filter(
            100 * max_overlap >= self.percent * min_union
        )
        other_members = members.join(hot_buckets, "bucket", "left_anti")
        return materialize(
            other_members.unionByName(candidates.select(*members.columns))
        )

    def _strays_against_all(self, members: DataFrame) -> DataFrame:
        """Build tiles that pair each block of ``stray`` rows with every other block in its bucket.

        Rows outside the largest component (``stray``) use blocks 0, 1, ...; others use -1, -2, ...
        """
        outside_largest = F.col("stray")
        block_counts = members.groupBy("bucket").agg(
            self._blocks_for(outside_largest).alias("strays"),
            self._blocks_for(~outside_largest).alias("settled"),
            (F.bool_or(outside_largest) & (F.count("*") > 1)).alias("open"),
        )
        block = F.when(outside_largest, _assign_block("strays")).otherwise(
            -1 - _assign_block("settled")
        )
        assigned = members.join(
            materialize(block_counts.filter("open")), "bucket"
        ).withColumn("own", block)
        other_block = _explode_range(
            F.when(outside_largest, -F.col("settled")).otherwise(0), F.col("strays") - 1
        )
        return (
            assigned.select("bucket", "node", "own", other_block.alias("other"))
            .filter("own != other")
            .withColumns(
                {"row": F.greatest("own", "other"), "column": F.least("own", "other")}
            )
        )

    def _verify(self, tiles: DataFrame, texts: DataFrame) -> DataFrame:
        """Compare full shingle sets within each tile and return a spanning forest of matches."""

        def build_spanning_forest(tile: pa.Table) -> pa.Table:
            sets = build_shingle_sets(tile["text"].combine_chunks(), self.shingle_words)
            sizes = np.array(list(map(len, sets)))
            overlaps = compute_intersection_sizes(sets)
            is_similar = 100 * overlaps >= self.percent * (
                sizes + sizes[:, None] - overlaps
            )
            ids = tile["node"].to_numpy()
            roots = ids[union_find(len(ids), *np.nonzero(is_similar & (overlaps > 0)))]
            return pa.table({"node": ids[ids != roots], "root": roots[ids != roots]})

        tile_texts = tiles.select(*_TILE_KEY_COLUMNS, "node").join(texts, "node")
        return tile_texts.groupBy(*_TILE_KEY_COLUMNS).applyInArrow(
            build_spanning_forest, "node long, root long"
        )


def _find_candidates(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return edges between identical sets, and the representatives in multi-member buckets."""
    duplicate_edges = materialize(_build_edges_by_key(sketches, "digest"))
    entries = sketches.join(duplicate_edges, "node", "left_anti").select(
        "node", "n_shingles", F.explode("keys").alias("bucket")
    )
    pivots = _min_per_duplicate_key(entries, "bucket", "node", "pivot")
    members = apply_bloom_filter(entries, pivots.select("bucket")).join(
        pivots, "bucket"
    )
    return duplicate_edges, materialize(members)


def _fetch_node_texts(wanted: DataFrame, docs: DataFrame) -> DataFrame:
    """Fetch ``text`` for the ``wanted`` nodes, shuffling those texts once and few others."""
    wanted = materialize(wanted.select("node", *_ROW_KEY_COLUMNS))
    # Deduplicate on the join key so that both steps share one shuffle.
    prefiltered = apply_bloom_filter(
        docs, wanted.select(*_ROW_KEY_COLUMNS)
    ).dropDuplicates(_ROW_KEY_COLUMNS)
    return materialize(
        prefiltered.join(wanted, _ROW_KEY_COLUMNS).select(
            "node", sanitize_text().alias("text")
        )
    )


def _build_edges_by_key(sketches: DataFrame, key: str) -> DataFrame:
    """Build an edge from each ``node`` to the smallest node (``first``) with the same ``key``."""
    min_nodes = _min_per_duplicate_key(sketches, key, "node", "first")
    return sketches.join(min_nodes, key).filter("node != first").select("node", "first")


def _min_per_duplicate_key(
    df: DataFrame, key: str, value_col: str, output_col: str
) -> DataFrame:
    """Return the minimum ``value_col`` as ``output_col`` for each ``key`` whose values differ.

    The result is materialized before it is joined back, so that Spark can split a skewed join.
    """
    bounds = df.groupBy(key).agg(
        F.min(value_col).alias(output_col), F.max(value_col).alias("greatest")
    )
    return materialize(
        bounds.filter(F.col(output_col) != F.col("greatest")).select(key, output_col)
    )


def _with_components(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components, "node", "left")
    return joined.withColumn("component", F.coalesce("component", "node"))


def _find_cross_component_buckets(members: DataFrame) -> DataFrame:
    """Return members of multi-component buckets, flagging those outside the largest as ``stray``.

    Buckets are rekeyed by a hash of their members to deduplicate identical buckets across bands.
    """
    members = materialize(members.drop("pivot"))
    component_stats = members.groupBy("bucket", "component").agg(
        F.count("*").alias("size"), F.bit_xor(F.xxhash64("node")).alias("name")
    )
    buckets = component_stats.groupBy("bucket").agg(
        F.count("*").alias("parts"),
        F.max(F.struct("size", "component"))["component"].alias("largest"),
        F.bit_xor("name").alias("name"),
    )
    outside_largest = F.col("component") != F.col("largest")
    return (
        members.join(materialize(buckets.filter("parts > 1")), "bucket")
        .withColumns({"bucket": F.col("name"), "stray": outside_largest})
        .select(*members.columns, "stray")
        .distinct()
    )


def _assign_block(num_blocks_col: str) -> Column:
    return F.pmod(F.xxhash64("node"), F.col(num_blocks_col))


def _explode_range(first: Column, last: Column) -> Column:
    return F.explode(F.sequence(first.cast("long"), last))
