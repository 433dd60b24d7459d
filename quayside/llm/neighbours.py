"""Approximate cosine nearest-neighbour search using a distributed kd-tree over projections.

Each query first searches its home region (the one containing it). Those results set a stopping
radius, and only other regions within that radius are probed. On clustered data a query scans a
small part of the table, while on unstructured data every query scans nearly all of it.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.kd_tree import KdTree, Regions
from quayside.llm.projection_index import (
    Points,
    Search,
    chi_square_quantile,
    compute_stopping_radii,
)
from quayside.llm.tasks import sample_by_hash
from quayside.shipping import ship_library
from quayside.storage import materialize

_SHARD_VALUES = 1 << 22
_SMALL_SHARD_ROWS = 8_192
_TARGET_REGIONS = 32
_MAX_REGION_LEVELS = 12
_SAMPLES_PER_REGION = 64
_QUERY_BATCH_SIZE = 512
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    projections: int = 12,
    confidence: float = 0.95,
    shard_rows: int | None = None,
    block_rows: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` matches.

    Both inputs need ``vec_id`` and ``embedding``. Self-matches are excluded. The score is the exact
    cosine similarity in double precision, with ties broken by the smaller id. Each true neighbour
    is found with a probability of at least ``confidence``.

    There are at most 4,096 regions, fitted on a sample of 64 rows per region. A region's vectors
    are hash-partitioned by id into shards of about ``shard_rows``, and its queries into blocks of
    about ``block_rows``; a task searches one shard for one block. Both defaults come from
    ``compute_task_sizes``. Among identical vectors only the ``k + 1`` with the smallest ids can
    appear in a result, so the rest are dropped.

    Rows with a null id are skipped, as are vectors that are null, empty, all zero or contain a null
    or non-finite value. Vectors of different dimensions never match. For duplicate ids, the
    smallest vector is used. If either input is empty, so is the result. Other columns are ignored.
    """
    ship_library(vectors.sparkSession)
    duplicate_rank = F.row_number().over(
        Window.partitionBy("embedding").orderBy("vec_id")
    )
    vectors = (
        _clean_embeddings(vectors)
        .withColumn("copy", duplicate_rank)
        .filter(F.col("copy") <= k + 1)
    )
    vectors = materialize(vectors.drop("copy"))
    queries = materialize(_clean_embeddings(queries))

    num_vectors, dimensions = vectors.agg(
        F.count("*"), F.avg(F.size("embedding"))
    ).first()
    auto_shard_rows, auto_block_rows = compute_task_sizes(num_vectors, dimensions or 1)
    quantile = chi_square_quantile(confidence, projections)
    index = _Index(
        k,
        projections,
        quantile,
        shard_rows or auto_shard_rows,
        block_rows or auto_block_rows,
        seed,
    )
    regions = index.regions_for(vectors, num_vectors)
    vectors = vectors.withColumn("region", index.home(regions))
    home_probes = queries.withColumns(
        {"floor": F.lit(-math.inf), "region": index.home(regions)}
    )
    home_matches = materialize(index.best(index.search(vectors, home_probes)))
    if not regions.depth:
        return home_matches
    min_scores = home_matches.filter(F.col("rank") == k).select(
        F.col("query_id").alias("vec_id"), "score"
    )
    extra_probes = (
        queries.join(min_scores, "vec_id", "left")
        .select(
            "vec_id", "embedding", F.coalesce("score", F.lit(-math.inf)).alias("floor")
        )
        .withColumn("region", F.explode(index.others_in_reach(regions)))
    )
    return index.best(
        home_matches.drop("rank").union(index.search(vectors, extra_probes))
    )


def compute_task_sizes(num_vectors: int, dimensions: float) -> tuple[int, int]:
    """Return the rows per shard and per block, given the vector count and mean dimension.

    A query is shuffled once per region it probes, so larger shards are preferred to more regions.
    The number of values per task is bounded regardless of the vector dimension.
    """
    max_rows = max(int(_SHARD_VALUES / dimensions), 2)
    return (
        min(max(num_vectors // _TARGET_REGIONS + 1, _SMALL_SHARD_ROWS), max_rows),
        max_rows // 2,
    )


def _clean_embeddings(df: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    return (
        df.filter(F.col("vec_id").isNotNull() & is_finite & is_nonzero)
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min("embedding").alias("embedding"))
    )


@dataclass(frozen=True)
class _Index:
    k: int
    projections: int
    reach: float
    shard_rows: int
    block_rows: int
    seed: int

    def regions_for(self, vectors: DataFrame, num_vectors: int) -> Regions:
        def project(embeddings: pa.Array) -> pa.Array:
            return pa.array(list(self._projected(embeddings)), pa.list_(pa.float64()))

        depth = min((num_vectors // self.shard_rows).bit_length(), _MAX_REGION_LEVELS)
        sample_ids = sample_by_hash(
            vectors.select("vec_id"), _SAMPLES_PER_REGION << depth, self.seed
        )
        sample = vectors.join(F.broadcast(sample_ids), "vec_id")
        (points,) = sample.select(
            F.arrow_udf(project, "array<double>")("embedding")
        ).toArrow()
        return Regions.fit(
            pc.list_flatten(points).to_numpy().reshape(-1, self.projections), depth
        )

    def home(self, regions: Regions) -> Column:
        def assign_region(embeddings: pa.Array) -> pa.Array:
            return pa.array(regions.home(self._projected(embeddings)))

        return F.arrow_udf(assign_region, "int").asNondeterministic()("embedding")

    def others_in_reach(self, regions: Regions) -> Column:
        def find_probe_regions(
            batches: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            for embeddings, min_scores in batches:
                for span in _iter_query_batches(len(min_scores)):
                    radii = compute_stopping_radii(
                        min_scores[span].to_numpy(), self.reach
                    )
                    rows, region_ids = regions.around(
                        self._projected(embeddings[span]), radii
                    )
                    offsets = np.searchsorted(rows, np.arange(len(radii) + 1))
                    yield pa.ListArray.from_arrays(offsets.astype(np.int32), region_ids)

        return F.arrow_udf(find_probe_regions, "array<int>").asNondeterministic()(
            "embedding", "floor"
        )

    def search(self, vectors: DataFrame, probes: DataFrame) -> DataFrame:
        """Return each probe's top matches from every shard of its target region."""

        def count_splits(df: DataFrame, split_col: str, split_rows: int) -> DataFrame:
            return df.groupBy("region").agg(
                F.ceil(F.count("*") / split_rows).alias(f"{split_col}s")
            )

        def split_and_replicate(
            df: DataFrame, split_col: str, replica_col: str
        ) -> DataFrame:
            return df.join(F.broadcast(split_counts), "region").select(
                *df.columns,
                F.pmod(F.xxhash64("vec_id"), f"{split_col}s").alias(split_col),
                F.explode(F.sequence(F.lit(0), F.col(f"{replica_col}s") - 1)).alias(
                    replica_col
                ),
            )

        def search_cell(cell: pa.Table) -> pa.Table:
            return pa.concat_tables(
                [_RESULT_SCHEMA.empty_table(), *self._found_in(cell.sort_by("vec_id"))]
            )

        shard_counts = count_splits(vectors, "shard", self.shard_rows)
        split_counts = materialize(
            shard_counts.join(count_splits(probes, "block", self.block_rows), "region")
        )
        return (
            split_and_replicate(vectors, "shard", "block")
            .unionByName(
                split_and_replicate(probes, "block", "shard"), allowMissingColumns=True
            )
            .withColumn("dimensions", F.size("embedding"))
            .groupBy("region", "shard", "block", "dimensions")
            .applyInArrow(search_cell, "query_id long, vec_id long, score double")
        )

    def best(self, candidates: DataFrame) -> DataFrame:
        score_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        rank = F.row_number().over(score_window).alias("rank")
        return candidates.select("query_id", rank, "vec_id", "score").filter(
            F.col("rank") <= self.k
        )

    def _found_in(self, cell: pa.Table) -> Iterator[pa.Table]:
        """Run a cell's queries against its indexed vectors (the rows with a null ``floor``)."""
        points = self._points(
            cell["vec_id"].to_numpy(), cell["embedding"].combine_chunks()
        )
        is_query = cell["floor"].is_valid().to_numpy()
        if is_query.all():
            return
        indexed = points[~is_query]
        queries = points[is_query]
        tree = KdTree(indexed.projected)
        min_scores = cell["floor"].drop_null().to_numpy()
        for span in _iter_query_batches(len(min_scores)):
            result = Search(
                indexed, queries[span], min_scores[span], self.k, self.reach
            ).run(tree)
            hit_indices = rows, _ = np.nonzero(result.scores > -np.inf)
            columns = [
                queries.ids[span][rows],
                result.found[hit_indices],
                result.scores[hit_indices],
            ]
            yield pa.table(columns, schema=_RESULT_SCHEMA)

    def _projected(self, embeddings: pa.Array) -> np.ndarray:
        lengths = pc.list_value_length(embeddings).to_numpy()
        projected = np.zeros((len(lengths), self.projections))
        for rows in (
            np.flatnonzero(lengths == length) for length in np.unique(lengths)
        ):
            projected[rows] = self._points(rows, embeddings.take(rows)).projected
        return projected

    def _points(self, ids: np.ndarray, embeddings: pa.Array) -> Points:
        vectors = embeddings.flatten().to_numpy().reshape(len(ids), -1)
        return Points.of(ids, vectors, self.projections, self.seed)


def _iter_query_batches(count: int) -> Iterator[slice]:
    return (
        slice(start, start + _QUERY_BATCH_SIZE)
        for start in range(0, count, _QUERY_BATCH_SIZE)
    )
