"""Shortest and longest paths to a sink, in a graph of any depth that may contain cycles.

A graph is a DataFrame of distinct edges ``(node, target, hops)``, where a null target represents
the sink. Each iteration joins every edge to its target's state and propagates the target's distance
to the sink. If the target has a single outgoing edge, the edge is redirected to the target's
successor (pointer jumping). This halves chain lengths, so a chain of a million rows takes about
twenty iterations. Joins never fan out, and adjacency lists are never collected. Resolved nodes with
no remaining incoming edges are excluded from later iterations, which process only the active graph.
"""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from quayside import storage
from quayside.operators.skew import join_lookup
from quayside.sizes import fits_broadcast

# Cap on hop counts, which double every iteration on a cycle. No real path is this long.
_MAX_HOPS = 1 << 60


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the minimum ``hops`` to the sink for each ``node`` that can reach it."""
    return (
        _iterate_until_converged(edges, longest=False)
        .filter("target IS NULL")
        .select("node", "hops")
    )


def longest_paths(edges: DataFrame) -> DataFrame:
    """Return the maximum ``hops`` to the sink for each ``node``, or null if it can reach a cycle."""
    max_hops = F.when(F.count("target") == 0, F.max("hops"))
    return (
        _iterate_until_converged(edges, longest=True)
        .groupBy("node")
        .agg(max_hops.alias("hops"))
    )


def _iterate_until_converged(edges: DataFrame, longest: bool) -> DataFrame:
    """Iterate until convergence, checkpointing each iteration to Parquet to survive executor loss."""
    spark, checkpoints = edges.sparkSession, []
    while True:
        observation = Observation()
        folder = storage.create_scratch_folder(spark)
        next_edges = _advance(edges, longest).observe(
            observation,
            F.count_if("news").alias("news"),
            F.count("target").alias("open"),
        )
        next_edges.drop("news").write.partitionBy("settled").parquet(folder.path)
        if checkpoints:
            checkpoints[-1].remove("settled=false")
        checkpoints.append(folder)
        schema = next_edges.drop("news", "settled").schema
        if not (observation.get["news"] and observation.get["open"]):
            break
        edges = storage.read_parquet(spark, schema, f"{folder.path}/settled=false")
    partition_paths = (
        f"{checkpoint.path}/{partition}"
        for checkpoint in checkpoints
        for partition in storage.list_subfolders(spark, checkpoint.path)
    )
    return storage.read_parquet(spark, schema, *partition_paths)


def _advance(edges: DataFrame, longest: bool) -> DataFrame:
    """Run one iteration. ``news`` flags nodes with updates that may still need to propagate."""
    hops_agg = F.max if longest else F.min
    targets_sink = F.col("target").isNull()
    has_target = F.col("target").isNotNull()
    can_broadcast = fits_broadcast(edges)
    edges = edges.withColumn("hops", F.least("hops", F.lit(_MAX_HOPS)))
    referenced_nodes = edges.filter(has_target).select(
        F.col("target").alias("node"), F.lit(True).alias("asked")
    )
    node_states = (
        edges.unionByName(referenced_nodes, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            F.expr("count(target) + count(asked) = 0 AS settled"),
            F.max(F.when(targets_sink, F.col("hops"))).alias("to_end"),
            F.count("target").alias("ways"),
            F.max("target").alias("beyond"),
            F.max(F.when(has_target, F.col("hops"))).alias("to_beyond"),
        )
    )
    # An edge whose target has no successors is resolved, so only its distance to the sink is kept.
    candidate_edges = F.expr("""inline(array(
        named_struct('target', NULL, 'hops', hops + to_end),
        CASE ways
            WHEN 0 THEN NULL
            WHEN 1 THEN named_struct('target', beyond, 'hops', hops + to_beyond)
            ELSE named_struct('target', target, 'hops', hops)
        END))""")
    target_states = node_states.drop("settled").withColumnRenamed("node", "target")
    updated_edges = (
        join_lookup(edges.filter(has_target), target_states, ["target"], can_broadcast)
        .select("node", candidate_edges, F.expr("ways = 0 AS finished"))
        .filter("hops IS NOT NULL")
    )
    if longest:
        has_changed = F.bool_or("finished")
    else:
        updated_edges = updated_edges.filter("NOT node <=> target")
        has_changed = targets_sink & ~F.min("hops").eqNullSafe(F.min("before"))
    known_distances = node_states.filter("to_end IS NOT NULL")
    return (
        known_distances.selectExpr(
            "node", "settled", "to_end AS hops", "to_end AS before"
        )
        .unionByName(
            updated_edges.withColumn("settled", F.lit(False)), allowMissingColumns=True
        )
        .groupBy("node", "target")
        .agg(
            has_changed.alias("news"),
            hops_agg("hops").alias("hops"),
            F.bool_or("settled").alias("settled"),
        )
    )
