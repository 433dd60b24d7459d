"""Audits replicas of a WARC collection against each other with Merkle trees.

Matching root hashes mean that two replicas are identical. Otherwise only subtrees whose hashes
differ are traversed, so the comparison scales with the number of mismatches, not collection size.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside import storage
from quayside.llm.warc import hash_records

# Root-to-leaf path: two bytes of the file name hash, the file, two offset ranges, the offset.
TREE_PATH_COLUMNS = ("aisle", "shelf", "file", "wide_range", "narrow_range", "offset")
_RANGES_PER_NODE = 256


def audit_replicas(
    spark: SparkSession, replica_dirs: Mapping[str, str], range_bytes: int = 128 << 10
) -> DataFrame:
    """Compare the WARC files under each replica's directory. See ``MerkleForest.findings``."""
    records_by_replica = {
        name: hash_records(spark, path) for name, path in replica_dirs.items()
    }
    return MerkleForest.build(records_by_replica, range_bytes).findings()


@dataclass(frozen=True)
class MerkleForest:
    """One Merkle tree per replica.

    ``levels[d]`` has the columns ``replica``, ``TREE_PATH_COLUMNS[:d]`` and ``digest``.
    """

    replicas: tuple[str, ...]
    levels: tuple[DataFrame, ...]

    @classmethod
    def build(
        cls, records_by_replica: Mapping[str, DataFrame], range_bytes: int
    ) -> "MerkleForest":
        """Build the trees from ``hash_records`` output, either fresh or saved by an earlier audit.

        Each node hashes the keys and digests of its children in sorted order. A narrow range holds
        the records that start within a span of ``range_bytes``, and a wide range holds 256 narrow
        ranges, so no node collects an unbounded group.
        """
        replica_dfs = (
            df.withColumn("replica", F.lit(name))
            for name, df in records_by_replica.items()
        )
        name_hash = F.sha2("file", 256)
        leaves_df = reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), replica_dfs
        ).withColumns(
            {
                "aisle": F.substring(name_hash, 1, 2),
                "shelf": F.substring(name_hash, 3, 2),
                "wide_range": F.expr(f"offset DIV {range_bytes * _RANGES_PER_NODE}"),
                "narrow_range": F.expr(f"offset DIV {range_bytes}"),
            }
        )
        levels = [storage.materialize(leaves_df)]
        for depth in reversed(range(len(TREE_PATH_COLUMNS))):
            children_json = F.to_json(
                F.array_sort(
                    F.collect_list(F.struct(TREE_PATH_COLUMNS[depth], "digest"))
                )
            )
            grouped_by_parent = levels[0].groupBy("replica", *TREE_PATH_COLUMNS[:depth])
            digest = F.unhex(F.sha2(children_json, 256)).alias("digest")
            levels.insert(0, storage.materialize(grouped_by_parent.agg(digest)))
        return cls(tuple(records_by_replica), tuple(levels))

    def roots(self) -> dict[str, str | None]:
        """Return the root hash of each replica, or None for an empty replica."""
        root_hashes = {
            row.replica: row.digest.hex() for row in self.levels[0].collect()
        }
        return {name: root_hashes.get(name) for name in self.replicas}

    def mismatches(self) -> list[DataFrame]:
        """Return the nodes that differ across replicas, for each level below the roots."""
        is_mismatch = (F.size(F.collect_set("replica")) < len(self.replicas)) | (
            F.size(F.collect_set("digest")) > 1
        )
        mismatch_dfs = []
        for depth, nodes_df in enumerate(self.levels[1:], start=1):
            if mismatch_dfs:
                nodes_df = nodes_df.join(
                    mismatch_dfs[-1], list(TREE_PATH_COLUMNS[: depth - 1]), "left_semi"
                )
            compared_df = nodes_df.groupBy(*TREE_PATH_COLUMNS[:depth]).agg(
                is_mismatch.alias("disagree")
            )
            mismatch_dfs.append(
                storage.materialize(compared_df.filter("disagree").drop("disagree"))
            )
        return mismatch_dfs

    def findings(self) -> DataFrame:
        """Return one row for each replica's record at a file offset where the replicas differ.

        The columns are ``replica``, ``file``, ``offset``, ``length``, ``record_id``,
        ``target_uri``, ``finding`` and ``missing_from``, the replicas that lack those bytes at the
        file's mismatched offsets. The finding is ``damaged`` if the record fails its integrity
        checks, ``moved`` if every replica has it at some mismatched offset, and otherwise
        ``unmatched``: a valid record that can be used to repair the other replicas. Records that
        are identical in all replicas are not reported, even if they are corrupt.
        """
        mismatched_df = self.levels[-1]
        if len(set(self.roots().values())) == 1:
            mismatched_df = mismatched_df.filter(F.lit(False))
        else:
            mismatched_df = mismatched_df.join(
                self.mismatches()[-1], list(TREE_PATH_COLUMNS), "left_semi"
            )
        missing_replicas = F.array_except(
            F.lit(list(self.replicas)), F.collect_set("replica")
        )
        missing_df = mismatched_df.groupBy("file", "digest").agg(
            missing_replicas.alias("missing_from")
        )
        finding = (
            F.when(~F.col("intact"), "damaged")
            .when(F.size("missing_from") == 0, "moved")
            .otherwise("unmatched")
        )
        return mismatched_df.join(missing_df, ["file", "digest"]).select(
            *("replica", "file", "offset", "length", "record_id", "target_uri"),
            finding.alias("finding"),
            "missing_from",
        )
