"""Versioned upserts, including the rows they delete, skip and insert.

An upsert has two steps. First, a table row is deleted if a batch row has the same key and an equal
or later version. Then a batch row is inserted, unless a remaining table row has the same key and an
equal or later version. As a result, the batch wins ties, a late batch cannot overwrite a newer one,
rows are replaced in full, and rows with a null key or version never match. The batch is not
deduplicated.

Both steps depend only on each side's maximum version per key. Rows are therefore joined only to
those maxima, which are partially aggregated before the shuffle. This avoids a many-to-many join: a
key with a billion rows on each side costs no more than a billion distinct keys.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from quayside import storage
from quayside.names import column, columns, hidden
from quayside.operators.skew import TALLY, join_lookup, check_broadcastable
from quayside.sizes import fits_broadcast

BATCH_VERSION = hidden("batch_version")
TABLE_VERSION = hidden("table_version")
_OLDEST_VERSION = hidden("oldest_version")
_RUN = hidden("run")
_RUN_VERSION = hidden("run_version")
_IS_APPLIED = hidden("lands")
_LATER_VERSION = hidden("later_version")
_RANK = hidden("rank")


@dataclass(frozen=True)
class MergeSpec:
    """Merge settings: match rows on ``key`` and rank them by ``version``, then ``tie_breakers``."""

    key: str
    version: str
    tie_breakers: Sequence[str] = ()

    @property
    def rank(self) -> Column:
        """The sort key for versions. Null if the version is null; null tie-breakers sort lowest."""
        version = column(self.version)
        if not self.tie_breakers:
            return version
        return F.when(
            version.isNotNull(), F.struct(version, *columns(self.tie_breakers))
        )

    @property
    def matchable(self) -> Column:
        return column(self.key).isNotNull() & column(self.version).isNotNull()


class Upsert:
    """Compute the row-level changes from upserting a batch into ``table``.

    One scan of the table's keys and versions determines which batch rows are inserted and which
    table parts, identified by the string column ``part_col``, contain superseded rows. The other
    columns are then read once, and are not shuffled if the affected keys can be broadcast.
    """

    def __init__(
        self,
        table: DataFrame,
        batch: DataFrame,
        match: MergeSpec,
        part_col: str | None = None,
    ):
        self.table = table
        self.batch = batch
        self.match = match
        self._parts = [F.col(part_col)] if part_col else []
        batch_versions = _get_max_versions(batch, match, BATCH_VERSION)
        self._batch_versions, self._few_keys = check_broadcastable(batch_versions)

    @property
    def shuffles_table(self) -> bool:
        _, can_broadcast = self._superseding
        return not can_broadcast

    def result(self) -> DataFrame:
        """Return the upserted table. Columns missing from either side are filled with nulls."""
        return self.kept_rows(self.table).unionByName(
            self.added_rows(), allowMissingColumns=True
        )

    def losing_parts(self) -> set[str]:
        """Return the ``part_col`` values that have at least one superseded row."""
        _, parts = self._key_pass
        return parts

    def kept_rows(self, df: DataFrame) -> DataFrame:
        """Return the table rows in ``df`` that are not superseded."""
        return (
            self._judged(df).filter(~self._is_superseded()).select(columns(df.columns))
        )

    def superseded_rows(self) -> DataFrame:
        """Return the table rows to delete, with each key's maximum ``batch_version``."""
        table_cols = columns(self.table.columns)
        version = F.col(BATCH_VERSION).alias("batch_version")
        return (
            self._judged(self.table)
            .filter(self._is_superseded())
            .select(*table_cols, version)
        )

    def added_rows(self) -> DataFrame:
        """Return the batch rows to insert."""
        return (
            self._judged_batch()
            .filter(~self._is_stale())
            .select(columns(self.batch.columns))
        )

    def stale_rows(self) -> DataFrame:
        """Return the batch rows skipped as stale, with each key's maximum ``table_version``."""
        batch_cols = columns(self.batch.columns)
        version = F.col(TABLE_VERSION).alias("table_version")
        return (
            self._judged_batch().filter(self._is_stale()).select(*batch_cols, version)
        )

    @property
    def _overlap(self) -> DataFrame:
        """The table's minimum and maximum versions per key and part, with the batch version.

        If the batch keys can be broadcast, only those keys are included. Otherwise it covers
        every table key and includes row counts.
        """
        version_stats, _ = self._key_pass
        return version_stats

    @cached_property
    def _key_pass(self) -> tuple[DataFrame, set[str]]:
        key, rank = self.match.key, self.match.rank
        min_max_aggs = F.min(rank).alias(_OLDEST_VERSION), F.max(rank).alias(
            TABLE_VERSION
        )
        if self._few_keys:
            matched_df = self.table.join(F.broadcast(self._batch_versions), [key])
            version_stats = matched_df.groupBy(
                column(key), BATCH_VERSION, *self._parts
            ).agg(*min_max_aggs)
        else:
            row_count = F.count("*").alias(TALLY)
            table_stats = self.table.groupBy(column(key), *self._parts).agg(
                *min_max_aggs, row_count
            )
            version_stats = table_stats.join(self._batch_versions, [key], "left")
        if not self._parts:
            return (
                version_stats if self._few_keys else storage.materialize(version_stats)
            ), set()
        observation = Observation()
        affected_parts = F.collect_set(F.when(_has_replaced_rows(), *self._parts))
        materialized_df = storage.materialize(
            version_stats.observe(observation, F.to_json(affected_parts).alias("parts"))
        )
        return materialized_df, set(json.loads(observation.get["parts"]))

    @cached_property
    def _superseding(self) -> tuple[DataFrame, bool]:
        """The batch versions of keys with superseded rows, and whether they can be broadcast."""
        versions = self._overlap.filter(_has_replaced_rows()).select(
            column(self.match.key), BATCH_VERSION
        )
        return (
            (versions.distinct(), True)
            if self._few_keys
            else check_broadcastable(versions.distinct())
        )

    def _judged(self, df: DataFrame) -> DataFrame:
        versions, can_broadcast = self._superseding
        return join_lookup(
            df,
            versions,
            [self.match.key],
            can_broadcast,
            None if can_broadcast else self._overlap,
        )

    def _is_superseded(self) -> Column:
        return _is_true(F.col(BATCH_VERSION) >= self.match.rank)

    def _judged_batch(self) -> DataFrame:
        """Join the batch to the table versions that are strictly newer than the batch's maximum."""
        newer_versions = self._overlap.filter(
            F.col(TABLE_VERSION) > F.col(BATCH_VERSION)
        )
        newer_versions = newer_versions.groupBy(column(self.match.key)).agg(
            F.max(TABLE_VERSION).alias(TABLE_VERSION)
        )
        # These keys are a subset of the batch keys, so skip the size check if those can be broadcast.
        return join_lookup(
            self.batch, newer_versions, [self.match.key], self._few_keys or None
        )

    def _is_stale(self) -> Column:
        return F.col(TABLE_VERSION).isNotNull() & self.match.matchable


class MultiRunUpsert(Upsert):
    """Compute, in one pass, the result of upserting the runs in ``batch`` sequentially.

    ``order`` identifies each batch row's run and must be non-null. Lower values are applied first.

    After each upsert, a key's maximum version is the highest seen so far. A run's rows for a key
    are therefore inserted if the run's maximum version is at least that of the table and all
    earlier runs. They are retained if their own version exceeds that of every later run.
    """

    def __init__(
        self,
        table: DataFrame,
        batch: DataFrame,
        match: MergeSpec,
        order: Column,
        part_col: str | None = None,
    ):
        super().__init__(table, batch, match, part_col)
        self._runs = batch.withColumn(_RUN, order)

    def added_rows(self) -> DataFrame:
        """Return the batch rows that are inserted and not superseded by a later run."""
        # The lookup has no more rows than the batch, so skip the size check for a small batch.
        can_broadcast = fits_broadcast(self.batch) or None
        joined_df = join_lookup(
            self._runs, self._verdicts(), [self.match.key, _RUN], can_broadcast
        )
        is_retained = F.col(_IS_APPLIED) & ~_is_true(
            F.col(_LATER_VERSION) >= self.match.rank
        )
        return joined_df.filter(~self.match.matchable | is_retained).select(
            columns(self.batch.columns)
        )

    def _verdicts(self) -> DataFrame:
        """Return, per key and run, whether the run is applied and the maximum version of later runs.

        The table is included as a null run, which sorts first.
        """
        key = column(self.match.key)
        matched_df = self._overlap.filter(F.col(BATCH_VERSION).isNotNull())
        table_versions = matched_df.groupBy(key).agg(
            F.max(TABLE_VERSION).alias(_RUN_VERSION)
        )
        run_versions = _get_max_versions(self._runs, self.match, _RUN_VERSION, _RUN)

        def get_max_preceding_version(run_order: Column) -> Column:
            window = Window.partitionBy(key).orderBy(run_order)
            return F.max(_RUN_VERSION).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            )

        is_stale = F.col(_RUN_VERSION) < get_max_preceding_version(
            F.asc_nulls_first(_RUN)
        )
        return run_versions.unionByName(
            table_versions, allowMissingColumns=True
        ).select(
            key,
            _RUN,
            (~_is_true(is_stale)).alias(_IS_APPLIED),
            get_max_preceding_version(F.desc_nulls_last(_RUN)).alias(_LATER_VERSION),
        )


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order``, ranking nulls lowest. Null keys are dropped.

    Spark keeps one row per key in each task before the shuffle, so hot keys do not cause skew.
    """
    window = Window.partitionBy(columns(keys)).orderBy(
        [c.desc() for c in columns(order)]
    )
    for key in columns(keys):
        df = df.filter(key.isNotNull())
    return (
        df.withColumn(_RANK, F.row_number().over(window))
        .filter(f"{_RANK} = 1")
        .drop(_RANK)
    )


def deduplicate_batch(
    batch: DataFrame, match: MergeSpec, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Keep the latest row per key and ``group_cols`` (e.g. the run), and all rows with a null key."""
    latest_df = get_latest_per_key(
        batch, [match.key, *group_cols], [match.version, *match.tie_breakers]
    )
    return latest_df.unionByName(batch.filter(column(match.key).isNull()))


def preview_upserts(
    table: DataFrame, batches: DataFrame, match: MergeSpec, by: str
) -> DataFrame:
    """Dry-run each batch's upsert independently, returning row counts per value of column ``by``.

    Batch rows are classified as ``unmatchable`` (null key or version), ``new`` (the table has no
    version of the key), ``stale`` or ``replacing``. ``removed_rows`` counts the table rows that
    would be deleted.
    """
    key = column(match.key)
    batch_stats = batches.groupBy(
        F.when(match.matchable, key).alias("key"), column(by).alias("batch")
    )
    batch_stats = batch_stats.agg(
        F.count("*").alias("rows"), F.max(match.rank).alias("version")
    )
    # One list per key, with at most one entry per batch.
    batches_by_key = batch_stats.groupBy("key").agg(
        F.collect_list(F.struct("batch", "rows", "version")).alias("offers")
    )
    table_versions = table.filter(match.matchable).select(
        key.alias("key"), match.rank.alias("held")
    )
    max_table_versions = table_versions.groupBy("key").agg(F.max("held").alias("held"))

    category = (
        F.when(F.col("key").isNull(), "unmatchable")
        .when(F.col("held").isNull(), "new")
        .when(F.col("held") > F.col("version"), "stale")
        .otherwise("replacing")
    )
    incoming_df = (
        batches_by_key.join(max_table_versions, "key", "left")
        .select("key", "held", F.inline("offers"))
        .select("batch", category.alias("kind"), "rows")
    )
    removed_df = (
        join_lookup(table_versions, batches_by_key, ["key"])
        .select("held", F.inline("offers"))
        .filter("version >= held")
        .selectExpr("batch", "'removed' AS kind", "1L AS rows")
    )
    categories = ["unmatchable", "new", "stale", "replacing", "removed"]
    counts = incoming_df.unionByName(removed_df).groupBy("batch")
    counts = counts.agg(
        *(F.expr(f"sum(if(kind = '{c}', rows, 0)) AS {c}_rows") for c in categories)
    )
    added_count = F.expr("unmatchable_rows + new_rows + replacing_rows")
    return counts.select(
        F.col("batch").alias(by),
        (added_count + F.col("stale_rows")).alias("batch_rows"),
        *(f"{category}_rows" for category in categories),
        (table.count() - F.col("removed_rows") + added_count).alias("rows_after"),
    )


def _get_max_versions(
    df: DataFrame, match: MergeSpec, output_col: str, *group_cols: str
) -> DataFrame:
    grouped = df.filter(match.matchable).groupBy(column(match.key), *group_cols)
    return grouped.agg(F.max(match.rank).alias(output_col))


def _has_replaced_rows() -> Column:
    return F.col(BATCH_VERSION) >= F.col(_OLDEST_VERSION)


def _is_true(condition: Column) -> Column:
    return condition.eqNullSafe(True)
