"""Change log analysis: version history, version conflicts and late-arriving data."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.names import column, columns, hidden
from quayside.operators.merge import MergeSpec, get_latest_per_key
from quayside.operators.sequences import with_row_number_and_lead
from quayside.operators.skew import join_lookup

_ROW_COUNT = hidden("rows")
_FIRST = hidden("first")
_LAST = hidden("last")
_LATEST = hidden("newest")


def build_version_history(changes_df: DataFrame, merge_spec: MergeSpec) -> DataFrame:
    """Return one row per key and version, with ``version_no`` and ``valid_to`` (the next version).

    Among rows with the same version, the highest tie-breaker values win. Late-arriving rows are
    ordered by version, so a key's validity periods have no gaps or overlaps and only the latest
    is open-ended.
    """
    order_cols = merge_spec.tie_breakers or [merge_spec.version]
    versions_df = get_latest_per_key(
        changes_df, [merge_spec.key, merge_spec.version], order_cols
    )
    matchable_df = changes_df.filter(merge_spec.matchable)
    return with_row_number_and_lead(
        versions_df,
        merge_spec.key,
        merge_spec.version,
        "version_no",
        "valid_to",
        matchable_df,
    )


def find_version_conflicts(
    changes_df: DataFrame, merge_spec: MergeSpec, content_cols: Sequence[str], run: str
) -> DataFrame:
    """Find key and version pairs that were delivered with different values in ``content_cols``.

    The version column cannot order these rows, so the result of an upsert depends on load order.
    This matters most where ``is_newest`` is true.
    """
    key = column(merge_spec.key)
    version = column(merge_spec.version)
    changes_df = changes_df.filter(merge_spec.matchable)
    variants_df = changes_df.groupBy(key, version, *columns(content_cols)).agg(
        F.count("*").alias(_ROW_COUNT),
        F.min(column(run)).alias(_FIRST),
        F.max(column(run)).alias(_LAST),
    )
    conflicts_df = (
        variants_df.groupBy(key, version)
        .agg(
            F.sum(_ROW_COUNT).alias("row_count"),
            F.count("*").alias("variants"),
            F.min(_FIRST).alias(f"first_{run}"),
            F.max(_LAST).alias(f"last_{run}"),
        )
        .filter("variants > 1")
    )
    latest_df = changes_df.groupBy(key).agg(F.max(version).alias(_LATEST))
    joined_df = join_lookup(conflicts_df, latest_df, [merge_spec.key])
    return joined_df.withColumn("is_newest", version == F.col(_LATEST)).drop(_LATEST)


def measure_run_lateness(
    changes_df: DataFrame, merge_spec: MergeSpec, change_id_col: str, run: str
) -> DataFrame:
    """Return lateness metrics for each date from the first run to the last, including skipped dates.

    A row is ``late`` if its version is dated before its run, ``overtaken`` if an earlier run
    delivered a later version of its key, and ``resent`` if an earlier run delivered the same
    ``change_id_col`` value. Each window partition holds at most one row per run.
    """
    log_df = changes_df.select(
        columns([run, merge_spec.key, merge_spec.version, change_id_col])
    )
    log_df = log_df.toDF("run", "key", "version", "change")

    delivered_df = log_df.groupBy("run").agg(
        F.expr("count(*) AS delivered_rows"),
        F.expr("count_if(date(version) < run) AS late_rows"),
        F.expr(
            "max(datediff(run, date(version))) FILTER (WHERE date(version) < run) AS lag"
        ),
    )
    versioned_df = log_df.filter("key IS NOT NULL AND version IS NOT NULL")
    prior_runs_window = (
        Window.partitionBy("key")
        .orderBy("run")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_max_version_df = (
        versioned_df.groupBy("key", "run")
        .agg(F.max("version").alias("newest"))
        .select("key", "run", F.max("newest").over(prior_runs_window).alias("known"))
        .filter("known IS NOT NULL")
    )
    out_of_order_df = (
        join_lookup(versioned_df, prior_max_version_df, ["key", "run"])
        .groupBy("run")
        .agg(F.expr("count_if(known > version) AS overtaken_rows"))
    )
    resent_df = (
        log_df.groupBy("change", "run")
        .count()
        .selectExpr(
            "run",
            "if(run > min(run) OVER (PARTITION BY change), count, 0) AS resent_rows",
        )
    )
    date_spine_df = log_df.selectExpr("explode(sequence(min(run), max(run))) AS run")

    def union_by_name(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
        return left_df.unionByName(right_df, allowMissingColumns=True)

    count_cols = (
        f"{metric}_rows" for metric in ("delivered", "late", "overtaken", "resent")
    )
    return (
        reduce(union_by_name, [delivered_df, out_of_order_df, resent_df, date_spine_df])
        .groupBy(F.col("run").alias(run))
        .agg(
            *(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in count_cols),
            F.max("lag").alias("max_lag_days"),
        )
    )
