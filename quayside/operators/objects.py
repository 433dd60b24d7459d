"""Pre-load audits of text objects in the landing zone."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside import storage
from quayside.functions import json_text
from quayside.functions.strings import escape_regex
from quayside.operators.sequences import with_row_number_and_lead
from quayside.operators.skew import join_lookup
from quayside.plans.schema import Schema
from quayside.sources.json_lines import JsonLines
from quayside.sources.lines import LineFormat

# A line's SHA-256 digest is summed in four words of 15 hex digits, each of which fits a bigint.
_DIGEST_WORDS = 4
_WORD_DIGITS = 15


def measure_objects(lines: DataFrame, line_format: LineFormat) -> DataFrame:
    """Return each object's line count, record count and uncompressed size in bytes."""
    return (
        line_format.marked(lines)
        .groupBy("object_key")
        .agg(
            F.count("*").alias("line_count"),
            F.count_if("is_record").alias("records"),
            F.sum(F.octet_length("raw_line") + 1).alias("text_bytes"),
        )
    )


def find_duplicate_objects(lines: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Find objects that have the same lines, in the same order, as an object with a smaller key.

    ``lines`` must contain ``object_key``, ``line_no``, ``raw_line`` and any ``within`` columns,
    which restrict comparisons to objects in the same group. An object's fingerprint is the sum of
    the 240-bit digests of its numbered lines. The sum is order-independent, so object contents are
    never collected or shuffled.
    """
    fingerprints = storage.materialize(_compute_fingerprints(lines, within))
    if not fingerprints.filter("NOT gapless").isEmpty():
        keyed_df = lines.withColumn("object", F.struct(*within, "object_key"))
        numbered_df = with_row_number_and_lead(
            keyed_df, "object", "line_no", "position", "next_line_no"
        )
        fingerprints = _compute_fingerprints(
            numbered_df.withColumn("line_no", F.col("position")), within
        )
    join_keys = [*within, "line_count", "fingerprint"]
    originals = fingerprints.groupBy(join_keys).agg(
        F.min("object_key").alias("original_key")
    )
    return (
        join_lookup(fingerprints, originals, join_keys)
        .filter("object_key <> original_key")
        .select(*within, "object_key", "original_key", "line_count")
    )


def find_original_uploads(lines: DataFrame) -> DataFrame:
    """Return the ``object_key`` of each object that is not a duplicate or a prefix of another.

    The last line of a truncated upload appears at the same line number in the complete upload.
    Only prefixes ending at such lines are fingerprinted, which avoids pairwise object comparisons.
    """
    fingerprints = storage.materialize(_compute_fingerprints(lines, ()))
    digests = lines.select(
        "object_key", "line_no", F.xxhash64("raw_line").alias("digest")
    )
    last_line_numbers = fingerprints.select(
        "object_key", F.col("last_line").alias("line_no")
    )
    last_lines = digests.join(
        last_line_numbers, ["object_key", "line_no"], "left_semi"
    ).drop("object_key")
    prefix_ends = digests.join(
        last_lines.distinct(), ["line_no", "digest"], "left_semi"
    )
    prefix_ends = prefix_ends.join(
        last_line_numbers, ["object_key", "line_no"], "left_anti"
    )
    candidate_lines = lines.join(
        prefix_ends.select("object_key", F.col("line_no").alias("cut")), "object_key"
    )
    prefix_fingerprints = _compute_fingerprints(
        candidate_lines.filter("line_no <= cut"), ["cut"]
    )
    complete_objects = fingerprints.join(
        prefix_fingerprints, ["line_count", "fingerprint"], "left_anti"
    )
    originals = complete_objects.groupBy("fingerprint").agg(
        F.min("object_key").alias("object_key")
    )
    return originals.select("object_key")


def find_undeclared_fields(lines: DataFrame, schema: Schema) -> DataFrame:
    """Find the top-level JSON fields that loading with ``schema`` would silently drop.

    For each field, report how many ``records`` contain it, how many have a non-null value, and how
    many ``objects`` they span. ``near_column`` is a schema column that differs only by case, which
    suggests a mistake in the exporter.
    """
    line = F.col("raw_line")
    parsed_df = (
        JsonLines()
        .marked(lines)
        .withColumn("sealed", json_text.parse_with_sentinel(line))
    )
    fields = F.when(
        json_text.is_single_json_object(line, F.col("sealed")), F.get("sealed", 0)
    )
    # Reverse the entries so that the last occurrence of a duplicate field name is found first.
    undeclared_fields = F.reverse(
        F.filter(F.map_entries(fields), lambda e: ~e["key"].isin(schema.names))
    )
    deduplicated_fields = F.filter(
        "extra",
        lambda entry, index: F.array_position("extra.key", entry["key"]) == index + 1,
    )
    near_matches = (
        F.when(F.col("key").rlike(_build_case_insensitive_pattern(name)), name)
        for name in schema.names
    )
    return (
        parsed_df.select("object_key", undeclared_fields.alias("extra"))
        .select("object_key", F.inline(deduplicated_fields))
        .groupBy("key", "object_key")
        .agg(F.count("*").alias("records"), F.count("value").alias("filled"))
        .groupBy("key")
        .agg(
            F.sum("records").alias("records"),
            F.sum("filled").alias("filled_records"),
            F.count("*").alias("objects"),
            F.min("object_key").alias("first_object"),
        )
        .withColumn("near_column", F.coalesce(*near_matches))
        .withColumnRenamed("key", "field_name")
    )


def _compute_fingerprints(lines: DataFrame, within: Sequence[str]) -> DataFrame:
    digests = lines.withColumn(
        "digest", F.sha2(F.concat_ws(":", "line_no", "raw_line"), 256)
    )

    def sum_digest_word(word_index: int) -> Column:
        hex_digits = F.substring("digest", word_index * _WORD_DIGITS + 1, _WORD_DIGITS)
        return F.sum(F.conv(hex_digits, 16, 10).cast("bigint").cast("decimal(28,0)"))

    return digests.groupBy(*within, "object_key").agg(
        F.count("*").alias("line_count"),
        F.max("line_no").alias("last_line"),
        F.concat_ws(" ", *map(sum_digest_word, range(_DIGEST_WORDS))).alias(
            "fingerprint"
        ),
        F.expr("min(line_no) = 1 AND max(line_no) = count(*) AS gapless"),
    )


def _build_case_insensitive_pattern(name: str) -> str:
    return rf"\A(?i:{escape_regex(name)})\z"
