"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the directory containing the
``labels`` table. Every stage but the last preserves its input columns, whatever their names, and
empty input gives empty output. Text is never truncated, and null text is treated as empty.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside import storage
from quayside.llm import (
    NearDuplicates,
    SecretScanner,
    fit_quality,
    fit_toxicity,
    pack_pieces,
    vocabulary_path,
)
from quayside.llm.jobs import (
    BYTE_RANKS,
    DECISION_SCORE,
    SEQUENCE_TOKENS,
    split_documents_into_pieces,
    read_table,
)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows classified as toxic. If no rows are labelled, all are kept."""
    model = fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return docs.filter(model.score() < DECISION_SCORE)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows classified as high quality. If no rows are labelled, all are kept."""
    model = fit_quality(docs, read_table(spark, sf_dir, "labels"))
    return docs.filter(model.score() >= DECISION_SCORE)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by id and text similarity. Rows with no id or no words are kept."""
    return NearDuplicates().deduplicated(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets in ``text`` and recompute ``n_chars`` if present. No rows are dropped."""
    redacted_df = docs.withColumn(
        "text", SecretScanner(vocabulary_path(BYTE_RANKS)).redacted()
    )
    if "n_chars" not in docs.columns:
        return redacted_df
    length = F.coalesce(F.length("text"), "n_chars")
    return redacted_df.withColumn(
        "n_chars", length.cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its ids and its position in a packed sequence."""
    return pack_pieces(split_documents_into_pieces(docs), SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_classifier", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = storage.materialize_result(spark, partial(stage, spark, docs, sf_dir))
    return docs
