"""Label validation and sampling of labelled documents for training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside import storage
from quayside.llm.tasks import sample_by_hash


def in_fold(num_folds: int, fold: int) -> Column:
    """Check if the CRC-32 of the ``doc_id`` string mod ``num_folds`` is ``fold``. False if null."""
    assigned_fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    return assigned_fold.eqNullSafe(fold)


def get_valid_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one ``label`` (0 or 1) per ``doc_id``, dropping null and conflicting labels."""
    return (
        labels.select("doc_id", F.col(label_col).cast("int").alias("label"))
        .filter(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("greatest"))
        .filter(F.col("label") == F.col("greatest"))
        .drop("greatest")
    )


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int, seed: int
) -> DataFrame:
    """Return ``doc_id``, ``label`` and ``text`` for up to ``max_examples`` labelled documents.

    Ids are sampled first, so only the sample is broadcast and only its texts are shuffled. If
    several texts share an id, the lexicographically smallest is used.
    """
    matched = get_valid_labels(labels, label_col).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    sampled = sample_by_hash(storage.materialize(matched), max_examples, seed)
    texts = docs.select("doc_id", "text").join(F.broadcast(sampled), "doc_id")
    return texts.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
