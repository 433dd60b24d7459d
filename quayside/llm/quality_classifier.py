"""Document quality classifier: a calibrated network over pooled random-indexing word vectors."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.labels import sample_labelled_examples
from quayside.llm.network import Network
from quayside.llm.random_indexing import learn_word_vectors, pool_word_vectors
from quayside.llm.tasks import map_texts

_CALIBRATE_EVERY = 5


@dataclass(frozen=True)
class QualityModel:
    vectors: Broadcast
    network: Network

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that the full text is high quality. Null is treated as empty."""
        vectors, network = self.vectors, self.network

        def predict_probabilities(texts: pa.Array) -> pa.Array:
            return pa.array(
                network.probabilities(pool_word_vectors(texts, vectors.value))
            )

        return map_texts(predict_probabilities, text, "double")


@dataclass(frozen=True)
class ConstantModel:
    """Fallback model with a fixed score, used when the labels have fewer than two classes."""

    probability: float

    def score(self, text: Column | str = "text") -> Column:
        return F.lit(self.probability)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    *,
    max_examples: int = 20_000,
    buckets: int = 1 << 15,
    dimensions: int = 64,
    hidden: int = 32,
    seed: int = 0,
) -> QualityModel | ConstantModel:
    """Train word vectors on all ``docs`` and the network on up to ``max_examples`` labelled ones.

    Every fifth example of each class is held out for temperature scaling. The examples' pooled
    vectors are collected to the driver, and a ``buckets`` x ``dimensions`` float matrix is broadcast.

    Texts are not truncated, and null is treated as empty. Rows with a null id or label and ids with
    conflicting labels are excluded from the examples; duplicate ids count once. Other columns are
    ignored. If only one class is labelled, every text gets that class as its score. If there are no
    labelled examples, every text scores 1.
    """
    word_vectors = learn_word_vectors(docs, buckets, dimensions, seed)
    broadcast_vectors = docs.sparkSession.sparkContext.broadcast(word_vectors)

    def embed_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            list(pool_word_vectors(texts, broadcast_vectors.value)),
            pa.list_(pa.float64()),
        )

    examples = (
        sample_labelled_examples(docs, labels, label_column, max_examples, seed)
        .select(
            "doc_id",
            "label",
            map_texts(embed_texts, "text", "array<double>").alias("inputs"),
        )
        .toArrow()
        .sort_by("doc_id")
    )
    targets = examples["label"].to_numpy()
    if targets.all() or not targets.any():
        return ConstantModel(float(targets.all()))
    features = np.stack(examples["inputs"].to_numpy())
    is_holdout = np.zeros(len(targets), bool)
    for label in (0, 1):
        is_holdout[
            np.flatnonzero(targets == label)[_CALIBRATE_EVERY - 1 :: _CALIBRATE_EVERY]
        ] = True
    # Weight the whole mean vector like a single summary feature so that its noise does not dominate.
    feature_weights = np.where(
        np.arange(features.shape[1]) < dimensions, dimensions**-0.5, 1
    )
    network = Network.fit(
        features[~is_holdout], targets[~is_holdout], feature_weights, hidden, seed
    )
    return QualityModel(
        broadcast_vectors, network.calibrated(features[is_holdout], targets[is_holdout])
    )
