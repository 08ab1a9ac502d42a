"""A text quality classifier: a calibrated MLP over pooled random-indexing word vectors."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, lit

from framewise.llm.arrays import matrix_to_list_array
from framewise.llm.network import Network, train_network
from framewise.llm.training import bounded_sample
from framewise.llm.word_vectors import WordVectors, learn_word_vectors
from framewise.llm.words import encode_utf8
from framewise.sources.scratch import stage


@dataclass(frozen=True)
class QualityModel:
    """Word vectors and a classifier over their pooled features (None if there were no labels)."""

    vectors: WordVectors
    network: Network | None

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is high quality.

        Null text is treated as empty. A model trained without labels always returns 0.5.
        """
        if self.network is None:
            return lit(0.5)

        @arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            return pa.array(self.network.probabilities(self.vectors.pool(texts)))

        return quality_score(encode_utf8(text))


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, vectors: WordVectors, limit: int
) -> pa.Table:
    """Collect features and labels for a sample of at most ``limit`` documents."""

    @arrow_udf("array<float>")
    def pool_vectors(texts: pa.Array) -> pa.Array:
        return matrix_to_list_array(vectors.pool(texts))

    labels = labels.select("doc_id", "quality").filter("quality IN (0, 1)")
    labels = labels.groupBy("doc_id").agg(avg("quality").alias("label"))
    labels = stage(labels.join(docs.select("doc_id"), "doc_id", "left_semi"))
    sampled_labels = stage(bounded_sample(labels, "doc_id", limit))
    examples = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    examples = examples.select(
        "doc_id", "label", pool_vectors(encode_utf8("text")).alias("features")
    )
    deduplicated = examples.groupBy("doc_id", "label").agg(
        F.min("features").alias("features")
    )
    return deduplicated.toArrow().sort_by("doc_id")


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    vectors: WordVectors | None = None,
    max_examples: int = 30_000,
    hidden_size: int = 32,
) -> QualityModel:
    """Train a binary text quality classifier.

    ``docs`` requires doc_id and text columns, and ``labels`` requires doc_id and quality (1 or 0).
    If ``vectors`` is omitted, word vectors are trained on all documents. The network is trained on
    at most ``max_examples`` labelled documents, sampled by doc_id hash.

    Null labels, null ids and labels with no matching document are ignored. Examples are
    deduplicated, and multiple labels for the same document are averaged.
    """
    vectors = vectors or learn_word_vectors(docs)
    examples = _sample_training_examples(docs, labels, vectors, max_examples)
    if not examples:
        return QualityModel(vectors, None)
    features = (
        examples["features"].combine_chunks().flatten().to_numpy().astype(np.float64)
    )
    features = features.reshape(len(examples), vectors.n_features)
    return QualityModel(
        vectors, train_network(features, examples["label"].to_numpy(), hidden_size)
    )
