"""Score document quality with a small calibrated network over random-indexing embeddings."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from winnowry.llm import ragged
from winnowry.llm.columns import restore_passthrough_columns, alias_passthrough_columns
from winnowry.llm.labels import get_consistent_labels
from winnowry.llm.network import Network, fit_network
from winnowry.llm.random_indexing import document_vectors, learn_word_vectors
from winnowry.llm.texts import make_text_udf


@dataclass(frozen=True)
class QualityClassifier:
    """A word vector table and a network, whose sizes depend only on their hyperparameters."""

    word_vectors: np.ndarray
    network: Network

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``score``, the probability that a row's ``text`` is high quality.

        The full text is the only model input. Texts that are null or contain no words score the
        same as an empty string, and duplicate rows get identical scores. Empty input returns an
        empty result.
        """
        return restore_passthrough_columns(docs, self._scored(docs), "score")

    def filter(self, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Return the rows of ``docs`` that score at least ``min_score``, with all their columns."""
        return restore_passthrough_columns(
            docs, self._scored(docs).filter(F.col("score") >= min_score)
        )

    def _scored(self, docs: DataFrame) -> DataFrame:
        broadcast_vectors = docs.sparkSession.sparkContext.broadcast(self.word_vectors)
        network = self.network

        def score(texts: pa.Array) -> pa.Array:
            return pa.array(
                network.probability(document_vectors(broadcast_vectors.value, texts))
            )

        return alias_passthrough_columns(
            docs, score=make_text_udf(score, "double")("text")
        )


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 20_000,
    dimensions: int = 64,
) -> QualityClassifier:
    """Train word vectors on all ``docs`` (``doc_id``, ``text``) and a network on ``labels``.

    ``labels`` has ``doc_id`` and ``quality``. The network is fitted on the driver, using a
    deterministic random sample of at most ``max_examples`` labelled documents. Examples are
    deduplicated by id, and null or conflicting labels are ignored. Unless both classes are present,
    every text gets the same score, which is 0.5 if there are no labels at all.
    """
    word_vectors = learn_word_vectors(docs, dimensions=dimensions)
    broadcast_vectors = docs.sparkSession.sparkContext.broadcast(word_vectors)
    n_features = 2 * dimensions + 1

    def embed(texts: pa.Array) -> pa.Array:
        vectors = document_vectors(broadcast_vectors.value, texts).ravel()
        return ragged.to_binary(vectors, np.arange(len(texts) + 1) * n_features)

    matched_labels = get_consistent_labels(labels).join(
        docs.select("doc_id").distinct(), "doc_id"
    )
    sample = matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    examples = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sample), "doc_id")
        .select(
            "doc_id", "good", make_text_udf(embed, "binary")("text").alias("vector")
        )
        .groupBy("doc_id", "good")
        .agg(F.min("vector").alias("vector"))
        .toArrow()
        .sort_by("doc_id")
    )
    broadcast_vectors.destroy()
    features = ragged.from_binary(examples["vector"], np.float32)[0].reshape(
        -1, n_features
    )
    return QualityClassifier(
        word_vectors, fit_network(features, examples["good"].to_numpy())
    )
