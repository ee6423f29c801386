"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory containing
the ``labels`` table. Every stage except the last returns rows from its input and preserves all
columns, regardless of their names. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from winnowry.llm import queries
from winnowry.llm.jaccard_join import drop_near_duplicates
from winnowry.llm.mixing import Mixture, cyclic_weights
from winnowry.llm.quality_classifier import train_classifier
from winnowry.llm.quality_rules import filter_by_rules, select_cutoffs
from winnowry.session import get_session
from winnowry.workspace import materialize


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail the base checks or language-specific quality rules.

    Null and empty texts fail the base checks. A null language is treated as a separate language,
    and duplicate rows are kept or dropped together.
    """
    labels = queries.read_corpus_table(spark, sf_dir, "labels")
    return filter_by_rules(docs, select_cutoffs(docs, labels))


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a classifier on the documents and filter out those predicted to be low quality.

    Ties are kept, and nothing is dropped if no document is labelled low quality. Null text is
    scored as an empty string, and duplicate rows are kept or dropped together.
    """
    return train_classifier(docs, queries.training_labels(spark, sf_dir)).filter(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest ID in each near-duplicate group.

    Duplicate rows are reduced to one. Texts that are null or have no words never match other
    documents and are kept.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents, up to three times each, to match the target source weights.

    A null source is treated as a separate source, texts with no words are sampled once, and
    duplicate rows are sampled the same number of times.
    """
    return Mixture(docs, cyclic_weights(docs, queries.SOURCE_WEIGHTS)).documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the packing manifest, which assigns each document piece to a sequence.

    Duplicate rows are included. Null or empty text is encoded as a single EOS token.
    """
    return queries.packing_manifest(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("near_duplicates", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each as Parquet in the shared directory."""
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="new Parquet folder for the places of the pieces"
    )
    args = parser.parse_args()
    with get_session() as spark:
        run(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
