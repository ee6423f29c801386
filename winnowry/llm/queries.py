"""Queries that run the corpus operators with production settings on a data directory's tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from winnowry.llm.embedding_dedup import embedding_components
from winnowry.llm.html_text import extract_main_text
from winnowry.llm.jaccard_join import jaccard_components
from winnowry.llm.labels import fold
from winnowry.llm.lm_scoring import score_documents
from winnowry.llm.mixing import Mixture, cyclic_weights
from winnowry.llm.packing import tokenize_and_split, pack_pieces
from winnowry.llm.quality_classifier import train_classifier
from winnowry.llm.quality_rules import evaluate_documents
from winnowry.llm.sharding import assign_shards
from winnowry.llm.token_counts import count_tokens
from winnowry.llm.tokenizing import get_tokenizer_path
from winnowry.sources.tables import table_path

SHARD_BYTES = 16 << 20
SOURCE_WEIGHTS = (5, 2, 1)
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
CONTEXT_TOKENS = 4096
PACKING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_TOKENIZER = "piece_bpe_32k.model"
CLASSIFIER_FOLDS = 3
LANGUAGE_MODEL_FOLDS = 5
HELD_OUT_FOLD = 1


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the ``documents``, ``labels``, ``embeddings`` or ``pages`` table."""
    return spark.read.parquet(table_path(data_dir, name))


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality labels for training the classifier, excluding the held-out fold."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return labels.filter(fold("doc_id", CLASSIFIER_FOLDS) != HELD_OUT_FOLD)


def packing_manifest(docs: DataFrame) -> DataFrame:
    """Return each document piece's position in the packed sequences and its token id checksum."""
    tokenizer_path = get_tokenizer_path(PACKING_TOKENIZER)
    pieces = tokenize_and_split(docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT)
    checksums = pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
    return pack_pieces(checksums, SEQUENCE_TOKENS).pieces


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a shard of at most 16 MiB of text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    sizes = docs.select("doc_id", F.octet_length("text").alias("n_bytes"))
    return assign_shards(sizes, "doc_id", F.col("n_bytes"), SHARD_BYTES)


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's signals and whether it passes the rules certified for its language."""
    docs = read_corpus_table(spark, data_dir, "documents")
    evaluated_df = evaluate_documents(
        docs, read_corpus_table(spark, data_dir, "labels")
    )
    signal_names = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluated_df.select(
        "doc_id",
        *(f"signals.{name}" for name in signal_names),
        "base_failed",
        "kept",
        F.array_join("broken_rules", ",").alias("broken_rules"),
        "false_rejection_bound",
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count within its label and its connected component."""
    return embedding_components(read_corpus_table(spark, data_dir, "embeddings"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens, returning one row per piece."""
    return packing_manifest(read_corpus_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being good, holding out a third of the labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scores = train_classifier(docs, training_labels(spark, data_dir)).score(docs)
    return scores.select(
        "doc_id",
        (fold("doc_id", CLASSIFIER_FOLDS) == HELD_OUT_FOLD).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled from each document, cycling source weights through 5, 2, 1."""
    docs = read_corpus_table(spark, data_dir, "documents")
    rates = Mixture(docs, cyclic_weights(docs, SOURCE_WEIGHTS)).rates()
    return rates.select(
        "doc_id", "size", "source_size", "target", "taken", "rate", "copies"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag those over the 4,096-token context length."""
    docs = read_corpus_table(spark, data_dir, "documents")
    token_counts = count_tokens(docs, get_tokenizer_path(COUNTING_TOKENIZER))
    over_limit = (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return token_counts.select("doc_id", "n_bytes", "n_tokens", over_limit)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard threshold of 0.75 on five-word shingles."""
    return jaccard_components(read_corpus_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log-probability under a trigram model trained on 80% of the corpus."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scores = score_documents(
        docs, fold("doc_id", LANGUAGE_MODEL_FOLDS) != HELD_OUT_FOLD
    )
    return scores.select(
        "doc_id",
        (~F.col("trained")).alias("held_out"),
        *("n_tokens", "n_known", "train_tokens", "base_score", "score", "perplexity"),
    )
