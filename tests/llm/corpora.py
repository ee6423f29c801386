"""Small test corpora and related helpers. All texts are synthetic."""

import re
import string
import zlib
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  Two  WORDS \n",
    "Ünï cödé\xa0nbsp  \xa0 \u2003 em \x1c sep\x85 日本語 🙂 İ\x00nul",
    "it's they'll 'quoted' x'r. 12,5% a.b <|endoftext|> b<|endoftext|>. <s>x</s> <unk> ▁ a▁ b",
    "line\nline\n\n \n \nline\r\nline\r\nother #*$%&|<>",
    "a b c d e f g h a b c d e f g h i",
    "echo " * 40,
    "x" * 30_000,
    " ".join(f"w{n % 7919}" for n in range(60_000)),
]


def split_words(text: str | None, *, lower: bool = False) -> list[str]:
    """Split text on ASCII whitespace, optionally lowercasing ASCII letters."""
    case_map = (
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase) if lower else {}
    )
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(case_map))


def prose(rng: np.random.Generator, length: int) -> str:
    """Generate ``length`` synthetic words with Zipf-like frequencies that favor short words."""
    syllables = ("ka", "lo", "mi", "ren", "tu", "sa", "vi", "on", "del", "a")
    ranks = np.exp(rng.uniform(0, 9, length)).astype(int)
    return " ".join(
        "".join(syllables[int(digit)] for digit in str(rank)) for rank in ranks
    )


def documents(
    spark: SparkSession, texts, ids=None, langs=None, sources=None
) -> DataFrame:
    """Create a documents DataFrame, defaulting to IDs from 0, one language and one source."""
    count = len(texts)
    rows = zip(
        ids or range(count), texts, langs or ["en"] * count, sources or ["web"] * count
    )
    return spark.createDataFrame(list(rows), DOCUMENTS_SCHEMA).coalesce(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the named columns, plus two that test identifier quoting and name collisions."""
    return df.select(
        "*", *(F.lit("extra").alias(n) for n in (*names, "a.b `c", "_carried_0"))
    )


def run_corpus_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB against the corpus tables in a data directory."""
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), [str], int
        )
        for name in ("documents", "embeddings"):
            connection.read_parquet(str(Path(data_dir, f"{name}.parquet"))).create_view(
                name
            )
        return connection.sql(sql).to_arrow_table()


def reference_connected_components(num_nodes: int, edges) -> list[int]:
    """Label nodes 0 to ``num_nodes - 1`` with the lowest node ID in their connected component."""
    components = [{node} for node in range(num_nodes)]
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            for node in merged:
                components[node] = merged
    return [min(component) for component in components]
