from collections import defaultdict
from pathlib import Path

import numpy as np
from pyspark.sql import functions as F

from tests.comparison import get_physical_plan, sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from winnowry.llm import queries
from winnowry.llm.sharding import assign_shards, write_shards


def make_sizes_df(spark, sizes):
    return spark.createDataFrame(list(enumerate(sizes)), "key long, size long")


def reference_shard_split(rows, max_bytes, prefix="h"):
    if sum(size for _, size, _ in rows) <= max_bytes or len(rows) == 1:
        return [(key, prefix) for key, _, _ in rows]
    left, right = (
        [row for row in rows if row[2] >> (64 - len(prefix)) & 1 == bit]
        for bit in (0, 1)
    )
    return reference_shard_split(left, max_bytes, f"{prefix}0") + reference_shard_split(
        right, max_bytes, f"{prefix}1"
    )


def test_splits_only_oversized_buckets(spark, no_broadcasts):
    sizes = np.random.default_rng(0).integers(20, size=600).tolist() + [900, 950, 5000]
    df = make_sizes_df(spark, sizes)
    expected = reference_shard_split(
        sorted_rows(df.withColumn("hash", F.xxhash64("key"))), 1000
    )
    sharded_df = assign_shards(df, "key", F.col("size"), 1000)
    assert sorted_rows(sharded_df, "key", "shard") == sorted(expected)
    assert len({len(shard) for _, shard in expected}) > 3
    assert "Python" not in get_physical_plan(
        sharded_df
    ) and "Arrow" not in get_physical_plan(sharded_df)


def test_adding_rows_only_subdivides_existing_shards(spark):
    size_col = F.col("size")
    before, after = (
        {
            r.key: r.shard
            for r in assign_shards(
                make_sizes_df(spark, [10] * n), "key", size_col, 300
            ).collect()
        }
        for n in (200, 260)
    )
    assert all(after[key].startswith(shard) for key, shard in before.items())
    assert any(after[key] == shard for key, shard in before.items())


def test_size_limit_holds_for_skewed_keys_null_keys_and_edge_case_texts(spark):
    texts = EDGE_CASE_TEXTS + ["same text"] * 200 + ["no id"] * 100
    ids = [*range(len(EDGE_CASE_TEXTS)), *[77] * 200, *[None] * 100]
    docs = with_conflicting_columns(
        documents(spark, texts, ids), "SHARD", "hash", "slot", "root", "bucket"
    )
    sharded_df = assign_shards(docs, "doc_id", F.octet_length("text"), 300)
    assert sharded_df.columns == [c for c in docs.columns if c != "SHARD"] + [
        *("n_bytes", "shard", "shard_bytes")
    ]
    sizes_by_shard = defaultdict(list)
    for row in sharded_df.collect():
        assert row.n_bytes == len((row.text or "").encode()) and row.hash == "extra"
        sizes_by_shard[row.shard, row.shard_bytes].append(row.n_bytes)
    assert sum(map(len, sizes_by_shard.values())) == len(texts)
    for (_, shard_bytes), sizes in sizes_by_shard.items():
        assert shard_bytes == sum(sizes) and (shard_bytes <= 300 or len(sizes) == 1)


def test_empty_input_returns_no_shards(spark):
    assert (
        assign_shards(make_sizes_df(spark, []), "key", F.col("size"), 10).count() == 0
    )


def test_each_shard_is_written_as_one_file(spark, tmp_path):
    sharded_df = assign_shards(
        make_sizes_df(spark, [10] * 100), "key", F.col("size"), 300
    )
    write_shards(sharded_df, str(tmp_path / "out"))
    shard_dirs = list(Path(tmp_path, "out").glob("shard=*"))
    assert len(shard_dirs) >= 4 and all(
        len(list(d.glob("*.parquet"))) == 1 for d in shard_dirs
    )
    loaded_df = spark.read.parquet(str(tmp_path / "out"))
    assert sorted_rows(loaded_df, "key", "shard") == sorted_rows(
        sharded_df, "key", "shard"
    )


def test_query_assigns_each_document_to_one_shard(spark, data_root):
    result = queries.document_shards(spark, str(data_root / "sf0.1")).toPandas()
    assert result.doc_id.is_unique and result.shard.nunique() > 1
    assert result.groupby("shard").n_bytes.sum().max() <= queries.SHARD_BYTES
