"""Size-bounded sharding by extendible hashing (Fagin et al., 1979), using only native Spark.

A shard is named after the common hash prefix of its keys. Only buckets over the size limit split
on the next bit, so rows in other shards keep their assignment as the data grows.

The directory is built level by level. Each pass sums the bytes per slot (a hash prefix at the
current depth) and maps every slot to its shortest prefix within the size limit. Only rows in slots
that are still too large are processed at the next level.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from winnowry.llm.columns import restore_passthrough_columns, alias_passthrough_columns
from winnowry.operators.joins import lookup
from winnowry.workspace import checkpoint, materialize

_HASH_BITS = 62
_BITS_PER_LEVEL = 12
_SPARE_BITS = 2


def assign_shards(
    df: DataFrame, key: Column | str, size: Column, max_bytes: int
) -> DataFrame:
    """Add ``n_bytes`` (the row's ``size``), ``shard`` and ``shard_bytes`` to every row.

    A shard's name is ``h`` followed by its hash prefix. No shard exceeds ``max_bytes``, except that
    an oversized row gets its own shard. Rows with the same ``key`` are co-located if they fit.
    Otherwise their bucket is split on a hash of the row position into overflow shards such as
    ``h0110-10``, which also handles duplicate rows. Null is a valid key, and a null size counts
    as 0. Existing columns with the same names are overwritten. Empty input produces empty output.
    """
    if max_bytes < 1:
        raise ValueError(f"max_bytes must be positive, not {max_bytes}")
    n_bytes = F.coalesce(size, F.lit(0)).cast("long")
    hashed_df = alias_passthrough_columns(
        df, n_bytes=n_bytes, hash=_hash_key(key), root=F.lit("h")
    )
    sharded_df, has_overflow = _split_by_hash_prefix(hashed_df, max_bytes)
    if has_overflow:
        rehashed_df = sharded_df.filter("overflows").withColumns(
            {
                "hash": _hash_key(F.monotonically_increasing_id()),
                "root": F.concat("shard", F.lit("-")),
            }
        )
        overflow_df, _ = _split_by_hash_prefix(
            materialize(rehashed_df.select(hashed_df.columns)), max_bytes
        )
        sharded_df = sharded_df.filter("not overflows").unionByName(overflow_df)
    return restore_passthrough_columns(
        df, sharded_df, "n_bytes", "shard", "shard_bytes"
    )


def write_shards(
    sharded_df: DataFrame, path: str, file_format: str = "parquet"
) -> None:
    """Write the result of `assign_shards` partitioned by ``shard``, with one file per shard."""
    sharded_df.repartition("shard").write.partitionBy("shard").format(file_format).save(
        path
    )


def _hash_key(key: Column | str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(key), 64 - _HASH_BITS)


def _split_by_hash_prefix(df: DataFrame, max_bytes: int) -> tuple[DataFrame, bool]:
    """Shard each ``root`` by ``hash`` prefix; return the rows and whether any bucket overflows."""
    root_sizes = df.groupBy("root").agg(F.sum("n_bytes").alias("n_bytes"))
    max_root_bytes = root_sizes.agg(F.max("n_bytes")).first()[0] or 0
    min_depth = 0
    depth = (max_root_bytes // max_bytes).bit_length() + _SPARE_BITS
    bucket_type = "struct<shard: string, shard_bytes: long, overflows: boolean>"
    df = df.withColumn("bucket", F.lit(None).cast(bucket_type))
    has_overflow = False
    while True:
        df = df.withColumn("slot", F.shiftright("hash", _HASH_BITS - depth))
        unassigned_df = df.filter(F.col("bucket").isNull())
        directory = checkpoint(
            _build_shard_directory(unassigned_df, min_depth, depth, max_bytes)
        )
        joined_df = lookup(
            df, directory, ["root", "slot"], "left", weight=F.col("load"), stored=True
        )
        df = joined_df.withColumn("bucket", F.coalesce("bucket", "entry")).drop(
            "entry", "load"
        )
        n_unassigned_slots, n_overflow_slots = directory.agg(
            F.count_if(F.col("entry").isNull()), F.count_if(F.col("entry.overflows"))
        ).first()
        has_overflow |= n_overflow_slots > 0
        if not n_unassigned_slots:
            return df.select("*", "bucket.*").drop("bucket", "slot"), has_overflow
        min_depth = depth + 1
        depth = min(depth + _BITS_PER_LEVEL, _HASH_BITS)


def _build_shard_directory(
    df: DataFrame, min_depth: int, depth: int, max_bytes: int
) -> DataFrame:
    """Return each slot's row count and ``entry``, which is null if the slot needs another split."""
    slot_stats = df.groupBy("root", "slot").agg(
        F.sum("n_bytes").alias("n_bytes"),
        F.count("*").alias("load"),
        F.min("hash").alias("lowest"),
        F.max("hash").alias("highest"),
    )
    # A sentinel 1 bit encodes the prefix length and preserves leading zeros in the binary string.
    depths = F.sequence(F.lit(min_depth), F.lit(depth))
    slot_with_sentinel = F.col("slot") + (1 << depth)
    prefixes = F.transform(
        depths, lambda d: F.call_function("shiftright", slot_with_sentinel, depth - d)
    )
    slot_prefixes = checkpoint(slot_stats).withColumn("prefix", F.explode(prefixes))

    is_oversized = F.sum("n_bytes") > max_bytes
    entry = F.struct(
        F.concat("root", F.substring(F.bin("prefix"), 2, _HASH_BITS)).alias("shard"),
        F.sum("n_bytes").alias("shard_bytes"),
        (is_oversized & (F.sum("load") > 1)).alias("overflows"),
    )
    should_split = is_oversized & (F.min("lowest") < F.max("highest"))
    buckets = slot_prefixes.groupBy("root", "prefix").agg(
        F.when(~should_split, entry).alias("entry")
    )
    slot_entries = (
        slot_prefixes.join(
            buckets.filter(F.col("entry").isNotNull()), ["root", "prefix"]
        )
        .groupBy("root", "slot")
        .agg(F.min_by("entry", "prefix").alias("entry"))
    )
    slot_counts = slot_prefixes.filter(F.col("prefix") == slot_with_sentinel).select(
        "root", "slot", "load"
    )
    return slot_counts.join(slot_entries, ["root", "slot"], "left")
