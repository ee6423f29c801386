"""Join helpers that handle skewed keys."""

import operator
import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    IntegralType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from winnowry.functions.names import named
from winnowry.functions.numbers import ceil_div, index_range
from winnowry.operators.partitioning import get_parallelism
from winnowry.workspace import checkpoint

ROWS_PER_SALT = 50_000

# Any key outside the top 10,000 accounts for under 0.01% of the rows and does not need salting.
_MAX_SALTED_KEYS = 10_000

_SALTABLE_KEY_TYPES = IntegralType | StringType

# Maximum Bloom filter size in 64-bit words, enough for tens of millions of keys.
_BLOOM_FILTER_WORDS = 1 << 20


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left equi-join that treats null keys as equal, like ``groupBy``."""
    aliases = {key: f"_right_key_{i}" for i, key in enumerate(keys)}
    conditions = [named(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    joined = left.join(
        right.withColumnsRenamed(aliases), reduce(operator.and_, conditions), how
    )
    return joined.drop(*aliases.values())


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    weight: Column | None = None,
    rows_per_salt: int = ROWS_PER_SALT,
    stored: bool = False,
) -> DataFrame:
    """Join ``df`` to the much smaller ``lookup_df`` on ``keys``, using null-safe equality.

    ``lookup_df`` is computed once and measured. If it fits within
    ``spark.sql.autoBroadcastJoinThreshold``, it is broadcast and ``df`` is not shuffled. Otherwise,
    both sides are shuffled and skewed keys are salted so that each task gets about
    ``rows_per_salt`` rows per key.

    ``weight`` is an expression over ``lookup_df`` that estimates how many rows of ``df`` each lookup
    row matches. It avoids a counting pass over ``df``, and skew is then measured by output rows per
    key. Set ``stored`` to skip checkpointing when ``lookup_df`` is cheap to read again.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"how must be 'inner' or 'left', not {how!r}")
    lookup_df = lookup_df if stored else checkpoint(lookup_df)
    if not keys:
        return _join_single_row(df, lookup_df, how)
    if size_in_bytes(lookup_df) <= get_broadcast_threshold(df.sparkSession):
        return null_safe_join(df, F.broadcast(lookup_df), keys, how)
    return _salted_join(df, lookup_df, keys, how, weight, rows_per_salt)


def apply_bloom_filter(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Drop nearly all rows whose ``key`` is not in ``lookup_df``, without shuffling ``df``.

    Broadcasts a bounded-size Bloom filter of the lookup keys, so false positives may remain.
    """
    bit_index = F.pmod(
        F.xxhash64(named(key).cast("string")), F.lit(64 * _BLOOM_FILTER_WORDS)
    )
    word_index = F.shiftright(bit_index, 6)
    bit_offset = (bit_index % 64).cast("int")
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_offset)
    bloom_filter = lookup_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    joined = df.withColumn("_word", word_index).join(F.broadcast(bloom_filter), "_word")
    return joined.filter(F.getbit("_bits", bit_offset) == 1).drop("_word", "_bits")


def _salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    weight: Column | None,
    rows_per_salt: int,
) -> DataFrame:
    key_hash = F.xxhash64(*map(named, keys)).alias("_key_hash")
    row_count = F.col("_load")
    if weight is None:
        key_counts = df.groupBy(key_hash).agg(F.count("*").alias("_load"))
    else:
        key_counts = lookup_df.groupBy(key_hash).agg(F.sum(weight).alias("_load"))
    n_salts = F.least(
        ceil_div(row_count, rows_per_salt), F.lit(get_parallelism(df.sparkSession))
    )
    skewed_keys = checkpoint(
        key_counts.filter(row_count > rows_per_salt)
        .orderBy(row_count.desc(), "_key_hash")
        .limit(_MAX_SALTED_KEYS)
        .select("_key_hash", n_salts.alias("_salts"))
    )

    def add_salt(input_df: DataFrame, salt: Column) -> DataFrame:
        joined = input_df.select("*", key_hash).join(
            F.broadcast(skewed_keys), "_key_hash", "left"
        )
        return joined.withColumn("_salt", salt).drop("_key_hash", "_salts")

    # Hashing column values spreads a key's rows within an input partition; hashing the partition ID
    # spreads duplicate rows. Neither depends on row order, so task retries produce the same salts.
    salt_columns = [
        named(field.name)
        for field in df.schema
        if isinstance(field.dataType, _SALTABLE_KEY_TYPES)
    ]
    salts_per_key = F.coalesce("_salts", F.lit(1))
    salted_df = add_salt(
        df, F.pmod(F.xxhash64(F.spark_partition_id(), *salt_columns), salts_per_key)
    )
    replicated_lookup_df = add_salt(
        lookup_df, F.explode(index_range(salts_per_key))
    ).hint("merge")
    return null_safe_join(salted_df, replicated_lookup_df, [*keys, "_salt"], how).drop(
        "_salt"
    )


def _join_single_row(df: DataFrame, lookup_df: DataFrame, how: str) -> DataFrame:
    json_rows = collect_values_if_small(lookup_df.select(F.to_json(F.struct("*"))), 1)
    if json_rows is None:
        raise ValueError("a lookup without keys needs a table of at most one row")
    constants = F.from_json(
        F.lit(json_rows[0] if json_rows else "{}"), lookup_df.schema
    )
    joined = df.withColumns({name: constants[name] for name in lookup_df.columns})
    return joined.filter(F.lit(bool(json_rows) or how == "left"))


def collect_values_if_small(df: DataFrame, limit: int) -> list | None:
    """Return the values of a single-column DataFrame, or None if it exceeds ``limit`` rows."""
    rows = df.take(limit + 1)
    return [row[0] for row in rows] if len(rows) <= limit else None


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes (negative if broadcasting is disabled)."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    amount, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(amount) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


def size_in_bytes(df: DataFrame) -> int:
    """Return a DataFrame's uncompressed size, measured from its rows rather than estimated."""
    sizes = [_value_bytes(named(field.name), field.dataType) for field in df.schema]
    return df.agg(F.sum(reduce(operator.add, sizes))).first()[0] or 0


def _value_bytes(value: Column, data_type: DataType) -> Column:
    slot_bytes = F.lit(8).cast("long")
    match data_type:
        case StringType() | BinaryType():
            payload_bytes = F.octet_length(value)
        case ArrayType(elementType=NumericType()):
            payload_bytes = slot_bytes * F.array_size(value)
        case ArrayType(elementType=element_type):
            payload_bytes = F.aggregate(
                value, slot_bytes, lambda acc, x: acc + _value_bytes(x, element_type)
            )
        case StructType():
            payload_bytes = sum(
                _value_bytes(value[field.name], field.dataType) for field in data_type
            )
        case MapType():
            payload_bytes = F.octet_length(F.to_json(value))
        case _:
            return slot_bytes
    return slot_bytes + F.coalesce(payload_bytes, F.lit(0))
