"""Row numbers, running totals and ranks without shuffling a whole table or group to one task."""

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from winnowry.functions.names import named
from winnowry.functions.numbers import index_range
from winnowry.operators.joins import null_safe_join
from winnowry.workspace import materialize

# monotonically_increasing_id() stores the row offset in this many low bits and the partition ID in
# the remaining high bits.
_PARTITION_OFFSET_BITS = 33


def with_global_row_number(
    sorted_df: DataFrame, output_col: str, span: str | None = None
) -> DataFrame:
    """Add consecutive zero-based row numbers to a globally sorted DataFrame.

    Rows are numbered within each partition and offset by the sizes of preceding partitions, so only
    one count per partition is collected. The result is materialized to keep the numbers stable.

    If set, ``span`` names a column with the number of items each row represents. Each row gets the
    number of its first item, and rows with no items are dropped.
    """
    items = sorted_df.withColumn(
        "_item", F.explode(index_range(F.col(span))) if span else F.lit(0)
    )
    numbered = items.withColumn(output_col, F.monotonically_increasing_id())
    materialized = materialize(numbered.filter(F.col("_item") == 0).drop("_item"))
    partition_id = F.shiftright(output_col, _PARTITION_OFFSET_BITS).cast("int")
    partition_sizes = dict(
        materialized.groupBy(partition_id).agg(F.sum(span or F.lit(1))).collect()
    )
    offsets = accumulate(
        (partition_sizes.get(p, 0) for p in range(max(partition_sizes, default=0))),
        initial=0,
    )
    offset = F.from_json(F.lit(json.dumps(list(offsets))), "array<bigint>")[
        partition_id
    ]
    return materialized.withColumn(
        output_col, offset + F.col(output_col).bitwiseAND(2**_PARTITION_OFFSET_BITS - 1)
    )


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    weight: Column,
    bucket: Column | None = None,
) -> DataFrame:
    """Add each group's exclusive running sum (``before``) and full sum (``total``) of ``weight``.

    ``order_by`` must be unique within a group. Groups are split into buckets that are summed
    independently, so the only group-wide window has one row per bucket. ``bucket`` must be
    non-decreasing in ``order_by``, with a bounded number of rows per value. If it is omitted, range
    partitioning produces balanced buckets for any data distribution.
    """
    group_cols = [named(key) for key in keys]
    if bucket is None:
        range_partitioned = df.repartitionByRange(*group_cols, order_by)
        df = materialize(
            range_partitioned.withColumn("_stretch", F.spark_partition_id())
        )
    else:
        df = df.withColumn("_stretch", bucket)

    group_window = Window.partitionBy(*group_cols)
    bucket_totals = (
        df.groupBy(*group_cols, "_stretch")
        .agg(F.sum(weight).alias("_weight"))
        .select(
            *group_cols,
            "_stretch",
            _exclusive_prefix_sum(
                F.col("_weight"), group_window.orderBy("_stretch")
            ).alias("before"),
            F.sum("_weight").over(group_window).alias("total"),
        )
    )
    local_prefix_sum = _exclusive_prefix_sum(
        weight, Window.partitionBy(*group_cols, "_stretch").orderBy(order_by)
    )
    joined = null_safe_join(
        df.withColumn("_within", local_prefix_sum), bucket_totals, [*keys, "_stretch"]
    )
    return joined.withColumn("before", F.col("before") + F.col("_within")).drop(
        "_stretch", "_within"
    )


def _exclusive_prefix_sum(weight: Column, window) -> Column:
    return F.sum(weight).over(window.rowsBetween(Window.unboundedPreceding, 0)) - weight


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their one-based rank in ``place``.

    Spark applies the limit before the shuffle, so each task shuffles at most ``k`` rows per group,
    even for skewed groups.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", rank).filter(F.col("place") <= k)
