"""Tests for the operators that mitigate data skew by spreading hot keys across tasks."""

import numpy as np
import pytest
from numpy.testing import assert_allclose
from pyspark.sql import functions as F

from tests.comparison import get_physical_plan, sorted_rows, to_pandas
from winnowry.operators import joins, ordering, quantiles, regression
from winnowry.operators.partitioning import explode_range


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which half of the rows have a null key."""
    ids = spark.range(8000, numPartitions=8)
    return ids.selectExpr("id", "if(id % 2 = 0, NULL, id % 50) AS key")


@pytest.fixture
def sizes(skewed):
    return (
        skewed.where("key IS NULL OR key < 40")
        .groupBy("key")
        .agg(F.count("*").alias("n"))
    )


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("weight", [None, "n"])
def test_salted_lookup_matches_unsalted_join(no_broadcasts, skewed, sizes, how, weight):
    salted_df = joins.lookup(
        skewed, sizes, ["key"], how, weight=weight and F.col(weight), rows_per_salt=500
    )
    assert sorted_rows(salted_df) == sorted_rows(
        joins.null_safe_join(skewed, sizes, ["key"], how)
    )


def test_salted_lookup_spreads_hot_key_across_partitions(
    no_broadcasts, set_conf, skewed, sizes
):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    salted_df = joins.lookup(skewed, sizes, ["key"], rows_per_salt=500)
    partition_sizes = to_pandas(
        salted_df.withColumn("task", F.spark_partition_id()), "id"
    ).task.value_counts()
    assert partition_sizes.max() < 3000


def test_single_partition_key_is_salted_by_join_output_size(
    spark, no_broadcasts, set_conf
):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = spark.range(400, numPartitions=1).selectExpr("id", "7 AS key")
    lookup_df = spark.range(20).selectExpr("id AS partner", "7 AS key", "400 AS n")
    joined_df = joins.lookup(
        df, lookup_df, ["key"], weight=F.col("n"), rows_per_salt=500
    )
    partition_ids = to_pandas(
        joined_df.withColumn("task", F.spark_partition_id()), "id", "partner"
    ).task
    assert len(partition_ids) == 8000 and partition_ids.value_counts().max() < 4000


def test_bloom_filter_drops_unmatched_rows_without_sort_merge_join(
    spark, no_broadcasts
):
    filtered_df = joins.apply_bloom_filter(
        spark.range(-500, 500), spark.range(-500, 500, 7), "id"
    )
    assert sorted_rows(filtered_df) == [(key,) for key in range(-500, 500, 7)]
    assert "SortMergeJoin" not in get_physical_plan(filtered_df)


def test_lookup_broadcasts_only_if_measured_size_is_within_threshold(
    spark, set_conf, skewed
):
    # The repeated text compresses well, so file size would understate the in-memory size.
    lookup_df = spark.range(50).selectExpr("id AS key", "repeat('x', 100000) AS text")
    assert joins.size_in_bytes(lookup_df) >= 50 * 10**5
    assert "SortMergeJoin" not in get_physical_plan(
        joins.lookup(skewed, lookup_df, ["key"])
    )
    set_conf("spark.sql.autoBroadcastJoinThreshold", "4MB")
    assert "SortMergeJoin" in get_physical_plan(
        joins.lookup(skewed, lookup_df, ["key"])
    )


def test_global_row_numbers_are_contiguous_across_uneven_partitions(spark):
    ids = spark.range(5000, numPartitions=20).where(
        "id % 7 = 0 AND id NOT BETWEEN 900 AND 3100"
    )
    numbered = to_pandas(ordering.with_global_row_number(ids, "ordinal"), "id")
    assert list(numbered.ordinal) == list(range(len(numbered)))


@pytest.mark.parametrize("stretch", [None, "id div 300"])
def test_running_totals_accumulate_across_partitions(set_conf, skewed, stretch):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    totals = ordering.with_running_total(
        skewed, ["key"], "id", F.col("id"), stretch and F.expr(stretch)
    )
    result = to_pandas(totals, "id")
    by_key = result.groupby("key", dropna=False).id
    assert list(result.before) == list(by_key.cumsum() - result.id)
    assert list(result.total) == list(by_key.transform("sum"))


def test_exact_quantiles_of_groups_spanning_multiple_partitions(set_conf, skewed):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = skewed.selectExpr("id", "key", "round(sin(id) * id / 100, 1) AS value")
    probabilities = {"least": 0, "low": 0.25, "third": 1 / 3, "most": 1}
    result = to_pandas(
        quantiles.exact_quantiles(df, ["key"], "value", probabilities), "key"
    )
    groups = to_pandas(df, "id").groupby("key", dropna=False).value
    assert list(result.n) == list(groups.size())
    expected = [
        np.quantile(values, list(probabilities.values())) for _, values in groups
    ]
    assert_allclose(result[list(probabilities)], expected, atol=1e-12)


def test_statistics_work_without_grouping_keys(spark):
    values = spark.createDataFrame(
        [(n,) for n in (120, 200, 300, 400, 500, 9000, None)], "v int"
    )
    assert sorted_rows(quantiles.box_plot_stats(values, [], "v")) == [
        (6, 225, 350, 475, 120, 500, 1)
    ]
    filtered_df = quantiles.filter_outliers(values, [], "v", floor=120)
    assert sorted_rows(filtered_df) == [(200,), (300,), (400,), (500,)]

    points = spark.createDataFrame([(x, 2 * x + 1) for x in range(4)], "x int, y int")
    fit = regression.linear_fit(points)
    assert sorted_rows(fit, "mean_x", "var_x", "cov_xy", "w0", "w1") == [
        (1.5, 1.25, 2.5, 1, 2)
    ]
    assert sorted_rows(regression.linear_predict(points, fit), "y_pred") == [
        (1,),
        (3,),
        (5,),
        (7,),
    ]


def test_explode_range_generates_all_positions_for_large_ranges(spark):
    lengths_df = spark.createDataFrame([(1, 0), (2, 1), (3, 200_000)], "key int, n int")
    ranges = explode_range(lengths_df, "key", "n", "position").groupBy("key")
    summary = ranges.agg(F.count("*"), F.count_distinct("position"), F.max("position"))
    assert sorted_rows(summary) == [(2, 1, 1, 0), (3, 200_000, 200_000, 199_999)]
