"""Operations on wide tables of string columns: null handling, keyed updates and value counts."""

from collections.abc import Collection, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from winnowry.functions.names import named
from winnowry.operators.joins import lookup
from winnowry.workspace import materialize

# Strings that represent a missing value. Matching is exact: 'none' and ' NA' are regular values.
NULL_MARKERS = ("", "NA", "N/A", "n/a", "None", "null", "NULL", "nan", "NaN")


def value_columns(table: DataFrame, keys: Collection[str]) -> list[str]:
    """Return the names of all non-key columns."""
    return [name for name in table.columns if name not in keys]


def common_columns(
    left: DataFrame, right: DataFrame, keys: Collection[str]
) -> list[str]:
    """Return the non-key column names present in both tables, in the order of ``left``."""
    return [name for name in value_columns(left, keys) if name in right.columns]


def nullify_missing(
    table: DataFrame, marks: Collection[str] = NULL_MARKERS
) -> DataFrame:
    """Replace missing-value markers with null in every string column."""
    markers = F.lit(list(marks)).cast("array<string>")
    string_columns = {
        name: named(name) for name, dtype in table.dtypes if dtype == "string"
    }
    return table.withColumns(
        {
            name: F.when(~F.array_contains(markers, col), col)
            for name, col in string_columns.items()
        }
    )


def require_unique_keys(table: DataFrame, keys: Sequence[str]) -> None:
    """Eagerly check for duplicate keys and raise ``ValueError`` if any exist."""
    counts = table.groupBy(*map(named, keys)).agg(F.count("*").alias("_copies"))
    duplicate = counts.filter(F.col("_copies") > 1).drop("_copies").first()
    if duplicate is not None:
        raise ValueError(f"the key {duplicate.asDict()} occurs more than once")


def update_from(
    table: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Update ``table`` with the non-null values in ``updates``, matching on keys and column name.

    Rows and columns found only in ``updates`` are ignored, and its all-null rows are filtered out
    before the shuffle. Duplicate keys among the remaining rows fail the query. ``count_as`` names
    an extra column for the number of values updated in each row.
    """
    shared_columns = common_columns(table, updates, keys)
    value_exprs = [named(name) for name in shared_columns]
    new_values = {name: F.col("_update")[name] for name in shared_columns}
    assignments = {
        name: F.coalesce(value, named(name)) for name, value in new_values.items()
    }
    if count_as:
        assignments[count_as] = sum(
            (v.isNotNull().cast("int") for v in new_values.values()), F.lit(0)
        )
    if not shared_columns:
        return table.withColumns(assignments)

    duplicate_error = F.raise_error(
        F.concat(F.lit("the update repeats "), F.to_json(F.struct(*keys)))
    )
    unique_row = F.when(F.count("*") == 1, F.first(F.struct(*value_exprs))).otherwise(
        duplicate_error
    )
    non_empty = updates.filter(F.coalesce(*value_exprs).isNotNull())
    joined = table.join(
        non_empty.groupBy(*keys).agg(unique_row.alias("_update")), list(keys), "left"
    )
    return joined.withColumns(assignments).drop("_update")


def union_tables(
    tables: Mapping[str, DataFrame], label_column: str = "source_table"
) -> DataFrame:
    """Union the tables by column name, labeling each row with the name of its source table."""
    labeled = [
        table.select(F.lit(name).alias(label_column), "*")
        for name, table in tables.items()
    ]
    return reduce(DataFrame.unionByName, labeled)


def melt(
    table: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    var_name: str,
    value_name: str,
) -> DataFrame:
    """Unpivot ``columns`` from wide to long format, keeping null values."""
    return table.unpivot(
        [*map(named, keys)], [*map(named, columns)], var_name, value_name
    )


def value_counts(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return the count ``n`` and rank ``place`` of each value per group, including null.

    Ties share a rank. Ranks are computed from a histogram of the counts, which avoids sorting the
    values: a group of N rows has at most sqrt(2N) distinct counts.
    """
    counts = materialize(df.groupBy(*keys, named(column)).agg(F.count("*").alias("n")))
    rank_window = Window.partitionBy(*keys).orderBy(F.desc("n"))
    ranks = (
        counts.groupBy(*keys, "n")
        .agg(F.count("*").alias("_tied"))
        .withColumn("place", F.sum("_tied").over(rank_window) - F.col("_tied") + 1)
    )
    return lookup(counts, ranks, [*keys, "n"], weight=F.col("_tied")).drop("_tied")
