"""Data-quality checks on cell tables: uniqueness within groups and reconciliation between tables.

``entity_keys`` lists the columns that identify the entity being validated, such as a board.
``rules`` maps each rule name to its grouping expression.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def check_group_uniqueness(
    cells: DataFrame,
    entity_keys: Sequence[str],
    rules: Mapping[str, Column],
    value_col: str,
    n_expected: int,
) -> DataFrame:
    """Count the groups without exactly ``n_expected`` distinct values, per entity and rule.

    Returns ``rule_name, n_bad_groups, first_bad_group`` and whether the entity is ``valid`` under
    all rules. To also enforce a value domain, replace out-of-domain values with null first.
    """
    rule_groups = [
        F.struct(F.lit(name).alias("rule_name"), key.alias("group"))
        for name, key in rules.items()
    ]
    is_invalid = F.col("n_values") != n_expected
    return (
        cells.select(*entity_keys, value_col, F.inline(F.array(*rule_groups)))
        .groupBy(*entity_keys, "rule_name", "group")
        .agg(F.count_distinct(value_col).alias("n_values"))
        .groupBy(*entity_keys, "rule_name")
        .agg(
            F.count_if(is_invalid).cast("int").alias("n_bad_groups"),
            F.min(F.when(is_invalid, F.col("group"))).alias("first_bad_group"),
        )
        .withColumn(
            "valid", F.max("n_bad_groups").over(Window.partitionBy(*entity_keys)) == 0
        )
    )


def find_cell_conflicts(
    cells: DataFrame,
    entity_keys: Sequence[str],
    rules: Mapping[str, Column],
    value_col: str,
    blank: object = None,
) -> DataFrame:
    """Return cells whose value is duplicated within a group, with an ``in_<rule>`` flag per rule.

    Null and ``blank`` values never conflict. Assumes small groups, such as those of a board.
    """
    filled = cells.filter(
        F.col(value_col).isNotNull() & ~F.col(value_col).eqNullSafe(blank)
    )
    flags = {
        f"in_{name}": F.count("*").over(
            Window.partitionBy(*entity_keys, value_col, group)
        )
        > 1
        for name, group in rules.items()
    }
    return filled.withColumns(flags).filter(F.array_contains(F.array(*flags), True))


def compare_cells(
    computed: DataFrame, expected: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compare two cell tables with a full outer join on ``keys``.

    Returns the keys and ``computed, expected, equal``. Missing cells are null.
    """
    left = computed.select(*keys, F.col(value_col).alias("computed"))
    right = expected.select(*keys, F.col(value_col).alias("expected"))
    joined = left.join(right, list(keys), "full")
    return joined.withColumn("equal", F.col("computed").eqNullSafe(F.col("expected")))
