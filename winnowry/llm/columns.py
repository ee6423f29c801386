"""Helpers for passing input columns through an operator without name collisions."""

from pyspark.sql import Column, DataFrame


def alias_passthrough_columns(df: DataFrame, **working_cols: Column | str) -> DataFrame:
    """Rename the columns of ``df`` to positional aliases and append ``working_cols``."""
    return df.select("*", *working_cols.values()).toDF(
        *_passthrough_aliases(df), *working_cols
    )


def restore_passthrough_columns(
    input_df: DataFrame, aliased_df: DataFrame, *added_cols: str
) -> DataFrame:
    """Select the passthrough columns under their original names, followed by ``added_cols``.

    An added column replaces any input column of the same name, ignoring the input column's case.
    """
    alias_to_name = {
        alias: name
        for alias, name in zip(_passthrough_aliases(input_df), input_df.columns)
        if name.lower() not in added_cols
    }
    return aliased_df.select(*alias_to_name, *added_cols).toDF(
        *alias_to_name.values(), *added_cols
    )


def _passthrough_aliases(df: DataFrame) -> list[str]:
    return [f"_carried_{index}" for index in range(len(df.columns))]
