"""Quoting for column names that come from data, such as CSV headers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def named(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots, spaces or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")
