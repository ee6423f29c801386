"""Helpers for comparing Spark results with DuckDB results and hand-written expected rows."""

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from winnowry.sources.tables import SCHEMAS, table_path


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB against the standard tables in a data directory."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            path = Path(table_path(data_dir, table_name))
            if path.exists():
                parquet_path = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(parquet_path)).create_view(table_name)
        return connection.sql(sql).to_arrow_table()


def _schema_signature(table: pa.Table) -> list[tuple]:
    return [
        (
            field.name,
            [field.type.value_type] if pa.types.is_list(field.type) else field.type,
        )
        for field in table.schema
    ]


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order and floating-point rounding."""
    assert _schema_signature(actual) == _schema_signature(expected)
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if not pa.types.is_floating(field.type) and not pa.types.is_list(field.type)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in actual.schema:
        left = actual[field.name]
        right = expected[field.name]
        if pa.types.is_floating(field.type):
            assert left.is_null().equals(right.is_null()), field.name
            np.testing.assert_allclose(
                left, right, rtol=1e-7, atol=1e-7, err_msg=field.name
            )
        elif not left.equals(right):
            assert left.to_pylist() == right.to_pylist(), field.name


def sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a small DataFrame as a sorted list of tuples, with nulls first."""
    selected_df = df.select(*columns) if columns else df
    rows = [tuple(row) for row in selected_df.collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan of a DataFrame as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def sum_shuffle_metric(df: DataFrame, metric: str = "shuffleRecordsWritten") -> int:
    """Execute a DataFrame and sum a metric across its shuffle exchanges. AQE must be disabled."""
    df.collect()
    total = 0
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        assert node.nodeName() != "AdaptiveSparkPlan"
        if node.nodeName() == "Exchange":
            total += node.metrics().apply(metric).value()
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return total


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read all rows of a standard table without using Spark."""
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def to_pandas(df: DataFrame, *key_columns: str) -> pd.DataFrame:
    """Convert a DataFrame to pandas, sorted by ``key_columns``, which must form a unique key."""
    pdf = df.toArrow().to_pandas().sort_values(list(key_columns), ignore_index=True)
    assert not pdf.duplicated(list(key_columns)).any()
    return pdf
