"""DuckDB reference SQL for the matrix queries."""

_DENSE_MATRIX_CTE = """
WITH shapes AS (
    SELECT matrix_id, max(i) + 1 AS n_rows, max(j)::BIGINT + 1 AS n_cols
    FROM matrix_cells GROUP BY matrix_id
), dense AS (
    SELECT matrix_id, n_rows, n_cols, i, j, if(isfinite(v), v, 0) AS v
    FROM (SELECT *, unnest(range(n_cols))::INT AS j
          FROM (SELECT *, unnest(range(n_rows)) AS i FROM shapes))
    LEFT JOIN (SELECT DISTINCT * FROM matrix_cells) USING (matrix_id, i, j)
)"""

MATRIX_CHECKS = f"""{_DENSE_MATRIX_CTE}
SELECT matrix_id, n_rows, n_cols, avg(v) AS mean_value, sum(v) FILTER (i = j) AS diagonal_sum,
       n_cols - count(DISTINCT j) FILTER (v <> 0) AS n_zero_columns,
       n_zero_columns > 0 AS has_zero_column
FROM dense GROUP BY matrix_id, n_rows, n_cols
"""

MATRIX_PRODUCT = f"""{_DENSE_MATRIX_CTE}
SELECT a.matrix_id, a.i, b.j, sum(a.v * b.v) AS v
FROM dense AS a JOIN dense AS b ON a.matrix_id = b.matrix_id AND a.j = b.i
WHERE a.n_rows = a.n_cols GROUP BY ALL
"""

MATRIX_COLUMN_COVARIANCE = f"""{_DENSE_MATRIX_CTE}, centered AS (
    SELECT matrix_id, i, j, v - avg(v) OVER (PARTITION BY matrix_id, j) AS deviation FROM dense
)
SELECT matrix_id, a.j AS j1, b.j AS j2, avg(a.deviation * b.deviation) AS covariance
FROM centered AS a JOIN centered AS b USING (matrix_id, i) WHERE a.j <= b.j GROUP BY ALL
"""
