"""DuckDB reference SQL for the grid queries."""

_NEIGHBORHOODS_CTE = """
WITH cells AS (
    SELECT DISTINCT *, max(r) OVER grid + 1 AS height, max(c) OVER grid + 1 AS width
    FROM grid_cells WINDOW grid AS (PARTITION BY grid_id)
), reached AS (
    SELECT *, (r - (k // 3 - 1) + height) % height AS from_r,
              (c - (k % 3 - 1) + width) % width AS from_c
    FROM (SELECT *, unnest(range(9)) AS k FROM cells)
), sums AS (
    SELECT own.grid_id, own.r, own.c, coalesce(own.v = 1, false)::INT AS v_before,
           (count(*) FILTER (other.v = 1 AND k <> 4))::INT AS n_neighbors,
           (count(*) FILTER (other.v = 1 AND k IN (1, 5, 6)))::INT AS n_masked
    FROM reached AS own
    LEFT JOIN cells AS other
           ON other.grid_id = own.grid_id AND other.r = from_r AND other.c = from_c
    GROUP BY ALL
)"""

GRID_CYCLIC_SHIFT = f"""{_NEIGHBORHOODS_CTE}
SELECT grid_id, (r + 1) % height AS r, (c - 1 + width) % width AS c, v FROM cells
"""

GRID_NEIGHBOR_SUMS = (
    f"{_NEIGHBORHOODS_CTE} SELECT grid_id, r, c, n_neighbors, n_masked FROM sums"
)

GRID_NEIGHBOR_RULE = f"""{_NEIGHBORHOODS_CTE}
SELECT grid_id, r, c, v_before,
       (n_neighbors = 3 OR (v_before = 1 AND n_neighbors = 2))::INT AS v_after
FROM sums
"""
