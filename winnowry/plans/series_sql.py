"""DuckDB reference SQL for the series queries."""

REGRESSION_COEFFICIENT_EXPRS = """
    CASE WHEN max(x) > min(x) THEN regr_intercept(y, x) END AS w0,
    CASE WHEN max(x) > min(x) THEN regr_slope(y, x) END AS w1
"""

FITTED_SERIES_CTE = f"""
WITH points AS (
    SELECT DISTINCT *, coalesce(isfinite(x) AND isfinite(y), false) AS usable,
           ((point_id % 5 + 5) % 5)::INT AS fold
    FROM series_points
), fits AS (
    SELECT series_id, count(*) AS n_points, min(x) AS low, max(x) AS high, {REGRESSION_COEFFICIENT_EXPRS}
    FROM points WHERE usable GROUP BY series_id
)"""

SERIES_MOMENTS = f"""{FITTED_SERIES_CTE}
SELECT series_id, count(x) AS n_points, avg(x) AS mean_x, avg(y) AS mean_y,
       var_pop(x) AS var_x, var_pop(y) AS var_y, covar_pop(x, y) AS cov_xy
FROM (SELECT series_id, if(usable, x, NULL) AS x, if(usable, y, NULL) AS y FROM points)
GROUP BY series_id
"""

REGRESSION_FITTED_LINE = f"""{FITTED_SERIES_CTE}
SELECT series_id, step_no, n_points, w0, w1,
       low + step_no * (high - low) / 99 AS x, w1 * x + w0 AS y_pred
FROM (SELECT *, unnest(range(100))::INT AS step_no FROM fits WHERE w1 IS NOT NULL)
"""

REGRESSION_PREDICT = f"""{FITTED_SERIES_CTE}
SELECT point_id, series_id, usable, CASE WHEN isfinite(x) THEN w1 * x + w0 END AS y_pred
FROM points LEFT JOIN fits USING (series_id)
"""

REGRESSION_CROSS_VALIDATION = f"""{FITTED_SERIES_CTE}, trained AS (
    SELECT series_id, held_out AS fold, count(*) AS n_train, {REGRESSION_COEFFICIENT_EXPRS}
    FROM (SELECT *, unnest(range(5)) AS held_out FROM points WHERE usable) AS copies
    WHERE copies.fold <> held_out GROUP BY series_id, held_out
)
SELECT series_id, points.fold, coalesce(n_train, 0) AS n_train, count(*) AS n_test, w0, w1,
       sqrt(avg((y - w1 * x - w0) ** 2)) AS rmse
FROM points LEFT JOIN trained USING (series_id, fold) WHERE usable GROUP BY ALL
"""

REGRESSION_REFIT_WITHOUT_OUTLIERS = f"""{FITTED_SERIES_CTE}, residuals AS (
    SELECT series_id, x, y, y - w1 * x - w0 AS residual,
           quantile_cont(residual, 0.25) OVER (PARTITION BY series_id) AS p25,
           quantile_cont(residual, 0.75) OVER (PARTITION BY series_id) AS p75
    FROM points JOIN fits USING (series_id) WHERE usable AND w1 IS NOT NULL
), judged AS (
    SELECT *, residual BETWEEN p25 - 1.5 * (p75 - p25) - 1e-6
                           AND p75 + 1.5 * (p75 - p25) + 1e-6 AS kept
    FROM residuals
)
SELECT series_id, count(x) AS n_kept, count(*) - count(x) AS n_dropped, {REGRESSION_COEFFICIENT_EXPRS}
FROM (SELECT series_id, if(kept, x, NULL) AS x, y FROM judged) GROUP BY series_id
"""
