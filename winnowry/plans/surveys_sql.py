"""DuckDB reference SQL for the survey queries."""

from winnowry.plans.series_sql import REGRESSION_COEFFICIENT_EXPRS
from winnowry.plans.text_sql import strip_whitespace_sql

_SHARED_COLUMNS = ("q1_other_text", "q4_other_text", "q5_other_text")

COALESCED_COLUMN_EXPRS = ", ".join(
    f"coalesce(f.{name}, c.{name}) AS {name}" for name in _SHARED_COLUMNS
)


def nullify_missing_sql(table: str) -> str:
    """Return SQL that replaces missing-value markers in a survey table with null."""
    value_columns = "COLUMNS(* EXCLUDE (survey_id, row_no))"
    null_markers = "'', 'NA', 'N/A', 'n/a', 'None', 'null', 'NULL', 'nan', 'NaN'"
    return f"(SELECT survey_id, row_no, if({value_columns} IN ({null_markers}), NULL, {value_columns}) FROM {table})"


def count_answers_sql(table: str, column_pattern: str) -> str:
    """Return SQL that counts normalized answers in the columns matching ``column_pattern``."""
    return rf"""(
    SELECT survey_id, source_column, {strip_whitespace_sql("lower(cell)")} AS answer, count(*) AS n
    FROM (UNPIVOT {table} ON COLUMNS('{column_pattern}') INTO NAME source_column VALUE cell)
    WHERE row_no > 0 AND NOT regexp_matches(cell, '\p{{Nd}}') GROUP BY ALL
)"""


def _merged(choices: str, freeform: str) -> str:
    return f"""(
    SELECT c.* REPLACE ({COALESCED_COLUMN_EXPRS})
    FROM {choices} AS c LEFT JOIN {freeform} AS f USING (survey_id, row_no)
)"""


def _renumber_rows_sql(table: str) -> str:
    row_number_expr = "row_number() OVER (PARTITION BY survey_id ORDER BY row_no) - 1"
    return f"(SELECT * REPLACE ({row_number_expr} AS row_no) FROM {nullify_missing_sql(table)})"


def _add_iqr_fences_sql(table: str, partition_by: str = "survey_id") -> str:
    return f"""(
    SELECT *, p25 - 1.5 * (p75 - p25) AS lower_fence, p75 + 1.5 * (p75 - p25) AS upper_fence
    FROM (
        SELECT *, quantile_cont(duration, 0.25) OVER (PARTITION BY {partition_by}) AS p25,
                  quantile_cont(duration, 0.75) OVER (PARTITION BY {partition_by}) AS p75
        FROM (
            SELECT * REPLACE (
                CASE WHEN row_no > 0 AND regexp_full_match(duration, ' *[+-]?[0-9]{{1,18}} *')
                     THEN duration::BIGINT END AS duration)
            FROM {table}
        )
    )
)"""


def _filter_duration_outliers_sql(table: str) -> str:
    return f"""(
    SELECT * EXCLUDE (p25, p75, lower_fence, upper_fence) FROM {_add_iqr_fences_sql(table)}
    WHERE duration > 120 AND duration < upper_fence
)"""


_MERGED_RESPONSES = _merged(
    nullify_missing_sql("survey_choices"), nullify_missing_sql("survey_freeform")
)

_RESPONSES_BY_SOURCE = f"""(
    SELECT 'choices' AS source_table, survey_id, COLUMNS('other_text') FROM survey_choices
    UNION ALL SELECT 'freeform', survey_id, COLUMNS('other_text') FROM survey_freeform
    UNION ALL SELECT 'merged', survey_id, COLUMNS('other_text')
              FROM {_merged("survey_choices", "survey_freeform")}
)"""

SURVEY_CLEAN_RESPONSES = (
    f"SELECT * FROM {_filter_duration_outliers_sql(_MERGED_RESPONSES)}"
)

SURVEY_MERGE_RAW_EXPORTS = f"""
SELECT * RENAME (row_no AS record_no)
FROM {_merged(_renumber_rows_sql("survey_choices"), _renumber_rows_sql("survey_freeform"))}
"""

SURVEY_TOP_ANSWERS = f"""
SELECT survey_id,
       row_number() OVER (PARTITION BY survey_id ORDER BY n DESC, answer, source_column)::INT
           AS place,
       source_column, answer, n
FROM {count_answers_sql(_filter_duration_outliers_sql(_MERGED_RESPONSES), "^q1")} QUALIFY place <= 6
"""

SURVEY_CSV_ROUND_TRIP = f"SELECT * FROM {nullify_missing_sql('survey_freeform')}"

SURVEY_SHAPES = """
SELECT source_table, survey_id, count(*) AS n_rows, count(*) FILTER (row_no > 0) AS n_respondents,
       n_columns, 3 AS n_common_columns, count(*) FILTER (n_tables = 1) AS n_unmatched
FROM (
    SELECT *, count(*) OVER (PARTITION BY survey_id, row_no) AS n_tables
    FROM (SELECT 'choices' AS source_table, 12 AS n_columns, survey_id, row_no FROM survey_choices
          UNION ALL SELECT 'freeform', 4, survey_id, row_no FROM survey_freeform)
)
GROUP BY source_table, survey_id, n_columns
"""

SURVEY_COMMON_COLUMNS = f"""
SELECT survey_id, column_name,
       count(DISTINCT [cell]) FILTER (source_table = 'choices') AS n_choices,
       count(DISTINCT [cell]) FILTER (source_table = 'freeform') AS n_freeform,
       count(DISTINCT [cell]) FILTER (source_table = 'merged') AS n_merged
FROM {_RESPONSES_BY_SOURCE} UNPIVOT INCLUDE NULLS (cell FOR column_name IN ({", ".join(_SHARED_COLUMNS)}))
GROUP BY survey_id, column_name HAVING n_choices > 0
"""

SURVEY_OVERLAY_UPDATE = f"""
SELECT survey_id, row_no, {COALESCED_COLUMN_EXPRS},
       list_count([f.q1_other_text, f.q4_other_text, f.q5_other_text])::INT AS n_overwritten
FROM survey_choices AS c LEFT JOIN survey_freeform AS f USING (survey_id, row_no)
"""

SURVEY_QUESTION_DICTIONARY = f"""
SELECT survey_id, column_name, question
FROM {_MERGED_RESPONSES} UNPIVOT INCLUDE NULLS (question FOR column_name IN (COLUMNS('^(duration|q)')))
WHERE row_no = 0
"""

SURVEY_VALUE_COUNTS = f"""
SELECT source_table, q1_other_text AS answer, count(*) AS n,
       rank() OVER (PARTITION BY source_table ORDER BY count(*) DESC) AS place
FROM {_RESPONSES_BY_SOURCE} GROUP BY source_table, answer
"""

SURVEY_CLEANING_REPORT = f"""
SELECT survey_id, count(*) FILTER (row_no > 0) AS n_respondents,
       p25, p75, p75 - p25 AS iqr, lower_fence, upper_fence,
       count(*) FILTER (row_no > 0 AND duration IS NULL) AS n_invalid,
       count(*) FILTER (duration <= 120) AS n_too_fast,
       count(*) FILTER (duration > 120 AND duration >= upper_fence) AS n_too_slow,
       count(*) FILTER (duration > 120 AND duration < upper_fence) AS n_kept
FROM {_add_iqr_fences_sql("survey_choices")} GROUP BY ALL
"""

SURVEY_DURATION_BOX_STATS = f"""
SELECT survey_id, count(*) AS n, p25, median(duration) AS p50, p75,
       min(duration) FILTER (duration >= lower_fence) AS whisker_low,
       max(duration) FILTER (duration <= upper_fence) AS whisker_high,
       count(*) FILTER (duration NOT BETWEEN lower_fence AND upper_fence) AS n_outliers
FROM {_add_iqr_fences_sql("survey_choices")} WHERE duration IS NOT NULL GROUP BY ALL
"""

SURVEY_FILTER_OUTLIERS_BY_REGION = f"""
SELECT survey_id, row_no, {strip_whitespace_sql("lower(q3)")} AS region_name, duration
FROM {_add_iqr_fences_sql("survey_choices", strip_whitespace_sql("lower(q3)"))}
WHERE duration > lower_fence AND duration < upper_fence
"""

SURVEY_ANSWER_COUNTS = f"SELECT * FROM {count_answers_sql(_MERGED_RESPONSES, '^q')}"

SURVEY_TOP_ANSWERS_MERGED = f"""
SELECT left(source_column, 2) AS question,
       row_number() OVER (PARTITION BY question ORDER BY sum(n) DESC, answer)::INT AS place,
       answer, sum(n)::BIGINT AS n
FROM {count_answers_sql(_MERGED_RESPONSES, "^q")} GROUP BY question, answer QUALIFY place <= 6
"""

SURVEY_DURATION_REGRESSION = f"""
SELECT survey_id, count(*) AS n_kept, {REGRESSION_COEFFICIENT_EXPRS}
FROM (
    SELECT survey_id, duration AS y,
           list_count([q1, q2, q3, q4, q5_tool_1, q5_tool_2, q5_tool_3, q6]) AS x
    FROM {_filter_duration_outliers_sql(nullify_missing_sql("survey_choices"))}
)
GROUP BY survey_id
"""
