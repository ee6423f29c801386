"""DuckDB reference SQL for the final results of the streaming queries."""

from winnowry.plans.audio_sql import FRAME_ENERGY
from winnowry.plans.puzzles_sql import VALIDATED_PAYLOADS_CTE
from winnowry.plans.series_sql import FITTED_SERIES_CTE
from winnowry.plans.surveys_sql import (
    COALESCED_COLUMN_EXPRS,
    count_answers_sql,
    nullify_missing_sql,
)
from winnowry.plans.text_sql import (
    ANALYZED_BOOKS_CTE,
    MATCHED_SENTENCES_CTE,
    REQUEST_HITS_CTE,
)

STREAM_INDEX_BUILD = f"{ANALYZED_BOOKS_CTE} SELECT term, df, n_books, idf FROM weights"

STREAM_STANDING_SEARCHES = f"""{MATCHED_SENTENCES_CTE}
SELECT search_text, book_id, sent_no, array_to_string(tokens, ' ') AS clean_text FROM matches
"""

STREAM_SEARCH_ANSWERS = (
    f"{REQUEST_HITS_CTE} SELECT request_id, n_hits, n_books FROM answers"
)

STREAM_DAILY_SEARCH_TERMS = """
SELECT make_timestamp(epoch_us(requested_at))::DATE AS request_date, term,
       count(DISTINCT request_id) AS n_requests
FROM (SELECT *, unnest(terms) AS term FROM search_requests) WHERE term IS NOT NULL GROUP BY ALL
"""

STREAM_ANSWER_COUNTS = f"""
SELECT * FROM {count_answers_sql(nullify_missing_sql("survey_choices"), "^q[0-9]$")}
"""

STREAM_SURVEY_OVERLAY = f"""
SELECT survey_id, row_no, {COALESCED_COLUMN_EXPRS}, f.row_no IS NOT NULL AS has_freeform
FROM survey_choices AS c LEFT JOIN survey_freeform AS f USING (survey_id, row_no)
"""

STREAM_FRAME_ENERGY = FRAME_ENERGY

STREAM_REGRESSION_WEIGHTS = (
    f"{FITTED_SERIES_CTE} SELECT series_id, n_points, w0, w1 FROM fits"
)

STREAM_PUZZLE_INTAKE = f"""{VALIDATED_PAYLOADS_CTE}
SELECT make_timestamp(epoch_us(fetched_at))::DATE AS fetch_date,
       coalesce(difficulty, 'unknown') AS difficulty, count(*) AS n_payloads,
       count(n_clues) AS n_readable, count(*) FILTER (NOT invalid_solution) AS n_valid
FROM checked GROUP BY ALL
"""
