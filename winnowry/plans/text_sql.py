"""DuckDB reference SQL for the text queries."""

WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"


def strip_whitespace_sql(expr: str) -> str:
    """Return SQL that strips leading and trailing Unicode whitespace from ``expr``."""
    return f"regexp_replace({expr}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def _split_sentences_sql(table: str) -> str:
    return f"""
    SELECT book_id, unnest(parts) AS piece, generate_subscripts(parts, 1) AS piece_no
    FROM (SELECT book_id, regexp_split_to_array(body, '[.?!]') AS parts FROM {table})
"""


def _build_analysis_cte(raw_sentences_sql: str, stop_words_sql: str) -> str:
    return f"""
WITH pieces AS ({raw_sentences_sql}), words AS (
    SELECT book_id, piece_no, lower(unnest(runs)) AS term, generate_subscripts(runs, 1) AS word_no
    FROM (SELECT *, regexp_extract_all(piece, '[а-яА-ЯёЁa-zA-Z]+') AS runs FROM pieces)
), kept AS (
    SELECT * FROM words WHERE term NOT IN ({stop_words_sql})
), sentences AS (
    SELECT book_id, list(term ORDER BY word_no) AS tokens,
           row_number() OVER (ORDER BY book_id, piece_no) - 1 AS sent_id,
           (row_number() OVER (PARTITION BY book_id ORDER BY piece_no) - 1)::INT AS sent_no
    FROM kept GROUP BY book_id, piece_no
), postings AS (
    SELECT sent_id, book_id, sent_no, term, count(*) / n_tokens AS tf
    FROM (SELECT sent_id, book_id, sent_no, len(tokens) AS n_tokens, unnest(tokens) AS term
          FROM sentences)
    GROUP BY sent_id, book_id, sent_no, term, n_tokens
), weights AS (
    SELECT term, count(*) AS df, count(DISTINCT book_id) AS n_books,
           ln((SELECT count(*) FROM sentences) / (1 + count(*))) AS idf,
           ln((SELECT count(*) FROM sentences) / count(*)) AS idf_plain
    FROM postings GROUP BY term
), scores AS (
    SELECT sent_id, book_id, term, tf, idf, tf * idf AS tfidf
    FROM postings JOIN weights USING (term)
)"""


_STOP_WORDS = f"SELECT {strip_whitespace_sql('raw_line')} FROM stop_words"

ANALYZED_BOOKS_CTE = _build_analysis_cte(_split_sentences_sql("books"), _STOP_WORDS)

MATCHED_SENTENCES_CTE = f"""{ANALYZED_BOOKS_CTE}, matches AS (
    SELECT * FROM (VALUES ('война мир'), ('университет'), ('школа')) AS searches(search_text)
    JOIN sentences ON list_has_all(tokens, string_split(search_text, ' '))
)"""

REQUEST_HITS_CTE = f"""{ANALYZED_BOOKS_CTE}, wanted AS (
    SELECT *, count(*) OVER (PARTITION BY request_id) AS n_terms
    FROM (SELECT DISTINCT request_id, unnest(terms) AS term FROM search_requests)
), hits AS (
    SELECT request_id, sent_id, book_id, sum(tfidf) AS score
    FROM wanted JOIN scores USING (term)
    GROUP BY request_id, sent_id, book_id, n_terms HAVING count(*) = n_terms
), answers AS (
    SELECT request_id, count(sent_id) AS n_hits, count(DISTINCT book_id) AS n_books,
           min(sent_id) AS first_sent_id, max(sent_id) AS last_sent_id
    FROM (SELECT DISTINCT request_id FROM search_requests) LEFT JOIN hits USING (request_id)
    GROUP BY request_id
)"""

SCORED_BOOKS_CTE = f"""{ANALYZED_BOOKS_CTE}, book_scores AS (
    SELECT book_id, term,
           count(*) / sum(count(*)) OVER (PARTITION BY book_id)
           * ln((SELECT count(DISTINCT book_id) FROM kept)
                / (1 + count(*) OVER (PARTITION BY term))) AS score
    FROM kept GROUP BY book_id, term
)"""

READ_TEXT_CORPUS = r"""
SELECT book_id, text AS body, length(text) AS n_chars
FROM (SELECT book_id, regexp_replace(body, '\r\n?', chr(10), 'g') AS text FROM books)
WHERE text <> ''
"""

READ_STOP_WORDS = f"""
SELECT {strip_whitespace_sql("raw_line")} AS word, count(*) AS n_lines FROM stop_words GROUP BY word
"""

SPLIT_SENTENCES = f"""{ANALYZED_BOOKS_CTE}
SELECT book_id, (row_number() OVER (PARTITION BY book_id ORDER BY piece_no) - 1)::INT AS pos,
       {strip_whitespace_sql("piece")} AS sentence
FROM pieces WHERE sentence <> ''
"""

SEGMENT_SENTENCES = rf"""
WITH chunks AS (
    SELECT book_id, unnest(parts) AS chunk, generate_subscripts(parts, 1) AS chunk_no
    FROM (SELECT book_id, regexp_extract_all(body, '[^{WHITESPACE_PATTERN[1:-1]}]+{WHITESPACE_PATTERN}*') AS parts FROM books)
), neighbors AS (
    SELECT *, lag({strip_whitespace_sql("chunk")}, 1, '') OVER (PARTITION BY book_id ORDER BY chunk_no) AS prior
    FROM chunks
), placed AS (
    SELECT *, sum((
        regexp_matches(prior, '[.?!…][»")]*$')
        AND regexp_matches(chunk, '^[\p{{Lu}}«"(—]')
        AND NOT regexp_matches(prior, '(^|\PL)(\p{{Lu}}|(?i:г|гг|кн|ул|см|стр|т|е))\.$')
    )::INT) OVER (PARTITION BY book_id ORDER BY chunk_no)::INT AS pos
    FROM neighbors
)
SELECT book_id, pos, {strip_whitespace_sql("string_agg(chunk, '' ORDER BY chunk_no)")} AS sentence
FROM placed GROUP BY book_id, pos
"""

CLEAN_SENTENCES = f"""{ANALYZED_BOOKS_CTE}
SELECT sent_id, book_id, sent_no, tokens, array_to_string(tokens, ' ') AS clean_text FROM sentences
"""

CORPUS_SUMMARY = f"""{ANALYZED_BOOKS_CTE}
SELECT (SELECT count(*) FROM books) AS n_books,
       (SELECT count(*) FROM pieces WHERE {strip_whitespace_sql("piece")} <> '') AS n_pieces,
       (SELECT count(*) FROM sentences) AS n_sentences,
       (SELECT count(*) FROM kept) AS n_tokens,
       (SELECT count(DISTINCT term) FROM kept) AS n_terms
"""

LONGEST_SENTENCE = f"""{ANALYZED_BOOKS_CTE}
SELECT book_id, sent_no, len(tokens)::INT AS n_tokens, array_to_string(tokens, ' ') AS clean_text,
       row_number() OVER (ORDER BY len(tokens) DESC, sent_id) = 1 AS longest_overall
FROM sentences
QUALIFY row_number() OVER (PARTITION BY book_id ORDER BY len(tokens) DESC, sent_no) = 1
"""

BOOK_POSTING_LISTS = f"""{ANALYZED_BOOKS_CTE}
SELECT book_id, term, list(sent_no ORDER BY sent_no) AS sent_nos, count(*)::INT AS df
FROM postings GROUP BY book_id, term
"""

BOOK_INDEX_BUILD = f"{ANALYZED_BOOKS_CTE} SELECT term, sent_id, book_id FROM postings"

BOOK_INDEX_SEARCH = f"""{MATCHED_SENTENCES_CTE}
SELECT search_text, sent_id, book_id,
       row_number() OVER (PARTITION BY search_text ORDER BY sent_id) AS hit_no
FROM matches
"""

BOOK_INDEX_UPSERT = f"""{ANALYZED_BOOKS_CTE}, winners AS (
    SELECT file_name, book_id FROM books
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY received_at DESC, book_id DESC) = 1
)
SELECT file_name, term, sent_no, book_id FROM postings JOIN winners USING (book_id)
"""

TERM_FREQUENCY = f"{ANALYZED_BOOKS_CTE} SELECT book_id, sent_no, term, tf FROM postings"

INVERSE_DOC_FREQUENCY = (
    f"{ANALYZED_BOOKS_CTE} SELECT term, df, idf, idf_plain FROM weights"
)

LOWEST_IDF_TERMS = f"""{ANALYZED_BOOKS_CTE}
SELECT book_id, row_number() OVER (PARTITION BY book_id ORDER BY df DESC, term)::INT AS place,
       term, df, ln(n / (1 + df)) AS idf
FROM (SELECT book_id, term, count(*) AS df FROM postings GROUP BY book_id, term)
JOIN (SELECT book_id, count(*) AS n FROM sentences GROUP BY book_id) USING (book_id)
QUALIFY place <= 5
"""

BOOK_TFIDF_SCORES = (
    f"{ANALYZED_BOOKS_CTE} SELECT sent_id, term, tf, idf, tfidf FROM scores"
)

_SEGMENTS = (
    f"SELECT book_id, sentence AS piece, pos AS piece_no FROM ({SEGMENT_SENTENCES})"
)

SEGMENTED_TFIDF_SCORES = f"""{_build_analysis_cte(_SEGMENTS, _STOP_WORDS)}
SELECT sent_id, term, tf, idf, tfidf FROM scores
"""

TFIDF_LOOKUP = f"""{ANALYZED_BOOKS_CTE}
SELECT 'sentence' AS lookup, sent_id, term, tfidf FROM scores WHERE sent_id = 0
UNION ALL
SELECT 'term', sent_id, term, tfidf FROM scores WHERE term IN ('война', 'мир')
"""

_ANALYZED_DOCUMENTS_CTE = _build_analysis_cte(
    _split_sentences_sql("(SELECT doc_id AS book_id, text AS body FROM documents)"),
    "'the', 'of', 'and', 'to', 'in', 'a', 'de', 'la', 'der', 'en'",
)

DOCUMENT_SEARCH_WITH_SCORES = f"""{_ANALYZED_DOCUMENTS_CTE}
SELECT sent_id, term, book_id AS doc_id, tf, idf, tfidf FROM scores WHERE term IN ('re', 'on')
QUALIFY count(*) OVER (PARTITION BY sent_id) = 2
"""

BATCH_SEARCH_HITS = f"""{REQUEST_HITS_CTE}
SELECT request_id, n_hits, first_sent_id, last_sent_id FROM answers
"""

RANKED_SEARCH = f"""{REQUEST_HITS_CTE}
SELECT request_id,
       row_number() OVER (PARTITION BY request_id ORDER BY round(score, 9) DESC, sent_id)::INT
           AS place,
       sent_id, score
FROM hits QUALIFY place <= 10
"""

BOOK_KEYWORDS = f"""{SCORED_BOOKS_CTE}
SELECT book_id,
       row_number() OVER (PARTITION BY book_id ORDER BY round(score, 12) DESC, term)::INT AS place,
       term, score
FROM book_scores QUALIFY place <= 5
"""
