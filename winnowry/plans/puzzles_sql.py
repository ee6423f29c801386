"""DuckDB reference SQL for the puzzle queries."""

VALIDATED_PAYLOADS_CTE = """
WITH replies AS (
    SELECT DISTINCT * FROM puzzle_payloads
), fields AS (
    SELECT payload_id, key AS board, arg_max(value, id)::VARCHAR AS quoted
    FROM replies, json_each(if(json_valid(payload), payload, '{}'))
    WHERE status_code = 200 AND key IN ('puzzle', 'solution') GROUP BY ALL
), boards AS (
    SELECT * FROM fields WHERE regexp_full_match(quoted, '"[0-9]{81}"')
    QUALIFY count(*) OVER (PARTITION BY payload_id) = 2
), cells AS (
    SELECT payload_id, board, p // 9 AS r, p % 9 AS c, 3 * (r // 3) + c // 3 AS b,
           quoted[p + 2]::INT AS digit
    FROM (SELECT *, unnest(range(81))::INT AS p FROM boards)
), flagged AS (
    SELECT *, count(*) OVER (PARTITION BY payload_id, board, digit, r) > 1 AS in_row,
              count(*) OVER (PARTITION BY payload_id, board, digit, c) > 1 AS in_column,
              count(*) OVER (PARTITION BY payload_id, board, digit, b) > 1 AS in_block,
              in_row OR in_column OR in_block AS repeats
    FROM cells
), pairs AS (
    SELECT payload_id, r, c, clue.digit AS puzzle_digit, answer.digit AS solution_digit,
           clue.repeats AND clue.digit > 0 AS clue_repeats, answer.repeats AS answer_repeats
    FROM flagged AS clue JOIN flagged AS answer USING (payload_id, r, c)
    WHERE clue.board = 'puzzle' AND answer.board = 'solution'
), checked AS (
    SELECT * FROM replies LEFT JOIN (
        SELECT payload_id, (count(*) FILTER (puzzle_digit > 0))::INT AS n_clues,
               bool_or(clue_repeats) AS clue_conflict, bool_or(answer_repeats) AS invalid_solution,
               bool_or(puzzle_digit NOT IN (0, solution_digit)) AS mismatch
        FROM pairs GROUP BY payload_id
    ) USING (payload_id)
)"""

PUZZLE_PAYLOAD_VALIDATION = f"""{VALIDATED_PAYLOADS_CTE}
SELECT payload_id,
       CASE WHEN status_code IS DISTINCT FROM 200 THEN 'http_error'
            WHEN n_clues IS NULL THEN 'unreadable'
            WHEN clue_conflict THEN 'clue_conflict'
            WHEN invalid_solution THEN 'invalid_solution'
            WHEN mismatch THEN 'mismatch'
            ELSE 'ok' END AS outcome,
       n_clues
FROM checked
"""

DECODE_PUZZLE_CELLS = f"""{VALIDATED_PAYLOADS_CTE}
SELECT payload_id, r, c, puzzle_digit, solution_digit FROM pairs
"""

PUZZLE_GROUP_UNIQUENESS = f"""{VALIDATED_PAYLOADS_CTE}, tested AS (
    SELECT payload_id, rule_name, group_no, count(DISTINCT digit) < 9 AS bad
    FROM (SELECT *, unnest(['row', 'column', 'block']) AS rule_name, unnest([r, c, b]) AS group_no
          FROM cells WHERE board = 'solution')
    GROUP BY ALL
)
SELECT payload_id, rule_name, (count(*) FILTER (bad))::INT AS n_bad_groups,
       min(group_no) FILTER (bad) AS first_bad_group,
       max(n_bad_groups) OVER (PARTITION BY payload_id) = 0 AS board_valid
FROM tested GROUP BY payload_id, rule_name
"""

PUZZLE_CELL_CONFLICTS = f"""{VALIDATED_PAYLOADS_CTE}
SELECT payload_id, board, r, c, digit, in_row, in_column, in_block
FROM flagged WHERE repeats AND digit > 0
"""

PUZZLE_CLUE_RECONCILIATION = f"""{VALIDATED_PAYLOADS_CTE}
SELECT payload_id,
       (count(*) FILTER (p > 0 AND p = s))::INT AS n_equal,
       (count(*) FILTER (p > 0 AND s > 0 AND p <> s))::INT AS n_different,
       (count(*) FILTER (p > 0 AND s = 0))::INT AS n_puzzle_only,
       (count(*) FILTER (p = 0 AND s > 0))::INT AS n_solution_only,
       (count(*) FILTER (p = 0 AND s = 0))::INT AS n_both_blank,
       n_different = 0 AND n_puzzle_only = 0 AS consistent
FROM (SELECT payload_id, puzzle_digit AS p, solution_digit AS s FROM pairs) GROUP BY payload_id
"""
