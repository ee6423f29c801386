"""Test Sudoku solving and validation."""

import json
import random
import time

import pytest
from pyspark.sql import functions as F

from tests.comparison import sorted_rows, run_sql
from tests.odd_tables import SOLVED, write_tables
from winnowry.jobs.puzzles import validate_replies
from winnowry.operators.completion import find_min_completion, find_min_completions
from winnowry.operators.quality import compare_cells
from winnowry.plans import puzzles as queries
from winnowry.plans.puzzles_sql import VALIDATED_PAYLOADS_CTE
from winnowry.sources.tables import table_path
from winnowry.sources.versions import VersionedDirectory

PEERS = [
    [
        other
        for other in range(81)
        if other != cell
        and (
            other // 9 == cell // 9
            or other % 9 == cell % 9
            or (other // 27, other % 9 // 3) == (cell // 27, cell % 9 // 3)
        )
    ]
    for cell in range(81)
]


def has_conflict(board: str) -> bool:
    return any(
        board[cell] == board[peer] != "0" for cell in range(81) for peer in PEERS[cell]
    )


def solve_by_backtracking(board: str) -> str | None:
    """Solve the board by recursively trying digits in ascending order in the first empty cell."""
    cell = board.find("0")
    if cell < 0:
        return board
    candidates = sorted(set("123456789") - {board[peer] for peer in PEERS[cell]})
    attempts = (
        solve_by_backtracking(board[:cell] + digit + board[cell + 1 :])
        for digit in candidates
    )
    return next(filter(None, attempts), None)


def test_completions_match_naive_backtracking(spark, data_dir):
    sql = "SELECT payload_id, list(quoted[2:82] ORDER BY board) FROM boards GROUP BY payload_id"
    summaries, differences = [], []
    for row in run_sql(f"{VALIDATED_PAYLOADS_CTE} {sql}", data_dir).to_pylist():
        payload_id, (puzzle, solution) = row.values()
        completion = None if has_conflict(puzzle) else solve_by_backtracking(puzzle)
        mismatches = [
            (payload_id, *divmod(cell, 9), int(computed), int(expected))
            for cell, (computed, expected) in enumerate(zip(completion or "", solution))
            if computed != expected
        ]
        summary = (
            (True, 81 - len(mismatches), not mismatches)
            if completion
            else (False, None, None)
        )
        summaries.append((payload_id, *summary))
        differences += mismatches
    assert sorted_rows(queries.puzzle_solve_and_compare(spark, data_dir)) == sorted(
        summaries
    )
    assert sorted_rows(queries.puzzle_solution_differences(spark, data_dir)) == sorted(
        differences
    )


@pytest.mark.parametrize(
    "puzzle",
    [
        "000000000000003085001020000000507000004000100090000000500000073002010000000040009",
        "800000000003600000070090200050007000000045700000100030001000068008500010090000400",
    ],
)
def test_solves_puzzles_too_hard_for_naive_backtracking(puzzle):
    completion = find_min_completion(puzzle)
    assert "0" not in completion and not has_conflict(completion)
    assert all(clue in ("0", digit) for clue, digit in zip(puzzle, completion))


@pytest.mark.parametrize(
    "puzzle",
    [
        "000050000000000000093000000000000040000000020040701000000000050000030060000000030",
        "600000000007000000008000020000009036005000000000000080000000000100000000000028705",
    ],
)
def test_sparse_puzzles_finish_within_time_limit(puzzle):
    start_time = time.process_time()
    find_min_completion(puzzle)
    assert time.process_time() - start_time < 5


def test_detects_unsolvable_puzzle_without_clue_conflicts():
    puzzle = "000005080000601043000000000010500000000106000300000005530000061000000004000000000"
    assert not has_conflict(puzzle) and find_min_completion(puzzle) is None


def test_batch_solver_matches_single_board_solver():
    rng = random.Random(0)
    puzzles = [
        "".join(
            rng.choices([digit, "0", "5"], [clue_rate, 1 - clue_rate, 0.004])[0]
            for digit in SOLVED
        )
        for clue_rate in (0.1, 0.25, 0.4, 0.7, 1)
        for _ in range(40)
    ]
    expected = [find_min_completion(puzzle) for puzzle in puzzles]
    assert find_min_completions(puzzles) == expected and 10 < expected.count(None) < 100


def test_solves_typical_empty_and_nearly_empty_boards(spark, tmp_path):
    typical_puzzle = "".join(
        digit if cell * 7 % 5 < 2 else "0" for cell, digit in enumerate(SOLVED)
    )
    puzzles = [typical_puzzle, "0" * 81, "5" + "0" * 9 + "3" + "0" * 70]
    # The extra "seed" field exceeds the JSON parser's maximum number length.
    payloads = [
        {"puzzle": p, "solution": solve_by_backtracking(p), "seed": 10**1200}
        for p in puzzles
    ]
    rows = [
        (n, None, None, 200, json.dumps(payload)) for n, payload in enumerate(payloads)
    ]
    data_dir = write_tables(tmp_path, {"puzzle_payloads": rows})
    result = queries.puzzle_solve_and_compare(spark, data_dir)
    assert sorted_rows(result) == [(n, True, 81, True) for n in range(3)]


def test_unsolvable_puzzles_have_null_counts_without_ansi_mode(
    spark, odd_dir, set_conf
):
    set_conf("spark.sql.ansi.enabled", False)
    unsolvable = queries.puzzle_solve_and_compare(spark, odd_dir).filter(
        ~F.col("solvable")
    )
    assert sorted_rows(unsolvable) == [
        (payload_id, False, None, None) for payload_id in (4, 5, 7)
    ]


def test_validation_saves_valid_boards_and_quarantines_invalid_payloads(
    spark, odd_dir, tmp_path
):
    validate_replies(spark, table_path(odd_dir, "puzzle_payloads"), str(tmp_path))
    output_dir = VersionedDirectory(spark, str(tmp_path))
    assert sorted_rows(output_dir.read("boards"), "payload_id", "solution") == [
        (payload_id, SOLVED) for payload_id in (0, 1, 2, 17)
    ]
    assert dict(output_dir.read("quarantine").groupBy("outcome").count().collect()) == {
        "http_error": 2,
        "unreadable": 15,
        "clue_conflict": 2,
        "invalid_solution": 2,
        "mismatch": 5,
    }


def test_cells_missing_from_either_table_are_mismatches(spark):
    computed = spark.createDataFrame(
        [(1, 5), (2, 6), (3, None), (4, 1)], "cell int, v int"
    )
    expected = spark.createDataFrame(
        [(1, 5), (2, 7), (3, None), (5, 1)], "cell int, v int"
    )
    mismatches = compare_cells(computed, expected, ["cell"], "v").filter(
        ~F.col("equal")
    )
    assert sorted_rows(mismatches.drop("equal")) == [
        (2, 6, 7),
        (4, 1, None),
        (5, None, 1),
    ]
