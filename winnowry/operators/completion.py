"""Solve 9x9 Sudoku puzzles.

Spark deduplicates the puzzles, filters out those with conflicting clues, repartitions the rest,
validates the results and joins them back to the replies. Each task solves a batch of boards with
vectorized operations. Only boards that need backtracking are searched individually, as an
exact-cover problem: bit ``9 * cell + digit - 1`` marks the digit as a candidate for the cell, and
each of the 324 constraints must end up with exactly one of its nine bits set.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from winnowry.functions import boards
from winnowry.functions.boards import BLOCK, CELLS, SIDE
from winnowry.operators.joins import lookup
from winnowry.operators.partitioning import repartition_by_keys
from winnowry.operators.puzzles import explode_board_cells, is_readable


def _build_constraint_masks() -> list[int]:
    masks = defaultdict(int)
    for option in range(CELLS * SIDE):
        cell, digit = divmod(option, SIDE)
        r, c = divmod(cell, SIDE)
        block = r // BLOCK, c // BLOCK
        for key in (
            ("cell", cell),
            ("row", r, digit),
            ("column", c, digit),
            ("block", block, digit),
        ):
            masks[key] |= 1 << option
    return list(masks.values())


_CONSTRAINTS = _build_constraint_masks()

# For each option, a bitmask of the options that remain valid after selecting it.
_COMPATIBLE = [
    ~reduce(or_, (mask for mask in _CONSTRAINTS if mask >> option & 1)) | 1 << option
    for option in range(CELLS * SIDE)
]


def _propagate_constraints(
    options: int, unmet: list[int], conflict_counts: Counter
) -> tuple[int, list[int]]:
    """Select forced options until a fixed point is reached. Return ``(0, [])`` on a conflict."""
    while True:
        before, still_unmet = options, []
        for constraint in unmet:
            remaining = options & constraint
            if not remaining:
                conflict_counts[constraint] += 1
                return 0, []
            if remaining.bit_count() == 1:
                options &= _COMPATIBLE[remaining.bit_length() - 1]
            else:
                still_unmet.append(constraint)
        unmet = still_unmet
        if options == before:
            return options, unmet


def _find_exact_cover(options: int, unmet: list[int], conflict_counts: Counter) -> int:
    """Return any exact cover within ``options`` as a bitmask, or 0 if none exists.

    Branches on constraints with few remaining options and many past conflicts (Boussemart et al.,
    2004). Using the option count alone lets one sparse puzzle in thousands stall its task.
    """
    options, unmet = _propagate_constraints(options, unmet, conflict_counts)
    if not unmet:
        return options
    remaining = options & min(
        unmet, key=lambda c: (options & c).bit_count() / (1 + conflict_counts.get(c, 0))
    )
    choice = remaining & -remaining
    cover = _find_exact_cover(
        options & _COMPATIBLE[choice.bit_length() - 1], unmet, conflict_counts
    )
    return cover or _find_exact_cover(options & ~choice, unmet, conflict_counts)


def find_min_completion(puzzle: str) -> str | None:
    """Return the lexicographically smallest 81-digit completion, or None if unsolvable."""
    options = (1 << CELLS * SIDE) - 1
    for cell, clue in enumerate(map(int, puzzle)):
        if clue:
            options &= _COMPATIBLE[SIDE * cell + clue - 1]
    conflict_counts = Counter()
    options, unmet = _propagate_constraints(options, _CONSTRAINTS, conflict_counts)
    best_cover = _find_exact_cover(options, unmet, conflict_counts)
    if not best_cover:
        return None

    digits = []
    for cell in range(CELLS):
        cell_mask = ((1 << SIDE) - 1) << SIDE * cell
        while lower_options := options & cell_mask & ((best_cover & cell_mask) - 1):
            cover = _find_exact_cover(
                options & ~cell_mask | lower_options, unmet, conflict_counts
            )
            if not cover:
                break
            best_cover = cover
        option = (best_cover & cell_mask).bit_length() - 1
        digits.append(str(option % SIDE + 1))
        if options & cell_mask != 1 << option:
            options, unmet = _propagate_constraints(
                options & _COMPATIBLE[option], unmet, conflict_counts
            )
    return "".join(digits)


_ALL_DIGITS = (1 << SIDE) - 1
_ROWS = np.arange(CELLS).reshape(SIDE, SIDE)
_GROUPS = np.vstack(
    [_ROWS, _ROWS.T, _ROWS.reshape([BLOCK] * 4).swapaxes(1, 2).reshape(SIDE, SIDE)]
)
_GROUPS_OF_CELL = (
    (np.argsort(_GROUPS, axis=None, kind="stable") // SIDE).reshape(CELLS, -1).T
)


def _apply_singles(options: np.ndarray) -> np.ndarray:
    """Apply naked and hidden singles in place and return a mask of boards without conflicts.

    ``options`` has one row per cell and one column per board, holding candidate digit bitmasks.
    """
    feasible = np.ones(options.shape[1], bool)
    active = np.arange(options.shape[1])
    while len(active):
        before = options.take(active, axis=1)
        is_fixed = before & (before - 1) == 0
        fixed = (before * is_fixed)[_GROUPS.T]
        used = np.bitwise_or.reduce(fixed)
        seen = np.zeros_like(used)
        repeated = np.zeros_like(used)
        for cells in before[_GROUPS.T]:
            repeated |= seen & cells
            seen |= cells
        remaining = before & ~(np.bitwise_or.reduce(used[_GROUPS_OF_CELL]) * ~is_fixed)
        hidden_singles = remaining & np.bitwise_or.reduce(
            (seen & ~repeated)[_GROUPS_OF_CELL]
        )
        options[:, active] = after = hidden_singles | remaining * (hidden_singles == 0)
        is_consistent = (seen == _ALL_DIGITS) & (
            used == fixed.sum(axis=0, dtype=used.dtype)
        )
        feasible[active] = is_consistent.all(axis=0) & after.all(axis=0)
        active = active[feasible[active] & (after != before).any(axis=0)]
    return feasible


def find_min_completions(puzzles: list[str]) -> list[str | None]:
    """Return the `find_min_completion` result for each puzzle in a batch.

    A vectorized greedy pass repeatedly assigns each board's first empty cell the lowest digit not
    ruled out by singles. A board solved this way has no smaller completion. Boards that reach a
    conflict fall back to backtracking search.
    """
    clues = np.frombuffer("".join(puzzles).encode(), np.uint8).reshape(
        -1, CELLS
    ).T - ord("0")
    options = np.where(clues > 0, 1 << clues.astype(np.int16) >> 1, _ALL_DIGITS).copy()
    solvable = _apply_singles(options)
    needs_search = np.zeros_like(solvable)
    active = np.flatnonzero(solvable)
    while len(active := active[(np.bitwise_count(options[:, active]) > 1).any(axis=0)]):
        trial, board = options.take(active, axis=1), np.arange(len(active))
        cell = (np.bitwise_count(trial) > 1).argmax(axis=0)
        trial[cell, board] = lowest = trial[cell, board] & -trial[cell, board]
        has_conflict = ~_apply_singles(trial)
        options[cell, active] ^= lowest
        alternatives = options.take(active[has_conflict], axis=1)
        needs_search[active[has_conflict]] = ~_apply_singles(alternatives)
        trial[:, has_conflict] = alternatives
        options[:, active] = trial
        active = active[~needs_search[active]]

    digits = (
        (np.bitwise_count(options - 1) + ord("1")).T.copy().view(f"S{CELLS}").ravel()
    )
    completions = np.where(solvable, digits.astype(str), None)
    completions[needs_search] = [
        find_min_completion(puzzles[board]) for board in np.flatnonzero(needs_search)
    ]
    return completions.tolist()


def _complete_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        completions = find_min_completions(batch["puzzle"].to_pylist())
        yield batch.append_column("completion", pa.array(completions, pa.string()))


def with_completions(parsed: DataFrame) -> DataFrame:
    """Return readable replies with their puzzle's smallest ``completion`` (null if unsolvable)."""
    readable = parsed.filter(is_readable())
    puzzle = F.col("puzzle")
    completion = F.col("completion")
    distinct = readable.groupBy("puzzle").agg(F.count("*").alias("n_replies"))
    candidates = repartition_by_keys(
        distinct.filter(~boards.has_duplicate_digit(puzzle)), F.xxhash64(puzzle)
    )
    solved = candidates.mapInArrow(
        _complete_batches, "puzzle string, n_replies long, completion string"
    )

    is_invalid = (
        (boards.count_filled(completion) < CELLS)
        | boards.has_duplicate_digit(completion)
        | ~boards.preserves_clues(puzzle, completion)
    )
    error = F.raise_error(F.concat(F.lit("invalid completion of "), puzzle))
    validated = solved.withColumn(
        "completion", F.when(is_invalid, error).otherwise(completion)
    )
    completed = lookup(
        readable, validated, ["puzzle"], "left", weight=F.col("n_replies")
    )
    return completed.drop("n_replies")


def check_solution_agreement(completed: DataFrame) -> DataFrame:
    """Compare each reply's completion with its supplied solution.

    Returns ``payload_id``, ``solvable``, ``n_equal`` (the matching cell count) and ``agrees``.
    """
    completion = F.col("completion")
    solution = F.col("solution")
    return completed.select(
        "payload_id",
        completion.isNotNull().alias("solvable"),
        boards.count_matching_cells(completion, solution).alias("n_equal"),
        (completion == solution).alias("agrees"),
    )


def find_mismatched_cells(completed: DataFrame) -> DataFrame:
    """Return cells whose ``computed`` digit differs from the supplied ``expected`` digit."""
    mismatched = completed.filter(F.col("completion") != F.col("solution"))
    board_pairs = mismatched.select("payload_id", "completion", "solution")
    cells = explode_board_cells(board_pairs, computed="completion", expected="solution")
    return cells.filter(F.col("computed") != F.col("expected"))
