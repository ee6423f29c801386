"""Expressions for 9x9 Sudoku boards, encoded as row-major strings of 81 digits with 0 for blank."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from winnowry.functions.numbers import div

BLOCK = 3
SIDE = BLOCK * BLOCK
CELLS = SIDE * SIDE


def is_board(text: Column) -> Column:
    """Return whether a string is exactly 81 ASCII digits."""
    return text.rlike(rf"\A[0-9]{{{CELLS}}}\z")


def digit_at(board: Column, position: Column) -> Column:
    """Return the digit at a zero-based position."""
    return F.ascii(F.substring(board, position + 1, 1)) - ord("0")


def count_filled(board: Column) -> Column:
    """Count the non-blank cells."""
    return F.length(F.replace(board, F.lit("0")))


def board_groups() -> dict[str, Column]:
    """Return the row, column and block index of cell ``r, c``, keyed by constraint."""
    r, c = F.col("r"), F.col("c")
    return {
        "row": r,
        "column": c,
        "block": (BLOCK * div(r, BLOCK) + div(c, BLOCK)).cast("int"),
    }


def has_duplicate_digit(board: Column, count_blanks: bool = False) -> Column:
    """Check for a duplicate digit in any row, column or block without unpacking the board."""
    digit = "([0-9])" if count_blanks else "([1-9])"
    rows = F.regexp_replace(board, "(.{9})", "$1 ")
    blocks = F.regexp_replace(board, "(...)" * 9, "$1$4$7 $2$5$8 $3$6$9 ")
    in_row_or_block = F.concat(rows, blocks).rlike(rf"{digit}\d*?\1")
    in_column = board.rlike(rf"{digit}.{{8}}(?:.{{9}})*?\1")
    return in_row_or_block | in_column


def count_matching_cells(board: Column, other: Column) -> Column:
    """Count the non-blank cells that have the same digit on both boards."""
    matches = F.zip_with(
        F.split(board, ""), F.split(other, ""), lambda a, b: (a == b) & (a != "0")
    )
    return F.array_size(F.array_remove(matches, False))


def preserves_clues(puzzle: Column, solution: Column) -> Column:
    """Return whether every filled cell of the puzzle has the same digit in the solution."""
    return count_matching_cells(puzzle, solution) == count_filled(puzzle)
