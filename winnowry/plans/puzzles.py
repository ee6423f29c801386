"""Queries on Sudoku API responses: decoding, validation and solving."""

from pyspark.sql import DataFrame, SparkSession

from winnowry.jobs.puzzles import extract_boards, solve_puzzles, validate_replies
from winnowry.operators import completion, puzzles
from winnowry.sources.tables import read_table, table_path
from winnowry.workspace import create_scratch_dir


def _load_parsed_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return puzzles.parse_replies(read_table(spark, data_dir, "puzzle_payloads"))


def _get_io_paths(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    return table_path(data_dir, "puzzle_payloads"), create_scratch_dir(spark, "puzzles")


def puzzle_payload_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save valid boards, quarantine the rest and return each payload's validation outcome."""
    return validate_replies(spark, *_get_io_paths(spark, data_dir))


def puzzle_solve_and_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Solve each puzzle from its clues and count the cells that match the supplied solution."""
    return solve_puzzles(spark, *_get_io_paths(spark, data_dir))


def puzzle_solution_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the cells where the computed solution differs from the supplied solution."""
    boards = extract_boards(spark, *_get_io_paths(spark, data_dir))
    return completion.find_mismatched_cells(completion.with_completions(boards))


def decode_puzzle_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine unparseable payloads and explode the rest into one row per board cell."""
    return puzzles.decode_cells(extract_boards(spark, *_get_io_paths(spark, data_dir)))


def puzzle_group_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every supplied solution has nine distinct digits in each row, column and block."""
    return puzzles.check_solution_uniqueness(_load_parsed_payloads(spark, data_dir))


def puzzle_cell_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every filled cell whose digit is duplicated in its row, column or block."""
    return puzzles.find_conflicting_cells(_load_parsed_payloads(spark, data_dir))


def puzzle_clue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each puzzle's clues with its supplied solution, cell by cell."""
    return puzzles.reconcile_clues(_load_parsed_payloads(spark, data_dir))
