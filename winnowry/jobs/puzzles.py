"""Validate fetched puzzle replies and solve the puzzles.

``replies`` is the path to a Parquet table of reply payloads.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from winnowry.functions.boards import count_filled
from winnowry.operators.completion import check_solution_agreement, with_completions
from winnowry.operators.puzzles import BOARDS, is_readable, outcome, parse_replies
from winnowry.sources.tables import read_parquet_with_schema
from winnowry.sources.versions import VersionedDirectory
from winnowry.workspace import materialize


def _load_parsed_replies(spark: SparkSession, replies: str) -> DataFrame:
    return parse_replies(read_parquet_with_schema(spark, replies, "puzzle_payloads"))


def validate_replies(spark: SparkSession, replies: str, output: str) -> DataFrame:
    """Validate replies, writing valid ones to ``boards`` and the rest to ``quarantine``."""
    result_columns = {"outcome": outcome(), "n_clues": count_filled(F.col("puzzle"))}
    results_df = materialize(
        _load_parsed_replies(spark, replies).withColumns(result_columns)
    )
    is_valid = F.col("outcome") == "ok"
    published = VersionedDirectory(spark, output).publish_tables(
        boards=results_df.filter(is_valid).drop("payload"),
        quarantine=results_df.filter(~is_valid),
    )
    valid_df, invalid_df = (
        df.select("payload_id", *result_columns) for df in published.values()
    )
    return valid_df.unionByName(invalid_df)


def extract_boards(spark: SparkSession, replies: str, output: str) -> DataFrame:
    """Write the parsed ``boards`` and route malformed replies to ``unreadable``."""
    parsed = materialize(_load_parsed_replies(spark, replies))
    return VersionedDirectory(spark, output).publish_tables(
        boards=parsed.filter(is_readable()).select("payload_id", *BOARDS),
        unreadable=parsed.filter(~is_readable()).drop(*BOARDS),
    )["boards"]


def solve_puzzles(spark: SparkSession, replies: str, output: str) -> DataFrame:
    """Solve each parseable puzzle and compare the result with the supplied solution."""
    return check_solution_agreement(
        with_completions(extract_boards(spark, replies, output))
    )
