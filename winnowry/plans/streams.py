"""Queries that replay a table through a streaming job and return the job's stored output."""

from pyspark.sql import DataFrame, SparkSession

from winnowry.jobs.retrieval import parse_searches
from winnowry.plans.books import (
    BOOK_SEARCHES,
    load_book_analyzer,
    rename_to_book_columns,
    build_and_save_index,
)
from winnowry.sources.corpus import as_documents
from winnowry.streaming.audio import FrameEnergyJob
from winnowry.streaming.feeds import replay
from winnowry.streaming.puzzles import PuzzleIngestionJob
from winnowry.streaming.series import IncrementalRegressionJob
from winnowry.streaming.surveys import AnswerCountsJob, ResponseMergeJob
from winnowry.streaming.text import (
    DailySearchTermsJob,
    IncrementalIndexJob,
    SearchRequestJob,
    SavedSearchJob,
)
from winnowry.workspace import create_scratch_dir

# Columns for the questions that allow exactly one answer.
SINGLE_CHOICE_COLUMNS = ("q1", "q2", "q3", "q4", "q6")


def _folder(spark: SparkSession) -> str:
    return create_scratch_dir(spark, "stream")


def stream_index_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an index incrementally from a stream of books and return its term statistics."""
    job = IncrementalIndexJob(
        spark, _folder(spark), load_book_analyzer(spark, data_dir)
    )
    return rename_to_book_columns(
        job.run(as_documents(replay(spark, data_dir, "books")))
    )


def stream_standing_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sentences in a stream of books that match any of `BOOK_SEARCHES`."""
    analyzer = load_book_analyzer(spark, data_dir)
    job = SavedSearchJob(spark, _folder(spark), analyzer, parse_searches(BOOK_SEARCHES))
    return rename_to_book_columns(
        job.run(as_documents(replay(spark, data_dir, "books")))
    )


def stream_search_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matching sentences and books in a saved index for each streamed search request."""
    job = SearchRequestJob(spark, _folder(spark), build_and_save_index(spark, data_dir))
    results_df = rename_to_book_columns(
        job.run(replay(spark, data_dir, "search_requests"))
    )
    return results_df.select("request_id", "n_hits", "n_books")


def stream_daily_search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per day and search term from a log with late and duplicate rows."""
    return DailySearchTermsJob(spark, _folder(spark)).run(
        replay(spark, data_dir, "search_requests")
    )


def stream_answer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running counts of normalized answers over a stream of responses."""
    job = AnswerCountsJob(spark, _folder(spark), SINGLE_CHOICE_COLUMNS)
    return job.run(replay(spark, data_dir, "survey_choices"))


def stream_survey_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the choice and free-text streams into one table and return the shared columns."""
    choices_df = replay(spark, data_dir, "survey_choices")
    freeform_df = replay(spark, data_dir, "survey_freeform")
    shared_columns = [
        name for name in choices_df.columns if name in freeform_df.columns
    ]
    merged_df = ResponseMergeJob(spark, _folder(spark)).run(choices_df, freeform_df)
    return merged_df.select(*shared_columns, "has_freeform")


def stream_frame_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute audio frame energy from a stream with late, duplicate and missing samples."""
    return FrameEnergyJob(spark, _folder(spark)).run(
        replay(spark, data_dir, "audio_samples")
    )


def stream_regression_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each series' least-squares fit incrementally as measurements arrive."""
    return IncrementalRegressionJob(spark, _folder(spark)).run(
        replay(spark, data_dir, "series_points")
    )


def stream_puzzle_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate streamed puzzle payloads and return data quality counts by day and difficulty."""
    return PuzzleIngestionJob(spark, _folder(spark)).run(
        replay(spark, data_dir, "puzzle_payloads")
    )
