"""Run streaming jobs on the Parquet files that arrive in the ``inbox`` directory.

With a trigger ``interval`` such as ``"1 minute"``, a job runs until stopped. Without one, it
processes the available new files and returns its stored result, which suits scheduled runs.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from winnowry.jobs.retrieval import parse_searches
from winnowry.sources.corpus import as_documents, load_analyzer
from winnowry.streaming.audio import FrameEnergyJob
from winnowry.streaming.feeds import read_parquet_stream
from winnowry.streaming.puzzles import PuzzleIngestionJob
from winnowry.streaming.series import IncrementalRegressionJob
from winnowry.streaming.surveys import AnswerCountsJob, ResponseMergeJob
from winnowry.streaming.text import (
    DailySearchTermsJob,
    IncrementalIndexJob,
    SearchRequestJob,
    SavedSearchJob,
)


def watch_books(
    spark: SparkSession,
    inbox: str,
    output: str,
    stop_list: str | None = None,
    searches: Sequence[str] = (),
    interval: str | None = None,
) -> DataFrame:
    """Index incoming books or, if searches are given, store the matching sentences."""
    analyzer = load_analyzer(spark, stop_list)
    if searches:
        job = SavedSearchJob(spark, output, analyzer, parse_searches(searches))
    else:
        job = IncrementalIndexJob(spark, output, analyzer)
    return job.run(
        as_documents(read_parquet_stream(spark, inbox, "books")), interval=interval
    )


def watch_searches(
    spark: SparkSession,
    inbox: str,
    output: str,
    index_folder: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Count incoming search terms per day or, if an index is given, run the searches against it."""
    if index_folder:
        job = SearchRequestJob(spark, output, index_folder)
    else:
        job = DailySearchTermsJob(spark, output)
    return job.run(
        read_parquet_stream(spark, inbox, "search_requests"), interval=interval
    )


def watch_answers(
    spark: SparkSession,
    inbox: str,
    output: str,
    columns: Sequence[str],
    interval: str | None = None,
) -> DataFrame:
    """Count the answers in the given columns of incoming responses."""
    responses = read_parquet_stream(spark, inbox, "survey_choices")
    return AnswerCountsJob(spark, output, columns).run(responses, interval=interval)


def watch_responses(
    spark: SparkSession,
    inbox: str,
    freeform_inbox: str,
    output: str,
    interval: str | None = None,
) -> DataFrame:
    """Merge the multiple-choice and free-text response streams into one stored table."""
    choices = read_parquet_stream(spark, inbox, "survey_choices")
    freeform = read_parquet_stream(spark, freeform_inbox, "survey_freeform")
    return ResponseMergeJob(spark, output).run(choices, freeform, interval=interval)


def watch_points(
    spark: SparkSession, inbox: str, output: str, interval: str | None = None
) -> DataFrame:
    """Incrementally update the least-squares fit of each series as points arrive."""
    points = read_parquet_stream(spark, inbox, "series_points")
    return IncrementalRegressionJob(spark, output).run(points, interval=interval)


def watch_samples(
    spark: SparkSession, inbox: str, output: str, interval: str | None = None
) -> DataFrame:
    """Store the energy of each audio frame once all its samples have arrived."""
    samples = read_parquet_stream(spark, inbox, "audio_samples")
    return FrameEnergyJob(spark, output).run(samples, interval=interval)


def watch_replies(
    spark: SparkSession, inbox: str, output: str, interval: str | None = None
) -> DataFrame:
    """Validate incoming puzzle replies, quarantine invalid ones and count the outcomes per day."""
    replies = read_parquet_stream(spark, inbox, "puzzle_payloads")
    return PuzzleIngestionJob(spark, output).run(replies, interval=interval)
