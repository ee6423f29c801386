"""Test that streaming jobs are independent of arrival order and recover from failures."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import odd_tables
from tests.comparison import assert_same_table, sorted_rows, run_sql
from winnowry import filesystem
from winnowry.jobs.retrieval import parse_searches
from winnowry.plans import streams_sql
from winnowry.plans.books import (
    BOOK_SEARCHES,
    load_book_analyzer,
    rename_to_book_columns,
    build_and_save_index,
)
from winnowry.plans.streams import SINGLE_CHOICE_COLUMNS
from winnowry.plans.text_sql import ANALYZED_BOOKS_CTE
from winnowry.sources.corpus import as_documents
from winnowry.streaming.audio import FrameEnergyJob
from winnowry.streaming.feeds import replay, read_parquet_stream
from winnowry.streaming.puzzles import PuzzleIngestionJob
from winnowry.streaming.series import IncrementalRegressionJob
from winnowry.streaming.surveys import AnswerCountsJob, ResponseMergeJob
from winnowry.streaming.text import (
    DailySearchTermsJob,
    IncrementalIndexJob,
    SearchRequestJob,
    SavedSearchJob,
)


@pytest.fixture
def survives(spark, odd_dir, tmp_path, monkeypatch):
    """Return a function that checks a job against its reference SQL after crash recovery.

    Edge-case rows arrive in random order in two batches. The job crashes after the commit
    of the first batch and before the commit of the second.
    """
    commit = filesystem.touch

    def crash_before_commit(spark, marker):
        if "/output/" in marker:
            raise OSError("made-up crash")
        commit(spark, marker)

    def crash_after_commit(spark, marker):
        commit(spark, marker)
        if "/output/" in marker:
            raise OSError("made-up crash")

    def write_input_batch(table: str, batch_index: int) -> None:
        rows = getattr(odd_tables, table)()
        random.Random(table).shuffle(rows)
        (tmp_path / table).mkdir(exist_ok=True)
        batch = odd_tables.to_arrow(table, rows[batch_index::2])
        pq.write_table(batch, tmp_path / table / f"{batch_index}.parquet")

    def assert_recovers(job_cls, job_args: list, tables: list[str], sql: str):
        def run_job():
            streams = [
                read_parquet_stream(spark, str(tmp_path / table), table)
                for table in tables
            ]
            job = job_cls(spark, str(tmp_path / "job"), *job_args)
            job.run(*(map(as_documents, streams) if tables == ["books"] else streams))
            return job

        for batch_index, crash in enumerate([crash_after_commit, crash_before_commit]):
            for table in tables:
                write_input_batch(table, batch_index)
            monkeypatch.setattr(filesystem, "touch", crash)
            with pytest.raises(StreamingQueryException, match="made-up crash"):
                run_job()
        monkeypatch.undo()
        job, expected = run_job(), run_sql(sql, odd_dir)
        assert_same_table(
            rename_to_book_columns(job.result())
            .select(expected.column_names)
            .toArrow(),
            expected,
        )
        return job

    return assert_recovers


def test_incremental_index(spark, odd_dir, survives):
    job_args = [load_book_analyzer(spark, odd_dir)]
    job = survives(
        IncrementalIndexJob, job_args, ["books"], streams_sql.STREAM_INDEX_BUILD
    )
    postings = run_sql(
        f"{ANALYZED_BOOKS_CTE} SELECT term, book_id, sent_no FROM postings", odd_dir
    )
    assert_same_table(rename_to_book_columns(job.postings()).toArrow(), postings)


def test_saved_searches(spark, odd_dir, survives):
    job_args = [load_book_analyzer(spark, odd_dir), parse_searches(BOOK_SEARCHES)]
    survives(SavedSearchJob, job_args, ["books"], streams_sql.STREAM_STANDING_SEARCHES)


def test_search_requests(spark, odd_dir, survives):
    job_args = [build_and_save_index(spark, odd_dir)]
    survives(
        SearchRequestJob,
        job_args,
        ["search_requests"],
        streams_sql.STREAM_SEARCH_ANSWERS,
    )


def test_daily_search_terms(survives):
    survives(
        DailySearchTermsJob,
        [],
        ["search_requests"],
        streams_sql.STREAM_DAILY_SEARCH_TERMS,
    )


def test_answer_counts(survives):
    job_args = [SINGLE_CHOICE_COLUMNS]
    survives(
        AnswerCountsJob, job_args, ["survey_choices"], streams_sql.STREAM_ANSWER_COUNTS
    )


def test_response_merge_preserves_all_choice_columns(survives):
    tables = ["survey_choices", "survey_freeform"]
    job = survives(ResponseMergeJob, [], tables, streams_sql.STREAM_SURVEY_OVERLAY)
    stored = sorted_rows(job.result(), "survey_id", "row_no", "duration")
    assert stored == sorted(row[:3] for row in odd_tables.survey_choices())


def test_response_merge_is_stateless(spark, odd_dir, tmp_path):
    streams = (
        replay(spark, odd_dir, table) for table in ("survey_choices", "survey_freeform")
    )
    job = ResponseMergeJob(spark, str(tmp_path))
    query = job.start(*streams)
    query.awaitTermination()
    assert not any(progress.stateOperators for progress in query.recentProgress)
    before_compaction = sorted_rows(job.result())
    job.output.compact()
    assert sorted_rows(job.result()) == before_compaction


def test_frame_energy(state_on_disk, survives):
    survives(FrameEnergyJob, [], ["audio_samples"], streams_sql.STREAM_FRAME_ENERGY)


def test_incremental_regression(state_on_disk, survives):
    survives(
        IncrementalRegressionJob,
        [],
        ["series_points"],
        streams_sql.STREAM_REGRESSION_WEIGHTS,
    )


def test_puzzle_ingestion_stores_each_payload_exactly_once(survives):
    job = survives(
        PuzzleIngestionJob, [], ["puzzle_payloads"], streams_sql.STREAM_PUZZLE_INTAKE
    )
    stored = sorted_rows(job.valid(), "payload_id") + sorted_rows(
        job.quarantine(), "payload_id"
    )
    assert sorted(stored) == sorted({row[:1] for row in odd_tables.puzzle_payloads()})
    reasons = {reason for (reason,) in sorted_rows(job.quarantine(), "reason")}
    assert reasons == {"http_error", "unreadable", "invalid_solution"}


def test_replay_splits_table_into_micro_batches(spark, small_dir, tmp_path):
    query = IncrementalRegressionJob(spark, str(tmp_path)).start(
        replay(spark, small_dir, "series_points")
    )
    query.awaitTermination()
    assert sum(progress.numInputRows > 0 for progress in query.recentProgress) == 3


def test_running_job_updates_result_after_each_input_file(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    job = IncrementalRegressionJob(spark, str(tmp_path / "job"))
    query = job.start(
        read_parquet_stream(spark, str(input_dir), "series_points"),
        interval="100 milliseconds",
    )
    try:
        for point, expected in [
            ((0, 7, 0, 1), (7, 1, None, None)),
            ((1, 7, 1, 3), (7, 2, 1, 2)),
        ]:
            pq.write_table(
                odd_tables.to_arrow("series_points", [point]), tmp_path / "draft"
            )
            (tmp_path / "draft").rename(input_dir / f"{point[0]}.parquet")
            # The first call may return based on a listing that started before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            assert sorted_rows(job.result()) == [expected]
    finally:
        query.stop()
