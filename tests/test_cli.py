"""Tests for the command-line interface."""

import shutil
from contextlib import nullcontext

import pytest

from tests.comparison import sorted_rows
from winnowry.cli import JOBS, build_parser, main
from winnowry.sources.tables import table_path


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr("winnowry.cli.get_session", lambda: nullcontext(spark))


def test_every_job_prints_help(capsys):
    for job in JOBS:
        with pytest.raises(SystemExit) as exc_info:
            build_parser().parse_args([job.__name__.replace("_", "-"), "--help"])
        assert exc_info.value.code == 0
        assert job.__doc__.split()[0] in capsys.readouterr().out


def test_index_and_search(spark, tmp_path, capsys):
    book_path, index_dir, hits_dir = (
        str(tmp_path / name) for name in ("1.txt", "index", "hits")
    )
    (tmp_path / "1.txt").write_text("Мир и кн. Андрей. Война и мир.", encoding="utf-8")
    main(["index-books", "--books", book_path, "--index-folder", index_dir, "--prose"])
    assert "n_sentences=2, n_terms=5" in capsys.readouterr().out
    search_args = [
        "search-index",
        "--index-folder",
        index_dir,
        "--searches",
        "андрей мир",
    ]
    main([*search_args, "--save-result", hits_dir])
    assert sorted_rows(spark.read.parquet(hits_dir)) == [("андрей мир", 0, 1, 1)]


@pytest.mark.parametrize(
    "command, table, column",
    [
        ("watch-books", "books", "idf"),
        ("watch-books --searches мир", "books", "clean_text"),
        ("watch-searches", "search_requests", "n_requests"),
        ("watch-answers --columns q1", "survey_choices", "answer"),
        ("watch-responses --freeform-inbox {inbox}", "survey_choices", "has_freeform"),
        ("watch-points", "series_points", "w1"),
        ("watch-samples", "audio_samples", "energy"),
        ("watch-replies", "puzzle_payloads", "n_valid"),
    ],
)
def test_watch_commands_process_input_directory(
    spark, odd_dir, tmp_path, command, table, column
):
    input_dir, output_dir, result_dir = (
        str(tmp_path / name) for name in ("inbox", "output", "result")
    )
    (tmp_path / "inbox").mkdir()
    shutil.copy(table_path(odd_dir, table), input_dir)
    path_args = [
        "--inbox",
        input_dir,
        "--output",
        output_dir,
        "--save-result",
        result_dir,
    ]
    main([arg.format(inbox=input_dir) for arg in command.split()] + path_args)
    assert sorted_rows(spark.read.parquet(result_dir), column)


def test_named_query(small_dir, capsys):
    main(["query", "--name", "matrix_checks", "--data-dir", small_dir])
    assert "has_zero_column" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="unknown query"):
        main(["query", "--name", "nothing", "--data-dir", small_dir])
