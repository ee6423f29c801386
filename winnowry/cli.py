"""Command-line interface with one subcommand per job and options derived from its signature."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from types import UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from winnowry.functions.text import LETTERS, SENTENCE_MARK, sentence_end_pattern
from winnowry.jobs import (
    deliveries,
    numerics,
    pictures,
    puzzles,
    retrieval,
    speech,
    surveys,
    watching,
)
from winnowry.operators.sentences import Analyzer
from winnowry.plans.catalog import get_named_queries
from winnowry.session import get_session


def query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run a named query against a directory of standard tables."""
    queries = get_named_queries()
    if name not in queries:
        raise SystemExit(
            f"unknown query {name!r}; choose from {', '.join(sorted(queries))}"
        )
    return queries[name](spark, data_dir)


JOBS: tuple[Callable, ...] = (
    retrieval.index_books,
    retrieval.search_index,
    retrieval.search_books,
    retrieval.score_books,
    retrieval.model_topics,
    deliveries.update_index,
    surveys.clean_surveys,
    surveys.merge_exports,
    surveys.audit_durations,
    surveys.rank_answers,
    surveys.save_questions,
    surveys.store_responses,
    surveys.update_responses,
    numerics.fit_lines,
    numerics.check_matrices,
    speech.label_speech,
    speech.cut_pauses,
    puzzles.validate_replies,
    puzzles.extract_boards,
    puzzles.solve_puzzles,
    pictures.export_images,
    pictures.compress_images,
    pictures.restore_images,
    pictures.find_faces,
    pictures.annotate_images,
    pictures.overlay_faces,
    watching.watch_books,
    watching.watch_searches,
    watching.watch_answers,
    watching.watch_responses,
    watching.watch_points,
    watching.watch_samples,
    watching.watch_replies,
    query,
)


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    param_type = parameter.annotation
    if param_type is Analyzer:
        parser.add_argument(
            "--letters", default=LETTERS, help="character class of tokens"
        )
        parser.add_argument(
            "--prose", action="store_true", help="do not cut at abbreviations"
        )
        return
    options = {"required": parameter.default is parameter.empty}
    if not options["required"]:
        options |= {"default": parameter.default, "help": "default: %(default)s"}
    if get_origin(param_type) not in (None, UnionType):
        options["nargs"] = "+"
    param_type = (get_args(param_type) or [param_type])[0]
    options |= (
        {"action": argparse.BooleanOptionalAction}
        if param_type is bool
        else {"type": param_type}
    )
    parser.add_argument("--" + parameter.name.replace("_", "-"), **options)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="winnowry")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        docstring = inspect.getdoc(job)
        signature = inspect.signature(job)
        name = job.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        subparser.set_defaults(job=job)
        for parameter in list(signature.parameters.values())[1:]:
            _add_option(subparser, parameter)
        if signature.return_annotation is DataFrame:
            subparser.add_argument(
                "--save-result", metavar="PATH", help="new Parquet folder"
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job, then save its result or show the first rows."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    result_path = options.pop("save_result", None)
    if "letters" in options:
        sentence_end = sentence_end_pattern() if options.pop("prose") else SENTENCE_MARK
        options["rules"] = Analyzer(
            letters=options.pop("letters"), sentence_end=sentence_end
        )

    with get_session() as spark:
        result = job(spark, **options)
        if result_path:
            result.write.parquet(result_path)
        elif isinstance(result, DataFrame):
            result.show(truncate=60)
        elif result is not None:
            print(result)
