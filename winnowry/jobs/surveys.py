"""Clean surveys, rank their answers and update stored response tables.

``choices`` and ``freeform`` are paths to Parquet tables or CSV files with a header row.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from winnowry.operators import survey
from winnowry.operators.survey import DURATION_COLUMN, KEYS, MIN_DURATION_SECONDS
from winnowry.operators.tabular import require_unique_keys, update_from, value_columns
from winnowry.sources.survey_files import (
    load_survey,
    read_flat_questions,
    read_question_json,
    read_survey_csv,
    read_survey_exports,
    write_flat_questions,
    write_question_json,
    write_survey_csv,
)
from winnowry.sources.versions import VersionedDirectory
from winnowry.workspace import materialize


def _load_responses(spark: SparkSession, choices: str, freeform: str) -> DataFrame:
    return survey.merge_responses(
        load_survey(spark, choices), load_survey(spark, freeform)
    )


def clean_surveys(
    spark: SparkSession,
    choices: str,
    freeform: str,
    output: str,
    duration: str = DURATION_COLUMN,
    floor: float = MIN_DURATION_SECONDS,
    strict: bool = False,
) -> DataFrame:
    """Merge both survey files, filter out completion time outliers and save the result.

    The new version of ``output`` contains ``responses`` and ``invalid_durations`` as CSV and
    ``questions`` as JSON. Returns the responses read back from the output.
    """
    responses = materialize(_load_responses(spark, choices, freeform))
    cleaned_df = survey.filter_duration_outliers(responses, duration, floor, strict)
    with VersionedDirectory(spark, output).publish() as path:
        write_survey_csv(cleaned_df, f"{path}/responses")
        write_survey_csv(
            survey.invalid_durations(responses, duration), f"{path}/invalid_durations"
        )
        write_question_json(
            survey.build_question_dictionary(responses), f"{path}/questions"
        )
    return read_survey_csv(spark, f"{path}/responses", cleaned_df.schema)


def merge_exports(
    spark: SparkSession,
    choices: str,
    freeform: str,
    output: str,
    choice_columns: Sequence[str] = (),
    freeform_columns: Sequence[str] = (),
) -> DataFrame:
    """Merge two directories of raw exports by row position, since the records have no IDs.

    The new version of ``output`` contains ``responses`` as CSV and one flat JSON file per survey in
    ``questions``. Column names, if given, must match every file's header. Returns all records read
    back from the output.
    """

    def read_exports(folder: str, columns: Sequence[str]) -> DataFrame:
        schema = StructType([StructField(name, StringType()) for name in columns])
        return read_survey_exports(spark, folder, schema or None)

    exports = read_exports(choices, choice_columns), read_exports(
        freeform, freeform_columns
    )
    merged = materialize(survey.merge_responses(*exports))
    with VersionedDirectory(spark, output).publish() as path:
        write_survey_csv(survey.drop_label_row(merged), f"{path}/responses")
        write_flat_questions(
            survey.build_question_dictionary(merged), f"{path}/questions"
        )
    question_texts = (F.col("questions")[name] for name in value_columns(merged, KEYS))
    questions = read_flat_questions(spark, f"{path}/questions")
    labels = questions.select("survey_id", F.lit(0), *question_texts)
    return read_survey_csv(spark, f"{path}/responses", merged.schema).union(labels)


def audit_durations(
    spark: SparkSession,
    choices: str,
    output: str,
    duration: str = DURATION_COLUMN,
    floor: float = MIN_DURATION_SECONDS,
    strict: bool = False,
) -> DataFrame:
    """Report what cleaning would remove, and save the ``invalid_durations`` with their raw text."""
    responses = load_survey(spark, choices, missing_marks=())
    return VersionedDirectory(spark, output).publish_tables(
        report=survey.build_cleaning_report(responses, duration, floor, strict),
        invalid_durations=survey.invalid_durations(responses, duration),
    )["report"]


def rank_answers(
    spark: SparkSession,
    choices: str,
    freeform: str,
    columns: Sequence[str],
    places: int = 6,
    pooled: bool = False,
    duration: str = DURATION_COLUMN,
) -> DataFrame:
    """Clean each survey and rank the most frequent answers in the given columns.

    Answers are counted per column, or aggregated across a question's columns if ``pooled`` is set.
    """
    cleaned_df = survey.filter_duration_outliers(
        _load_responses(spark, choices, freeform), duration
    )
    counts = survey.count_answers(cleaned_df, columns)
    if pooled:
        counts = survey.aggregate_by_question(counts)
    return survey.top_answers(counts, ["survey_id"], places)


def save_questions(
    spark: SparkSession, choices: str, freeform: str, output: str
) -> DataFrame:
    """Save each survey's question dictionary as JSON and return the saved entries."""
    dictionary = survey.build_question_dictionary(
        _load_responses(spark, choices, freeform)
    )
    with VersionedDirectory(spark, output).publish() as path:
        write_question_json(dictionary, f"{path}/questions")
    return read_question_json(spark, f"{path}/questions")


def store_responses(spark: SparkSession, choices: str, table_folder: str) -> None:
    """Store raw multiple-choice responses as the target table for `update_responses`."""
    responses = load_survey(spark, choices, missing_marks=())
    VersionedDirectory(spark, table_folder).publish_tables(responses=responses)


def update_responses(
    spark: SparkSession, freeform: str, table_folder: str
) -> DataFrame:
    """Update the stored responses with the non-null values from a free-text file.

    An update with duplicate keys is rejected before anything is written. ``n_overwritten`` is the
    number of values the update supplied for each row.
    """
    updates_df = load_survey(spark, freeform, missing_marks=())
    require_unique_keys(updates_df, KEYS)
    table = VersionedDirectory(spark, table_folder)
    merged = update_from(
        table.read("responses"), updates_df, KEYS, count_as="n_overwritten"
    )
    return table.publish_tables(responses=merged)["responses"]
