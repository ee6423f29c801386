"""Survey queries: merging, cleaning and aggregating responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from winnowry.functions.text import normalize_answer
from winnowry.jobs import surveys
from winnowry.operators import quantiles, survey, tabular
from winnowry.operators.partitioning import repartition_if_few_files
from winnowry.operators.regression import linear_fit
from winnowry.operators.survey import DURATION_COLUMN, KEYS
from winnowry.sources.survey_files import (
    read_survey_csv,
    write_survey_csv,
    write_survey_exports,
)
from winnowry.sources.tables import SCHEMAS, read_table, table_path
from winnowry.workspace import create_scratch_dir

# The choice and free-text columns for the gender question.
GENDER_COLUMNS = ("q1", "q1_other_text")

# The single-choice and multi-select answer columns.
CHOICE_COLUMNS = ("q1", "q2", "q3", "q4", "q5_tool_1", "q5_tool_2", "q5_tool_3", "q6")

_TABLES = ("survey_choices", "survey_freeform")


def _get_table_paths(data_dir: str) -> list[str]:
    return [table_path(data_dir, name) for name in _TABLES]


def _load_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in _TABLES]


def _export_to_csv(table: DataFrame) -> str:
    path = f"{create_scratch_dir(table.sparkSession, 'export')}/csv"
    write_survey_csv(repartition_if_few_files(table, *KEYS), path)
    return path


def _load_responses_with_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    choices_df = read_table(spark, data_dir, "survey_choices")
    return survey.cast_duration(survey.drop_label_row(choices_df))


def _count_all_answers(
    spark: SparkSession, data_dir: str, keys: list[str]
) -> DataFrame:
    merged_df = survey.merge_responses(
        *map(tabular.nullify_missing, _load_tables(spark, data_dir))
    )
    question_columns = tabular.value_columns(merged_df, (*KEYS, DURATION_COLUMN))
    return survey.count_answers(
        survey.drop_label_row(merged_df), question_columns, keys
    )


def survey_clean_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job on CSV exports of both tables and return the saved responses."""
    choices_path, freeform_path = map(_export_to_csv, _load_tables(spark, data_dir))
    return surveys.clean_surveys(
        spark, choices_path, freeform_path, create_scratch_dir(spark, "cleaned")
    )


def survey_merge_raw_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export both tables without IDs, merge them by row position and return the saved result."""
    output_dir = create_scratch_dir(spark, "exports")
    tables = _load_tables(spark, data_dir)
    export_paths = [f"{output_dir}/{name}" for name in _TABLES]
    for table, export_path in zip(tables, export_paths):
        write_survey_exports(table, export_path)
    headers = [tabular.value_columns(table, KEYS) for table in tables]
    merged_df = surveys.merge_exports(
        spark, *export_paths, f"{output_dir}/merged", *headers
    )
    return merged_df.withColumnRenamed("row_no", "record_no")


def survey_top_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six most frequent answers to the gender question in each cleaned survey."""
    return surveys.rank_answers(spark, *_get_table_paths(data_dir), GENDER_COLUMNS)


def survey_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the free-text answers through CSV, reading missing-value markers as null."""
    csv_path = _export_to_csv(read_table(spark, data_dir, "survey_freeform"))
    return read_survey_csv(spark, csv_path, SCHEMAS["survey_freeform"])


def survey_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row and column counts for each survey's two tables to check that they align."""
    return survey.table_shapes(*_load_tables(spark, data_dir))


def survey_common_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct values in each column shared by both tables, before and after merging."""
    return survey.profile_shared_columns(*_load_tables(spark, data_dir))


def survey_overlay_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the choices, update them with the free-text answers and return the shared columns."""
    choices_path, freeform_path = _get_table_paths(data_dir)
    output_dir = create_scratch_dir(spark, "responses")
    surveys.store_responses(spark, choices_path, output_dir)
    shared_columns = tabular.common_columns(*_load_tables(spark, data_dir), KEYS)
    return surveys.update_responses(spark, freeform_path, output_dir).select(
        *KEYS, *shared_columns, "n_overwritten"
    )


def survey_question_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save each survey's label row as a JSON dictionary and return the reloaded entries."""
    return surveys.save_questions(
        spark, *_get_table_paths(data_dir), create_scratch_dir(spark, "questions")
    )


def survey_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank raw free-text gender values by count, including nulls, per table and after merging."""
    column = GENDER_COLUMNS[1]
    comparison_df = survey.compare_before_and_after_merge(
        *_load_tables(spark, data_dir), [column]
    )
    answers_df = comparison_df.withColumnRenamed(column, "answer")
    return tabular.value_counts(answers_df, ["source_table"], "answer")


def survey_cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each survey's duration quartiles, IQR fences and respondents removed per rule."""
    choices_path = table_path(data_dir, "survey_choices")
    return surveys.audit_durations(
        spark, choices_path, create_scratch_dir(spark, "audit")
    )


def survey_duration_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for each survey's completion times."""
    return quantiles.box_plot_stats(
        _load_responses_with_duration(spark, data_dir), ["survey_id"], DURATION_COLUMN
    )


def survey_filter_outliers_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the respondents whose completion time is within their region's IQR fences."""
    region = normalize_answer(F.col("q3")).alias("region_name")
    respondents_df = _load_responses_with_duration(spark, data_dir).select(
        *KEYS, region, DURATION_COLUMN
    )
    return quantiles.filter_outliers(respondents_df, ["region_name"], DURATION_COLUMN)


def survey_answer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count normalized answers per survey and column, excluding answers that contain digits."""
    return _count_all_answers(spark, data_dir, ["survey_id"])


def survey_top_answers_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six most frequent answers per question, across its columns and all surveys."""
    question_counts_df = survey.aggregate_by_question(
        _count_all_answers(spark, data_dir, [])
    )
    return survey.top_answers(question_counts_df, ["question"])


def approx_distinct_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values per survey and free-text column."""
    return survey.estimate_distinct_answers(
        read_table(spark, data_dir, "survey_freeform")
    )


def survey_duration_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress duration on answer count per cleaned survey; slope ``w1`` is seconds per answer."""
    choices_df = tabular.nullify_missing(read_table(spark, data_dir, "survey_choices"))
    n_answered = sum(F.col(name).isNotNull().cast("int") for name in CHOICE_COLUMNS)
    points_df = choices_df.select(
        *KEYS, n_answered.alias("x"), F.col(DURATION_COLUMN).alias("y")
    )
    fits_df = linear_fit(
        survey.filter_duration_outliers(points_df, duration="y"), ["survey_id"]
    )
    return fits_df.select("survey_id", F.col("n_points").alias("n_kept"), "w0", "w1")
