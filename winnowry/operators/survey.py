"""Cleaning and aggregation of survey responses.

A survey table is keyed by ``survey_id, row_no`` and has one string column per question. Row 0 is
the label row with the question text, and every later row is one respondent.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from winnowry.functions.counting import (
    approx_count_distinct_with_null,
    count_distinct_with_null,
)
from winnowry.functions.names import named
from winnowry.functions.text import has_digit, normalize_answer
from winnowry.operators import tabular
from winnowry.operators.joins import lookup
from winnowry.operators.ordering import top_k_per_group
from winnowry.operators.quantiles import filter_outliers, iqr_fences

KEYS = ("survey_id", "row_no")

DURATION_COLUMN = "duration"

# Respondents who finish in this many seconds or fewer are assumed not to have read the questions.
MIN_DURATION_SECONDS = 120


def merge_responses(choices: DataFrame, freeform: DataFrame) -> DataFrame:
    """Replace the codes in the multiple-choice table with the corresponding free-text answers."""
    return tabular.update_from(choices, freeform, KEYS)


def build_question_dictionary(responses: DataFrame) -> DataFrame:
    """Return each survey's label row as ``questions``, a map from column name to question text."""
    columns = tabular.value_columns(responses, KEYS)
    questions = F.map_from_arrays(F.lit(columns), F.array(*map(named, columns)))
    return responses.filter(F.col("row_no") == 0).select(
        "survey_id", questions.alias("questions")
    )


def drop_label_row(responses: DataFrame) -> DataFrame:
    """Drop each survey's label row, preserving the original row numbers."""
    return responses.filter(F.col("row_no") > 0)


def _parse_seconds(raw: Column) -> Column:
    return F.when(raw.rlike(r"\A *[+-]?[0-9]{1,18} *\z"), raw.try_cast("long"))


def cast_duration(
    respondents: DataFrame, duration: str = DURATION_COLUMN, strict: bool = False
) -> DataFrame:
    """Cast the duration to integer seconds. Invalid values become null, or raise if ``strict``."""
    raw = named(duration)
    seconds = _parse_seconds(raw)
    if strict:
        row_json = F.to_json(F.struct(*KEYS, raw))
        seconds = F.coalesce(
            seconds, F.raise_error(F.concat(F.lit("invalid duration "), row_json))
        )
    return respondents.withColumn(duration, seconds)


def invalid_durations(
    responses: DataFrame, duration: str = DURATION_COLUMN
) -> DataFrame:
    """Return the unmodified respondent rows whose duration is not a valid integer."""
    return drop_label_row(responses).filter(_parse_seconds(named(duration)).isNull())


def filter_duration_outliers(
    responses: DataFrame,
    duration: str = DURATION_COLUMN,
    min_seconds: float | None = MIN_DURATION_SECONDS,
    strict: bool = False,
) -> DataFrame:
    """Keep respondents with a duration above ``min_seconds`` and below the survey's upper fence."""
    respondents = cast_duration(drop_label_row(responses), duration, strict)
    return filter_outliers(respondents, ["survey_id"], duration, min_seconds)


def build_cleaning_report(
    responses: DataFrame,
    duration: str = DURATION_COLUMN,
    min_seconds: float = MIN_DURATION_SECONDS,
    strict: bool = False,
) -> DataFrame:
    """Report each survey's duration quartiles, IQR fences and respondents removed per rule."""
    durations = cast_duration(drop_label_row(responses), duration, strict)
    durations = durations.select(*KEYS, named(duration).alias("seconds"))
    fences = iqr_fences(durations, ["survey_id"], "seconds")
    # Label rows are not counted, but they keep surveys with no respondents in the report.
    labels = responses.filter(F.col("row_no") == 0).select(*KEYS)
    rows = durations.unionByName(labels, allowMissingColumns=True)

    is_respondent = F.col("row_no") > 0
    seconds = F.col("seconds")
    upper_fence = F.col("upper_fence")
    return (
        lookup(rows, fences, ["survey_id"], "left", weight=F.col("n"))
        .groupBy("survey_id")
        .agg(
            F.count_if(is_respondent).alias("n_respondents"),
            *(
                F.max(c).alias(c)
                for c in ("p25", "p75", "iqr", "lower_fence", "upper_fence")
            ),
            F.count_if(is_respondent & seconds.isNull()).alias("n_invalid"),
            F.count_if(seconds <= min_seconds).alias("n_too_fast"),
            F.count_if((seconds > min_seconds) & (seconds >= upper_fence)).alias(
                "n_too_slow"
            ),
            F.count_if((seconds > min_seconds) & (seconds < upper_fence)).alias(
                "n_kept"
            ),
        )
    )


def count_answers(
    respondents: DataFrame, columns: Sequence[str], keys: Sequence[str] = ("survey_id",)
) -> DataFrame:
    """Count the normalized answers per column: ``source_column, answer, n``.

    Answers containing a digit are treated as codes or noise and excluded. Raw values are
    pre-aggregated, so normalization and the digit check run per distinct value, not per respondent.
    """
    answer = F.col("answer")
    return (
        tabular.melt(respondents, keys, columns, "source_column", "answer")
        .filter(answer.isNotNull())
        .groupBy(*keys, "source_column", answer)
        .agg(F.count("*").alias("n"))
        .groupBy(*keys, "source_column", normalize_answer(answer).alias("answer"))
        .agg(F.sum(F.when(~has_digit(answer), F.col("n"))).alias("n"))
        .filter(F.col("n").isNotNull())
    )


def aggregate_by_question(counts: DataFrame) -> DataFrame:
    """Sum `count_answers` output over the columns of a ``question``, e.g. q1 and q1_other_text."""
    question = F.substring_index("source_column", "_", 1).alias("question")
    keys = counts.drop("source_column", "answer", "n").columns
    return counts.groupBy(*keys, question, "answer").agg(F.sum("n").alias("n"))


def top_answers(counts: DataFrame, keys: Sequence[str], k: int = 6) -> DataFrame:
    """Return the ``k`` most frequent answers per group, with their rank as ``place``.

    Ties are broken by answer, then by the remaining columns.
    """
    columns = tabular.value_columns(counts, keys)
    order = [
        F.desc("n"),
        "answer",
        *(name for name in columns if name not in ("answer", "n")),
    ]
    return top_k_per_group(counts, keys, order, k).select(*keys, "place", *columns)


def table_shapes(choices: DataFrame, freeform: DataFrame) -> DataFrame:
    """Count rows, columns and rows with no match in the other table, per table and survey."""
    tables = {"choices": choices, "freeform": freeform}
    n_common = len(tabular.common_columns(choices, freeform, KEYS))
    left, right = (
        table.select(*KEYS, F.lit(True).alias(name)) for name, table in tables.items()
    )

    def build_stats(name: str, other_name: str) -> Column:
        return F.struct(
            F.lit(name).alias("source_table"),
            "survey_id",
            F.count(name).alias("n_rows"),
            F.count_if(F.col(name) & (F.col("row_no") > 0)).alias("n_respondents"),
            F.lit(len(tabular.value_columns(tables[name], KEYS))).alias("n_columns"),
            F.lit(n_common).alias("n_common_columns"),
            F.count_if(F.col(other_name).isNull()).alias("n_unmatched"),
        )

    stats = F.array(
        build_stats("choices", "freeform"), build_stats("freeform", "choices")
    )
    shapes = (
        left.join(right, list(KEYS), "full")
        .groupBy("survey_id")
        .agg(stats.alias("shapes"))
    )
    return shapes.select(F.inline("shapes")).filter(F.col("n_rows") > 0)


def compare_before_and_after_merge(
    choices: DataFrame, freeform: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Union the shared ``columns`` of choices, freeform and merged, labeled by ``source_table``."""
    choices, freeform = (
        table.select(*KEYS, *map(named, columns)) for table in (choices, freeform)
    )
    merged = merge_responses(choices, freeform)
    return tabular.union_tables(
        {"choices": choices, "freeform": freeform, "merged": merged}
    )


def profile_shared_columns(choices: DataFrame, freeform: DataFrame) -> DataFrame:
    """Count distinct values (null included) per survey and shared column before and after merging."""
    shared_columns = tabular.common_columns(choices, freeform, KEYS)
    versions = compare_before_and_after_merge(choices, freeform, shared_columns)
    counts = (
        tabular.melt(
            versions,
            ["source_table", "survey_id"],
            shared_columns,
            "column_name",
            "value",
        )
        .groupBy("survey_id", "column_name", "source_table")
        .agg(count_distinct_with_null(F.col("value")).alias("n"))
    )
    per_source = [
        F.sum(F.when(F.col("source_table") == source, F.col("n")).otherwise(0)).alias(
            f"n_{source}"
        )
        for source in ("choices", "freeform", "merged")
    ]
    return (
        counts.groupBy("survey_id", "column_name")
        .agg(*per_source)
        .filter(F.col("n_choices") > 0)
    )


def estimate_distinct_answers(responses: DataFrame) -> DataFrame:
    """Estimate the cardinality of each column per survey.

    ``n_filled`` is the non-null count. ``n_distinct`` is approximate and counts null as a value.
    """
    columns = tabular.value_columns(responses, KEYS)
    return (
        tabular.melt(responses, ["survey_id"], columns, "column_name", "value")
        .groupBy("survey_id", "column_name")
        .agg(
            F.count("value").alias("n_filled"),
            approx_count_distinct_with_null(F.col("value")).alias("n_distinct"),
        )
    )
