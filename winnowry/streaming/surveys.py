"""Streaming jobs for survey responses."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from winnowry.functions.names import named
from winnowry.operators.survey import KEYS, count_answers, drop_label_row
from winnowry.operators.tabular import common_columns, nullify_missing, value_columns
from winnowry.sources.batch_table import merge_coalesce_by_key, merge_sum_by_key
from winnowry.streaming.runner import StreamingJob


class AnswerCountsJob(StreamingJob):
    """Maintains running counts of normalized answers in the given columns, per survey.

    Per-batch counts are summed in the output table, so the streaming query is stateless.
    """

    def __init__(self, spark: SparkSession, job_dir: str, columns: Sequence[str]):
        super().__init__(
            spark, job_dir, merge_sum_by_key(["survey_id", "source_column", "answer"])
        )
        self._columns = columns

    def transform(self, responses: DataFrame) -> DataFrame:
        answers = drop_label_row(responses).select(
            "survey_id", *map(named, self._columns)
        )
        return nullify_missing(answers)

    def changes(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        return count_answers(batch_df, self._columns)


class ResponseMergeJob(StreamingJob):
    """Merges each response's choice and free-form records, regardless of arrival order or delay.

    Each record is written on arrival, and the output table merges them by key into one row. The
    streaming query is therefore stateless and never waits for a match that may not arrive.
    """

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir, merge_coalesce_by_key(KEYS))

    def transform(self, choices: DataFrame, freeform: DataFrame) -> DataFrame:
        choice_cols = value_columns(choices, KEYS)
        shared_cols = common_columns(choices, freeform, KEYS)
        return choices.select(
            *KEYS, F.struct(*map(named, choice_cols)).alias("chosen")
        ).unionByName(
            freeform.select(*KEYS, F.struct(*map(named, shared_cols)).alias("written")),
            allowMissingColumns=True,
        )

    def result(self) -> DataFrame:
        responses = super().result()
        choices = F.col("chosen")
        freeform = F.col("written")
        choice_cols, shared_cols = (
            responses.schema[field].dataType.names for field in ("chosen", "written")
        )
        answer_exprs = {name: choices[name] for name in choice_cols}
        answer_exprs |= {
            name: F.coalesce(freeform[name], choices[name]) for name in shared_cols
        }
        return (
            responses.filter(choices.isNotNull())
            .withColumns({**answer_exprs, "has_freeform": freeform.isNotNull()})
            .drop("chosen", "written")
        )
