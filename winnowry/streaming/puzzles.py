"""Streaming jobs for puzzle API responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from winnowry.functions.dates import utc_date
from winnowry.operators.puzzles import is_readable, outcome, parse_replies
from winnowry.sources.batch_table import BatchTable, merge_sum_by_key
from winnowry.streaming.repeats import deduplicate_arrow_batches
from winnowry.streaming.runner import StreamingJob
from winnowry.workspace import materialize


class PuzzleIngestionJob(StreamingJob):
    """Writes each response once, as valid or quarantined, and counts them by date and difficulty.

    A response is valid if it can be parsed and its solution has no duplicate digit in any group.
    """

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir, merge_sum_by_key(["fetch_date", "difficulty"]))
        self._valid = BatchTable(spark, f"{job_dir}/valid")
        self._quarantine = BatchTable(spark, f"{job_dir}/quarantine")

    def transform(self, responses: DataFrame) -> DataFrame:
        parsed_df = parse_replies(deduplicate_arrow_batches(responses, "payload_id"))
        return parsed_df.withColumn("reason", outcome(check_clues=False))

    def changes(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        classified_df = materialize(batch_df)
        is_valid = F.col("reason") == "ok"
        self._valid.apply(
            classified_df.filter(is_valid).drop("payload", "reason"), batch_id
        )
        self._quarantine.apply(classified_df.filter(~is_valid), batch_id)
        return classified_df.groupBy(
            utc_date(F.col("fetched_at")).alias("fetch_date"),
            F.coalesce("difficulty", F.lit("unknown")).alias("difficulty"),
        ).agg(
            F.count("*").alias("n_payloads"),
            F.count_if(is_readable()).alias("n_readable"),
            F.count_if(is_valid).alias("n_valid"),
        )

    def valid(self) -> DataFrame:
        """Return the valid responses ingested so far, with their boards."""
        return self._valid.read()

    def quarantine(self) -> DataFrame:
        """Return the responses quarantined so far, with their payload and rejection ``reason``."""
        return self._quarantine.read()
