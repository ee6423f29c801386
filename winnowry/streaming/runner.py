"""Base class and query setup shared by all streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from winnowry.operators.partitioning import SHUFFLE_PARTITIONS_CONF_KEY, get_parallelism
from winnowry.sources.batch_table import BatchTable, MergeFunction
from winnowry.workspace import scratch_scope


def start_foreach_batch_query(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    job_dir: str,
    output_mode: str = "append",
    interval: str | None = None,
) -> StreamingQuery:
    """Start a ``foreachBatch`` query with ``write_batch``, resuming from ``job_dir``'s checkpoint.

    With a trigger ``interval`` such as ``"1 minute"``, the query runs until stopped. Without one,
    it processes all available input and terminates.
    """
    spark = stream.sparkSession
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(write_batch)
        .trigger(**trigger)
    )
    with ExitStack() as stack:
        # The state partition count is fixed at first start; small partitions are never coalesced.
        if spark.conf.get(SHUFFLE_PARTITIONS_CONF_KEY, None) is None:
            spark.conf.set(SHUFFLE_PARTITIONS_CONF_KEY, get_parallelism(spark))
            stack.callback(spark.conf.unset, SHUFFLE_PARTITIONS_CONF_KEY)
        return writer.start(checkpointLocation=f"{job_dir}/progress")


class StreamingJob(ABC):
    """A streaming transformation that stores its output, state and checkpoint in one directory.

    When restarted with the same directory, a job resumes from its checkpoint with exactly-once
    semantics. Jobs do not use watermarks, so late data is never dropped.
    """

    output_mode = "append"

    def __init__(
        self, spark: SparkSession, job_dir: str, merge_fn: MergeFunction | None = None
    ):
        self._folder = job_dir
        self.output = BatchTable(spark, f"{job_dir}/output", merge_fn)

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to `changes`."""

    def changes(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return a micro-batch's output changes. Write side tables here so they commit first."""
        return batch_df

    def result(self) -> DataFrame:
        """Return the output as of the last committed micro-batch."""
        return self.output.read()

    def start(self, *streams: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the job in the background; see `start_foreach_batch_query`."""
        stream = self.transform(*streams)
        return start_foreach_batch_query(
            stream, self._write, self._folder, self.output_mode, interval
        )

    def run(self, *streams: DataFrame, interval: str | None = None) -> DataFrame:
        """`start` the job, wait for it to terminate and return the `result`."""
        self.start(*streams, interval=interval).awaitTermination()
        return self.result()

    def _write(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            if self.output.has_batch(batch_id):
                # A batch replayed after a failure must still be evaluated to commit its state.
                batch_df.write.format("noop").mode("append").save()
            else:
                self.output.apply(self.changes(batch_df, batch_id), batch_id)
