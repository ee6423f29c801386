"""An inverted index updated incrementally as book files are delivered, revised and withdrawn."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from winnowry.operators.joins import lookup
from winnowry.operators.ordering import top_k_per_group
from winnowry.operators.sentences import Analyzer, document_sentences
from winnowry.sources.batch_table import BatchTable
from winnowry.sources.corpus import as_documents, load_analyzer
from winnowry.sources.tables import read_parquet_with_schema
from winnowry.streaming.runner import start_foreach_batch_query
from winnowry.workspace import materialize, scratch_scope


def _recency_key() -> Column:
    return F.struct("received_at", "doc_id")


def _get_latest_deliveries(stored: DataFrame) -> DataFrame:
    markers = stored.filter(F.col("term").isNull())
    return markers.groupBy("file_name").agg(F.max(_recency_key()).alias("in_force"))


def _drop_superseded_deliveries(stored: DataFrame) -> DataFrame:
    return lookup(
        stored, _get_latest_deliveries(stored).select("in_force.doc_id"), ["doc_id"]
    )


class DeliveryIndex:
    """A persistent inverted index of the latest delivery for each file name.

    The latest delivery is chosen by ``received_at``, then ``doc_id``, regardless of arrival order.
    A batch writes only the latest deliveries, each with a marker row whose term is null, so that
    deliveries with no sentences are also recorded. Superseded postings are excluded from `postings`
    immediately and dropped from the active data files at the next compaction.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        self.table = BatchTable(spark, folder, _drop_superseded_deliveries)

    def merge(self, deliveries: DataFrame, analyzer: Analyzer) -> None:
        """Upsert ``doc_id, file_name, received_at, text`` rows atomically and idempotently."""
        with scratch_scope():
            markers = self._winners(
                deliveries.select("doc_id", "file_name", "received_at")
            )
            texts = deliveries.select("doc_id", "text")
            latest_documents = lookup(texts, markers, ["doc_id"], stored=True)
            postings = (
                document_sentences(latest_documents, analyzer)
                .withColumn("term", F.explode(F.array_distinct("tokens")))
                .drop("tokens")
            )
            self.table.apply(postings.unionByName(markers, allowMissingColumns=True))

    def follow(
        self, deliveries: DataFrame, analyzer: Analyzer, interval: str | None = None
    ) -> StreamingQuery:
        """Start a query that calls `merge` on each micro-batch; see `start_foreach_batch_query`."""
        return start_foreach_batch_query(
            deliveries,
            lambda df, _: self.merge(df, analyzer),
            self._folder,
            interval=interval,
        )

    def compact(self) -> None:
        """Rewrite the index without the postings of superseded deliveries."""
        with scratch_scope():
            self.table.compact()

    def postings(self) -> DataFrame:
        """Return the current postings as ``file_name, term, sent_no, doc_id``."""
        stored = self.table.read().filter(F.col("term").isNotNull())
        return stored.select("file_name", "term", "sent_no", "doc_id")

    def _winners(self, markers: DataFrame) -> DataFrame:
        latest = top_k_per_group(markers, ["file_name"], [_recency_key().desc()], 1)
        if self.table.exists():
            stored = _get_latest_deliveries(self.table.changes())
            is_newer = F.col("in_force").isNull() | (_recency_key() > F.col("in_force"))
            latest = latest.join(stored, "file_name", "left").filter(is_newer)
        return materialize(latest.select(markers.columns))


def update_index(
    spark: SparkSession,
    deliveries: str,
    index_folder: str,
    stop_list: str | None = None,
    rules: Analyzer = Analyzer(),
) -> DataFrame:
    """Upsert delivered books into a stored index, keeping the latest version of each file."""
    batch = as_documents(
        read_parquet_with_schema(spark, deliveries, "books"), "file_name", "received_at"
    )
    index = DeliveryIndex(spark, index_folder)
    index.merge(batch, load_analyzer(spark, stop_list, rules))
    return index.postings()
