"""Quality label cleaning and fold assignment for documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(id_column: str, n_folds: int) -> Column:
    """Return the CRC-32 of the id string modulo ``n_folds``, treating null as an empty string."""
    id_string = F.coalesce(F.col(id_column).cast("string"), F.lit(""))
    return F.crc32(id_string.cast("binary")) % n_folds


def get_consistent_labels(labels: DataFrame) -> DataFrame:
    """Return one ``doc_id, good`` row per document from ``doc_id`` and ``quality`` (0 or 1).

    Other quality values, null ids and documents with conflicting labels are dropped.
    """
    quality = F.col("quality").cast("int")
    valid_labels = labels.filter(F.col("doc_id").isNotNull() & quality.isin(0, 1))
    is_good = F.when(F.min(quality) == F.max(quality), F.min(quality) == 1)
    return (
        valid_labels.groupBy("doc_id")
        .agg(is_good.alias("good"))
        .filter(F.col("good").isNotNull())
    )
