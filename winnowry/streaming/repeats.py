"""Deduplication for streaming DataFrames."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_arrow_batches(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate each Arrow batch by ``key`` on the map side, without a shuffle.

    Unlike the batch version, streaming ``dropDuplicates`` shuffles every row. Without this step,
    all copies of a heavily duplicated key would go to a single task and cause skew.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch[key], return_index=True)[1])

    return stream.mapInArrow(deduplicate, stream.schema)


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Keep the first row for each ``key``, regardless of how late its duplicates arrive."""
    return deduplicate_arrow_batches(stream, key).dropDuplicates([key])
