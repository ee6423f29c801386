"""Helpers for applying small NumPy functions to rows of array data, such as images.

Functions receive array and binary columns as NumPy views of the Arrow batch. They yield chunks:
dicts that map each output column to either one value per row or a scalar repeated for all rows.
"""

import io
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Record = SimpleNamespace
Chunk = dict[str, object]

MAX_BATCH_BYTES = 4 << 20
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Each buffered chunk uses at least a kilobyte of memory, regardless of its payload size.
_MAX_CHUNKS_PER_BATCH = 1024


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to `MAX_BATCH_BYTES`, unless the session already sets a limit.

    Each batch is copied off-heap several times during transfer to Python, and both processes retain
    that memory. With Spark's default of 64 MB this adds up to hundreds of megabytes per core.
    """
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, MAX_BATCH_BYTES)


def map_records(
    df: DataFrame, func: Callable[[Record], Iterable[Chunk]], schema: str
) -> DataFrame:
    """Flat-map each row to the chunks that ``func`` yields for it."""

    def process_records(records: Iterator[Record]) -> Iterator[Chunk]:
        for record in records:
            yield from func(record)

    return _map_partitions(df, process_records, schema)


def map_groups_within_partitions(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[Record, Iterator[Record]], Iterable[Chunk]],
    schema: str,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Group rows by ``keys`` within each partition and call ``func(key, records)`` per group.

    No shuffle is performed. Records are sorted by ``order_by`` and streamed, so a large group is
    never held in memory. The key columns are added to every chunk.
    """

    def process_groups(records: Iterator[Record]) -> Iterator[Chunk]:
        for key, group in groupby(
            records, lambda record: {k: getattr(record, k) for k in keys}
        ):
            for chunk in func(Record(**key), group):
                yield key | chunk

    return _map_partitions(
        df.sortWithinPartitions(*keys, *order_by), process_groups, schema
    )


def serialize_array(array: np.ndarray) -> bytes:
    """Serialize an array, including its shape and dtype, for storage in a binary column."""
    buffer = io.BytesIO()
    np.save(buffer, array, allow_pickle=False)
    return buffer.getvalue()


def deserialize_array(value: bytes | np.ndarray) -> np.ndarray:
    """Deserialize an array written by `serialize_array`."""
    return np.load(io.BytesIO(value), allow_pickle=False)


def _map_partitions(
    df: DataFrame, func: Callable[[Iterator[Record]], Iterator[Chunk]], schema: str
) -> DataFrame:
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending, pending_bytes = [], 0
        for chunk in func(_iter_records(batches)):
            pending.append(_to_batch(chunk, arrow_schema))
            pending_bytes += pending[-1].get_total_buffer_size()
            if (
                pending_bytes >= MAX_BATCH_BYTES
                or len(pending) >= _MAX_CHUNKS_PER_BATCH
            ):
                yield pa.concat_batches(pending)
                pending, pending_bytes = [], 0
        if pending:
            yield pa.concat_batches(pending)

    limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(process_partition, spark_schema)


def _iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[Record]:
    for batch in batches:
        names = batch.schema.names
        for values in zip(*map(_column_values, batch.columns)):
            yield Record(**dict(zip(names, values)))


def _column_values(column: pa.Array) -> list:
    if pa.types.is_list(column.type):
        flat_values = column.values.to_numpy(zero_copy_only=False)
        offsets = column.offsets.to_pylist()
        return [flat_values[start:end] for start, end in zip(offsets, offsets[1:])]
    if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type):
        return [
            np.frombuffer(v.as_buffer(), np.uint8) if v.is_valid else None
            for v in column
        ]
    return column.to_pylist()


def _to_batch(chunk: Chunk, schema: pa.Schema) -> pa.RecordBatch:
    values = [chunk[name] for name in schema.names]
    length = next(
        (len(value) for value in values if isinstance(value, list | np.ndarray)), 1
    )
    columns = [
        _to_arrow_array(value, length, dtype)
        for value, dtype in zip(values, schema.types)
    ]
    return pa.RecordBatch.from_arrays(columns, schema=schema)


def _to_arrow_array(value: object, length: int, dtype: pa.DataType) -> pa.Array:
    if not isinstance(value, list | np.ndarray):
        return pa.repeat(pa.scalar(value, dtype), length)
    if isinstance(value, np.ndarray) and value.ndim == 2:
        offsets = np.arange(length + 1, dtype=np.int32) * value.shape[1]
        return pa.ListArray.from_arrays(
            offsets, pa.array(value.ravel(), dtype.value_type), dtype
        )
    return pa.array(value, dtype)
