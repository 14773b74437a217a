"""Shuffle per-word records without the overhead of one Spark row per word.

The records that a task sends to one bucket are packed into a single compressed row, called a parcel. Spark
partitions, sorts and, after a failure, recomputes these rows like any others.
"""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tickloom.llm.arrays import (
    stack_columns,
    hash_to_bucket,
    lengths_to_offsets,
    run_starts,
    stable_argsort,
)

type Batches = Iterable[pa.RecordBatch]
type Records = Sequence[np.ndarray]

# Maximum parcels per chunk of records. Any more would make them too small to amortise the overhead.
FAN_OUT = 512

_RECORDS_PASSED_ON = 1_000_000
_MERGE_FAN_IN = 8


def pack(columns: Records) -> bytes:
    """Compress non-empty integer columns of equal length. Bytes of equal significance are grouped into byte planes."""
    columns = np.array(columns, np.int64, order="C")
    min_values = columns.min(axis=1)
    columns -= min_values[:, None]
    widths = [
        (span.bit_length() + 7) // 8
        for span in columns.view(np.uint64).max(axis=1).tolist()
    ]
    planes = [
        column[byte::8]
        for column, width in zip(columns.view(np.uint8), widths)
        for byte in range(width)
    ]
    header = np.array([*columns.shape, *min_values, *widths], dtype=np.int64)
    return header.tobytes() + pa.compress(
        np.array(planes, np.uint8), "zstd", asbytes=True
    )


def unpack(parcel: bytes) -> np.ndarray:
    """Decompress a parcel into an array of shape ``(num_columns, num_records)``."""
    num_columns, num_records = np.frombuffer(parcel, np.int64, 2)
    min_values, widths = np.frombuffer(parcel, np.int64, 2 * num_columns, 16).reshape(
        2, num_columns
    )
    planes = pa.decompress(
        parcel[16 + 16 * num_columns :], widths.sum() * num_records, "zstd"
    )
    planes = np.frombuffer(planes, np.uint8).reshape(-1, num_records)
    columns = np.zeros((num_columns, num_records, 8), np.uint8)
    for column, plane_offset, width in zip(columns, lengths_to_offsets(widths), widths):
        for byte in range(width):
            column[:, byte] = planes[plane_offset + byte]
    return (
        columns.view(np.int64).reshape(num_columns, num_records) + min_values[:, None]
    )


def _send(
    source: DataFrame, map_fn: Callable[[Batches], Iterable[Records]], stride: int
) -> DataFrame:
    """Pack one parcel per range of ``stride`` buckets and route it to one bucket in that range.

    The partition ID determines that bucket, so a retried task routes every record the same way, even if it
    reads them in a different order.
    """

    def pack_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for records in map_fn(batches):
            range_ids, rows = records[0] // stride, stack_columns(records)
            sizes = np.bincount(range_ids)
            indices_by_range = np.split(
                stable_argsort(range_ids), lengths_to_offsets(sizes[sizes > 0])
            )[1:-1]
            parcels = pa.array(
                [pack(rows.take(indices, axis=0).T) for indices in indices_by_range],
                pa.binary(),
            )
            target_buckets = (
                np.flatnonzero(sizes) * stride
                + TaskContext.get().partitionId() % stride
            )
            yield pa.record_batch({"bucket": target_buckets, "parcel": parcels})

    return source.mapInArrow(pack_partition, "bucket long, parcel binary")


def _forward_records(batches: Batches) -> Iterator[Records]:
    return (records for _, records in receive(batches, limit=_RECORDS_PASSED_ON))


def send(
    source: DataFrame, map_fn: Callable[[Batches], Iterable[Records]], buckets: int
) -> DataFrame:
    """Apply ``map_fn`` to each partition and pack the record chunks it yields into (``bucket``, ``parcel``) rows.

    The first record column is the bucket ID. With more than ``FAN_OUT`` buckets, records are shuffled in
    multiple passes, as in a radix sort, so parcels stay large at any scale.
    """
    stride = 1
    while stride * FAN_OUT < buckets:
        stride *= FAN_OUT
    parcels = _send(source, map_fn, stride)
    while stride := stride // FAN_OUT:
        parcels = _send(partition_by_bucket(parcels), _forward_records, stride)
    return parcels


def partition_by_bucket(parcels: DataFrame) -> DataFrame:
    return parcels.repartition("bucket").sortWithinPartitions("bucket")


def receive(
    batches: Batches, key_col: str = "bucket", limit: float = math.inf
) -> Iterator[tuple[object, np.ndarray]]:
    """Unpack consecutive parcels with the same key and yield (key, records) in chunks of about ``limit`` records."""
    rows = (
        row
        for batch in batches
        for row in zip(batch[key_col].to_pylist(), batch["parcel"])
    )
    for key, group in groupby(rows, key=lambda row: row[0]):
        buffer, num_buffered = [], 0
        for _, parcel in group:
            if num_buffered >= limit:
                yield key, np.hstack(buffer)
                buffer, num_buffered = [], 0
            buffer.append(unpack(parcel.as_py()))
            num_buffered += buffer[-1].shape[1]
        records, buffer = np.hstack(buffer), None
        yield key, records


def _sum_locally(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts = run_starts(keys)
    keys, key_indices = np.unique(keys[starts], return_inverse=True)
    totals = np.zeros(len(keys), np.int64)
    np.add.at(totals, key_indices, np.add.reduceat(values, starts, dtype=np.int64))
    return keys, totals


def sum_by_key(
    source: DataFrame, map_fn: Callable[[Batches], Iterable[Records]], buckets: int
) -> DataFrame:
    """Sum chunks of integer keys and values into (``key``, ``total``) rows, with map-side pre-aggregation."""

    def aggregate_partial(batches: Batches) -> Iterator[Records]:
        for records in map_fn(batches):
            keys, totals = _sum_locally(*records)
            yield hash_to_bucket(keys, buckets), keys, totals

    def aggregate_final(batches: Batches) -> Iterator[pa.RecordBatch]:
        for _, (_, keys, values) in receive(batches):
            yield pa.record_batch(
                list(_sum_locally(keys, values)), names=["key", "total"]
            )

    return partition_by_bucket(send(source, aggregate_partial, buckets)).mapInArrow(
        aggregate_final, "key long, total long"
    )


def tree_aggregate[T](
    df: DataFrame, summary: Callable[[Batches], T], merge_fn: Callable[[T, T], T]
) -> T:
    """Merge bounded-size partition summaries in a deterministic tree, limiting the fan-in of each process."""

    def serialize_summary(index: int, value: T) -> pa.Table:
        return pa.table({"number": [index], "summary": [pickle.dumps(value)]})

    def merge_summaries(summaries: pa.Table) -> T:
        return reduce(
            merge_fn,
            (
                pickle.loads(payload.as_buffer())
                for payload in summaries.sort_by("number")["summary"]
            ),
        )

    def summarize_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        yield from serialize_summary(
            TaskContext.get().partitionId(), summary(batches)
        ).to_batches()

    schema = "number long, summary binary"
    num_summaries = df.rdd.getNumPartitions()
    summaries = df.mapInArrow(summarize_partition, schema)
    while num_summaries > _MERGE_FAN_IN:
        grouped = summaries.groupBy(expr(f"number div {_MERGE_FAN_IN}"))
        summaries = grouped.applyInArrow(
            lambda key, group: serialize_summary(
                key[0].as_py(), merge_summaries(group)
            ),
            schema,
        )
        num_summaries = math.ceil(num_summaries / _MERGE_FAN_IN)
    collected = summaries.toArrow()
    return merge_summaries(collected) if collected.num_rows else summary([])
