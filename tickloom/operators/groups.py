"""Helpers for applying a Python kernel to sorted groups of bounded size, with many groups per call."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

Kernel = Callable[[pa.Table, np.ndarray], pa.Table]


def group_starts(rows: pa.Table | pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the index of the first row in each run of equal keys."""
    is_start = np.zeros(rows.num_rows, dtype=bool)
    is_start[0] = True
    for key in keys:
        is_start[1:] |= pc.not_equal(rows[key][1:], rows[key][:-1]).to_numpy(
            zero_copy_only=False
        )
    return np.flatnonzero(is_start)


def _rebatch_by_group(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.Table]:
    """Rebatch a sorted stream so that no group is split across batches."""
    pending: list[pa.Table] = []
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        last_start = group_starts(rows, keys)[-1]
        if last_start > 0:
            yield pa.concat_tables([*pending, rows[:last_start]])
            pending = []
        pending.append(rows[last_start:])
    if pending:
        yield pa.concat_tables(pending)


def map_sorted_groups(
    df: DataFrame, keys: Sequence[str], order_by: str, kernel: Kernel, schema: str
) -> DataFrame:
    """Call ``kernel(rows, offsets)`` on complete groups; group ``i`` is ``rows[offsets[i]:offsets[i + 1]]``.

    Unlike ``applyInArrow``, this leaves the sorting to Spark and has no per-group overhead. Keys
    must not be null, and the caller must ensure that each group fits in memory.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_group(batches, keys):
            yield from kernel(
                table, np.append(group_starts(table, keys), table.num_rows)
            ).to_batches()

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys, order_by)
        .mapInArrow(process_partition, schema)
    )
