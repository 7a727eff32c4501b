"""Rows of vectors as matrices, and sums of arrays over the partitions of a table."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Bytes of partitions' sums that the driver adds up by itself; more are first summed in a shuffle.
DRIVER_BYTES = 32_000_000


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """An Arrow column of lists of ``width`` numbers, one row each."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


def lists(rows: np.ndarray) -> pa.Array:
    """The rows of a matrix as an Arrow column of lists."""
    ends = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(rows.ravel()))


def total(table: DataFrame, part: Callable[[pa.RecordBatch], np.ndarray], like: np.ndarray) -> np.ndarray:
    """The sum of ``part`` over all batches of a table, in the shape and type of ``like``.

    Every partition adds up its own batches. The driver sums the partitions
    where that is little data, which saves a shuffle for each call. Otherwise
    they are summed in a tree, so it gets few arrays however many there are.
    """
    kind, shape = like.dtype, like.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(shape, kind)
        for batch in batches:
            if batch.num_rows:
                found += part(batch)
        yield pa.RecordBatch.from_arrays([pa.array([found.tobytes()], pa.binary())], ["total"])

    parts = table.mapInArrow(add_up, "total binary").rdd.map(lambda row: np.frombuffer(row[0], kind))
    count = parts.getNumPartitions()
    if not count:
        return np.zeros(shape, kind)
    return parts.treeReduce(np.add, depth=1 if count * like.nbytes <= DRIVER_BYTES else 2).reshape(shape)
