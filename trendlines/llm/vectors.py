"""Shared steps of vector searches: usable vectors, groups of bounded size, and the best of many hits."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return vector.isNotNull() & F.coalesce(F.forall(vector, finite), F.lit(False))


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors of one length as the rows of a matrix of doubles."""
    whole = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return whole.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(whole), -1)


def meet(left: DataFrame, right: DataFrame, keys: list[str], left_rows: int, right_rows: int):
    """Cogroups in which every left row meets every right row of its keys, in parts of about so many rows.

    The keys must be few, as the table of their sizes is broadcast. Keys that
    one side lacks have no group. Both sides keep their columns and get
    _left and _right, the numbers of the parts that meet.
    """
    sized = lambda df, rows, name: df.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / rows).cast("int").alias(name))
    sizes = F.broadcast(sized(left, left_rows, "_lefts").join(sized(right, right_rows, "_rights"), keys))
    own = lambda df, parts: F.pmod(F.xxhash64(*df.columns), F.col(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.col(parts) - 1))
    # Renamed to themselves, as both sides may come from one table.
    dealt_left = left.join(sizes, keys).select(*[F.col(c).alias(c) for c in left.columns], own(left, "_lefts").alias("_left"), every("_rights").alias("_right"))
    dealt_right = right.join(sizes, keys).select(*right.columns, own(right, "_rights").alias("_right"), every("_lefts").alias("_left"))
    together = [*keys, "_left", "_right"]
    return dealt_left.groupBy(*together).cogroup(dealt_right.groupBy(*together))


def first_of_each(group: np.ndarray, worth: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k hits of highest worth in each group, ties by smaller id, ordered by group."""
    order = np.lexsort((ids, -worth, group))
    sorted_group = group[order]
    rank = np.arange(len(order)) - np.searchsorted(sorted_group, sorted_group, "left")
    return order[rank < k]
