"""Vectors of whole numbers, dealt to blocks so that a set of queries can search all of them.

A block holds about :data:`BLOCK_ROWS` vectors and a part about
:data:`PART_ROWS` queries. Each pair of a part and a block meets in one
task, whose memory these two numbers bound at any size of the input.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 16_384
PART_ROWS = 2_048

#: Below this, sums of whole numbers are exact in float64.
EXACT = 2**53


def whole_numbers(vector: Column, scale: int = 256) -> Column:
    """``floor(scale * x)`` for each component ``x``; null for a null vector or one with a null or infinite component, or NaN."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def one_for_each_id(rows: DataFrame, columns: list[str]) -> DataFrame:
    """``rows`` with one row for each ``id``: of several, the least by ``columns``."""
    return rows.groupBy("id").agg(F.min(F.struct(*columns)).alias("row")).select("id", "row.*")


def dealt(column: str, n: int) -> Column:
    """A number below ``n`` for each value, all about equally frequent."""
    return F.pmod(F.xxhash64(column), F.lit(n)).cast("int")


def number_of_blocks(rows: DataFrame) -> int:
    """Enough blocks for their size, and for all cores if they would still have 1,000 rows."""
    n = rows.count()
    return max(1, -(-n // BLOCK_ROWS), min(rows.sparkSession.sparkContext.defaultParallelism, n // 1000))


def search(queries: DataFrame, rows: DataFrame, n_parts: int, n_blocks: int, function: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Runs ``function(queries, rows)`` for each pair of a ``part`` of queries and a ``block`` of rows.

    Both frames are copied to their counterparts' keys; the copies are what
    any search without an index over all machines has to send.
    """
    asked = queries.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
    there = rows.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(n_parts - 1))))
    return asked.groupBy("part", "block").cogroup(there.groupBy("part", "block")).applyInArrow(function, schema)


def matrix(vectors: pa.ChunkedArray, width: int = 0) -> np.ndarray:
    """One row for each vector; the missing components of shorter ones are 0."""
    vectors = vectors.combine_chunks()
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), max(width, int(sizes.max(initial=0)))), dtype=np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return out


def both_matrices(queries: pa.ChunkedArray, rows: pa.ChunkedArray, factor: int) -> tuple[np.ndarray, np.ndarray]:
    """Both sets of vectors at one width, as float64 if ``factor`` times every product is exact in it, else as int64."""
    one, other = matrix(queries), matrix(rows)
    width = max(one.shape[1], other.shape[1])
    one, other = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (one, other))
    largest = float(np.abs(one).max(initial=0)) * float(np.abs(other).max(initial=0)) * width
    return (one.astype(np.float64), other.astype(np.float64)) if largest * factor < EXACT else (one, other)


def best(keys: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` greatest of each row, in no order; all if it has fewer."""
    return keys if keys.shape[1] <= count else np.partition(keys, keys.shape[1] - count, axis=1)[:, -count:]
