"""Reading a table's existing rows in parallel key ranges.

A snapshot is read as several range queries on the key, each returning a
disjoint slice, so that the read runs in parallel and every row is read
exactly once: the first range is open below (and takes null keys), the last
open above. The log position is recorded before the read starts, so that
changes logged after it can be applied on top (see
:func:`rowtide.operators.snapshots.snapshot_then_log`).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def range_predicates(key: str, bounds: list) -> list[Column]:
    """Disjoint predicates covering every value of ``key`` (and null), split at ``bounds``."""
    k = F.col(key)
    bounds = sorted(set(bounds))
    if not bounds:
        return [F.lit(True)]
    preds = [(k < F.lit(bounds[0])) | k.isNull()]
    for lo, hi in zip(bounds, bounds[1:]):
        preds.append((k >= F.lit(lo)) & (k < F.lit(hi)))
    preds.append(k >= F.lit(bounds[-1]))
    return preds


def key_bounds(table: DataFrame, key: str, ranges: int, relative_error: float = 0.001) -> list:
    """Split points of ``key`` into about ``ranges`` slices of equal row count.

    Approximate quantiles cope with sparse keys far apart; only ``ranges - 1``
    numbers come back to the driver.
    """
    if ranges <= 1:
        return []
    probs = [i / ranges for i in range(1, ranges)]
    bounds = table.approxQuantile(key, probs, relative_error)
    integral = dict(table.dtypes)[key] in ("bigint", "int", "smallint", "tinyint")
    return sorted({int(b) if integral else b for b in bounds})


def read_in_key_ranges(read: Callable[[Column], DataFrame], key: str, bounds: list) -> DataFrame:
    """Union of ``read(predicate)`` over the key ranges split at ``bounds``.

    ``read`` pushes its predicate to the source: a ``WHERE`` clause for a
    database, a pushed filter for Parquet.
    """
    out = None
    for pred in range_predicates(key, bounds):
        part = read(pred)
        out = part if out is None else out.unionByName(part)
    return out


def jdbc_snapshot(spark: SparkSession, url: str, table: str, key: str, lower: int, upper: int,
                  partitions: int, properties: dict | None = None) -> DataFrame:
    """A database table read over JDBC in ``partitions`` key ranges.

    Spark's partitioned JDBC read issues one range query per partition with
    the first and last ranges open, so every row is read once.
    """
    return spark.read.jdbc(url, table, column=key, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=properties or {})
