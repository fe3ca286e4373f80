"""Small tables from literal values, and generated records in batch or as a stream."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def from_values(spark: SparkSession, rows: Iterable, schema: str) -> DataFrame:
    """A table of literal rows (tuples, or scalars for a one-column schema)."""
    data = [r if isinstance(r, (tuple, list)) else (r,) for r in rows]
    return spark.createDataFrame(data, schema)


def generate(spark: SparkSession, n: int, record: Callable[[Column], Column],
             name: str = "value") -> DataFrame:
    """``n`` records, the i-th being ``record(i)`` for i from 0 to n - 1.

    Example: ``generate(spark, 10, lambda i: concat(lit("s_"), i.cast("string")))``.
    The indices come from ``spark.range``, split across tasks.
    """
    return spark.range(n).select(record(F.col("id")).alias(name))


def generate_stream(spark: SparkSession, n: int, rows_per_second: int, record: Callable[[Column], Column],
                    name: str = "value") -> DataFrame:
    """The same records as :func:`generate`, emitted at ``rows_per_second``.

    A rate source never ends by itself; records past index ``n - 1`` are
    filtered out, and :func:`rowtide.streaming.runner.run_until_rows` stops
    the query once the source has produced ``n`` rows.
    """
    rate = spark.readStream.format("rate").option("rowsPerSecond", rows_per_second).load()
    return rate.where(F.col("value") < n).select(record(F.col("value")).alias(name))
