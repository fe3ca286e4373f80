"""Running totals and neighbouring rows per key, split so that hot keys spread.

A window partitioned by key alone sends all of a key's rows to one task; a
key holding a third of the data would then run on one core. These operators
cut the rows, sorted by key and order, into ranges of about
``rows_per_block`` rows:

1. within each (key, range) a window computes the local value;
2. a grouped aggregate gives each (key, range) its total or its end rows (combined
   map-side), and a window over those few rows per key carries them on to the
   other ranges;
3. an equi-join on (key, range) brings what was carried to every row.

Each window partition is bounded by the range size, whatever the skew of keys
or of order values. Peers (rows equal in key and all order columns) always
share a range. When the input fits one range the plain window is used.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowtide.session import checkpointed

DEFAULT_ROWS_PER_BLOCK = 4_000_000


def _as_list(x) -> list:
    return [x] if isinstance(x, (str, Column)) else list(x)


def order_number(df: DataFrame, column: str) -> Column:
    """A monotone numeric image of an order column, independent of the session zone."""
    dtype = df.schema[column].dataType
    c = F.col(column)
    if isinstance(dtype, T.TimestampType):
        return F.unix_micros(c).cast("double")
    if isinstance(dtype, T.TimestampNTZType):
        return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"),
                                c).cast("double")
    if isinstance(dtype, T.DateType):
        return F.unix_date(c).cast("double")
    if isinstance(dtype, (T.IntegralType, T.FractionalType, T.DecimalType)):
        return c.cast("double")
    raise TypeError(f"cannot block on a column of type {dtype.simpleString()}")


def in_ranges(df: DataFrame, keys: Sequence[str], orders: Sequence[str],
              rows_per_block: int) -> tuple[DataFrame, int]:
    """Add ``_blk``: ranges of (``keys``, ``orders``) holding about ``rows_per_block`` rows each.

    Spark samples the bounds. The dealt rows are stored in the shared
    folder, so that all later steps see the same ranges.
    """
    blocks = max(1, math.ceil(df.count() / max(1, rows_per_block)))
    if blocks == 1:
        return df.withColumn("_blk", F.lit(0)), 1
    return checkpointed(df.repartitionByRange(blocks, *keys, *orders).withColumn("_blk", F.spark_partition_id())), blocks


def running_total(df: DataFrame, key: Sequence[str] | str, value: Column | str,
                  order: Sequence[str] | str, name: str = "total", peers: bool = True,
                  rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """Add ``name``: the sum of non-null ``value`` over the key's rows so far.

    Rows are ordered by ``order`` (ascending, nulls first). With ``peers``
    the rows equal in every order column count together (a RANGE frame);
    otherwise the order must be unique and rows count one by one. The total
    is null while no non-null value has been counted. A null key is a key.
    """
    keys = _as_list(key)
    orders = _as_list(order)
    v = F.col(value) if isinstance(value, str) else value
    d = df.withColumn("_v", v)
    d, blocks = in_ranges(d, keys, orders, rows_per_block)
    frame_start, frame_end = Window.unboundedPreceding, Window.currentRow
    part = keys + ["_blk"] if blocks > 1 else keys
    w = Window.partitionBy(*part).orderBy(*[F.col(o).asc_nulls_first() for o in orders])
    w = w.rangeBetween(frame_start, frame_end) if peers else w.rowsBetween(frame_start, frame_end)
    local = d.withColumn("_in", F.sum("_v").over(w))
    if blocks == 1:
        return local.withColumn(name, F.col("_in")).drop("_v", "_in", "_blk")
    per_block = d.groupBy(*keys, "_blk").agg(F.sum("_v").alias("_bs"))
    before = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_block.withColumn("_before", F.sum("_bs").over(before)).drop("_bs")
    offsets = offsets.select(*[F.col(k).alias(f"_o_{k}") for k in keys], F.col("_blk").alias("_o_blk"),
                             "_before")
    cond = F.col("_blk") == F.col("_o_blk")
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_o_{k}"))
    joined = local.join(offsets, cond, "left")
    total = (F.when(F.col("_in").isNull() & F.col("_before").isNull(), F.lit(None))
             .otherwise(F.coalesce(F.col("_before"), F.lit(0)) + F.coalesce(F.col("_in"), F.lit(0))))
    return (joined.withColumn(name, total.cast(local.schema["_in"].dataType))
            .drop("_v", "_in", "_blk", "_o_blk", "_before", *[f"_o_{k}" for k in keys]))


def neighbours(df: DataFrame, key: Sequence[str] | str, order: Sequence[str] | str, value: Column,
               previous: str | None = None, following: str | None = None,
               rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """Add ``value`` of the key's previous and following row by ``order``, under the names given.

    The first row has no previous and the last no following one: null.
    ``order`` must be unique within a key. ``value`` should be a struct so
    that a null value and a missing row can be told apart.
    """
    keys, orders = _as_list(key), _as_list(order)
    d, blocks = in_ranges(df.withColumn("_val", value), keys, orders, rows_per_block)
    w = Window.partitionBy(*keys, *(["_blk"] if blocks > 1 else [])).orderBy(*[F.col(o).asc_nulls_first() for o in orders])
    wanted = {name: step for name, step in ((previous, F.lag), (following, F.lead)) if name}
    local = d.withColumns({name: step("_val").over(w) for name, step in wanted.items()})
    if blocks == 1:
        return local.drop("_val", "_blk")
    # Only a range's first and last row of a key have neighbours elsewhere.
    place = F.struct(*[F.col(o) for o in orders])
    ends = d.groupBy(*keys, "_blk").agg(F.min_by("_val", place).alias("_first"), F.max_by("_val", place).alias("_last"))
    across = Window.partitionBy(*keys).orderBy("_blk")
    ends = ends.select(*[F.col(k).alias(f"_o_{k}") for k in keys], F.col("_blk").alias("_o_blk"),
                       F.lag("_last").over(across).alias("_before"), F.lead("_first").over(across).alias("_after"))
    cond = F.col("_blk") == F.col("_o_blk")
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_o_{k}"))
    at_end = {name: F.row_number().over(w) == 1 if step is F.lag else F.lead(F.lit(True)).over(w).isNull() for name, step in wanted.items()}
    joined = local.withColumns({f"_end_{name}": end for name, end in at_end.items()}).join(ends, cond, "left")
    carried = {name: F.when(F.col(f"_end_{name}"), F.col("_before" if step is F.lag else "_after")).otherwise(F.col(name)) for name, step in wanted.items()}
    return (joined.withColumns(carried)
            .drop("_val", "_blk", "_o_blk", "_before", "_after", *[f"_end_{n}" for n in wanted], *[f"_o_{k}" for k in keys]))


def previous_row(df: DataFrame, key: Sequence[str] | str, order: Sequence[str] | str,
                 value: Column, name: str = "previous",
                 rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """Add ``name``: ``value`` of the key's previous row by ``order`` (see :func:`neighbours`)."""
    return neighbours(df, key, order, value, previous=name, rows_per_block=rows_per_block)
