"""States of captured rows over time: by log position, and by day of the source's clock.

All functions take changelog rows (see :mod:`rowtide.operators.changelog`):
``weight`` +1 for an added image and -1 for a retracted one, ``pos`` for the
log position, and the image's columns. At one position a retraction comes
before an addition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtide.operators.running import DEFAULT_ROWS_PER_BLOCK, neighbours
from rowtide.session import checkpointed


def row_versions(changelog: DataFrame, key: str, columns: Sequence[str],
                 rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """Every image that a key ever had, live from ``from_pos`` up to, but not at, ``to_pos``.

    ``to_pos`` is the next position at which the key is added or retracted,
    null for current rows. A key that receives a large share of all changes
    is split over many tasks.
    """
    # Counting and dealing the rows would each compute them anew.
    at = checkpointed(changelog.groupBy(key, "pos").agg(
        F.max("weight").alias("weight"), F.max_by(F.struct(*columns), "weight").alias("row")))
    found = neighbours(at, key, "pos", F.struct("pos"), following="later", rows_per_block=rows_per_block)
    return found.where("weight = 1").select(
        key, F.col("pos").alias("from_pos"), F.col("later.pos").alias("to_pos"), "row.*")


def utc_day(instant: Column) -> Column:
    """The UTC date of an instant, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(instant) / 86_400_000_000).cast("int"))


def daily_states(changelog: DataFrame, key: str, columns: Sequence[str], time: str = "source_ts") -> DataFrame:
    """What each key's row was at the start and at the end of every UTC day with changes to it.

    The source's clock and the log may disagree in order. At a moment, the last
    row in log order counts among those whose ``time`` lies before it. Returns ``key``, ``day``, and
    ``before`` and ``after`` (structs of ``columns``, null for an absent row). A key costs
    one row for each day and task, however often it changes.
    """
    row = F.struct("pos", "weight", F.struct(*columns).alias("row"))
    days = changelog.withColumn("day", utc_day(F.col(time))).groupBy(key, "day").agg(F.max(row).alias("last"))
    by_day = Window.partitionBy(key).orderBy("day")
    so_far = days.withColumn("last", F.max("last").over(by_day))
    after = so_far.select(key, "day", F.when(F.col("last.weight") == 1, F.col("last.row")).alias("after"))
    return after.withColumn("before", F.lag("after").over(by_day))


def on_each_day(states: DataFrame, key: str, days: DataFrame) -> DataFrame:
    """Repeats each key's row of ``states`` (with a ``day``) on all of ``days`` until its next row."""
    following = F.lead("day").over(Window.partitionBy(key).orderBy("day"))
    last = days.agg(F.max("day")).scalar()
    until = F.coalesce(F.date_sub(following, 1), F.greatest("day", last))
    spread = states.withColumn("until", until).withColumn("day", F.explode(F.sequence("day", "until"))).drop("until")
    return spread.join(days, "day", "left_semi")


def stretches(pieces: DataFrame, key: str, start: str, end: str, columns: Sequence[str],
              rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """Joins adjoining pieces of a key that agree in ``columns`` (nulls are equal).

    A piece lasts from ``start`` up to, but not at, ``end``; a null end is open.
    Pieces of a key must not overlap. Keys with very many pieces are split over tasks.
    """
    near = neighbours(pieces, key, start, F.struct(start, end, F.struct(*columns).alias("row")),
                      previous="left", following="right", rows_per_block=rows_per_block)
    row = F.struct(*columns)
    opens = ~F.coalesce((F.col("left")[end] == F.col(start)) & F.col("left.row").eqNullSafe(row), F.lit(False))
    closes = ~F.coalesce((F.col("right")[start] == F.col(end)) & F.col("right.row").eqNullSafe(row), F.lit(False))
    # Without the pieces inside a stretch, its last piece follows its first one.
    edges = near.select(key, start, end, *columns, opens.alias("opens"), closes.alias("closes")).where("opens or closes")
    paired = neighbours(edges, key, start, F.struct(end), following="last", rows_per_block=rows_per_block)
    return paired.where("opens").select(key, start, F.when(F.col("closes"), F.col(end)).otherwise(F.col("last")[end]).alias(end), *columns)
