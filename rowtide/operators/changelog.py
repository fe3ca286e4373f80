"""Changelogs and current tables.

A changelog has one row per addition (weight +1) or retraction (weight -1)
of a row image, tagged with a kind and the event's log position:

==========  ==========  ========  ===============
event op    before      after     changelog rows
==========  ==========  ========  ===============
r, c        --          row       ``+I``
u           old row     new row   ``-U`` then ``+U``
d           old row     --        ``-D``
==========  ==========  ========  ===============

The current table keeps, per key, the changelog row that is last in log
order (at one position a retraction sorts before an addition) and drops the
key if that row is a retraction. It is one ``groupBy`` with ``max_by``;
Spark combines each key map-side before the shuffle, so a key that receives
a large share of all changes still sends one row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHANGE_KINDS = ("+I", "-U", "+U", "-D")


def to_changelog(events: DataFrame, columns: Sequence[str], keep: Sequence[str] = ("pos",),
                 op: str = "op", before: str = "before", after: str = "after") -> DataFrame:
    """Expand events with typed images into changelog rows.

    Output columns: ``kind``, ``weight``, then ``keep`` (event columns such
    as ``pos``), then ``columns`` taken from the image.
    """
    o = F.col(op)
    retract_kind = F.when(o == "u", F.lit("-U")).when(o == "d", F.lit("-D"))
    add_kind = F.when(o.isin("r", "c"), F.lit("+I")).when(o == "u", F.lit("+U"))
    entries = F.array(
        F.struct(retract_kind.alias("kind"), F.lit(-1).alias("weight"), F.col(before).alias("image")),
        F.struct(add_kind.alias("kind"), F.lit(1).alias("weight"), F.col(after).alias("image")),
    )
    present = F.filter(entries, lambda x: x["kind"].isNotNull() & x["image"].isNotNull())
    rows = events.select(*[F.col(k) for k in keep], F.inline(present))
    return rows.select("kind", "weight", *keep, *[F.col("image")[c].alias(c) for c in columns])


def current_table(changelog: DataFrame, key: Sequence[str] | str, order: str = "pos",
                  columns: Sequence[str] | None = None) -> DataFrame:
    """The live rows: per key, the last changelog row by (order, weight), if an addition.

    ``columns`` (default: all but ``kind`` and ``weight``) are carried
    through; project before calling so that only needed columns are packed
    into the aggregation buffer.
    """
    keys = [key] if isinstance(key, str) else list(key)
    if columns is None:
        columns = [c for c in changelog.columns if c not in ("weight",)]
    carried = [c for c in columns if c not in keys]
    row = F.struct(*[F.col(c) for c in carried], F.col("weight").alias("_weight"))
    latest = (changelog.groupBy(*keys)
              .agg(F.max_by(row, F.struct(F.col(order), F.col("weight"))).alias("_row")))
    return (latest.where(F.col("_row._weight") == 1)
            .select(*keys, *[F.col("_row")[c].alias(c) for c in carried]))


def latest_per_key(df: DataFrame, key: Sequence[str] | str, order: Column | str,
                   columns: Sequence[str]) -> DataFrame:
    """Per key, the row with the greatest ``order`` (combined map-side)."""
    keys = [key] if isinstance(key, str) else list(key)
    order = F.col(order) if isinstance(order, str) else order
    row = F.struct(*[F.col(c) for c in columns if c not in keys])
    latest = df.groupBy(*keys).agg(F.max_by(row, order).alias("_row"))
    return latest.select(*keys, "_row.*")


def filter_changes(changelog: DataFrame, predicate: Column) -> DataFrame:
    """Filter a changelog row by row, on each row's own image.

    An update that leaves the filter keeps only its retraction and one that
    enters keeps only its addition, so folding the result gives the current
    rows that match. A null predicate fails.
    """
    return changelog.where(F.coalesce(predicate, F.lit(False)))


def changes_as_text(changelog: DataFrame, columns: Sequence[str]) -> Column:
    """A changelog row printed as ``kind[v1, v2, ...]``, null printed as ``null``."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in columns]
    return F.concat(F.col("kind"), F.lit("["), F.concat_ws(", ", *parts), F.lit("]"))
