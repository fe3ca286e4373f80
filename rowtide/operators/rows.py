"""Row-by-row steps: projections, maps, taps, keyed sums and time zone fixes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from rowtide.functions.encodings import wall_clock_instant

CHANGELOG_COLUMNS = ("kind", "weight", "pos")


def project(changelog: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep the named columns of a changelog, with its kind, weight and position.

    Fold a changelog into a current table before dropping its key.
    """
    keep = [c for c in CHANGELOG_COLUMNS if c in changelog.columns]
    return changelog.select(*keep, *[c for c in columns if c not in keep])


def map_rows(df: DataFrame, **exprs: Column) -> DataFrame:
    """Map each record to one new record with the given named expressions."""
    return df.select(*[e.alias(name) for name, e in exprs.items()])


def tap(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    """Pass records through unchanged while counting them (read the count after an action)."""
    observation = Observation(name)
    return df.observe(observation, F.count(F.lit(1)).alias("records")), observation


def keyed_sum(df: DataFrame, key: Sequence[str] | str, value: str, name: str | None = None) -> DataFrame:
    """One final sum of ``value`` per key (64-bit for integers), combined map-side."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(F.sum(value).alias(name or value))


def normalize_times(df: DataFrame, wall_clock_columns: Sequence[str], zone: str) -> DataFrame:
    """Read zoneless wall-clock columns in the source server's time zone, as instants.

    The session zone stays as it is; only the named ``timestamp_ntz``
    columns change.
    """
    return df.withColumns({c: wall_clock_instant(F.col(c), zone) for c in wall_clock_columns})
