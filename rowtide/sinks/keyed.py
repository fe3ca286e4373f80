"""Keyed target tables on plain Parquet: upserts and deletes by key, idempotent per batch.

Parquet files cannot be updated in place, so a target is a folder of
immutable parts:

``<target>/batches/b=<run>-<batch>/``
    the latest changelog row per key of one micro-batch: its values, its
    log position and its weight (+1 live, -1 deleted). Deletes are kept as
    markers so that an older event arriving later cannot revive the key.
``<target>/compactions/c=<n>/``
    the latest row per key over some finished batch parts (markers kept),
    with a ``_covered`` list of the parts it replaces.

A part counts only once Spark has committed it (its ``_SUCCESS`` file
exists), so a batch replayed after a failure is either skipped (already
committed) or rewritten whole. Readers fold the newest compaction and the
batch parts it does not cover by (position, weight) per key; the fold is an
aggregation combined map-side, so hot keys do not concentrate.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.operators.changelog import current_table

_BATCHES = "batches"
_COMPACTIONS = "compactions"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def committed(spark: SparkSession, path: str) -> bool:
    """Whether Spark finished writing the folder (it holds ``_SUCCESS``)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def run_tag(checkpoint: str) -> str:
    """A stable name for one streaming query: batch ids restart with a new checkpoint."""
    return hashlib.sha1(checkpoint.encode()).hexdigest()[:10]


def batch_part(target: str, tag: str, batch_id: int) -> str:
    return f"{target.rstrip('/')}/{_BATCHES}/b={tag}-{batch_id:012d}"


def _attempts(spark: SparkSession, path: str) -> list[str]:
    """The folders written for part ``path``: the part itself and its retries."""
    parent, name = path.rstrip("/").rsplit("/", 1)
    return [f"{parent}/{f}" for f in list_folders(spark, parent) if f == name or f.startswith(f"{name}.retry-")]


def part_committed(spark: SparkSession, path: str) -> bool:
    """Whether some attempt at part ``path`` was committed."""
    return any(committed(spark, a) for a in _attempts(spark, path))


def part_path(spark: SparkSession, path: str) -> str | None:
    """Where the committed rows of part ``path`` are."""
    return next((a for a in _attempts(spark, path) if committed(spark, a)), None)


def write_part(df: DataFrame, path: str, partition_by: Sequence[str] = (), kind: str = "parquet") -> bool:
    """Write ``df`` as part ``path`` unless it is already committed; True when written.

    Nothing is overwritten: when an earlier attempt left the folder
    uncommitted, the rows go to a new ``.retry-`` folder beside it, and
    readers take committed attempts only. A replayed part is still
    evaluated (into a no-op sink), so that a streaming batch with state
    commits its state stores as usual.
    """
    spark = df.sparkSession
    if part_committed(spark, path):
        df.write.format("noop").mode("overwrite").save()
        return False
    target = path if not path_exists(spark, path) else f"{path}.retry-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").partitionBy(*partition_by).format(kind).save(target)
    return True


def changes_per_key(changelog: DataFrame, key: Sequence[str], columns: Sequence[str],
                    order: str = "pos") -> DataFrame:
    """The last changelog row per key of a batch, retractions included as markers."""
    keys = list(key)
    carried = [c for c in columns if c not in keys]
    row = F.struct(*[F.col(c) for c in carried], F.col(order).alias("_o"), F.col("weight").alias("_w"))
    latest = changelog.groupBy(*keys).agg(F.max_by(row, F.struct(F.col(order), F.col("weight"))).alias("_r"))
    return latest.select(*keys, *[F.col("_r")[c].alias(c) for c in carried],
                         F.col("_r")["_o"].alias(order), F.col("_r")["_w"].alias("weight"))


def upsert_batch(changelog: DataFrame, target: str, key: Sequence[str], columns: Sequence[str],
                 tag: str, batch_id: int, order: str = "pos") -> bool:
    """Apply one batch of changelog rows to the target (creating it when absent).

    Returns False when the batch was already committed (a replay).
    """
    rows = changes_per_key(changelog, key, columns, order)
    return write_part(rows, batch_part(target, tag, batch_id))


def _batch_of(part: str) -> tuple[str, int]:
    tag, number = part.split("=", 1)[1].split(".retry-", 1)[0].rsplit("-", 1)
    return tag, int(number)


def _same_run_not_before(part: str, before: str) -> bool:
    tag, number = _batch_of(part)
    tag_b, number_b = _batch_of(before)
    return tag == tag_b and number >= number_b


def _parts(spark: SparkSession, target: str, before: str | None = None) -> tuple[list[str], str | None]:
    root = target.rstrip("/")
    comps = [c for c in list_folders(spark, f"{root}/{_COMPACTIONS}")
             if committed(spark, f"{root}/{_COMPACTIONS}/{c}")]
    covered: set[str] = set()
    newest = None
    if comps:
        newest = f"{root}/{_COMPACTIONS}/{sorted(comps, key=lambda c: int(c.split('=')[1]))[-1]}"
        covered = {r["part"] for r in spark.read.json(f"{newest}/_covered").collect()}
    parts = []
    taken: set[tuple[str, int]] = set()
    for b in list_folders(spark, f"{root}/{_BATCHES}"):
        if b in covered or (before is not None and _same_run_not_before(b, before)):
            continue
        batch = _batch_of(b)
        if batch not in taken and committed(spark, f"{root}/{_BATCHES}/{b}"):
            taken.add(batch)
            parts.append(f"{root}/{_BATCHES}/{b}")
    return parts, newest


def batch_parts(spark: SparkSession, target: str) -> dict[str, str]:
    """The committed batches of a target that was never compacted: their names and where their rows are."""
    parts, _ = _parts(spark, target)
    return {path.rsplit("/", 1)[1].split(".retry-", 1)[0]: path for path in parts}


def stored_rows(spark: SparkSession, target: str, before_part: str | None = None) -> DataFrame | None:
    """Every stored row (markers included) of committed parts, optionally only
    those of batches before ``before_part`` (a replayed batch reads earlier state only)."""
    before = before_part.rsplit("/", 1)[1] if before_part else None
    parts, newest = _parts(spark, target, before)
    paths = ([newest] if newest else []) + parts
    if not paths:
        return None
    # One scan over every part keeps the plan flat however many parts there are.
    return spark.read.option("mergeSchema", "true").parquet(*paths)


def live_rows(spark: SparkSession, target: str, key: Sequence[str], order: str = "pos") -> DataFrame | None:
    """The target's live rows: per key, the last stored row by (order, weight), if live."""
    rows = stored_rows(spark, target)
    if rows is None:
        return None
    return current_table(rows, list(key), order=order).drop("kind")


def compact(spark: SparkSession, target: str, key: Sequence[str], order: str = "pos") -> str:
    """Rewrite the committed parts as one compaction folder; returns its path.

    The compaction keeps the deciding row per key, delete markers included,
    so later and stale events keep applying by position. Readers switch to
    it only once its ``_SUCCESS`` and ``_covered`` list are written.
    """
    root = target.rstrip("/")
    parts, newest = _parts(spark, target)
    rows = stored_rows(spark, target)
    comps = [int(c.split("=")[1]) for c in list_folders(spark, f"{root}/{_COMPACTIONS}")]
    out = f"{root}/{_COMPACTIONS}/c={(max(comps) + 1) if comps else 0}"
    if rows is None:
        return out
    keys = list(key)
    cols = [c for c in rows.columns if c not in keys and c not in (order, "weight")]
    latest = changes_per_key(rows, keys, cols, order)
    covered = [p.rsplit("/", 1)[1] for p in parts]
    if newest:
        covered += [r["part"] for r in spark.read.json(f"{newest}/_covered").collect()]
    # The list of replaced parts goes in before the rows are committed, so
    # that a committed compaction always names what it covers.
    spark.createDataFrame([(c,) for c in covered] or [("",)], "part string") \
        .coalesce(1).write.mode("errorifexists").json(f"{out}/_covered")
    latest.write.mode("append").parquet(out)
    return out
