"""A live copy of a captured table: seeded from a snapshot, then fed by the change log.

The copy follows the table's schema. A schema change counts from its log
position, but may become known only after images beyond that position were read
under the old schema. So the copy keeps what it reads the images with, and
the changes as delivered, and reads the affected batches again:

``<target>/cut``       the log position recorded before the snapshot was read
``<target>/seed``      the snapshot's rows under the first schema
``<target>/schema``    the schema changes known so far
``<target>/events``    the distinct changes of each micro-batch, as delivered
``<target>/rows-<n>``  the last changelog row per key of a batch, read under ``n`` schema changes

Of each batch, the rows under the most schema changes count. Everything is
written in committed parts (:mod:`rowtide.sinks.keyed`), so stops, restarts and replays change nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rowtide.operators import capture as cap
from rowtide.operators import changelog as cl
from rowtide.operators import envelopes as env
from rowtide.operators.capture import CapturedTable
from rowtide.operators.schemas import SchemaChange, Version, carried
from rowtide.sinks import keyed
from rowtide.streaming.runner import trigger_options

_CHANGE = "no int, kind string, column string, pos array<bigint>, new_name string, new_type string, default string"


def _position(pos: Sequence[int]) -> Column:
    return F.array(*[F.lit(p).cast("bigint") for p in pos])


def seed(spark: SparkSession, target: str, read_cut: Callable[[], Sequence[int]], read_rows: Callable[[], DataFrame]) -> None:
    """Creates the copy from a snapshot, unless an earlier run did.

    The cut is stored before the rows are read, so no change can fall between
    them. Rows have the columns of the table's first schema.
    """
    if not keyed.part_committed(spark, f"{target}/cut"):
        keyed.write_part(spark.createDataFrame([(list(read_cut()),)], "pos array<bigint>"), f"{target}/cut")
    if not keyed.part_committed(spark, f"{target}/seed"):
        keyed.write_part(read_rows(), f"{target}/seed")


def known_changes(spark: SparkSession, target: str) -> list[SchemaChange]:
    """The schema changes stored with the copy, in the order in which they became known."""
    stored = keyed.stored_rows(spark, f"{target}/schema")
    rows = [] if stored is None else sorted(stored.collect(), key=lambda r: r.no)
    return [SchemaChange(r.kind, r.column, tuple(r.pos), r.new_name, r.new_type, r.default) for r in rows]


def versions_under(table: CapturedTable, changes: Sequence[SchemaChange]) -> list[Version]:
    return table.versions(sorted(changes, key=lambda c: c.pos))


def learn(spark: SparkSession, target: str, current: Sequence[SchemaChange]) -> bool:
    """Stores those of the ``current`` schema changes that the copy lacks; True if there were any."""
    known = known_changes(spark, target)
    new = sorted((c for c in current if c not in known), key=lambda c: c.pos)
    rows = [(k, c.kind, c.column, list(c.pos), c.new_name, c.new_type, c.default) for k, c in enumerate(new, len(known))]
    if rows:
        keyed.write_part(spark.createDataFrame(rows, _CHANGE).coalesce(1), keyed.batch_part(f"{target}/schema", "known", len(known)))
    return bool(rows)


def _read_batch(spark: SparkSession, target: str, table: CapturedTable, changes: Sequence[SchemaChange], part: str) -> None:
    """Reads the changes of one batch under the schema known now and stores the last row per key."""
    versions = versions_under(table, changes)
    delivered = spark.read.parquet(keyed.batch_parts(spark, f"{target}/events")[part]).drop("pos")
    events = cap.accepted(cap.decode_table(env.parse_envelopes(delivered), table, versions))
    # Images stay structs, so that the table's columns may have any names.
    images = {i: F.when(F.col(i).isNotNull(), F.struct(F.col(i)[table.key].alias("key"), F.col(i).alias("row"))) for i in ("before", "after")}
    rows = keyed.changes_per_key(cl.to_changelog(events.withColumns(images), ["key", "row"]), ["key"], ["row"])
    keyed.write_part(rows, f"{target}/rows-{len(changes)}/batches/{part}")


def _last_readings(spark: SparkSession, target: str, n_changes: int) -> dict[str, tuple[int, str]]:
    """For each batch, under how many schema changes it was read last, and where its rows are."""
    return {part: (n, path) for n in range(n_changes + 1) for part, path in keyed.batch_parts(spark, f"{target}/rows-{n}").items()}


def read_again(spark: SparkSession, target: str, table: CapturedTable) -> list[str]:
    """Reads those batches again that reach beyond a schema change not known when they were read; returns them."""
    changes = known_changes(spark, target)
    old = {part: n for part, (n, _) in _last_readings(spark, target, len(changes)).items() if n < len(changes)}
    if not old:
        return []
    highest = keyed.stored_rows(spark, f"{target}/events").groupBy("part").agg(F.max("pos").alias("pos")).collect()
    late = [r.part for r in highest if r.part in old and any(c.pos <= tuple(r.pos) for c in changes[old[r.part]:])]
    for part in late:
        _read_batch(spark, target, table, changes, part)
    return late


def follow(messages: DataFrame, table: CapturedTable, schema_changes: Callable[[], Sequence[SchemaChange]],
           target: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Applies the changes logged after the cut to a seeded copy.

    ``schema_changes`` returns the schema changes known at the moment. It is
    asked at the start and in every micro-batch, so that a change is taken up without a restart.
    """
    spark, tag = messages.sparkSession, keyed.run_tag(checkpoint)
    cut = _position(spark.read.parquet(keyed.part_path(spark, f"{target}/cut")).first()["pos"])

    def write(batch: DataFrame, batch_id: int) -> None:
        path = keyed.batch_part(f"{target}/events", tag, batch_id)
        part = path.rsplit("/", 1)[1]
        events = env.parse_envelopes(cap.distinct_events(batch.where(F.col("topic") == table.topic)))
        events = events.where(F.col("op").isin("c", "u", "d") & (F.col("pos") > cut))
        keyed.write_part(events.select("topic", "msg_value", "first_msg_ts", "pos", F.lit(part).alias("part")), path)
        learned = learn(spark, target, schema_changes())
        _read_batch(spark, target, table, known_changes(spark, target), part)
        if learned:
            read_again(spark, target, table)

    # An earlier run may have stopped after it learned a change and before it had read all batches again.
    learn(spark, target, schema_changes())
    read_again(spark, target, table)
    return (messages.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(**trigger_options(available_now)).start())


def live_copy(spark: SparkSession, target: str, table: CapturedTable) -> DataFrame:
    """The live rows of the copy in the newest schema known.

    The last changelog row of a key in log order decides. Keys without changes keep their snapshot row.
    """
    changes = known_changes(spark, target)
    versions = versions_under(table, changes)
    cut = spark.read.parquet(keyed.part_path(spark, f"{target}/cut")).first()["pos"]
    seeded = spark.read.parquet(keyed.part_path(spark, f"{target}/seed"))
    rows = seeded.select(F.col(table.key).alias("key"), carried(F.struct("*"), table.versions()[-1], versions[-1]).alias("row"),
                         _position(cut).alias("pos"), F.lit(1).alias("weight"))
    paths: dict[int, list[str]] = {}
    for n, path in _last_readings(spark, target, len(changes)).values():
        paths.setdefault(n, []).append(path)
    for n, read in paths.items():
        row = carried(F.col("row"), versions_under(table, changes[:n])[-1], versions[-1])
        rows = rows.unionByName(spark.read.parquet(*read).select("key", row.alias("row"), "pos", "weight"))
    return cl.current_table(rows, "key", columns=["row"]).select("row.*")
