"""Streaming jobs over change feeds and text streams.

Every job takes a streaming DataFrame (topic records with the columns of
:data:`MESSAGE_SCHEMA`, or lines of text), writes to folders given as
arguments, keeps its progress in ``checkpoint`` and returns the started
:class:`StreamingQuery`. Stateful results are kept in keyed Parquet targets
(:mod:`rowtide.sinks.keyed`) written once per micro-batch, so a batch that
is replayed after a failure changes nothing twice. No job drops a record for
being late: none uses a watermark.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rowtide.functions.split import explode_tokens, split_on_whitespace
from rowtide.operators import capture as cap
from rowtide.operators import changelog as cl
from rowtide.operators import envelopes as env
from rowtide.operators.capture import CapturedTable
from rowtide.operators.running import running_total
from rowtide.operators.schemas import Version
from rowtide.sinks import keyed
from rowtide.streaming.runner import trigger_options

MESSAGE_SCHEMA = ("topic string, kpartition int, koffset bigint, msg_key string, msg_value string, "
                  "msg_ts timestamp")


def read_messages(spark: SparkSession, path: str, files_per_batch: int = 1) -> DataFrame:
    """Topic records arriving as Parquet files in ``path``, under the declared message schema."""
    return (spark.readStream.schema(MESSAGE_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
            .parquet(path))


def read_kafka(spark: SparkSession, servers: str, topics: str, group_prefix: str) -> DataFrame:
    """Topic records from Kafka from the earliest offset, as dumped-record columns.

    Consumer progress is kept by the query checkpoint; ``group_prefix``
    names the consumer group under which the broker sees the reads.
    """
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
           .option("subscribe", topics).option("startingOffsets", "earliest")
           .option("groupIdPrefix", group_prefix).load())
    return raw.select("topic", F.col("partition").alias("kpartition"), F.col("offset").alias("koffset"),
                      F.col("key").cast("string").alias("msg_key"),
                      F.col("value").cast("string").alias("msg_value"),
                      F.col("timestamp").alias("msg_ts"))


def _value_hash(c: str = "msg_value"):
    return F.sha2(F.col(c), 256)


def member_json_capture(messages: DataFrame, topic: str, out_path: str, checkpoint: str,
                        available_now: bool = False) -> StreamingQuery:
    """Emit each distinct change event of ``topic`` once, as its JSON text.

    Every received record is counted (observed metric ``records``). Events
    whose value parses and whose op is r, c, u or d are kept, each value
    text once across the whole stream (its SHA-256 is the dedup key, kept in
    the state store), and written as JSON lines with op, MySQL position and
    key. The file sink and the checkpoint make the output exactly-once.
    """
    received = messages.where(F.col("topic") == topic).observe("received", F.count(F.lit(1)).alias("records"))
    parsed = env.parse_envelopes(received)
    events = parsed.where(~F.col("tombstone") & ~F.col("malformed") & F.col("op").isin(*env.RELATIONAL_OPS))
    events = events.withColumn("_h", _value_hash()).dropDuplicates(["_h"])
    key = F.when(F.col("after_json").isNotNull(), F.get_json_object("after_json", "$.id")) \
        .otherwise(F.get_json_object("before_json", "$.id"))
    out = events.select(F.col("msg_value").alias("event"), "op", "pos", key.try_cast("bigint").alias("id"))
    return (out.writeStream.format("json").option("path", out_path)
            .option("checkpointLocation", checkpoint).trigger(**trigger_options(available_now)).start())


def ingest_events(messages: DataFrame, registry: dict[str, tuple[CapturedTable, list[Version]]],
                  target: str, checkpoint: str, available_now: bool = False,
                  on_batch_written: Callable[[int], None] | None = None) -> StreamingQuery:
    """Ingest every accepted event of all topics into ``target``, each exactly once.

    Each event (distinct value text per topic, deduplicated across batches in
    the state store) becomes one row: topic, op, position, key text. A
    micro-batch is written to its own part and skipped when replayed.
    ``on_batch_written`` runs after the write and before the batch commits.
    """
    classified = cap.classify_feed(env.parse_envelopes(messages), registry)
    events = classified.where(~F.col("tombstone") & F.col("reason").isNull())
    events = events.withColumn("_h", _value_hash()).dropDuplicates(["topic", "_h"])
    rows = events.select("topic", "op", "pos", "row_key")
    tag = keyed.run_tag(checkpoint)

    def write(batch: DataFrame, batch_id: int) -> None:
        keyed.write_part(batch, keyed.batch_part(target, tag, batch_id))
        if on_batch_written is not None:
            on_batch_written(batch_id)

    return (rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(**trigger_options(available_now)).start())


def read_parts(spark: SparkSession, target: str) -> DataFrame | None:
    """All committed parts of a target, as written."""
    return keyed.stored_rows(spark, target)


def _table_batch(batch: DataFrame, table: CapturedTable, versions: list[Version]) -> DataFrame:
    events = cap.distinct_events(batch.where(F.col("topic") == table.topic))
    return cap.accepted(cap.decode_table(env.parse_envelopes(events), table, versions))


def upsert_table_stream(messages: DataFrame, table: CapturedTable, versions: list[Version], target: str,
                        checkpoint: str, columns: Sequence[str] | None = None,
                        available_now: bool = False) -> StreamingQuery:
    """Apply a captured table's changes to a keyed target, idempotently.

    Per micro-batch: decode the table's accepted events, expand them into
    changelog rows, keep the last row per key (deletes as markers) and
    write that part. Readers fold parts by position, so stale or repeated
    events never win and an old update cannot revive a deleted key.
    """
    cols = list(columns or [f.name for f in versions[-1].fields])
    tag = keyed.run_tag(checkpoint)

    def write(batch: DataFrame, batch_id: int) -> None:
        changes = cl.to_changelog(_table_batch(batch, table, versions), cols, keep=("pos",))
        keyed.upsert_batch(changes, target, [table.key], cols, tag, batch_id)

    return (messages.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(**trigger_options(available_now)).start())


def document_table_stream(messages: DataFrame, collection: CapturedTable, target: str, checkpoint: str,
                          available_now: bool = False) -> StreamingQuery:
    """Replicate a document collection to a keyed target of id, document (JSON text) and position.

    A change carries the whole document, so it replaces the earlier one with all
    its fields. Documents need no fixed columns: fields never seen before
    are kept. A delete carries only the key; its marker keeps older
    changes that arrive later from bringing the document back.
    """
    tag = keyed.run_tag(checkpoint)

    def write(batch: DataFrame, batch_id: int) -> None:
        events = _table_batch(batch, collection, collection.versions())
        gone = F.col("op") == "d"
        rows = events.select(F.col("key").alias("id"), F.when(~gone, F.col("after_json")).alias("document"),
                             "pos", F.when(gone, F.lit(-1)).otherwise(F.lit(1)).alias("weight"))
        keyed.upsert_batch(rows, target, ["id"], ["id", "document"], tag, batch_id)

    return (messages.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(**trigger_options(available_now)).start())


def text_file_ingest(lines: DataFrame, target: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Append a stream of lines to a table of Parquet files, each line exactly once.

    The checkpoint records the files read, and the table's own log the files
    written, so a restart neither loses nor repeats a line.
    """
    return (lines.writeStream.format("parquet").option("path", target).option("checkpointLocation", checkpoint)
            .trigger(**trigger_options(available_now)).start())


def write_versions(spark: SparkSession, target: str, versions: list[Version]) -> None:
    """Store a table's schema versions beside its data, so that a restart sees them."""
    path = f"{target.rstrip('/')}/_versions"
    if keyed.part_committed(spark, path):
        return
    if keyed.path_exists(spark, path):
        path = f"{path}.retry-{uuid.uuid4().hex[:8]}"
    rows = [(v.number, list(v.from_pos) if v.from_pos else None,
             [f"{f.name}:{f.type}" for f in v.fields]) for v in versions]
    spark.createDataFrame(rows, "version int, from_pos array<bigint>, columns array<string>") \
        .coalesce(1).write.mode("errorifexists").json(path)


def route_tables(routes: Sequence[tuple[str, str, str]], tables: Sequence[CapturedTable],
                 connector: str | None = None) -> list[CapturedTable]:
    """Tables whose namespace and name fully match one of (namespace pattern, table pattern)."""
    out = []
    for t in tables:
        ns, name = t.name.split(".", 1)
        if connector is not None and t.connector != connector:
            continue
        if any(re.fullmatch(n, ns) and re.fullmatch(p, name) for n, p, *_ in routes):
            out.append(t)
    return out


def replicate_stream(messages: DataFrame,
                     targets: dict[str, tuple[list[tuple[CapturedTable, list[Version]]], list[str]]],
                     root: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Replicate captured tables from one mixed feed, each route to its own target.

    ``targets`` maps a target name to (the tables routed to it with their
    schema versions, key columns). Per micro-batch the feed is read once
    (persisted for the batch), and each target's changes are upserted into
    ``root/<target>``. Images are read under the schema version in force at
    their position and carried to the newest version, which is stored
    beside the data.
    """
    tag = keyed.run_tag(checkpoint)
    spark = messages.sparkSession
    for name, (tables, key) in targets.items():
        write_versions(spark, f"{root.rstrip('/')}/{name}", tables[0][1])

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for name, (tables, key) in targets.items():
                changes = None
                cols: list[str] = []
                for table, versions in tables:
                    names = [f.name for f in versions[-1].fields]
                    part = cl.to_changelog(_table_batch(batch, table, versions), names, keep=("pos",))
                    changes = part if changes is None else changes.unionByName(part, allowMissingColumns=True)
                    cols += [n for n in names if n not in cols]
                keyed.upsert_batch(changes, f"{root.rstrip('/')}/{name}", key, cols, tag, batch_id)
        finally:
            batch.unpersist()

    return (messages.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(**trigger_options(available_now)).start())


def word_totals_stream(lines: DataFrame, target: str, checkpoint: str,
                       available_now: bool = False) -> StreamingQuery:
    """Maintain each word's total over a stream of lines, split at whitespace runs.

    A streaming aggregation keeps the totals in the state store (combined
    map-side per batch) and emits, per micro-batch, the words whose totals
    changed; these upserts go to a keyed target ordered by batch.
    """
    words = explode_tokens(lines.select("value"), split_on_whitespace(F.col("value")))
    totals = words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    tag = keyed.run_tag(checkpoint)

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("word", "n", F.array(F.lit(batch_id).cast("bigint")).alias("pos"),
                            F.lit(1).alias("weight"))
        keyed.write_part(rows, keyed.batch_part(target, tag, batch_id))

    return (totals.writeStream.outputMode("update").foreachBatch(write)
            .option("checkpointLocation", checkpoint).trigger(**trigger_options(available_now)).start())


def running_totals_stream(records: DataFrame, key: Sequence[str], value: str, order: Sequence[str],
                          out_columns: Sequence[str], output: str, state: str, checkpoint: str,
                          name: str = "n", available_now: bool = False) -> StreamingQuery:
    """For every record of a stream, its key's running total of ``value`` so far.

    Within a micro-batch records count in ``order``; earlier batches count
    before later ones. The totals per key after each batch are kept in the
    keyed target ``state``; a batch reads the totals of earlier batches only,
    adds its own running sums (split by order range for hot keys) and writes
    both its output rows and the new totals as parts named by batch, so a
    replayed batch gives the same rows. State never expires.
    """
    keys = list(key)
    tag = keyed.run_tag(checkpoint)
    # A batch is kept while it is worked on, so it holds no other columns, such as the whole line of a word.
    records = records.select(*dict.fromkeys([*keys, value, *order, *(c for c in out_columns if c != name)]))

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        out_part = keyed.batch_part(output, tag, batch_id)
        state_part = keyed.batch_part(state, tag, batch_id)
        if keyed.part_committed(spark, out_part) and keyed.part_committed(spark, state_part):
            return
        batch.persist()
        try:
            local = running_total(batch, keys, value, list(order), name="_local", peers=False)
            prior = keyed.stored_rows(spark, state, before_part=state_part)
            if prior is not None:
                prior = cl.current_table(prior, keys, order="pos").select(*keys, F.col("total").alias("_prior"))
                cond = None
                for k in keys:
                    c = local[k].eqNullSafe(prior[k])
                    cond = c if cond is None else cond & c
                local = local.join(prior, cond, "left").drop(*[prior[k] for k in keys])
            else:
                local = local.withColumn("_prior", F.lit(None).cast("bigint"))
            both_null = F.col("_local").isNull() & F.col("_prior").isNull()
            total = F.when(~both_null, F.coalesce("_prior", F.lit(0)) + F.coalesce("_local", F.lit(0)))
            rows = local.withColumn(name, total.cast("bigint"))
            keyed.write_part(rows.select(*out_columns), out_part)
            sums = batch.groupBy(*keys).agg(F.sum(value).alias("_s"))
            new_state = sums
            if prior is not None:
                cond = None
                for k in keys:
                    c = sums[k].eqNullSafe(prior[k])
                    cond = c if cond is None else cond & c
                new_state = sums.join(prior, cond, "left").drop(*[prior[k] for k in keys])
            else:
                new_state = new_state.withColumn("_prior", F.lit(None).cast("bigint"))
            new_total = F.when(F.col("_s").isNotNull() | F.col("_prior").isNotNull(),
                               F.coalesce("_prior", F.lit(0)) + F.coalesce("_s", F.lit(0)))
            keyed.write_part(new_state.select(*keys, new_total.cast("bigint").alias("total"),
                                              F.array(F.lit(batch_id).cast("bigint")).alias("pos"),
                                              F.lit(1).alias("weight")), state_part)
        finally:
            batch.unpersist()

    return (records.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(**trigger_options(available_now)).start())


def table_changelog_stream(messages: DataFrame, table: CapturedTable, versions: list[Version],
                           columns: Sequence[str], target: str, lines_target: str, checkpoint: str,
                           available_now: bool = False) -> StreamingQuery:
    """A captured table's changelog as a stream, each event once, also printed as lines.

    The table is declared by ``table`` (schema and key). Each distinct value
    text is kept once across the stream (its SHA-256 in the state store),
    decoded under the declared schema, and expanded into ``+I/-U/+U/-D``
    rows with their position. Per micro-batch the rows go to a committed
    part of ``target`` and their printed form (``kind[v1, v2, ...]``) to a
    part of ``lines_target``.
    """
    mine = messages.where((F.col("topic") == table.topic) & F.col("msg_value").isNotNull())
    distinct = mine.withColumn("_h", _value_hash()).dropDuplicates(["_h"])
    tag = keyed.run_tag(checkpoint)

    def write(batch: DataFrame, batch_id: int) -> None:
        events = cap.accepted(cap.decode_table(env.parse_envelopes(batch), table, versions))
        rows = cl.to_changelog(events, columns, keep=("pos",)).select("kind", *columns, "pos").persist()
        try:
            keyed.write_part(rows, keyed.batch_part(target, tag, batch_id))
            printed = rows.select(cl.changes_as_text(rows, columns).alias("value"))
            part = keyed.batch_part(lines_target, tag, batch_id)
            if not keyed.part_committed(batch.sparkSession, part):
                if keyed.path_exists(batch.sparkSession, part):
                    part = f"{part}.retry-{uuid.uuid4().hex[:8]}"
                printed.write.mode("errorifexists").option("lineSep", "\n").text(part)
        finally:
            rows.unpersist()

    return (distinct.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(**trigger_options(available_now)).start())
