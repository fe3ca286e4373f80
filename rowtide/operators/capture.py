"""Captured tables: decode one table's events, or classify a whole feed.

A :class:`CapturedTable` names a source table, the topic that carries it,
its key and its first declared schema. :func:`decode_table` turns the
table's envelopes into typed events; :func:`classify_feed` gives every
message of a mixed feed its table, key text and reject reason in one pass.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.operators import envelopes as env
from rowtide.operators.columns import compute_once
from rowtide.operators.schemas import Field, Version, build_versions, typed_image_columns, with_typed_images


@dataclass(frozen=True)
class CapturedTable:
    """A source table as its change feed carries it."""
    name: str                    # namespace.table, as the events name it
    topic: str                   # topic of its change messages
    connector: str               # mysql, postgresql, oracle, sqlserver, mongodb
    key: str                     # key column (document tables: the document key)
    fields: tuple[Field, ...]    # first declared schema
    zone: str | None = None      # server time zone for wall-clock columns
    document: bool = False       # images are whole documents, keyed by documentKey

    def versions(self, changes=()) -> list[Version]:
        return build_versions(self.fields, list(changes))


def deliveries(messages: DataFrame) -> DataFrame:
    """One row per topic record: redelivered copies share (topic, partition, offset)."""
    return messages.dropDuplicates(["topic", "kpartition", "koffset"])


def distinct_events(messages: DataFrame) -> DataFrame:
    """One row per distinct non-null value text per topic.

    Redeliveries and producer retries carry the same text and count once.
    ``first_msg_ts`` is the earliest delivery time of the text. The group-by
    combines copies map-side before the shuffle, so repeated deliveries
    never reach one task together.
    """
    return (messages.where(F.col("msg_value").isNotNull())
            .groupBy("topic", "msg_value")
            .agg(F.min("msg_ts").alias("first_msg_ts")))


def _keys(table: CapturedTable, before: Column, after: Column) -> tuple[Column, Column]:
    if table.document:
        k = F.col("document_key")
        return k, k
    return before[table.key], after[table.key]


def _stated_keys(table: CapturedTable, before: Column, after: Column) -> tuple[Column, Column]:
    """The keys as text, taken from the JSON image where the value does not fit the key's type."""
    if table.document:
        return before, after
    return (F.coalesce(before.cast("string"), F.get_json_object("before_json", f"$.{table.key}")),
            F.coalesce(after.cast("string"), F.get_json_object("after_json", f"$.{table.key}")))


def decode_table(envelopes: DataFrame, table: CapturedTable,
                 versions: list[Version] | None = None) -> DataFrame:
    """Typed events of one table, with their reject reason.

    Input: output of :func:`rowtide.operators.envelopes.parse_envelopes`.
    Adds ``before`` and ``after`` (structs of the newest schema, null when
    absent), ``key`` (from after, else before) and ``reason`` (null for an
    accepted event and for tombstones). Select the table's topic first.
    """
    versions = versions or table.versions()
    df = with_typed_images(envelopes, {"before": "before_json", "after": "after_json"},
                           F.col("pos"), versions, table.zone)
    kb, ka = _keys(table, F.col("before"), F.col("after"))
    inner = env.image_reason(F.col("op"), F.col("before"), F.col("after"), F.col("before_json"),
                             F.col("after_json"), *_stated_keys(table, kb, ka), table.document)
    return df.withColumns({
        "key": F.coalesce(ka, kb) if not table.document else ka,
        "reason": env.envelope_reason(inner),
    })


def accepted(df: DataFrame) -> DataFrame:
    """Keep accepted events: not tombstones, no reject reason."""
    return df.where(~F.col("tombstone") & F.col("reason").isNull())


def classify_feed(envelopes: DataFrame, tables: dict[str, tuple[CapturedTable, list[Version]]]) -> DataFrame:
    """Give every message of a mixed feed its ``reason`` and ``row_key``.

    ``row_key`` is the key as text (from after, else before; documents:
    the document key). Messages of tables not in ``tables`` are checked at
    the envelope level and for missing images only. Each table's typed
    images are computed once, as their own columns, and only for that
    table's rows.
    """
    df = envelopes
    typed: list[str] = []
    for i, (name, (table, versions)) in enumerate(tables.items()):
        # Only the keys are read from the images, so no other value is decoded beyond its check.
        parsed, images = typed_image_columns({f"_b{i}": "before_json", f"_a{i}": "after_json"}, versions,
                                             table.zone, only=("table_name", name), suffix=str(i), columns=[table.key])
        # One step per table keeps each generated method small.
        df = compute_once(df, parsed).withColumns(images).drop(*parsed)
        typed += list(images)
    reason = None
    row_key = None
    for i, (name, (table, versions)) in enumerate(tables.items()):
        before, after = F.col(f"_b{i}"), F.col(f"_a{i}")
        kb, ka = _keys(table, before, after)
        r = env.image_reason(F.col("op"), before, after, F.col("before_json"), F.col("after_json"),
                             *_stated_keys(table, kb, ka), table.document)
        k = F.coalesce(ka, kb).cast("string")
        cond = F.col("table_name") == name
        reason = F.when(cond, r) if reason is None else reason.when(cond, r)
        row_key = F.when(cond, k) if row_key is None else row_key.when(cond, k)
    op = F.col("op")
    generic_missing = ((op.isin("r", "c", "u") & F.col("after_json").isNull())
                       | (op.isin("u", "d") & F.col("before_json").isNull()))
    reason = reason.otherwise(F.when(generic_missing, F.lit("missing_image")))
    return df.withColumns({
        "reason": env.envelope_reason(reason),
        "row_key": row_key,
    }).drop(*typed)
