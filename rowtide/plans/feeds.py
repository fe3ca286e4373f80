"""Loading the captured feed: messages, schema versions and typed events.

The jobs in :mod:`rowtide.plans` read a folder of Parquet tables (one file
or folder per table, ``<data_dir>/<name>.parquet``). ``cdc_messages`` holds
the topic records as a consumer dumped them, in arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.operators import capture as cap
from rowtide.operators import envelopes as env
from rowtide.operators.capture import CapturedTable
from rowtide.operators.schemas import Version, mysql_history_changes
from rowtide.plans import declared as D


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def messages(spark: SparkSession, data_dir: str, topics: list[str] | None = None,
             topic_prefix: str | None = None) -> DataFrame:
    """The dumped topic records, optionally only some topics (filter pushed to the scan)."""
    df = read_table(spark, data_dir, "cdc_messages")
    if topics is not None:
        df = df.where(F.col("topic").isin(*topics))
    if topic_prefix is not None:
        df = df.where(F.col("topic").startswith(topic_prefix))
    return df


def versions_for(spark: SparkSession, data_dir: str, table: CapturedTable) -> list[Version]:
    """Schema versions of a table: crm.member follows its DDL history."""
    if table is D.MEMBER:
        history = read_table(spark, data_dir, "schema_history")
        db, name = table.name.split(".", 1)
        return table.versions(mysql_history_changes(history, db, name))
    return table.versions()


def registry(spark: SparkSession, data_dir: str, tables=D.ALL_TABLES,
             topic_prefix: str | None = None) -> dict[str, tuple[CapturedTable, list[Version]]]:
    """Declared tables with their schema versions, optionally only those of some topics."""
    chosen = [t for t in tables if topic_prefix is None or t.topic.startswith(topic_prefix)]
    return {t.name: (t, versions_for(spark, data_dir, t)) for t in chosen}


def table_events(spark: SparkSession, data_dir: str, table: CapturedTable,
                 versions: list[Version] | None = None) -> DataFrame:
    """Distinct accepted events of one table, with typed ``before``/``after``.

    Columns include ``op``, ``pos``, ``source_ts``, ``capture_ts``, ``key``,
    ``before``, ``after``, ``before_json``, ``after_json``, ``msg_value``
    and ``first_msg_ts``.
    """
    if versions is None:
        versions = versions_for(spark, data_dir, table)
    events = cap.distinct_events(messages(spark, data_dir, [table.topic]))
    return cap.accepted(cap.decode_table(env.parse_envelopes(events), table, versions))


def table_records(spark: SparkSession, data_dir: str, table: CapturedTable,
                  versions: list[Version] | None = None) -> DataFrame:
    """Every distinct topic record of one table, decoded, with its ``reason``."""
    if versions is None:
        versions = versions_for(spark, data_dir, table)
    records = cap.deliveries(messages(spark, data_dir, [table.topic]))
    return cap.decode_table(env.parse_envelopes(records), table, versions)


def feed_events(spark: SparkSession, data_dir: str, topic_prefix: str | None = None) -> DataFrame:
    """Distinct accepted events of a mixed feed, with ``row_key`` text."""
    events = cap.distinct_events(messages(spark, data_dir, topic_prefix=topic_prefix))
    classified = cap.classify_feed(env.parse_envelopes(events), registry(spark, data_dir, topic_prefix=topic_prefix))
    return classified.where(~F.col("tombstone") & F.col("reason").isNull())


def feed_records(spark: SparkSession, data_dir: str, topic_prefix: str | None = None) -> DataFrame:
    """Every distinct topic record of a mixed feed, classified."""
    records = cap.deliveries(messages(spark, data_dir, topic_prefix=topic_prefix))
    return cap.classify_feed(env.parse_envelopes(records), registry(spark, data_dir, topic_prefix=topic_prefix))
