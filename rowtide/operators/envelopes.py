"""Change messages as envelopes: parse, order, classify.

A change message is a topic record whose value is a JSON change event. Two
event shapes are understood:

* relational events with ``before``, ``after``, ``source``, ``op`` and
  ``ts_ms`` (MySQL, PostgreSQL, Oracle, SQL Server), and
* document change-stream events with ``operationType``, ``documentKey``,
  ``clusterTime``, ``wallTime``, ``ns`` and ``fullDocument`` (MongoDB).

:func:`parse_envelopes` parses the value once and derives, per message, the
table (``namespace.table``), the normalised operation, the log position and
the two row images as JSON text. The functions of
:mod:`rowtide.operators.capture` then decide whether each message is an
accepted event or a reject, and why, by parsing the images under the
table's declared schema. Everything is column expressions over one
narrow stage; no rows move until a caller groups them.

Positions are arrays of bigint compared element by element, and only within
one source server:

* MySQL ``[binlog file number, pos, row]``
* PostgreSQL ``[lsn]``
* Oracle ``[commit_scn, scn]`` (``commit_scn`` falls back to ``scn``)
* SQL Server ``[commit_lsn, change_lsn, event_serial_no]``, LSNs as integers
* MongoDB ``[clusterTime.t, clusterTime.i]``
* other feeds ``[source.pos]``
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowtide.functions import encodings as enc
from rowtide.operators.columns import compute_once

_S = T.StringType()

# Every leaf is read as text so that only invalid JSON makes a record corrupt;
# numbers are cast afterwards with try_cast.
ENVELOPE_SCHEMA = T.StructType([
    T.StructField("before", _S),
    T.StructField("after", _S),
    T.StructField("source", T.StructType([T.StructField(n, _S) for n in (
        "version", "connector", "name", "ts_ms", "snapshot", "db", "schema", "table",
        "file", "pos", "row", "lsn", "scn", "commit_scn", "change_lsn", "commit_lsn",
        "event_serial_no")])),
    T.StructField("op", _S),
    T.StructField("ts_ms", _S),
    T.StructField("operationType", _S),
    T.StructField("clusterTime", T.StructType([T.StructField("$timestamp", T.StructType([
        T.StructField("t", _S), T.StructField("i", _S)]))])),
    T.StructField("wallTime", T.StructType([T.StructField("$date", _S)])),
    T.StructField("ns", T.StructType([T.StructField("db", _S), T.StructField("coll", _S)])),
    T.StructField("documentKey", T.StructType([T.StructField("_id", T.StructType([
        T.StructField("$oid", _S)]))])),
    T.StructField("fullDocument", _S),
    T.StructField("_corrupt", _S),
])

RELATIONAL_OPS = ("r", "c", "u", "d")
# Change-stream operation types and the relational operation each stands for.
DOCUMENT_OPS = {"insert": "c", "update": "u", "replace": "u", "delete": "d"}

REASONS = ("malformed", "unknown_op", "missing_image", "null_key", "bad_type")


def _long(c: Column) -> Column:
    return c.try_cast("bigint")


def position(env: Column, connector: Column) -> Column:
    """The log position of an event, as ``array<bigint>``, by connector."""
    src = env["source"]
    scn = _long(src["scn"])
    ts = env["clusterTime"]["$timestamp"]
    return (F.when(connector == "mysql",
                   F.array(enc.binlog_file_number(src["file"]), _long(src["pos"]), _long(src["row"])))
            .when(connector == "postgresql", F.array(_long(src["lsn"])))
            .when(connector == "oracle", F.array(F.coalesce(_long(src["commit_scn"]), scn), scn))
            .when(connector == "sqlserver",
                  F.array(enc.hex_lsn(src["commit_lsn"]), enc.hex_lsn(src["change_lsn"]),
                          F.coalesce(_long(src["event_serial_no"]), F.lit(0).cast("bigint"))))
            .when(connector == "mongodb", F.array(_long(ts["t"]), _long(ts["i"])))
            .otherwise(F.array(_long(src["pos"]))))


def parse_envelopes(messages: DataFrame, value: str = "msg_value") -> DataFrame:
    """Add the parsed envelope columns to a frame of change messages.

    Added columns: ``tombstone``, ``malformed``, ``connector``, ``db``
    (namespace: schema where present, else database), ``tbl``, ``table_name``
    (``db.tbl``), ``raw_op``, ``op`` (document operations mapped to c, u, d),
    ``op_known``, ``pos``, ``source_ts``, ``capture_ts``, ``before_json``,
    ``after_json`` (document events: the full document) and ``document_key``.
    """
    env = F.from_json(F.col(value), ENVELOPE_SCHEMA,
                      {"columnNameOfCorruptRecord": "_corrupt", "mode": "PERMISSIVE"})
    df = compute_once(messages, {"_env": env})
    e = F.col("_env")
    is_doc = e["operationType"].isNotNull() | e["ns"].isNotNull() | e["documentKey"].isNotNull()
    doc_op = F.element_at(F.create_map(*[x for k, v in DOCUMENT_OPS.items()
                                         for x in (F.lit(k), F.lit(v))]), e["operationType"])
    df = df.withColumns({
        "tombstone": F.col(value).isNull(),
        "malformed": F.col(value).isNotNull() & (e.isNull() | e["_corrupt"].isNotNull()),
        "_doc": is_doc,
    })
    df = df.withColumns({
        "connector": F.when(F.col("_doc"), F.lit("mongodb")).otherwise(e["source"]["connector"]),
        "db": F.when(F.col("_doc"), e["ns"]["db"]).otherwise(
            F.coalesce(e["source"]["schema"], e["source"]["db"])),
        "tbl": F.when(F.col("_doc"), e["ns"]["coll"]).otherwise(e["source"]["table"]),
        "raw_op": F.when(F.col("_doc"), e["operationType"]).otherwise(e["op"]),
        "op": F.when(F.col("_doc"), doc_op).otherwise(e["op"]),
        "op_known": F.when(F.col("_doc"), e["operationType"].isin(*DOCUMENT_OPS))
                     .otherwise(e["op"].isin(*RELATIONAL_OPS)),
        "source_ts": F.when(F.col("_doc"), enc.epoch_millis_instant(_long(e["wallTime"]["$date"])))
                      .otherwise(enc.epoch_millis_instant(_long(e["source"]["ts_ms"]))),
        "capture_ts": enc.epoch_millis_instant(_long(e["ts_ms"])),
        "before_json": F.when(~F.col("_doc"), e["before"]),
        "after_json": F.when(F.col("_doc"), e["fullDocument"]).otherwise(e["after"]),
        "document_key": e["documentKey"]["_id"]["$oid"],
    })
    df = df.withColumns({
        "table_name": F.concat_ws(".", "db", "tbl"),
        "pos": position(e, F.col("connector")),
    })
    return df.drop("_env", "_doc")


def image_reason(op: Column, before_img: Column | None, after_img: Column | None,
                 before_json: Column, after_json: Column, key_before: Column | None,
                 key_after: Column | None, document: bool) -> Column:
    """The first reject reason of a parsed, known-op event, or null if accepted.

    ``before_img``/``after_img`` are typed images from
    :func:`rowtide.operators.schemas.with_typed_images` (with ``_fits``).
    The keys count as null only where the image states none: one of the wrong
    type is ``bad_type``.
    """
    if document:
        missing = (op != "d") & after_json.isNull()
        null_key = key_after.isNull()
        bad = after_json.isNotNull() & ~F.coalesce(after_img["_fits"], F.lit(False))
    else:
        missing = ((op.isin("r", "c", "u") & after_json.isNull())
                   | (op.isin("u", "d") & before_json.isNull()))
        null_key = ((after_json.isNotNull() & key_after.isNull())
                    | (before_json.isNotNull() & key_before.isNull()))
        bad = ((after_json.isNotNull() & ~F.coalesce(after_img["_fits"], F.lit(False)))
               | (before_json.isNotNull() & ~F.coalesce(before_img["_fits"], F.lit(False))))
    return (F.when(missing, F.lit("missing_image"))
            .when(null_key, F.lit("null_key"))
            .when(bad, F.lit("bad_type")))


def envelope_reason(inner: Column) -> Column:
    """Prefix the envelope-level checks to a table-level reason."""
    return (F.when(F.col("tombstone"), F.lit(None).cast("string"))
            .when(F.col("malformed"), F.lit("malformed"))
            .when(~F.coalesce(F.col("op_known"), F.lit(False)), F.lit("unknown_op"))
            .otherwise(inner))
