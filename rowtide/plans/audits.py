"""Audits of captured tables: what updates changed, what was missed, and whether a snapshot can be relied on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowtide.functions import encodings as enc
from rowtide.operators import changelog as cl
from rowtide.operators.history import row_versions, stretches
from rowtide.plans import declared as D
from rowtide.plans import feeds
from rowtide.plans.history import member_history
from rowtide.session import checkpointed


def _printed(value: Column, kind: T.DataType) -> Column:
    """A value as text: instants in UTC with microseconds, whatever the session's time zone."""
    if not isinstance(kind, T.TimestampType):
        return value.cast("string")
    micros = F.unix_micros(value)
    clock = F.timestamp_add("MICROSECOND", micros, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")).cast("string")
    return F.concat(F.substring(clock, 1, 10), F.lit("T"), F.substring(clock, 12, 8), F.lit("."),
                    F.lpad(F.pmod(micros, F.lit(1_000_000)).cast("string"), 6, "0"), F.lit("Z"))


def changed_columns(events: DataFrame, key: str) -> DataFrame:
    """One row for each column that an update changed, with both values as text.

    ``events`` has typed images ``before`` and ``after``. Values are compared by
    type, nulls as equal. Returns pos, row_key (the key before the update), source_ts, field,
    old_value and new_value.
    """
    fields = [f for f in events.schema["after"].dataType.fields if f.name != "_fits"]
    before, after = F.col("before"), F.col("after")
    values = F.array(*[F.struct(
        F.lit(f.name).alias("field"), _printed(before[f.name], f.dataType).alias("old_value"),
        _printed(after[f.name], f.dataType).alias("new_value")) for f in fields])
    return events.where("op = 'u'").select(
        "pos", before[key].cast("string").alias("row_key"), "source_ts",
        F.inline(F.filter(values, lambda x: ~x["old_value"].eqNullSafe(x["new_value"]))))


def column_audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which columns each update changed, from which value to which, in every relational table."""
    trail = None
    for table in D.ALL_TABLES:
        if table.document:
            continue
        changed = changed_columns(feeds.table_events(spark, data_dir, table), table.key)
        part = changed.select(F.lit(table.name).alias("tbl"), "pos", "row_key", "field", "source_ts", "old_value", "new_value")
        trail = part if trail is None else trail.unionByName(part)
    return trail


def stale_rows(records: DataFrame) -> DataFrame:
    """Row keys whose latest change was rejected, with what was missed since the last accepted one.

    ``records`` holds topic, kpartition, koffset, msg_key, msg_ts, value_hash and
    reason (null for accepted changes). Equal values of a key are one change, at
    their lowest offset. A key with very many changes is folded before each shuffle.
    """
    keys = ["topic", "kpartition", "msg_key"]
    changes = checkpointed(records.groupBy(*keys, "value_hash").agg(F.min(F.struct("koffset", "msg_ts", "reason")).alias("at"))
                           .select(*keys, "at.*"))
    accepted = changes.where("reason is null").groupBy(*keys).agg(F.max("koffset").alias("accepted"))
    missed = changes.where("reason is not null").join(accepted, keys, "left").where("accepted is null or koffset > accepted")
    return missed.groupBy(*keys).agg(
        F.count("*").alias("n_missed"), F.min("koffset").alias("first_missed"),
        F.min_by("msg_ts", "koffset").alias("missed_since"), F.max_by("reason", "koffset").alias("reason"))


def rows_to_reread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of all topics that are stale because their latest changes were rejected, to be read again from the source."""
    records = feeds.feed_records(spark, data_dir).where("msg_key is not null and not tombstone")
    return stale_rows(records.withColumn("value_hash", F.sha2("msg_value", 256)))


def department_stretches(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Each longest stretch of the log in which an employee had one department under one name.

    Both are changelogs of one server (``pos`` is ``[lsn]``), with id and
    department_id, and with department_id and department_name. ``to_lsn`` is null for stretches that last.
    """
    staff = row_versions(employees, "id", ["department_id"]).select(
        "id", "department_id", F.get("from_pos", F.lit(0)).alias("from_staff"), F.get("to_pos", F.lit(0)).alias("to_staff"))
    names = row_versions(departments, "department_id", ["department_name"]).select(
        F.col("department_id").alias("named"), "department_name",
        F.get("from_pos", F.lit(0)).alias("from_name"), F.get("to_pos", F.lit(0)).alias("to_name"))
    overlap = ((F.col("department_id") == F.col("named"))
               & (F.col("to_name").isNull() | (F.col("from_staff") < F.col("to_name")))
               & (F.col("to_staff").isNull() | (F.col("from_name") < F.col("to_staff"))))
    # greatest and least skip nulls, and a null end is open.
    named = staff.join(names, overlap).select(
        "id", "department_id", "department_name", "from_staff", "to_staff",
        F.greatest("from_staff", "from_name").alias("from_lsn"), F.least("to_staff", "to_name").alias("to_lsn"))
    # What names leave uncovered of a version has no name.
    covered = named.groupBy("id", "from_staff").agg(F.array_sort(F.collect_list(F.struct("from_lsn", "to_lsn", "department_name"))).alias("parts"))
    pieces = staff.join(covered, ["id", "from_staff"], "left").withColumn("parts", F.coalesce("parts", F.array()))
    starts = F.concat(F.array("from_staff"), F.transform("parts", lambda p: p["to_lsn"]))
    ends = F.concat(F.transform("parts", lambda p: p["from_lsn"]), F.array("to_staff"))
    gaps = F.transform(F.arrays_zip(starts.alias("s"), ends.alias("e")), lambda g: F.struct(
        g["s"].alias("from_lsn"), g["e"].alias("to_lsn"), F.lit(None).cast("string").alias("department_name")))
    gaps = F.filter(gaps, lambda g: g["from_lsn"].isNotNull() & (g["to_lsn"].isNull() | (g["from_lsn"] < g["to_lsn"])))
    pieces = pieces.select("id", "department_id", F.inline(F.concat("parts", gaps)))
    return stretches(pieces, "id", "from_lsn", "to_lsn", ["department_id", "department_name"])


def employee_department_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each hr.employees row belonged to which department, and under which name, by log position."""
    employees = cl.to_changelog(feeds.table_events(spark, data_dir, D.EMPLOYEES), ["id", "department_id"])
    departments = cl.to_changelog(feeds.table_events(spark, data_dir, D.DEPARTMENTS), ["department_id", "department_name"])
    return department_stretches(employees, departments)


def snapshot_differences(snapshot: DataFrame, versions: DataFrame, cut: list[int], columns: dict[str, str]) -> DataFrame:
    """Ids whose ``snapshot`` row is not the version that was live at position ``cut``.

    ``columns`` maps the snapshot's columns to those of ``versions`` (see
    :func:`rowtide.operators.history.row_versions`). The status is ``late`` if the row equals a later
    version, ``unknown`` if the id has none, ``differs`` for any other row, and
    ``missing`` if only the log has the row. ``fields`` lists the differing columns.
    """
    at = F.array(*[F.lit(x).cast("bigint") for x in cut])
    read = snapshot.select("id", F.struct(*columns).alias("read"))
    both = versions.select("id", "from_pos", "to_pos", F.struct(*[F.col(v).alias(s) for s, v in columns.items()]).alias("logged")).join(read, "id", "full_outer")
    differing = F.array_compact(F.array(*[F.when(~F.col("read")[c].eqNullSafe(F.col("logged")[c]), F.lit(c)) for c in sorted(columns)]))
    live = (F.col("from_pos") <= at) & (F.col("to_pos").isNull() | (F.col("to_pos") > at))
    same = F.size("differing") == 0
    facts = both.withColumn("differing", differing).groupBy("id").agg(
        F.max(F.col("read").isNotNull()).alias("is_read"), F.max(F.col("from_pos").isNotNull()).alias("known"),
        F.max(F.coalesce(live, F.lit(False))).alias("live"), F.max(F.when(live, F.col("differing"))).alias("fields"),
        F.max(F.coalesce((F.col("from_pos") > at) & same, F.lit(False))).alias("later"))
    status = (F.when(~F.col("is_read"), F.when(F.col("live"), "missing"))
              .when(F.col("live") & (F.size("fields") == 0), None)
              .when(F.col("later"), "late").when(~F.col("known"), "unknown").otherwise("differs"))
    fields = F.when(F.col("is_read") & F.col("live"), F.col("fields")).otherwise(F.array().cast("array<string>"))
    return facts.select("id", status.alias("status"), fields.alias("fields")).where("status is not null")


def member_snapshot_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the crm.member snapshot that the change log does not explain as of the snapshot's recorded position.

    Without snapshot rows there is no position, and no result.
    """
    snapshot = feeds.read_table(spark, data_dir, "member_snapshot")
    cut = snapshot.agg(F.min(F.struct(enc.binlog_file_number("read_file").alias("file"), "read_pos")).alias("cut")).first()["cut"]
    snapshot = snapshot.withColumn("updated_at", enc.wall_clock_instant("updated_at", D.CRM_SERVER_ZONE))
    versions = member_history(spark, data_dir)
    columns = {c: c for c in ("name", "age", "email", "created_at", "updated_at", "balance", "remark")} | {"sex": "gender"}
    found = snapshot_differences(snapshot, versions, [*(cut or (0, 0)), 0], columns)
    return found if cut else found.limit(0)
