import json
from datetime import datetime

from pyspark.sql import functions as F

from rowtide.functions.json import lower_keys
from rowtide.operators import capture as cap
from rowtide.operators import envelopes as env
from rowtide.plans import declared as D

# Made-up change events in the shapes each capture connector writes.
ORACLE = [
    {"before": None, "after": {"ID": 1, "NAME": "AB", "AGE": 30, "DEPARTMENT_ID": 2, "SALARY": "AQ==",
                               "HIRE_DATE": 0},
     "source": {"connector": "oracle", "schema": "HR", "table": "EMPLOYEES", "ts_ms": 1, "scn": "900",
                "commit_scn": None}, "op": "r", "ts_ms": 2},
    {"before": {"ID": 1, "NAME": "AB", "AGE": 30, "DEPARTMENT_ID": 2, "SALARY": "AQ==", "HIRE_DATE": 0},
     "after": {"ID": 1, "NAME": "AB", "AGE": 31, "DEPARTMENT_ID": 2, "SALARY": "Ag==", "HIRE_DATE": 0},
     "source": {"connector": "oracle", "schema": "HR", "table": "EMPLOYEES", "ts_ms": 3, "scn": "950",
                "commit_scn": "1000"}, "op": "u", "ts_ms": 4},
]
SQLSERVER = [
    {"before": None, "after": {"Id": 7, "Name": "x", "Age": 1, "DepartmentId": 1, "Salary": "AQ==", "HiredOn": 1},
     "source": {"connector": "sqlserver", "schema": "dbo", "table": "Employee", "ts_ms": 1,
                "commit_lsn": "00000002:0000000a:0001", "change_lsn": None, "event_serial_no": None},
     "op": "r", "ts_ms": 2},
]
MONGO = [
    {"operationType": "insert", "clusterTime": {"$timestamp": {"t": 100, "i": 2}}, "wallTime": {"$date": 5},
     "ns": {"db": "support", "coll": "tickets"}, "documentKey": {"_id": {"$oid": "a1"}},
     "fullDocument": {"_id": {"$oid": "a1"}, "customer": "c", "status": "open", "priority": 1, "tags": []}},
    {"operationType": "drop", "clusterTime": {"$timestamp": {"t": 101, "i": 1}}, "wallTime": {"$date": 6},
     "ns": {"db": "support", "coll": "tickets"}, "documentKey": {"_id": {"$oid": "a1"}}},
    {"operationType": "insert", "clusterTime": {"$timestamp": {"t": 102, "i": 1}}, "wallTime": {"$date": 7},
     "ns": {"db": "support", "coll": "tickets"}, "documentKey": {"_id": {"$oid": "a2"}}},
]


def frame(spark, topic, events):
    rows = [(topic, 0, i, None, json.dumps(e), datetime(2026, 3, 1)) for i, e in enumerate(events)]
    return spark.createDataFrame(rows, "topic string, kpartition int, koffset bigint, msg_key string, "
                                       "msg_value string, msg_ts timestamp")


def test_oracle_positions_and_lower_case(spark):
    decoded = cap.decode_table(env.parse_envelopes(frame(spark, D.ORACLE_EMPLOYEES.topic, ORACLE)),
                               D.ORACLE_EMPLOYEES)
    rows = decoded.orderBy("koffset").select("pos", "reason", lower_keys(F.col("after_json")).alias("a")).collect()
    assert [r.pos for r in rows] == [[900, 900], [1000, 950]]
    assert all(r.reason is None for r in rows)
    assert json.loads(rows[1].a) == {"id": 1, "name": "AB", "age": 31, "department_id": 2, "salary": "Ag==",
                                     "hire_date": 0}


def test_sqlserver_lsn_positions(spark):
    decoded = cap.decode_table(env.parse_envelopes(frame(spark, D.SQLSERVER_EMPLOYEES.topic, SQLSERVER)),
                               D.SQLSERVER_EMPLOYEES)
    r = decoded.select("pos", "reason", "db", "tbl").first()
    assert r.pos == [2 * 2 ** 48 + 10 * 2 ** 16 + 1, 0, 0]
    assert (r.reason, r.db, r.tbl) == (None, "dbo", "Employee")


def test_keys_of_the_wrong_type_are_not_null_keys(spark):
    # Made-up inserts: a key that is text, a null key and a missing one.
    source = {"connector": "postgresql", "schema": "hr", "table": "departments", "lsn": 1, "ts_ms": 1}
    images = [{"department_id": "x", "department_name": "a"}, {"department_id": None, "department_name": "a"}, {"department_name": "a"}]
    events = [{"before": None, "after": image, "source": source, "op": "c", "ts_ms": 2} for image in images]
    parsed = env.parse_envelopes(frame(spark, D.DEPARTMENTS.topic, events))
    for found in (cap.decode_table(parsed, D.DEPARTMENTS), cap.classify_feed(parsed, {D.DEPARTMENTS.name: (D.DEPARTMENTS, D.DEPARTMENTS.versions())})):
        assert [r.reason for r in found.orderBy("koffset").collect()] == ["bad_type", "null_key", "null_key"]


def test_document_events(spark):
    decoded = cap.decode_table(env.parse_envelopes(frame(spark, D.TICKETS.topic, MONGO)), D.TICKETS)
    rows = decoded.orderBy("koffset").select("op", "pos", "key", "reason", "table_name").collect()
    assert [(r.op, r.pos, r.key, r.reason) for r in rows] == [
        ("c", [100, 2], "a1", None), (None, [101, 1], "a1", "unknown_op"), ("c", [102, 1], "a2", "missing_image")]
    assert rows[0].table_name == "support.tickets"
