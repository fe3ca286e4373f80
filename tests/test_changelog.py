import json
import random
from datetime import datetime, timedelta

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rowtide.operators import capture as cap
from rowtide.operators import changelog as cl
from rowtide.operators import envelopes as env
from rowtide.operators.capture import CapturedTable
from rowtide.operators.schemas import Field

USER = CapturedTable("demo1.user", "srv.demo1.user", "mysql", "id", (Field("id", "bigint"), Field("age", "int")))


def event(pos, op, before, after):
    # Made-up change events in the shape a MySQL capture tool writes.
    return json.dumps({"before": before, "after": after, "op": op, "ts_ms": 1704067200250 + pos,
                       "source": {"connector": "mysql", "db": "demo1", "table": "user",
                                  "ts_ms": 1704067200000 + pos, "file": "mysql-bin.000001",
                                  "pos": pos, "row": 0}})


LOG = [
    event(0, "r", None, {"id": 1, "age": 25}),
    event(0, "r", None, {"id": 2, "age": 30}),
    event(1, "c", None, {"id": 3, "age": 17}),
    event(2, "u", {"id": 3, "age": 17}, {"id": 3, "age": 19}),
    event(3, "u", {"id": 1, "age": 25}, {"id": 1, "age": None}),
    event(4, "d", {"id": 2, "age": 30}, None),
    event(5, "c", None, {"id": 2, "age": 18}),
    event(6, "u", {"id": 3, "age": 19}, {"id": 4, "age": 19}),
]

# Odd rows: a tombstone, truncated JSON, an unknown op, a null key and a
# mistyped field. None of them may change the table.
ODD = [
    (None, None),
    ('{"before":null,"after":{"id":9', "malformed"),
    (event(7, "x", None, {"id": 9, "age": 1}), "unknown_op"),
    (event(8, "c", None, {"id": None, "age": 40}), "null_key"),
    (event(9, "c", None, {"id": 9, "age": "n/a"}), "bad_type"),
    (event(10, "u", {"id": 9, "age": 1}, None), "missing_image"),
]


def messages(spark, values):
    rows = [(USER.topic, 0, i, None, v, datetime(2024, 1, 1) + timedelta(seconds=i))
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "topic string, kpartition int, koffset bigint, msg_key string, "
                                       "msg_value string, msg_ts timestamp")


def decode(spark, values):
    events = cap.distinct_events(messages(spark, values))
    return cap.accepted(cap.decode_table(env.parse_envelopes(events), USER))


def test_changelog_rows(spark):
    changes = cl.to_changelog(decode(spark, LOG), ("id", "age"))
    rows = changes.collect()
    assert len(rows) == 11
    kinds = sorted(r.kind for r in rows)
    assert kinds == sorted(["+I"] * 4 + ["-U", "+U"] * 3 + ["-D"])


def test_current_table(spark):
    changes = cl.to_changelog(decode(spark, LOG + [v for v, _ in ODD]), ("id", "age"))
    got = sorted((r.id, r.age) for r in cl.current_table(changes, "id").collect())
    assert got == [(1, None), (2, 18), (4, 19)]


def test_filter_changes_then_fold(spark):
    changes = cl.to_changelog(decode(spark, LOG), ("id", "age"))
    adults = cl.filter_changes(changes, F.col("age") > 18)
    assert [(r.id, r.age) for r in cl.current_table(adults, "id").collect()] == [(4, 19)]


def test_reject_reasons(spark):
    records = cap.deliveries(messages(spark, [v for v, _ in ODD]))
    decoded = cap.decode_table(env.parse_envelopes(records), USER)
    got = {r.koffset: r.reason for r in decoded.collect()}
    assert [got[i] for i in range(len(ODD))] == [reason for _, reason in ODD]


@settings(max_examples=8, deadline=None)
@given(st.randoms(use_true_random=False), st.integers(min_value=1, max_value=3))
def test_current_table_ignores_order_and_repeats(spark, rnd, copies):
    values = LOG * copies
    rnd.shuffle(values)
    changes = cl.to_changelog(decode(spark, values), ("id", "age"))
    got = sorted((r.id, r.age) for r in cl.current_table(changes, "id").collect())
    assert got == [(1, None), (2, 18), (4, 19)]


def test_key_change_removes_old_key(spark):
    values = [event(1, "c", None, {"id": 5, "age": 30}), event(2, "u", {"id": 5, "age": 30}, {"id": 6, "age": 31})]
    random.Random(3).shuffle(values)
    changes = cl.to_changelog(decode(spark, values), ("id", "age"))
    assert [(r.id, r.age) for r in cl.current_table(changes, "id").collect()] == [(6, 31)]
