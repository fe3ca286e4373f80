"""Live copies fed by made-up changes in several batches, with stops between them."""

import json
import os
from datetime import datetime

import pytest

from rowtide.operators.capture import CapturedTable
from rowtide.operators.schemas import Field, SchemaChange
from rowtide.plans import declared as D
from rowtide.sinks import keyed
from rowtide.sources.lines import stream_files
from rowtide.streaming import jobs, seeded
from rowtide.streaming.runner import run_to_completion

TABLE = CapturedTable("shop.item", "shop.item", "mysql", "id", (Field("id", "bigint"), Field("sort", "string"), Field("stock", "int")))
ADDED = SchemaChange("add_column", "level", (1, 30, 0), new_type="INT")
RENAMED = SchemaChange("rename_column", "sort", (1, 50, 0), new_name="kind")
WIDENED = SchemaChange("widen_type", "stock", (1, 70, 0), new_type="BIGINT")


def change(pos, op, before=None, after=None):
    return {"before": before, "after": after, "op": op, "ts_ms": 1,
            "source": {"connector": "mysql", "db": "shop", "table": "item", "file": "bin.000001", "pos": pos, "row": 0, "ts_ms": 1}}


BATCHES = [
    [change(5, "u", {"id": 1, "sort": "a"}, {"id": 1, "sort": "older than the snapshot"}),
     change(20, "c", None, {"id": 4, "sort": "d", "stock": 4}),
     # Written under schema changes that become known later: the first after this batch, the others later still.
     change(40, "u", {"id": 1, "sort": "a"}, {"id": 1, "sort": "b", "stock": 1, "level": 7})],
    [change(60, "u", {"id": 2, "sort": "a"}, {"id": 2, "kind": "e", "stock": 2, "level": 8}),
     change(80, "u", {"id": 3, "kind": "a"}, {"id": 3, "kind": "f", "stock": 2**40}),
     change(90, "d", {"id": 4, "kind": "d"})],
    # An older change arrives late and must not bring row 4 back.
    [change(25, "u", {"id": 4, "sort": "d"}, {"id": 4, "sort": "late"}), change(35, "c", None, {"id": 5, "sort": "g", "level": 1})],
]
EXPECTED = {(1, "b", 1, 7), (2, "e", 2, 8), (3, "f", 2**40, None), (5, "g", None, 1), (6, "s", 6, None)}


def arrive(spark, folder, topic, events):
    rows = [(topic, 0, i, None, json.dumps(e), datetime(2026, 3, 1)) for i, e in enumerate(events)]
    spark.createDataFrame(rows, jobs.MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


@pytest.mark.parametrize("known", [
    [[], [ADDED], [ADDED, RENAMED, WIDENED]],
    [[], [WIDENED], [ADDED, RENAMED, WIDENED]],
    [[ADDED, RENAMED, WIDENED]] * 3,
], ids=["in order", "out of order", "at once"])
def test_a_seeded_copy_follows_schema_changes_whenever_they_become_known(spark, scratch, known):
    arrivals, target = f"{scratch}/in", f"{scratch}/copy"
    snapshot = spark.createDataFrame([(k, "s", k) for k in (1, 2, 3, 6)], "id long, sort string, stock int")
    for events, changes in zip(BATCHES, known):
        # Each batch comes after a restart; seeding again does nothing.
        seeded.seed(spark, target, lambda: [1, 10, 0], lambda: snapshot)
        arrive(spark, arrivals, TABLE.topic, events)
        run_to_completion(lambda: seeded.follow(jobs.read_messages(spark, arrivals), TABLE, lambda: changes, target, f"{scratch}/at", available_now=True))
        snapshot = snapshot.limit(0)
    found = seeded.live_copy(spark, target, TABLE)
    assert found.columns == ["id", "kind", "stock", "level"] and found.schema["stock"].dataType.simpleString() == "bigint"
    assert {tuple(r) for r in found.collect()} == EXPECTED
    assert seeded.read_again(spark, target, TABLE) == []


def test_a_change_learned_during_a_run_needs_no_restart(spark, scratch):
    arrivals, target, asked = f"{scratch}/in", f"{scratch}/copy", []
    seeded.seed(spark, target, lambda: [1, 10, 0], lambda: spark.createDataFrame([(k, "s", k) for k in (1, 2, 3, 6)], "id long, sort string, stock int"))
    for events in BATCHES:
        arrive(spark, arrivals, TABLE.topic, events)

    def known():
        asked.append(None)
        return [ADDED, RENAMED, WIDENED][: len(asked) - 1]

    run_to_completion(lambda: seeded.follow(jobs.read_messages(spark, arrivals), TABLE, known, target, f"{scratch}/at", available_now=True))
    assert len(asked) == 4 and {tuple(r) for r in seeded.live_copy(spark, target, TABLE).collect()} == EXPECTED


def ticket(time, op, key, document=None):
    return {"operationType": op, "clusterTime": {"$timestamp": {"t": time, "i": 1}}, "wallTime": {"$date": time}, "ns": {"db": "support", "coll": "tickets"},
            "documentKey": {"_id": {"$oid": key}}, **({"fullDocument": {"_id": {"$oid": key}} | document} if document is not None else {})}


def test_documents_are_replaced_whole_and_stay_deleted(spark, scratch):
    arrivals, target = f"{scratch}/in", f"{scratch}/tickets"
    batches = [[ticket(3, "insert", "a", {"status": "open", "tags": ["x"], "new": {"deep": [1, None]}}), ticket(5, "delete", "b")],
               [ticket(4, "update", "b", {"status": "late"}), ticket(6, "replace", "a", {"status": None, "other": 1.5}), ticket(2, "update", "a", {"status": "old"})],
               [ticket(7, "insert", "c", {"status": "open"}), ticket(8, "delete", "c"), ticket(9, "insert", "c", {"status": "again"})]]
    for events in batches:
        arrive(spark, arrivals, D.TICKETS.topic, events)
        run_to_completion(lambda: jobs.document_table_stream(jobs.read_messages(spark, arrivals), D.TICKETS, target, f"{scratch}/at", available_now=True))
    found = {r.id: (json.loads(r.document), r.pos) for r in keyed.live_rows(spark, target, ["id"]).collect()}
    assert found == {"a": ({"_id": {"$oid": "a"}, "status": None, "other": 1.5}, [6, 1]), "c": ({"_id": {"$oid": "c"}, "status": "again"}, [9, 1])}


def test_every_line_of_arriving_files_is_taken_once(spark, scratch):
    folder, target = f"{scratch}/in", f"{scratch}/lines"
    files = {"a/one.txt": "x\r\n\r\n\t y \rz\n", "two 2.txt": "x\nx\n　", "a/b/three%20.txt": "", "old.txt": "last"}
    for k, (name, text) in enumerate(files.items()):
        os.makedirs(os.path.dirname(f"{folder}/{name}"), exist_ok=True)
        with open(f"{folder}/{name}", "w", newline="") as file:
            file.write(text)
        if name == "old.txt":
            os.utime(f"{folder}/{name}", (10**9, 10**9))
        run_to_completion(lambda: jobs.text_file_ingest(stream_files(spark, folder), target, f"{scratch}/at", available_now=True))
    found = sorted(tuple(r) for r in spark.read.parquet(target).select("source_file", "value").collect())
    assert found == sorted([("a/one.txt", "x"), ("a/one.txt", ""), ("a/one.txt", "\t y "), ("a/one.txt", "z"),
                            ("two 2.txt", "x"), ("two 2.txt", "x"), ("two 2.txt", "　"), ("old.txt", "last")])


def test_running_totals_keep_only_the_columns_they_need(spark, scratch, monkeypatch):
    spark.createDataFrame([(1, "a", 2, "x" * 50), (2, "a", 3, "y" * 50)], "at int, k string, v long, line string").coalesce(1).write.parquet(f"{scratch}/in")
    frames, kept = type(spark.range(1)), []
    persist = frames.persist
    monkeypatch.setattr(frames, "persist", lambda frame, *args: kept.append(frame.columns) or persist(frame, *args))
    stream = spark.readStream.schema("at int, k string, v long, line string").parquet(f"{scratch}/in")
    run_to_completion(lambda: jobs.running_totals_stream(stream, ["k"], "v", ["at"], ["at", "k", "n"], f"{scratch}/out", f"{scratch}/state", f"{scratch}/at", available_now=True))
    assert sorted(map(tuple, jobs.read_parts(spark, f"{scratch}/out").collect())) == [(1, "a", 2), (2, "a", 5)]
    assert kept and all("line" not in columns for columns in kept)
