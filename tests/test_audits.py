"""Audits over small made-up changes, and their agreement with other jobs over whole tables."""

import datetime
from decimal import Decimal

import pytest

from rowtide.operators.history import stretches
from rowtide.plans import audits, employees


def test_changed_columns_compare_by_value_and_print_instants_in_utc(spark):
    at = datetime.datetime(2026, 3, 1, 7, 5, 9, 40)
    old, new = (1, "a", Decimal("-0.50"), None, at), (2, "a ", Decimal("-0.50"), datetime.date(2026, 3, 1), None)
    image = "struct<id:bigint,name:string,pay:decimal(12,2),hired:date,seen:timestamp>"
    events = spark.createDataFrame([("u", [5], at, old, new), ("u", [6], at, old, old), ("c", [7], at, None, new)],
                                   f"op string, pos array<bigint>, source_ts timestamp, before {image}, after {image}")
    found = {r.field: (r.pos[0], r.row_key, r.old_value, r.new_value) for r in audits.changed_columns(events, "id").collect()}
    assert found == {"id": (5, "1", "1", "2"), "name": (5, "1", "a", "a "), "hired": (5, "1", None, "2026-03-01"),
                     "seen": (5, "1", "2026-03-01T07:05:09.000040Z", None)}


def test_rows_are_stale_until_a_later_change_is_accepted(spark):
    rows = [("k", 1, "v1", None), ("k", 2, "v2", "bad_type"), ("k", 3, "v3", "malformed"), ("k", 4, "v1", None), ("k", 3, "v3", "malformed"),
            ("fine", 1, "v1", "bad_type"), ("fine", 2, "v2", None), ("new", 9, "v", "null_key"), ("new", 11, "v", "null_key")]
    start = datetime.datetime(2026, 3, 1)
    rows = [("t", 0, k, n, start + datetime.timedelta(hours=n), v, r) for k, n, v, r in rows]
    records = spark.createDataFrame(rows, "topic string, kpartition int, msg_key string, koffset bigint, msg_ts timestamp, value_hash string, reason string")
    found = {r.msg_key: (r.n_missed, r.first_missed, r.missed_since.hour, r.reason) for r in audits.stale_rows(records).collect()}
    assert found == {"k": (2, 2, 2, "malformed"), "new": (1, 9, 9, "null_key")}


@pytest.mark.parametrize("rows_per_block", [10**9, 2])
def test_adjoining_pieces_become_one(spark, rows_per_block):
    pieces = [(1, 1, 3, "a"), (1, 3, 4, "a"), (1, 4, 6, "a"), (1, 6, 7, None), (1, 7, 9, None), (1, 10, None, None), (2, 1, None, "a")]
    found = stretches(spark.createDataFrame(pieces, "id int, s int, e int, x string"), "id", "s", "e", ["x"], rows_per_block)
    assert {tuple(r) for r in found.collect()} == {(1, 1, 6, "a"), (1, 6, 9, None), (1, 10, None, None), (2, 1, None, "a")}


def test_renames_and_gaps_of_a_department_cut_its_staffs_history(spark):
    staff = [(1, [10], 1, 7), (1, [20], -1, 7), (1, [20], 1, 7), (1, [60], -1, 7), (1, [60], 1, None), (2, [15], 1, 9), (2, [16], -1, 9)]
    names = [(7, [15], 1, "Mint"), (7, [30], -1, "Mint"), (7, [40], 1, "Mint"), (7, [50], -1, "Mint"), (7, [50], 1, "Sage")]
    found = audits.department_stretches(
        spark.createDataFrame(staff, "id bigint, pos array<bigint>, weight int, department_id int"),
        spark.createDataFrame(names, "department_id int, pos array<bigint>, weight int, department_name string"))
    assert {(r.id, r.from_lsn, r.to_lsn, r.department_id, r.department_name) for r in found.collect()} == {
        (1, 10, 15, 7, None), (1, 15, 30, 7, "Mint"), (1, 30, 40, 7, None), (1, 40, 50, 7, "Mint"), (1, 50, 60, 7, "Sage"),
        (1, 60, None, None, None), (2, 15, 16, 9, None)}


def test_open_stretches_are_the_current_join(spark, data_root):
    source = f"{data_root}/sf0.001"
    still = audits.employee_department_history(spark, source).where("to_lsn is null").select("id", "department_id", "department_name")
    now = employees.current_employees(spark, source).select("id", "department_id").join(
        employees.current_departments(spark, source).select("department_id", "department_name"), "department_id", "left")
    assert sorted(map(str, still.collect())) == sorted(map(str, now.select(still.columns).collect()))


def test_snapshot_rows_are_held_against_the_version_at_the_cut(spark):
    versions = [(1, [5], [9], "a"), (1, [9], None, "b"), (2, [5], [9], "a"), (2, [9], None, "b"), (3, [5], None, "a"),
                (4, [5], None, "a"), (6, [8], None, "a"), (7, [5], [6], "a")]
    versions = spark.createDataFrame(versions, "id int, from_pos array<bigint>, to_pos array<bigint>, title string")
    read = spark.createDataFrame([(1, "a"), (2, "b"), (3, None), (5, "x"), (6, "z"), (7, "a")], "id int, name string")
    found = audits.snapshot_differences(read, versions, [7], {"name": "title"}).collect()
    assert {(r.id, r.status, tuple(r.fields)) for r in found} == {
        (2, "late", ("name",)), (3, "differs", ("name",)), (4, "missing", ()), (5, "unknown", ()), (6, "differs", ()), (7, "differs", ())}
