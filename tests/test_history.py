"""Histories of made-up rows, and their agreement with the current tables."""

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rowtide.operators.history import daily_states, row_versions
from rowtide.plans import declared as D
from rowtide.plans import employees, feeds, history


def at(day, hour=0):
    return datetime.datetime(2026, 3, day, hour)


def day(n):
    return datetime.date(2026, 3, n)


@pytest.mark.parametrize("rows_per_block", [10**9, 3])
def test_versions_end_at_the_next_position_of_their_key(spark, rows_per_block):
    rows = [(1, [2, 5], 1, "a"), (1, [2, 10], -1, "a"), (1, [2, 10], 1, "a"), (1, [3, 1], -1, "a"),
            (1, [10, 0], 1, None), (2, [2, 7], 1, "x"), (2, [3, 0], -1, "x"), (3, [3, 0], 1, "x")]
    changes = spark.createDataFrame(rows + rows[:2], "id int, pos array<bigint>, weight int, name string")
    found = row_versions(changes, "id", ["name"], rows_per_block)
    assert {(r.id, tuple(r.from_pos), r.to_pos and tuple(r.to_pos), r.name) for r in found.collect()} == {
        (1, (2, 5), (2, 10), "a"), (1, (2, 10), (3, 1), "a"), (1, (10, 0), None, None),
        (2, (2, 7), (3, 0), "x"), (3, (3, 0), None, "x")}


def test_versions_compute_their_changelog_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    rows = spark.createDataFrame([(k % 5, [k], 1, "a") for k in range(40)], "id int, pos array<bigint>, weight int, name string")
    found = row_versions(rows.mapInPandas(counted, rows.schema), "id", ["name"], rows_per_block=10)
    assert found.count() == 40
    assert seen.value == 40


@pytest.mark.parametrize("rows_per_block", [10**9, 3])
def test_gaps_show_as_unknown_rows_or_differing_columns(spark, rows_per_block):
    rows = [("t", [1], "c", 1, "1", ["1", "a", None]),
            ("t", [2], "u", -1, "1", ["1", "a", None]), ("t", [2], "u", 1, "1", ["1", "b", "x"]),
            # The change from b to c is missing.
            ("t", [4], "u", -1, "1", ["1", "c", None]), ("t", [4], "u", 1, "2", ["2", "c", None]),
            ("t", [5], "d", -1, "1", ["1", "c", None]), ("t", [6], "d", -1, "2", ["2", "c", None]),
            ("t", [7], "d", -1, "9", ["9", None, None]),
            ("s", [9], "c", 1, "1", ["1"]), ("s", [10], "d", -1, "1", ["1"])]
    changes = spark.createDataFrame(rows, "tbl string, pos array<bigint>, op string, weight int, row_key string, row array<string>")
    found = history.lost_changes(changes, {"t": ["id", "name", "Mark"], "s": ["id"]}, rows_per_block).collect()
    assert {(r.tbl, r.pos[0], r.row_key, r.op, r.reason, tuple(r.fields)) for r in found} == {
        ("t", 4, "1", "u", "differs", ("Mark", "name")), ("t", 5, "1", "d", "unknown_row", ()), ("t", 7, "9", "d", "unknown_row", ())}


@pytest.mark.parametrize("table", [t for t in D.ALL_TABLES if not t.document], ids=lambda t: t.name)
def test_a_removed_event_is_found_in_every_relational_table(spark, data_root, table):
    source = f"{data_root}/sf0.001"
    versions = feeds.versions_for(spark, source, table)
    events = history.image_texts(feeds.table_events(spark, source, table, versions), table.key)
    changes = history.cl.to_changelog(events.withColumn("tbl", F.lit(table.name)), ["row_key", "row"], keep=("tbl", "pos", "op")).cache()
    names = {table.name: [f.name for f in versions[-1].fields]}
    before = {(tuple(r.pos), r.row_key) for r in history.lost_changes(changes, names).collect()}
    # A row's first addition goes, so its next change must stand out.
    following = changes.where("weight = -1").groupBy("row_key").agg(F.min("pos").alias("pos")).orderBy("row_key").collect()
    lost = next(r for r in following if (tuple(r.pos), r.row_key) not in before)
    earlier = (F.col("row_key") == lost.row_key) & (F.col("pos") < F.array(*[F.lit(p).cast("bigint") for p in lost.pos]))
    found = {(tuple(r.pos), r.row_key): r.reason for r in history.lost_changes(changes.where(~earlier), names).collect()}
    assert found[tuple(lost.pos), lost.row_key] == "unknown_row"


def test_states_of_a_day_follow_the_log_among_what_the_clock_admits(spark):
    # The second change has the later position but the earlier time.
    rows = [(1, [1], 1, at(1), "a"), (1, [3], 1, at(2), "c"), (1, [2], 1, at(3), "b"),
            (2, [1], 1, at(1, 5), "x"), (2, [2], -1, at(1, 6), "x"), (2, [5], 1, at(4), "y"), (2, [6], -1, at(5), "y")]
    states = daily_states(spark.createDataFrame(rows, "id int, pos array<bigint>, weight int, source_ts timestamp, name string"), "id", ["name"])
    found = {(r.id, r.day.day): (r.before and r.before.name, r.after and r.after.name) for r in states.collect()}
    assert found == {(1, 1): (None, "a"), (1, 2): ("a", "c"), (1, 3): ("c", "c"), (2, 1): (None, None), (2, 4): (None, "y"), (2, 5): ("y", None)}


def test_daily_payroll_changes_add_up_to_the_current_table(spark, data_root):
    source = f"{data_root}/sf0.001"
    table = {}
    for r in history.payroll_daily_changes(spark, source).orderBy("day").collect():
        assert (r.id in table) == (r.change != "insert")
        if r.change == "delete":
            del table[r.id]
        else:
            table[r.id] = (r.name, r.age, r.department_id, r.salary, r.hired_on)
    events = feeds.table_events(spark, source, D.SQLSERVER_EMPLOYEES)
    columns = ["Id", "Name", "Age", "DepartmentId", "Salary", "HiredOn"]
    current = history.cl.current_table(history.cl.to_changelog(events, columns), "Id").select(columns).collect()
    assert table == {r.Id: tuple(r)[1:] for r in current}


def test_departments_keep_their_rows_and_names_on_days_without_changes(spark):
    staff = [(1, [1], 1, at(1), 7, Decimal(10)), (2, [2], 1, at(1), 7, None), (3, [3], 1, at(2), None, Decimal(5)),
             (1, [4], -1, at(4), 7, Decimal(10)), (1, [4], 1, at(4), None, Decimal(20))]
    names = [(7, [1], 1, at(1), "Mint"), (7, [5], -1, at(4), "Mint"), (7, [5], 1, at(4), "Mint East")]
    staff = spark.createDataFrame(staff, "id int, pos array<bigint>, weight int, source_ts timestamp, department_id int, salary decimal(12,2)")
    names = spark.createDataFrame(names, "department_id int, pos array<bigint>, weight int, source_ts timestamp, department_name string")
    found = history.headcounts_by_day(daily_states(staff, "id", ["department_id", "salary"]), daily_states(names, "department_id", ["department_name"]))
    assert {tuple(r) for r in found.collect()} == {
        (day(1), 7, "Mint", 2, 10.0), (day(2), 7, "Mint", 2, 10.0), (day(2), None, None, 1, 5.0),
        (day(4), 7, "Mint East", 1, None), (day(4), None, None, 2, 12.5)}


def test_the_last_day_has_the_current_head_counts(spark, data_root):
    source = f"{data_root}/sf0.001"
    stats = history.department_daily_stats(spark, source).cache()
    last = stats.where(F.col("day") == stats.agg(F.max("day")).first()[0]).select("department_id", "headcount", "avg_salary")
    now = employees.department_headcount(spark, source).select("department_id", "headcount", "avg_salary")
    assert sorted(map(str, last.collect())) == sorted(map(str, now.collect()))
