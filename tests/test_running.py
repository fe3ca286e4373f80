import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from rowtide.operators.running import neighbours, previous_row, running_total


def data(n=400, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = "hot" if rnd.random() < 0.4 else (None if rnd.random() < 0.05 else f"k{rnd.randint(0, 5)}")
        ts = None if rnd.random() < 0.03 else rnd.randint(0, 60)
        v = None if rnd.random() < 0.1 else rnd.randint(-5, 20)
        rows.append((i, key, ts, v))
    return rows


def brute(rows):
    out = {}
    for i, k, ts, v in rows:
        peers = [r for r in rows if r[1] == k and (r[2] is None or (ts is not None and r[2] <= ts))]
        if ts is None:
            peers = [r for r in rows if r[1] == k and r[2] is None]
        vals = [r[3] for r in peers if r[3] is not None]
        out[i] = sum(vals) if vals else None
    return out


@pytest.mark.parametrize("rows_per_block", [10 ** 9, 25])
def test_running_total_with_peers(spark, rows_per_block):
    rows = data()
    df = spark.createDataFrame(rows, "i int, k string, ts int, v int")
    out = running_total(df, "k", F.col("v").cast("bigint"), "ts", peers=True, rows_per_block=rows_per_block)
    got = {r.i: r.total for r in out.collect()}
    assert got == brute(rows)


@pytest.mark.parametrize("rows_per_block", [10 ** 9, 25])
def test_previous_row(spark, rows_per_block):
    rows = [(i, k, ts if ts is not None else -1, v) for i, k, ts, v in data()]
    rows = [(i, k, ts * 1000 + i, v) for i, k, ts, v in rows]  # unique order per key
    df = spark.createDataFrame(rows, "i int, k string, ts int, v int")
    out = previous_row(df, "k", "ts", F.struct(F.col("i").alias("i")), rows_per_block=rows_per_block)
    got = {r.i: (r.previous.i if r.previous else None) for r in out.collect()}
    pdf = pd.DataFrame(rows, columns=["i", "k", "ts", "v"])
    pdf["k"] = pdf["k"].fillna("<null>")
    pdf = pdf.sort_values("ts")
    pdf["prev"] = pdf.groupby("k")["i"].shift(1)
    want = {int(i): (None if pd.isna(p) else int(p)) for i, p in zip(pdf["i"], pdf["prev"])}
    assert got == want


def test_equal_first_order_values_of_a_hot_key_are_split(spark, monkeypatch):
    from rowtide.operators import running

    dealt = []
    original = running.in_ranges
    monkeypatch.setattr(running, "in_ranges", lambda *a: dealt.append(original(*a)) or dealt[-1])
    df = spark.range(2000).select(F.lit("hot").alias("k"), F.lit(1).alias("file"), F.col("id").alias("at"))
    out = neighbours(df, "k", ["file", "at"], F.struct("at"), "before", "after", rows_per_block=200)
    rows = {r["at"]: (r.before and r.before["at"], r.after and r.after["at"]) for r in out.collect()}
    assert rows == {i: (i - 1 if i else None, i + 1 if i < 1999 else None) for i in range(2000)}
    total = running_total(df, "k", F.lit(1), ["file", "at"], peers=False, rows_per_block=200)
    assert {r["at"]: r.total for r in total.collect()} == {i: i + 1 for i in range(2000)}
    for frame, _ in dealt:
        assert frame.groupBy("_blk").count().agg(F.max("count")).first()[0] <= 400
