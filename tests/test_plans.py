import re

import pytest

from rowtide.plans import employees, text


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_are_pruned_and_filtered(spark, data_root):
    p = plan(employees.current_employees(spark, f"{data_root}/sf0.001"))
    scans = [line for line in p.splitlines() if "FileScan parquet" in line and "cdc_messages" in line]
    assert scans
    for line in scans:
        assert "msg_key" not in line and "kpartition" not in line
        assert "hrsrv.hr.employees" in line


def test_current_table_combines_before_shuffle(spark, data_root):
    p = plan(employees.current_employees(spark, f"{data_root}/sf0.001"))
    lines = p.splitlines()
    partial = [i for i, line in enumerate(lines) if "partial_max_by" in line]
    shuffles = [i for i, line in enumerate(lines) if "Exchange hashpartitioning(id" in line]
    # The plan prints top-down: the partial aggregate sits below (after) the shuffle on the key.
    assert partial and shuffles and min(partial) > min(shuffles)


def test_running_total_splits_hot_keys_into_blocks(spark):
    from pyspark.sql import functions as F

    from rowtide.operators.running import running_total
    # A made-up stream where one key holds most rows.
    df = spark.createDataFrame([("hot" if i % 4 else f"k{i}", i, 1) for i in range(400)], "k string, t int, v int")
    out = running_total(df, "k", F.col("v").cast("bigint"), "t", peers=False, rows_per_block=50)
    windows = [line for line in plan(out).splitlines() if re.search(r"\bWindow \[", line)]
    assert any("_blk" in line for line in windows)
    totals = {r.t: r.total for r in out.collect()}
    assert totals[399] == sum(1 for i in range(400) if i % 4)
