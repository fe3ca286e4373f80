from datetime import datetime

import pytest
from pyspark.sql import functions as F

from rowtide.operators import nested, rows
from rowtide.sources import snapshot, values
from rowtide.streaming.runner import run_until_rows


def test_literal_and_generated_rows(spark):
    assert [r.value for r in values.from_values(spark, ["tide", "row", "moon"], "value string").collect()] \
        == ["tide", "row", "moon"]
    got = values.generate(spark, 10, lambda i: F.concat(F.lit("s_"), i.cast("string"))).collect()
    assert sorted(r.value for r in got) == sorted(f"s_{i}" for i in range(10))


def test_generated_stream_stops_after_n(spark, scratch):
    stream = values.generate_stream(spark, 5, 20, lambda i: F.concat(F.lit("s_"), i.cast("string")))
    run_until_rows(lambda: stream.writeStream.format("parquet").option("path", f"{scratch}/out")
                   .option("checkpointLocation", f"{scratch}/ckpt").trigger(processingTime="200 milliseconds")
                   .start(), rows=5)
    assert sorted(r.value for r in spark.read.parquet(f"{scratch}/out").collect()) == [f"s_{i}" for i in range(5)]


def test_a_stream_that_stays_short_of_rows_raises(spark, scratch):
    stream = values.generate_stream(spark, 2, 20, lambda i: i)
    with pytest.raises(TimeoutError):
        run_until_rows(lambda: stream.writeStream.format("noop").option("checkpointLocation", f"{scratch}/ckpt").start(), rows=10**9, timeout_s=3)


def test_row_steps(spark):
    df = spark.createDataFrame([("hello",), ("world",), ("hello",)], "word string")
    mapped = rows.map_rows(df, word=F.col("word"), n=F.lit(1))
    tapped, observation = rows.tap(mapped, "words")
    summed = {r.word: r.n for r in rows.keyed_sum(tapped, "word", "n").collect()}
    assert summed == {"hello": 2, "world": 1}
    assert observation.get["records"] == 3
    cl = spark.createDataFrame([("+I", 1, [1], 7, "x")], "kind string, weight int, pos array<bigint>, id bigint, v string")
    assert rows.project(cl, ["id"]).columns == ["kind", "weight", "pos", "id"]


def test_document_fields_and_times(spark):
    # Made-up documents, one valid, one with a wrong type, one not JSON.
    df = spark.createDataFrame([('{"a": {"b": 3}, "s": "x"}',), ('{"a": {"b": "no"}}',), ("not json",)], "doc string")
    got = nested.document_fields(df, "doc", {"b": ("$.a.b", "int"), "s": ("$.s", "string")}).collect()
    assert [(r.b, r.s) for r in got] == [(3, "x"), (None, None), (None, None)]
    walls = spark.createDataFrame([(datetime(2026, 3, 1, 8, 0),)], "w timestamp_ntz")
    out = rows.normalize_times(walls, ["w"], "Asia/Shanghai").select(F.unix_seconds("w").alias("s")).first()
    assert out.s == 1772323200


def test_key_ranges_read_each_row_once(spark):
    df = spark.createDataFrame([(i * 1000003,) for i in range(200)] + [(None,)], "id bigint")
    bounds = snapshot.key_bounds(df.where(F.col("id").isNotNull()), "id", 7)
    parts = snapshot.read_in_key_ranges(lambda p: df.where(p), "id", bounds)
    got = sorted((r.id for r in parts.collect()), key=lambda x: -1 if x is None else x)
    assert got == [None] + [i * 1000003 for i in range(200)]
