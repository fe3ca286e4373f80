import json

import pytest
from pyspark.sql import functions as F

from rowtide.operators.capture import classify_feed
from rowtide.operators.envelopes import parse_envelopes
from rowtide.operators.schemas import Field, SchemaChange, build_versions, with_typed_images
from rowtide.plans.declared import EMPLOYEES, MEMBER_FIRST_SCHEMA

CHANGES = [
    SchemaChange("add_column", "level", (28, 999, 0), new_type="INT"),
    SchemaChange("rename_column", "sex", (50, 999, 0), new_name="gender"),
    SchemaChange("widen_type", "age", (73, 999, 0), new_type="BIGINT"),
]


def test_versions():
    versions = build_versions(MEMBER_FIRST_SCHEMA, CHANGES)
    assert [f.name for f in versions[-1].fields] == ["id", "name", "gender", "age", "email", "created_at",
                                                    "updated_at", "balance", "remark", "level"]
    assert versions[3].fields[3].type == "bigint" and versions[2].fields[3].type == "int"


def test_narrowing_fails():
    with pytest.raises(ValueError):
        build_versions((Field("age", "bigint"),), [SchemaChange("widen_type", "age", (1, 1, 0), new_type="INT")])
    with pytest.raises(ValueError):
        build_versions((Field("name", "string"),), [SchemaChange("widen_type", "name", (1, 1, 0), new_type="INT")])


def test_images_follow_their_version(spark):
    first = (Field("id", "bigint"), Field("sex", "string"), Field("age", "int"))
    versions = build_versions(first, CHANGES)
    rows = [
        ([10, 1, 0], {"id": 1, "sex": "F", "age": 30}),          # before every change
        ([60, 1, 0], {"id": 2, "gender": "M", "age": 31, "level": 2}),
        ([80, 1, 0], {"id": 3, "gender": "M", "age": 3000000000, "level": 1}),
        ([60, 1, 0], {"id": 4, "gender": "M", "age": 3000000000}),  # too wide before the widening
        ([10, 1, 0], {"id": 5, "sex": "F", "age": "30"}),         # age as text
    ]
    df = spark.createDataFrame([(p, json.dumps(img)) for p, img in rows], "pos array<bigint>, img string")
    out = with_typed_images(df, {"t": "img"}, F.col("pos"), versions).select("t.*").collect()
    assert (out[0].gender, out[0].age, out[0].level, out[0]._fits) == ("F", 30, None, True)
    assert (out[1].gender, out[1].level, out[1]._fits) == ("M", 2, True)
    assert (out[2].age, out[2]._fits) == (3000000000, True)
    assert out[3]._fits is False
    assert out[4]._fits is False


def test_values_are_decoded_once(spark):
    versions = build_versions((Field("id", "bigint"), Field("at", "timestamp", "epoch_ms")), [])
    df = spark.createDataFrame([([1], '{"id": 1, "at": 5000}')], "pos array<bigint>, img string")
    images = with_typed_images(df, {"t": "img"}, F.col("pos"), versions).where("t._fits").select("t.at")
    assert images.select(F.unix_millis("at").alias("ms")).first().ms == 5000
    assert images._jdf.queryExecution().optimizedPlan().toString().count("timestamp_millis(") == 1


def test_a_classified_feed_decodes_values_for_their_check_only(spark):
    rows = spark.createDataFrame([("hr.employees", json.dumps({"op": "c", "after": {"id": 1, "hired_on": day},
                                   "source": {"connector": "postgresql", "schema": "hr", "table": "employees"}})) for day in (5, "5")], "topic string, msg_value string")
    found = classify_feed(parse_envelopes(rows), {EMPLOYEES.name: (EMPLOYEES, EMPLOYEES.versions())}).select("reason", "row_key")
    assert [tuple(r) for r in found.collect()] == [(None, "1"), ("bad_type", "1")]
    # One check for each of the two images.
    assert found._jdf.queryExecution().optimizedPlan().toString().count("date_from_unix_date(") == 2
