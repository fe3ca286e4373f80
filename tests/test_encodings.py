import base64
from decimal import Decimal

from pyspark.sql import functions as F

from rowtide.functions import encodings as enc


def b64(unscaled: int, width: int) -> str:
    return base64.b64encode(unscaled.to_bytes(width, "big", signed=True)).decode()


def test_base64_decimal(spark):
    cases = [(b64(306913, 3), Decimal("3069.13")), (b64(-1, 1), Decimal("-0.01")),
             (b64(-12345, 2), Decimal("-123.45")), (b64(0, 1), Decimal("0.00")),
             (b64(10 ** 14, 8), None), ("!!", None), (None, None)]
    df = spark.createDataFrame([(c,) for c, _ in cases], "b string")
    got = [r.d for r in df.select(enc.base64_decimal("b").alias("d")).collect()]
    assert got == [e for _, e in cases]


def test_lsn_and_binlog(spark):
    df = spark.createDataFrame([("00000002:9fffffff:ec78", "mysql-bin.000042"), (None, "mysql-bin.000001")],
                               "l string, f string")
    got = df.select(enc.hex_lsn("l").alias("l"), enc.binlog_file_number("f").alias("f")).collect()
    assert got[0].l == 2 * 2 ** 48 + 0x9FFFFFFF * 2 ** 16 + 0xEC78 and got[0].f == 42
    assert got[1].l == 0 and got[1].f == 1


def test_wall_clock_is_session_independent(spark):
    df = spark.createDataFrame([(1772352000000,)], "ms bigint")
    expr = F.unix_millis(enc.wall_clock_instant(enc.epoch_millis_wall_clock("ms"), "Asia/Shanghai"))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = set()
        for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.add(df.select(expr.alias("x")).first().x)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    # 2026-03-01 08:00 on a UTC+08:00 wall clock is midnight UTC.
    assert results == {1772323200000}


def test_decimals_of_every_width_decode(spark):
    import base64
    from decimal import Decimal

    from rowtide.functions.encodings import base64_decimal

    values = [0, 1, -1, 2**63, -2**63 - 1, 2**64 + 5, 10**29 + 7, -10**29 - 7, 10**30]
    rows = [(i, base64.b64encode(v.to_bytes(v.bit_length() // 8 + 1, "big", signed=True)).decode()) for i, v in enumerate(values)]
    found = spark.createDataFrame(rows, "i int, raw string").select("i", base64_decimal("raw", 30, 2).alias("v")).orderBy("i").collect()
    assert [r.v for r in found] == [Decimal(f"{v}E-2") if abs(v) < 10**30 else None for v in values]
