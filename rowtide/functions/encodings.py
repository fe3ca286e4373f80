"""Column expressions that decode values as change capture tools write them.

Every decoder returns null when its input is null or cannot be decoded, so
that callers can tell a bad value from a missing one by testing the input.
All of them stay inside Spark's code-generated expressions.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def base64_decimal(c: Column | str, precision: int = 12, scale: int = 2) -> Column:
    """Decode base64 of a big-endian two's-complement unscaled integer.

    This is how decimals travel in change events. Every width that a decimal
    of 38 digits needs is read; invalid input, or a value that does not fit
    ``decimal(precision, scale)``, gives null.
    """
    c = _col(c)
    hexed = F.hex(F.try_to_binary(c, F.lit("base64")))
    sign = F.when(F.substring(hexed, 1, 1) >= F.lit("8"), "F").otherwise("0")
    if precision <= 18:
        # 15 digits after the sign's padding hold every such value. This short form keeps generated code small.
        digits = F.ltrim(hexed, sign)
        short = F.conv(F.lpad(digits, 16, sign), 16, -10).try_cast(DecimalType(20, 0))
        value = (short / F.lit(10 ** scale)).try_cast(DecimalType(precision, scale))
        return F.when((F.length(hexed) > 0) & (F.length(digits) <= 15), value)
    # Both halves of 16 bytes, put together as decimals.
    whole = F.lpad(hexed, 32, sign)
    high = F.conv(F.substring(whole, 1, 16), 16, -10).try_cast(DecimalType(20, 0))
    low = F.conv(F.substring(whole, 17, 16), 16, 10).try_cast(DecimalType(20, 0))
    unscaled = F.try_add(F.try_multiply(high, F.lit(Decimal(2**64))), low).try_cast(DecimalType(38, 0))
    digits = F.abs(unscaled).cast("string")
    digits = F.lpad(digits, F.greatest(F.length(digits), F.lit(scale + 1)), "0")
    point = F.length(digits) - scale
    text = F.concat(F.when(unscaled < 0, "-").otherwise(""), F.substr(digits, F.lit(1), point), F.lit("."), F.substr(digits, point + 1))
    return F.when(F.length(hexed).between(1, 32), text.try_cast(DecimalType(precision, scale)))


def iso_instant(c: Column | str) -> Column:
    """ISO-8601 text with a zone (``...Z``) as an instant."""
    return _col(c).try_cast("timestamp")


def epoch_millis_instant(c: Column | str) -> Column:
    """Milliseconds since the epoch as an instant."""
    return F.timestamp_millis(_col(c))


def epoch_days_date(c: Column | str) -> Column:
    """Days since the epoch as a date."""
    return F.date_from_unix_date(_col(c))


def epoch_millis_wall_clock(c: Column | str) -> Column:
    """Milliseconds since the epoch read as a wall clock without a zone.

    Some capture tools write a zoneless ``DATETIME`` this way. The result is
    the same whatever the session time zone is.
    """
    return F.timestamp_add("MILLISECOND", _col(c), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def wall_clock_instant(wall: Column | str, zone: str) -> Column:
    """A wall clock (``timestamp_ntz``) in time zone ``zone`` as an instant.

    The zone is a region name such as ``Asia/Shanghai`` so that historical
    offset changes apply. The result does not depend on the session zone.
    """
    w = _col(wall)
    seconds = F.date_part(F.lit("SECOND"), w)
    return F.make_timestamp(F.year(w), F.month(w), F.dayofmonth(w), F.hour(w), F.minute(w),
                            seconds, F.lit(zone))


def hex_lsn(c: Column | str) -> Column:
    """A SQL Server log sequence number ``a:b:c`` (hex) as a·2^48 + b·2^16 + c.

    A null LSN counts as 0, so that positions stay comparable.
    """
    c = _col(c)
    parts = F.split(c, ":")

    def part(i: int) -> Column:
        return F.conv(F.get(parts, i), 16, 10).try_cast("bigint")

    value = part(0) * F.lit(1 << 48) + part(1) * F.lit(1 << 16) + part(2)
    return F.when(c.isNull(), F.lit(0).cast("bigint")).otherwise(value)


def binlog_file_number(c: Column | str) -> Column:
    """The number of a MySQL binlog file name (``mysql-bin.000042`` is 42)."""
    return F.regexp_extract(_col(c), r"(\d+)$", 1).try_cast("bigint")
