"""Declared row schemas, their versions, and typed decoding of row images.

A captured table declares its columns together with how the capture tool
writes each one in JSON (its *encoding*). Schema changes recorded in the
source's DDL history produce further versions, each holding from a log
position. An image is parsed under the version in force at its position and
then carried to the newest version: renamed columns keep their values, added
columns take their default, widened columns are cast.

Schema changes are metadata: a table has a handful of them, so the history
is read to the driver to build parse schemas. Rows never are.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowtide.functions import encodings as enc
from rowtide.operators.columns import compute_once

# How a value is written in JSON, and the JSON type it is parsed as.
_JSON_TYPE = {
    "plain": None,              # the declared type itself
    "base64_decimal": "string",  # base64 of the unscaled two's-complement integer
    "iso_instant": "string",     # ISO-8601 text with zone
    "wall_ms": "bigint",         # server wall clock as epoch milliseconds
    "epoch_days": "int",         # days since 1970-01-01
    "epoch_ms": "bigint",        # milliseconds since the epoch
}


@dataclass(frozen=True)
class Field:
    """A declared column: its name, decoded Spark type and JSON encoding."""
    name: str
    type: str
    encoding: str = "plain"
    default: str | None = None  # SQL literal given to rows that predate the column

    @property
    def json_type(self) -> str:
        return _JSON_TYPE[self.encoding] or self.type


@dataclass(frozen=True)
class Version:
    """One schema version: its columns and the position from which it holds."""
    number: int
    from_pos: tuple[int, ...] | None
    fields: tuple[Field, ...]
    identities: tuple[object, ...]  # which column each field descends from: its place in the first schema, or its addition


@dataclass(frozen=True)
class SchemaChange:
    """One structured schema change, applied at a log position."""
    kind: str  # add_column, rename_column, widen_type, drop_column
    column: str
    pos: tuple[int, ...]
    new_name: str | None = None
    new_type: str | None = None
    default: str | None = None
    meta: dict = field(default_factory=dict, compare=False)


_SQL_TYPES = {
    "TINYINT": "tinyint", "SMALLINT": "smallint", "INT": "int", "INTEGER": "int",
    "MEDIUMINT": "int", "BIGINT": "bigint", "FLOAT": "float", "REAL": "float",
    "DOUBLE": "double", "BOOLEAN": "boolean", "BOOL": "boolean", "DATE": "date",
    "DATETIME": "timestamp", "TIMESTAMP": "timestamp", "TEXT": "string",
    "VARCHAR": "string", "CHAR": "string", "STRING": "string",
}


def spark_type_name(sql_type: str) -> str:
    """A source SQL type name (``INT``, ``VARCHAR(20)``, ``DECIMAL(12,2)``) in Spark's terms."""
    text = sql_type.strip().upper()
    m = re.fullmatch(r"(DECIMAL|NUMERIC)\s*\(\s*(\d+)\s*(?:,\s*(\d+)\s*)?\)", text)
    if m:
        return f"decimal({m.group(2)},{m.group(3) or 0})"
    base = re.sub(r"\s*\(.*\)$", "", text)
    base = base.replace(" UNSIGNED", "")
    if base not in _SQL_TYPES:
        raise ValueError(f"unsupported column type {sql_type!r}")
    return _SQL_TYPES[base]


def sql_type_name_column(c: Column) -> Column:
    """:func:`spark_type_name` as a column expression, for jobs that stay in Spark."""
    up = F.upper(F.trim(c))
    base = F.regexp_replace(F.regexp_replace(up, r"\s*\(.*\)$", ""), " UNSIGNED", "")
    dec = F.regexp_extract(up, r"^(?:DECIMAL|NUMERIC)\s*\(\s*(\d+)\s*(?:,\s*(\d+)\s*)?\)$", 1)
    dec_scale = F.regexp_extract(up, r"^(?:DECIMAL|NUMERIC)\s*\(\s*(\d+)\s*,\s*(\d+)\s*\)$", 2)
    mapping = F.create_map(*[x for k, v in _SQL_TYPES.items() for x in (F.lit(k), F.lit(v))])
    return (F.when(dec != "", F.format_string("decimal(%s,%s)", dec,
                                               F.when(dec_scale == "", F.lit("0")).otherwise(dec_scale)))
            .otherwise(F.element_at(mapping, base)))


_INTEGRAL = ["tinyint", "smallint", "int", "bigint"]


def is_widening(old: str, new: str) -> bool:
    """True when every value of type ``old`` is exactly a value of type ``new``."""
    if old == new:
        return True
    if old in _INTEGRAL and new in _INTEGRAL:
        return _INTEGRAL.index(new) >= _INTEGRAL.index(old)
    if old == "float" and new == "double":
        return True
    if old in ("tinyint", "smallint", "int") and new == "double":
        return True
    d_old = re.fullmatch(r"decimal\((\d+),(\d+)\)", old)
    d_new = re.fullmatch(r"decimal\((\d+),(\d+)\)", new)
    if d_old and d_new:
        p, s = int(d_old.group(1)), int(d_old.group(2))
        p2, s2 = int(d_new.group(1)), int(d_new.group(2))
        return s2 >= s and (p2 - s2) >= (p - s)
    if old in _INTEGRAL and d_new:
        digits = {"tinyint": 3, "smallint": 5, "int": 10, "bigint": 19}[old]
        p2, s2 = int(d_new.group(1)), int(d_new.group(2))
        return p2 - s2 >= digits
    return False


def build_versions(first: tuple[Field, ...], changes: list[SchemaChange]) -> list[Version]:
    """Apply ``changes`` in order to the first schema, one version per change.

    Raises ``ValueError`` on a narrowing or incompatible type change, on a
    change to a missing column, and on an added column that already exists.
    """
    fields = list(first)
    idents = list(range(len(first)))
    versions = [Version(0, None, tuple(fields), tuple(idents))]
    for n, ch in enumerate(changes, start=1):
        names = [f.name for f in fields]
        if ch.kind == "add_column":
            if ch.column in names:
                raise ValueError(f"column {ch.column} already exists")
            fields.append(Field(ch.column, spark_type_name(ch.new_type), "plain", ch.default))
            idents.append((ch.pos, ch.column))
        else:
            if ch.column not in names:
                raise ValueError(f"{ch.kind}: no column {ch.column}")
            i = names.index(ch.column)
            if ch.kind == "rename_column":
                if ch.new_name in names:
                    raise ValueError(f"rename target {ch.new_name} already exists")
                fields[i] = replace(fields[i], name=ch.new_name)
            elif ch.kind == "widen_type":
                new_type = spark_type_name(ch.new_type)
                old = fields[i]
                if old.encoding != "plain" or not is_widening(old.type, new_type):
                    raise ValueError(f"cannot change {old.name} from {old.type} to {new_type}: "
                                     "narrowing or incompatible")
                fields[i] = replace(old, type=new_type)
            elif ch.kind == "drop_column":
                del fields[i]
                del idents[i]
            else:
                raise ValueError(f"unknown schema change {ch.kind}")
        versions.append(Version(n, ch.pos, tuple(fields), tuple(idents)))
    return versions


def mysql_history_changes(history: DataFrame, db: str, table: str) -> list[SchemaChange]:
    """Read the structured schema changes of one MySQL table, in log order.

    The history holds one row per change with its binlog file and position;
    a change holds from ``[file number, binlog_pos, 0]``.
    """
    rows = (history.where((F.col("db") == db) & (F.col("tbl") == table))
            .select("change_id", "binlog_file", "binlog_pos", "change_kind", "column_name",
                    "new_name", "new_type", "default_value")
            .orderBy("change_id").collect())
    out = []
    for r in rows:
        number = int(re.search(r"(\d+)$", r["binlog_file"]).group(1))
        out.append(SchemaChange(r["change_kind"], r["column_name"], (number, int(r["binlog_pos"]), 0),
                                r["new_name"], r["new_type"], r["default_value"]))
    return out


def _json_schema(fields: tuple[Field, ...]) -> T.StructType:
    parsed = [T.StructField(f.name, T._parse_datatype_string(f.json_type)) for f in fields]
    return T.StructType(parsed + [T.StructField("_corrupt", T.StringType())])


def _decode(raw: Column, f: Field, zone: str | None) -> Column:
    if f.encoding == "plain":
        return raw
    if f.encoding == "base64_decimal":
        m = re.fullmatch(r"decimal\((\d+),(\d+)\)", f.type)
        return enc.base64_decimal(raw, int(m.group(1)), int(m.group(2)))
    if f.encoding == "iso_instant":
        return enc.iso_instant(raw)
    if f.encoding == "wall_ms":
        return enc.wall_clock_instant(enc.epoch_millis_wall_clock(raw), zone or "UTC")
    if f.encoding == "epoch_days":
        return enc.epoch_days_date(raw)
    if f.encoding == "epoch_ms":
        return enc.epoch_millis_instant(raw)
    raise ValueError(f.encoding)


def _pos_literal(pos: tuple[int, ...]) -> Column:
    return F.array(*[F.lit(p).cast("bigint") for p in pos])


def version_index(pos: Column, versions: list[Version]) -> Column:
    """The number of the version in force at ``pos``."""
    expr = None
    for v, nxt in zip(versions, versions[1:]):
        cond = pos < _pos_literal(nxt.from_pos)
        expr = F.when(cond, F.lit(v.number)) if expr is None else expr.when(cond, F.lit(v.number))
    last = F.lit(versions[-1].number)
    return last if expr is None else expr.otherwise(last)


def superset_fields(versions: list[Version]) -> tuple[Field, ...]:
    """Every column name of every version, at its widest type.

    Only widening changes are allowed between versions, so one parse under
    this schema reads an image of any version; narrower versions are then
    checked value by value.
    """
    out: dict[str, Field] = {}
    for v in versions:
        for f in v.fields:
            old = out.get(f.name)
            if old is None:
                out[f.name] = f
            elif old.encoding != f.encoding:
                raise ValueError(f"column {f.name} changes its encoding")
            elif is_widening(old.type, f.type):
                out[f.name] = replace(old, type=f.type)
            elif not is_widening(f.type, old.type):
                raise ValueError(f"column {f.name} has incompatible types {old.type} and {f.type}")
    return tuple(out.values())


def _by_version(ver: Column, values: list[tuple[int, object, Column]]) -> Column:
    """Pick the value of the version in force; ``values`` holds (number, identity, value).

    Versions whose values share an identity (same source column and type)
    share one branch, so unchanged columns stay plain column reads.
    """
    if len({ident for _, ident, _ in values}) == 1:
        return values[0][2]
    expr = None
    for number, _, c in values:
        cond = ver == number
        expr = F.when(cond, c) if expr is None else expr.when(cond, c)
    return expr


@functools.lru_cache(maxsize=256)
def _typed_columns(images: tuple[tuple[str, str], ...], pos: str, versions: tuple[Version, ...],
                   zone: str | None, only: tuple[str, str] | None, suffix: str,
                   context: int, columns: tuple[str, ...] | None = None) -> tuple[dict[str, Column], dict[str, Column], dict[str, Column]]:
    """The parse columns, the decoded values and the typed images of :func:`with_typed_images`.

    Column expressions are immutable, so they are built once per table and
    schema history (and Spark context) and reused by every later plan.
    """
    versions = list(versions)
    last = versions[-1]
    sup = superset_fields(versions)
    schema = _json_schema(sup)
    ver_name = f"_ver{suffix}"
    ver = version_index(F.col(pos), versions) if len(versions) > 1 else F.lit(0)
    parsed = {ver_name: ver}
    for out, src in images:
        wanted = F.col(src).isNotNull()
        if only is not None:
            wanted = wanted & (F.col(only[0]) == only[1])
        parsed[f"_p_{out}"] = F.when(wanted, F.from_json(
            F.col(src), schema, {"columnNameOfCorruptRecord": "_corrupt", "mode": "PERMISSIVE"}))
    v_col = F.col(ver_name)
    decodes, typed = {}, {}
    sup_type = {f.name: f.type for f in sup}
    # In a mixed feed most rows belong to other tables, and a further step for each table costs more than it saves.
    encoded = [f for f in sup if f.encoding != "plain"] if only is None else []
    for out, _ in images:
        p = F.col(f"_p_{out}")
        if encoded:
            values = F.struct(*[_decode(p[f.name], f, zone).alias(f.name) for f in encoded])
            decodes[f"_d_{out}"] = F.when(p.isNotNull(), values)
        decoded = {f.name: F.col(f"_d_{out}")[f.name] if f in encoded else _decode(p[f.name], f, zone) for f in sup}
        fits_by_version = []
        for v in versions:
            fits = p["_corrupt"].isNull()
            checks = []
            for f in v.fields:
                raw = p[f.name]
                if f.encoding != "plain":
                    fits = fits & (raw.isNull() | decoded[f.name].isNotNull())
                    checks.append((f.name, "decoded"))
                elif f.type != sup_type[f.name]:
                    fits = fits & (raw.isNull() | raw.try_cast(f.type).isNotNull())
                    checks.append((f.name, f.type))
            fits_by_version.append((v.number, tuple(checks), fits))
        cols = []
        for f, ident in zip(last.fields, last.identities):
            if columns is not None and f.name not in columns:
                continue
            per_version = []
            for v in versions:
                if ident in v.identities:
                    src = v.fields[v.identities.index(ident)].name
                    value, same = decoded[src], ("column", src)
                elif f.default is not None:
                    value, same = F.expr(f.default), ("default", f.default)
                else:
                    value, same = F.lit(None), ("null",)
                cast = value if (same[0] == "column" and sup_type[same[1]] == f.type) else value.cast(f.type)
                per_version.append((v.number, same, cast))
            cols.append(_by_version(v_col, per_version).alias(f.name))
        cols.append(_by_version(v_col, fits_by_version).alias("_fits"))
        typed[out] = F.when(p.isNotNull(), F.struct(*cols))
    return parsed, decodes, typed


def _context_id() -> int:
    from pyspark import SparkContext
    return id(SparkContext._active_spark_context)


def typed_image_columns(images: dict[str, str], versions: list[Version], zone: str | None = None,
                        *, only: tuple[str, str], pos: str = "pos", suffix: str = "",
                        columns: Sequence[str] | None = None) -> tuple[dict[str, Column], dict[str, Column]]:
    """Columns to add in two steps: the parses (behind :func:`compute_once`), then the typed images.

    ``only`` = (column, value) parses only rows where that column equals the
    value; ``suffix`` keeps the helper columns of several tables apart. The images hold
    ``columns`` (default: all) and ``_fits``, which checks every field in any case.
    """
    parsed, _, typed = _typed_columns(tuple(images.items()), pos, tuple(versions), zone, only, suffix, _context_id(),
                                      None if columns is None else tuple(columns))
    return parsed, typed


def with_typed_images(df: DataFrame, images: dict[str, str], pos: Column, versions: list[Version],
                      zone: str | None = None, only: Column | None = None) -> DataFrame:
    """Parse JSON image columns under the version in force at ``pos``.

    ``images`` maps an output column to the JSON text column it decodes.
    Each output is null for a null image (or where ``only`` is false), else
    a struct of the newest version's columns decoded to their declared
    types, plus ``_fits``: whether every field fitted its declared type
    (JSON type, integer range, decodable encoding) under the version it was
    written in. Each image is parsed once, under :func:`superset_fields`.
    """
    df = df.withColumn("_pos_for_images", pos)
    parsed, decodes, typed = _typed_columns(tuple(images.items()), "_pos_for_images", tuple(versions), zone, None, "", _context_id())
    if only is not None:
        parsed = {k: (F.when(only, c) if k.startswith("_p_") else c) for k, c in parsed.items()}
    df = compute_once(df, parsed)
    # A value is read by its check and by its image, and decoding it there would repeat the work.
    if decodes:
        df = compute_once(df, decodes)
    return df.withColumns(typed).drop(*parsed, *decodes, "_pos_for_images")


def carried(row: Column, old: Version, new: Version) -> Column:
    """A struct with the columns of ``old`` as one with those of ``new``.

    Renamed columns keep their values, widened ones are cast, and added ones take their default.
    """
    source = dict(zip(old.identities, old.fields))
    return F.struct(*[(row[source[i].name] if i in source else F.expr(f.default or "null")).cast(f.type).alias(f.name)
                      for f, i in zip(new.fields, new.identities)])


def final_fields(versions: list[Version]) -> tuple[Field, ...]:
    return versions[-1].fields
