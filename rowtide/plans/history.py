"""Jobs over the whole history of captured tables, for audits, point-in-time queries and daily loads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowtide.operators import changelog as cl
from rowtide.operators.history import daily_states, on_each_day, row_versions
from rowtide.operators.relational import average
from rowtide.operators.running import DEFAULT_ROWS_PER_BLOCK, neighbours
from rowtide.plans import declared as D
from rowtide.plans import feeds
from rowtide.session import checkpointed


def member_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each crm.member row in the newest schema, with the positions between which it was live."""
    versions = feeds.versions_for(spark, data_dir, D.MEMBER)
    names = [f.name for f in versions[-1].fields if f.name != "id"]
    changes = cl.to_changelog(feeds.table_events(spark, data_dir, D.MEMBER, versions), ["id", *names])
    return row_versions(changes, "id", names)


def _as_text(value: Column, kind: T.DataType) -> Column:
    """Equal values give equal text, whatever the session's time zone."""
    return (F.unix_micros(value) if isinstance(kind, T.TimestampType) else value).cast("string")


def image_texts(events: DataFrame, key: str) -> DataFrame:
    """Replaces the typed images of ``events`` by their key and all declared values as text."""
    fields = [f for f in events.schema["after"].dataType.fields if f.name != "_fits"]

    def texts(image: str) -> Column:
        image = F.col(image)
        values = F.array(*[_as_text(image[f.name], f.dataType) for f in fields])
        return F.when(image.isNotNull(), F.struct(image[key].cast("string").alias("row_key"), values.alias("row")))

    return events.withColumns({"before": texts("before"), "after": texts("after")})


def lost_changes(changelog: DataFrame, names: dict[str, list[str]],
                 rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """Updates and deletes whose before-image is not what the feed had last left of the row.

    ``changelog`` holds tbl, pos, op, weight, row_key and row, the image's values
    as text; ``names`` the columns of each table. The reason is ``unknown_row`` if
    the key was not live, ``differs`` with the differing columns otherwise.
    """
    stated = F.when(F.col("weight") == -1, F.struct("op", "row"))
    at = changelog.groupBy("tbl", "row_key", "pos").agg(
        F.max("weight").alias("weight"), F.max_by("row", "weight").alias("row"), F.max(stated).alias("stated"))
    found = neighbours(at, ["tbl", "row_key"], "pos", F.struct("weight", "row"), previous="left", rows_per_block=rows_per_block)
    columns = F.element_at(F.create_map(*[x for t, n in names.items() for x in (F.lit(t), F.array(*map(F.lit, n)))]), F.col("tbl"))
    known = F.coalesce(F.col("left.weight") == 1, F.lit(False))
    differing = F.filter(columns, lambda _, i: ~F.get(F.col("left.row"), i).eqNullSafe(F.get(F.col("stated.row"), i)))
    fields = F.when(known, F.array_sort(differing)).otherwise(F.array().cast("array<string>"))
    audited = found.where("stated is not null").select(
        "tbl", "pos", "row_key", "stated.op", F.when(known, F.lit("differs")).otherwise(F.lit("unknown_row")).alias("reason"), fields.alias("fields"))
    return audited.where((F.col("reason") == "unknown_row") | (F.size("fields") > 0))


def lost_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes of all relational tables that do not follow from the ones before, a sign of lost events."""
    changes, names = None, {}
    for table in D.ALL_TABLES:
        if table.document:
            continue
        versions = feeds.versions_for(spark, data_dir, table)
        names[table.name] = [f.name for f in versions[-1].fields]
        events = image_texts(feeds.table_events(spark, data_dir, table, versions), table.key)
        part = cl.to_changelog(events.withColumn("tbl", F.lit(table.name)), ["row_key", "row"], keep=("tbl", "pos", "op"))
        changes = part if changes is None else changes.unionByName(part)
    return lost_changes(changes, names)


def payroll_daily_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One net insert, update or delete for each dbo.Employee row and UTC day."""
    columns = {"Name": "name", "Age": "age", "DepartmentId": "department_id", "Salary": "salary", "HiredOn": "hired_on"}
    events = feeds.table_events(spark, data_dir, D.SQLSERVER_EMPLOYEES)
    changes = cl.to_changelog(events, ["Id", *columns], keep=("pos", "source_ts"))
    changes = changes.withColumnsRenamed(columns | {"Id": "key"})
    days = daily_states(changes, "key", list(columns.values()))
    before, after = F.col("before"), F.col("after")
    change = F.when(before.isNull(), "insert").when(after.isNull(), "delete").otherwise("update")
    return (days.where(~before.eqNullSafe(after))
            .select("day", F.col("key").alias("id"), change.alias("change"), F.coalesce(after, before).alias("row"))
            .select("day", "id", "change", "row.*"))


def headcounts_by_day(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Head count and average salary of each department at the end of every day with changes to employees.

    Both are results of :func:`rowtide.operators.history.daily_states`. Each
    day's joiners and leavers are counted, and running sums give the totals, so employees
    without changes cost nothing.
    """
    days = employees.select("day").distinct()

    def counted(image: str, sign: int) -> Column:
        row = F.col(image)
        return F.when(row.isNotNull(), F.struct(
            row["department_id"].alias("department_id"), F.lit(sign).alias("n"),
            (row["salary"] * sign).cast("decimal(38,2)").alias("salary"), F.when(row["salary"].isNotNull(), sign).otherwise(0).alias("n_salary")))

    moves = employees.select("day", F.inline(F.array_compact(F.array(counted("before", -1), counted("after", 1)))))
    net = moves.groupBy("department_id", "day").agg(F.sum("n").alias("n"), F.sum("salary").alias("salary"), F.sum("n_salary").alias("n_salary"))
    totals = net.select("department_id", "day", *[F.expr(f"sum({c}) OVER (PARTITION BY department_id ORDER BY day)").alias(c) for c in ("n", "salary", "n_salary")])
    each = on_each_day(totals, "department_id", days).where("n > 0")
    names = on_each_day(departments, "department_id", days).select("department_id", "day", "after.department_name")
    return each.join(names, ["department_id", "day"], "left").select(
        "day", "department_id", "department_name", F.col("n").alias("headcount"), average(F.col("salary"), F.col("n_salary")).alias("avg_salary"))


def department_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Head count and average salary of every department at the end of each day, under the name it had then."""
    employees = cl.to_changelog(feeds.table_events(spark, data_dir, D.EMPLOYEES), ["id", "department_id", "salary"], keep=("pos", "source_ts"))
    departments = cl.to_changelog(feeds.table_events(spark, data_dir, D.DEPARTMENTS), ["department_id", "department_name"], keep=("pos", "source_ts"))
    return headcounts_by_day(checkpointed(daily_states(employees, "id", ["department_id", "salary"])),
                             daily_states(departments, "department_id", ["department_name"]))
