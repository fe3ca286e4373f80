"""Jobs over the captured HR tables: employees and departments.

hr.employees and hr.departments come from PostgreSQL (position ``[lsn]``);
HR.EMPLOYEES from Oracle and dbo.Employee from SQL Server carry the same
kind of rows under other column names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.operators import changelog as cl
from rowtide.operators import relational as rel
from rowtide.plans import declared as D
from rowtide.plans import feeds
from rowtide.session import job_folder

EMPLOYEE_COLUMNS = ("id", "name", "age", "department_id", "salary", "hired_on")
_IMAGE_COLUMNS = ("id", "name", "age", "department_id", "salary", "hired_on", "address", "updated_at")


def _lsn(df: DataFrame) -> DataFrame:
    return df.withColumn("lsn", F.col("pos")[0])


def _image(c: str):
    return F.col(c).dropFields("_fits")


def typed_employee_changes(spark: SparkSession, data_dir: str,
                           quarantine_path: str | None = None) -> DataFrame:
    """hr.employees events as typed envelopes; rejects go to a quarantine table.

    Returns one row per distinct accepted event: op, lsn, source_ts,
    capture_ts and the typed before/after images. Every other non-tombstone
    record is appended to ``quarantine_path`` (a new folder under the shared
    folder by default) with its topic, partition, offset and reason.
    """
    records = feeds.table_records(spark, data_dir, D.EMPLOYEES)
    rejects = (records.where(~F.col("tombstone") & F.col("reason").isNotNull())
               .select("topic", "kpartition", "koffset", "reason", F.col("msg_value").alias("value")))
    rejects.write.mode("append").parquet(quarantine_path or job_folder(spark, "quarantine-hr-employees"))
    events = _lsn(feeds.table_events(spark, data_dir, D.EMPLOYEES))
    return events.select("op", "lsn", "source_ts", "capture_ts",
                         _image("before").alias("before"), _image("after").alias("after"))


def employee_changelog_frame(spark: SparkSession, data_dir: str, columns=EMPLOYEE_COLUMNS) -> DataFrame:
    events = _lsn(feeds.table_events(spark, data_dir, D.EMPLOYEES))
    return cl.to_changelog(events, columns, keep=("lsn",))


def employee_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """+I, -U, +U and -D rows of hr.employees with weights and log positions."""
    return employee_changelog_frame(spark, data_dir)


def current_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live hr.employees rows: per id, the last changelog row by lsn, if an addition."""
    changes = employee_changelog_frame(spark, data_dir)
    return cl.current_table(changes, "id", order="lsn").select(
        "id", "name", "age", "department_id", "salary", "hired_on", "lsn")


def current_departments_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    events = _lsn(feeds.table_events(spark, data_dir, D.DEPARTMENTS))
    changes = cl.to_changelog(events, ("department_id", "department_name"), keep=("lsn",))
    return cl.current_table(changes, "department_id", order="lsn")


def current_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live departments of the hr.departments feed, names kept exactly."""
    return current_departments_frame(spark, data_dir).select("department_id", "department_name")


def change_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each changed employee row with its operation type, source time and lsn.

    Row values come from the after image, or the before image for deletes.
    """
    ev = _lsn(feeds.table_events(spark, data_dir, D.EMPLOYEES))
    row = F.coalesce(F.col("after"), F.col("before"))
    return ev.select("op", "source_ts", "lsn", row["id"].alias("id"), row["name"].alias("name"),
                     row["department_id"].alias("department_id"), row["salary"].alias("salary"))


def filter_events(events: DataFrame, ops, predicate) -> DataFrame:
    """Events whose operation is in ``ops`` and for which ``predicate`` holds (null fails)."""
    return events.where(F.col("op").isin(*ops) & F.coalesce(predicate, F.lit(False)))


def high_salary_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inserts, updates and deletes of employees with salary above 10000.

    The salary is read from the after image, or from the before image of a
    delete; snapshot reads are not changes and are left out.
    """
    ev = _lsn(feeds.table_events(spark, data_dir, D.EMPLOYEES))
    row = F.coalesce(F.col("after"), F.col("before"))
    ev = ev.withColumn("_row", row)
    kept = filter_events(ev, ("c", "u", "d"), F.col("_row")["salary"] > F.lit(10000))
    return kept.select("op", "lsn", F.col("_row")["id"].alias("id"),
                       F.col("_row")["salary"].alias("salary"), "source_ts")


def employees_with_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current employees left-joined to the fixed department table."""
    emp = current_employees(spark, data_dir)
    dim = feeds.read_table(spark, data_dir, "department_dim")
    return rel.enrich(emp, dim, "department_id", ["department_name"]).select(
        "id", "name", "department_id", "department_name")


def department_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Head count and average salary per department of the current employees.

    Employees are aggregated per department first, so only one row per
    department reaches the join with the department names.
    """
    emp = current_employees(spark, data_dir)
    stats = rel.group_stats(emp, "department_id", "salary")
    dim = feeds.read_table(spark, data_dir, "department_dim")
    return rel.enrich(stats, dim, "department_id", ["department_name"]).select(
        "department_id", "department_name", "headcount", "avg_salary")


ADDRESS_SCHEMA = "city string, street string, geo struct<lat: double, lon: double>, phones array<string>"


def employee_address_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nested address of each current employee flattened into columns."""
    changes = employee_changelog_frame(spark, data_dir, columns=("id", "address"))
    cur = cl.current_table(changes, "id", order="lsn")
    a = F.from_json(F.col("address"), ADDRESS_SCHEMA)
    phones = a["phones"]
    return cur.select(
        "id", a["city"].alias("city"), a["street"].alias("street"),
        a["geo"]["lat"].alias("lat"), a["geo"]["lon"].alias("lon"),
        F.when(phones.isNotNull(), F.size(phones)).cast("int").alias("phone_count"),
        F.get(phones, 0).alias("first_phone"))


SOURCE_EMPLOYEE_COLUMNS = {"id": "bigint", "name": "string", "age": "int",
                           "department_id": "int", "salary": "decimal(12,2)"}


def _current_source_table(spark, data_dir, table, source: str) -> DataFrame:
    fields = [f.name for f in table.fields if f.name.lower().replace("_", "") in
              {"id", "name", "age", "departmentid", "salary"}]
    events = feeds.table_events(spark, data_dir, table)
    changes = cl.to_changelog(events, fields, keep=("pos",))
    cur = cl.current_table(changes, table.key, order="pos")
    return rel.unify_columns(cur, SOURCE_EMPLOYEE_COLUMNS).select(F.lit(source).alias("source"), "*")


def all_source_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current employee tables of PostgreSQL, Oracle and SQL Server as one table."""
    parts = [(D.EMPLOYEES, "postgresql"), (D.ORACLE_EMPLOYEES, "oracle"),
             (D.SQLSERVER_EMPLOYEES, "sqlserver")]
    out = None
    for table, source in parts:
        cur = _current_source_table(spark, data_dir, table, source)
        out = cur if out is None else out.unionByName(cur)
    return out
