"""The captured source tables of this deployment and their first schemas.

Each entry states the table as its change events name it, the topic that
carries it, its key, and how each column is written in the events. Schema
changes after the first version come from the source's DDL history.
"""

from __future__ import annotations

from rowtide.operators.capture import CapturedTable
from rowtide.operators.schemas import Field

# Time zone of the MySQL server's wall clocks.
CRM_SERVER_ZONE = "Asia/Shanghai"

# First schema of crm.member; crm.member_copy1 keeps it unchanged.
MEMBER_FIRST_SCHEMA = (
    Field("id", "bigint"),
    Field("name", "string"),
    Field("sex", "string"),
    Field("age", "int"),
    Field("email", "string"),
    Field("created_at", "timestamp", "iso_instant"),
    Field("updated_at", "timestamp", "wall_ms"),
    Field("balance", "decimal(12,2)", "base64_decimal"),
    Field("remark", "string"),
)

MEMBER = CapturedTable("crm.member", "crmsrv.crm.member", "mysql", "id",
                       MEMBER_FIRST_SCHEMA, zone=CRM_SERVER_ZONE)
MEMBER_COPY = CapturedTable("crm.member_copy1", "crmsrv.crm.member_copy1", "mysql", "id",
                            MEMBER_FIRST_SCHEMA, zone=CRM_SERVER_ZONE)

EMPLOYEES = CapturedTable("hr.employees", "hrsrv.hr.employees", "postgresql", "id", (
    Field("id", "bigint"),
    Field("name", "string"),
    Field("age", "int"),
    Field("department_id", "int"),
    Field("salary", "decimal(12,2)", "base64_decimal"),
    Field("hired_on", "date", "epoch_days"),
    Field("address", "string"),
    Field("updated_at", "timestamp", "iso_instant"),
))

DEPARTMENTS = CapturedTable("hr.departments", "hrsrv.hr.departments", "postgresql", "department_id", (
    Field("department_id", "int"),
    Field("department_name", "string"),
))

ORACLE_EMPLOYEES = CapturedTable("HR.EMPLOYEES", "orasrv.HR.EMPLOYEES", "oracle", "ID", (
    Field("ID", "bigint"),
    Field("NAME", "string"),
    Field("AGE", "int"),
    Field("DEPARTMENT_ID", "int"),
    Field("SALARY", "decimal(12,2)", "base64_decimal"),
    Field("HIRE_DATE", "timestamp", "epoch_ms"),
))

SQLSERVER_EMPLOYEES = CapturedTable("dbo.Employee", "paysrv.Payroll.dbo.Employee", "sqlserver", "Id", (
    Field("Id", "bigint"),
    Field("Name", "string"),
    Field("Age", "int"),
    Field("DepartmentId", "int"),
    Field("Salary", "decimal(12,2)", "base64_decimal"),
    Field("HiredOn", "date", "epoch_days"),
))

TICKETS = CapturedTable("support.tickets", "mongosrv.support.tickets", "mongodb", "id", (
    Field("_id", "struct<`$oid`:string>"),
    Field("customer", "string"),
    Field("status", "string"),
    Field("priority", "int"),
    Field("sla", "struct<hours:int,breached:boolean>"),
    Field("opened_at", "struct<`$date`:bigint>"),
    Field("comments", "array<struct<author:string,text:string,at:struct<`$date`:bigint>>>"),
    Field("tags", "array<string>"),
), document=True)

ALL_TABLES = (MEMBER, MEMBER_COPY, EMPLOYEES, DEPARTMENTS, ORACLE_EMPLOYEES,
              SQLSERVER_EMPLOYEES, TICKETS)
