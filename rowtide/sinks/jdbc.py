"""Applying keyed changes to a database table over JDBC."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def merge_statement(target: str, staging: str, key: Sequence[str], columns: Sequence[str]) -> str:
    """A standard SQL ``MERGE`` that upserts staged rows into ``target`` by key."""
    on = " AND ".join(f"t.{k} = s.{k}" for k in key)
    others = [c for c in columns if c not in key]
    sets = ", ".join(f"{c} = s.{c}" for c in others)
    cols = ", ".join(columns)
    vals = ", ".join(f"s.{c}" for c in columns)
    update = f" WHEN MATCHED THEN UPDATE SET {sets}" if others else ""
    return (f"MERGE INTO {target} t USING {staging} s ON {on}{update} "
            f"WHEN NOT MATCHED THEN INSERT ({cols}) VALUES ({vals})")


def delete_statement(target: str, staging: str, key: Sequence[str]) -> str:
    """Delete the target rows whose key is in the staged deletes."""
    cond = " AND ".join(f"t.{k} = d.{k}" for k in key)
    return f"DELETE FROM {target} t WHERE EXISTS (SELECT 1 FROM {staging} d WHERE {cond})"


def write_jdbc(rows: DataFrame, deletes: DataFrame | None, url: str, target: str, key: Sequence[str],
               properties: dict | None = None) -> None:
    """Upsert ``rows`` and delete ``deletes`` (keys) in a database table.

    Rows are bulk-written in parallel to staging tables, then applied by
    the database in one ``MERGE`` and one ``DELETE``, so a rerun gives the
    same table. The statements run through the JVM's JDBC driver manager.
    """
    props = properties or {}
    staging, staging_del = f"{target}_staging", f"{target}_staging_del"
    rows.write.mode("overwrite").jdbc(url, staging, properties=props)
    if deletes is not None:
        deletes.select(*key).write.mode("overwrite").jdbc(url, staging_del, properties=props)
    jvm = rows.sparkSession.sparkContext._jvm
    info = jvm.java.util.Properties()
    for k, v in props.items():
        info.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, info)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        stmt.executeUpdate(merge_statement(target, staging, key, rows.columns))
        if deletes is not None:
            stmt.executeUpdate(delete_statement(target, staging_del, key))
        conn.commit()
    finally:
        conn.close()
