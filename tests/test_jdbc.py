from rowtide.sinks.jdbc import delete_statement, merge_statement


def test_merge_statement():
    sql = merge_statement("departments", "departments_staging", ["department_id"],
                          ["department_id", "department_name"])
    assert sql == ("MERGE INTO departments t USING departments_staging s ON t.department_id = s.department_id "
                   "WHEN MATCHED THEN UPDATE SET department_name = s.department_name "
                   "WHEN NOT MATCHED THEN INSERT (department_id, department_name) "
                   "VALUES (s.department_id, s.department_name)")


def test_merge_statement_key_only_and_delete():
    sql = merge_statement("k", "k_staging", ["a", "b"], ["a", "b"])
    assert "WHEN MATCHED" not in sql and "ON t.a = s.a AND t.b = s.b" in sql
    assert delete_statement("k", "k_del", ["a"]) == \
        "DELETE FROM k t WHERE EXISTS (SELECT 1 FROM k_del d WHERE t.a = d.a)"
