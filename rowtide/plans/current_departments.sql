-- Live departments of the hr.departments feed: per department, the last
-- changelog row by lsn (a retraction before an addition at one lsn) decides.
WITH texts AS (
  SELECT DISTINCT msg_value AS v FROM cdc_messages
  WHERE topic = 'hrsrv.hr.departments' AND msg_value IS NOT NULL
), parsed AS (
  SELECT CAST(v AS JSON) AS e FROM texts WHERE json_valid(v)
), events AS (
  SELECT e ->> 'op' AS op, CAST(e -> 'source' ->> 'lsn' AS BIGINT) AS lsn,
         CASE WHEN json_type(e, '$.before') = 'OBJECT' THEN e -> 'before' END AS b,
         CASE WHEN json_type(e, '$.after') = 'OBJECT' THEN e -> 'after' END AS a
  FROM parsed
), accepted AS (
  SELECT * FROM events
  WHERE op IN ('r', 'c', 'u', 'd')
    AND (op NOT IN ('r', 'c', 'u') OR a IS NOT NULL)
    AND (op NOT IN ('u', 'd') OR b IS NOT NULL)
    AND (a IS NULL OR (a ->> 'department_id') IS NOT NULL)
    AND (b IS NULL OR (b ->> 'department_id') IS NOT NULL)
), changes AS (
  SELECT lsn, -1 AS w, CAST(b ->> 'department_id' AS INTEGER) AS department_id,
         b ->> 'department_name' AS department_name
  FROM accepted WHERE op IN ('u', 'd')
  UNION ALL
  SELECT lsn, 1, CAST(a ->> 'department_id' AS INTEGER), a ->> 'department_name'
  FROM accepted WHERE op IN ('r', 'c', 'u')
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY department_id ORDER BY lsn DESC, w DESC) AS rn FROM changes
)
SELECT department_id, department_name FROM ranked WHERE rn = 1 AND w = 1
