-- The integer property k of each event's JSON object, null otherwise.
SELECT event_id,
       CASE WHEN json_valid(props) THEN
         CASE WHEN json_type(props) = 'OBJECT' AND json_type(props, '$.k') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract(props, '$.k') AS BIGINT) END
       END AS k
FROM events
