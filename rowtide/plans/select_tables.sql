-- Parsed non-tombstone records whose namespace is crm or hr and whose table is
-- member or departments, matched as whole names.
WITH records AS (
  SELECT DISTINCT topic, kpartition, koffset, msg_value FROM cdc_messages WHERE msg_value IS NOT NULL
), parsed AS (
  SELECT topic, kpartition, koffset, CAST(msg_value AS JSON) AS e FROM records WHERE json_valid(msg_value)
), named AS (
  SELECT topic, kpartition, koffset,
         CASE WHEN (e -> 'operationType') IS NOT NULL OR (e -> 'ns') IS NOT NULL THEN e -> 'ns' ->> 'db'
              ELSE coalesce(e -> 'source' ->> 'schema', e -> 'source' ->> 'db') END AS db,
         CASE WHEN (e -> 'operationType') IS NOT NULL OR (e -> 'ns') IS NOT NULL THEN e -> 'ns' ->> 'coll'
              ELSE e -> 'source' ->> 'table' END AS tbl
  FROM parsed
)
SELECT topic, kpartition, koffset, db, tbl FROM named
WHERE regexp_full_match(db, 'crm|hr') AND regexp_full_match(tbl, 'member|departments')
