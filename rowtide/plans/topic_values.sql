-- Topic contents: one row per (topic, partition, offset), redelivered copies once.
SELECT DISTINCT topic, kpartition, koffset, msg_key, msg_value AS value FROM cdc_messages
