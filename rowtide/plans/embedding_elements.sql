-- One row per embedding element with its 0-based place; empty or null vectors keep one row.
SELECT e.vec_id, CAST(g.i - 1 AS INTEGER) AS pos, CAST(e.embedding[g.i] AS FLOAT) AS value
FROM embeddings e
LEFT JOIN LATERAL (SELECT unnest(generate_series(1, len(e.embedding))) AS i) g ON true
