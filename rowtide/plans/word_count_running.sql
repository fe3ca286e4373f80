-- Running word counts over text_lines: lines split at single spaces as Java's
-- String.split does (leading and inner empty tokens kept, trailing dropped,
-- an empty line one empty token), counted in line then token order.
WITH stripped AS (
  SELECT line_id, value AS line, regexp_replace(value, ' +$', '') AS s FROM text_lines
), tokens AS (
  SELECT line_id,
         CASE WHEN line = '' THEN [''] WHEN s = '' THEN []::VARCHAR[] ELSE string_split(s, ' ') END AS toks
  FROM stripped
), exploded AS (
  SELECT line_id, unnest(toks) AS word, generate_subscripts(toks, 1) AS token_no FROM tokens
)
SELECT line_id, CAST(token_no AS INTEGER) AS token_no, word,
       CAST(count(*) OVER (PARTITION BY word ORDER BY line_id, token_no
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS n
FROM exploded
