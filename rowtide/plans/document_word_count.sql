-- Word counts over all lines of all documents: text split into lines at LF
-- (a final LF adds no empty line), lines split at single spaces as Java does.
WITH parts AS (
  SELECT text, string_split(text, chr(10)) AS p FROM documents WHERE text IS NOT NULL
), lines AS (
  SELECT unnest(CASE WHEN text = '' OR suffix(text, chr(10)) THEN p[1:len(p) - 1] ELSE p END) AS line
  FROM parts
), stripped AS (
  SELECT line, regexp_replace(line, ' +$', '') AS s FROM lines
), tokens AS (
  SELECT unnest(CASE WHEN line = '' THEN [''] WHEN s = '' THEN []::VARCHAR[] ELSE string_split(s, ' ') END) AS word
  FROM stripped
)
SELECT word, CAST(count(*) AS BIGINT) AS n FROM tokens GROUP BY word
