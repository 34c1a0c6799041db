-- Normalized categories ranked by message count, most frequent first, ties by category.
WITH m AS (SELECT DISTINCT msg_id, category FROM mail_archive),
c AS (SELECT lower(regexp_replace(category, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g')) AS category FROM m),
n AS (SELECT category, count(*) AS n FROM c WHERE category IS NOT NULL AND category <> '' GROUP BY category)
SELECT category, n, CAST(row_number() OVER (ORDER BY n DESC, category) - 1 AS INTEGER) AS label FROM n
