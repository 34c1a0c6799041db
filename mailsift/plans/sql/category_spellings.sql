-- Raw category spellings with their normalized form, fixed label and message count.
WITH m AS (SELECT DISTINCT msg_id, category FROM mail_archive),
lm AS (SELECT lower(regexp_replace(category, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g')) AS cat, label FROM label_map),
c AS (SELECT category, lower(regexp_replace(category, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g')) AS normalized, count(*) AS n
      FROM m GROUP BY category)
SELECT c.category, c.normalized, CAST(lm.label AS INTEGER) AS label, c.n
FROM c LEFT JOIN lm ON c.normalized = lm.cat
