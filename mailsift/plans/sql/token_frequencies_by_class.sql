-- Per label, the 20 word tokens found in the most messages of that label (ties by token).
WITH m AS (SELECT DISTINCT msg_id, coalesce(message, '') AS message, category FROM mail_archive),
lm AS (SELECT lower(regexp_replace(category, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g')) AS cat, label FROM label_map),
l AS (SELECT m.msg_id, lm.label, m.message FROM m JOIN lm ON lower(regexp_replace(m.category, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g')) = lm.cat),
t AS (SELECT msg_id, label, unnest(regexp_extract_all(lower(message), '[\p{L}\p{N}_]{2,}')) AS token FROM l),
s AS (SELECT label, token, count(DISTINCT msg_id) AS doc_freq, count(*) AS term_freq FROM t GROUP BY label, token),
r AS (SELECT *, row_number() OVER (PARTITION BY label ORDER BY doc_freq DESC, token) AS rank FROM s)
SELECT CAST(label AS INTEGER) AS label, CAST(rank AS INTEGER) AS rank, token, doc_freq, term_freq FROM r WHERE rank <= 20
