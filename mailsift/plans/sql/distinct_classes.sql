-- Labels present in each training batch (msg_id % 10 < 7, batch (msg_id div 10) % 4).
WITH m AS (SELECT DISTINCT msg_id, category FROM mail_archive),
lm AS (SELECT lower(regexp_replace(category, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g')) AS cat, label FROM label_map),
l AS (SELECT m.msg_id, lm.label FROM m JOIN lm ON lower(regexp_replace(m.category, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g')) = lm.cat)
SELECT CAST((msg_id // 10) % 4 AS BIGINT) AS batch_id, CAST(label AS INTEGER) AS label, count(*) AS n
FROM l WHERE msg_id % 10 < 7 GROUP BY 1, 2
