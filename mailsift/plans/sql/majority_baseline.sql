-- Accuracy on held-out messages of the most frequent training label (ties to the lower label).
WITH m AS (SELECT DISTINCT msg_id, category FROM mail_archive),
lm AS (SELECT lower(regexp_replace(category, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g')) AS cat, label FROM label_map),
l AS (SELECT m.msg_id, lm.label FROM m JOIN lm ON lower(regexp_replace(m.category, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g')) = lm.cat),
tr AS (SELECT label, count(*) AS n FROM l WHERE msg_id % 10 < 7 GROUP BY label),
maj AS (SELECT label FROM tr ORDER BY n DESC, label LIMIT 1)
SELECT CAST(maj.label AS INTEGER) AS majority_label, count(*) AS n,
       avg(CASE WHEN l.label = maj.label THEN 1.0 ELSE 0.0 END) AS accuracy
FROM l, maj WHERE l.msg_id % 10 >= 7 GROUP BY maj.label
