-- Fixed label of each message: category trimmed of white space (Unicode too), lower-cased, looked up in label_map.
WITH m AS (SELECT DISTINCT msg_id, category FROM mail_archive),
lm AS (SELECT lower(regexp_replace(category, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g')) AS cat, label FROM label_map)
SELECT m.msg_id, m.category, CAST(lm.label AS INTEGER) AS label
FROM m LEFT JOIN lm ON lower(regexp_replace(m.category, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g')) = lm.cat
