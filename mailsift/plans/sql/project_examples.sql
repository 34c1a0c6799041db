-- Text and label of every labelled message.
WITH m AS (SELECT DISTINCT msg_id, coalesce(message, '') AS message, category FROM mail_archive),
lm AS (SELECT lower(regexp_replace(category, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g')) AS cat, label FROM label_map)
SELECT m.msg_id, m.message, CAST(lm.label AS INTEGER) AS label
FROM m JOIN lm ON lower(regexp_replace(m.category, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g')) = lm.cat
