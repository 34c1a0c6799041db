-- Seeded split of labelled messages: train when the first 13 hex digits of md5('2018:' || msg_id),
-- read as a fraction of 16^13, are below 0.7.
WITH m AS (SELECT DISTINCT msg_id, category FROM mail_archive),
lm AS (SELECT lower(regexp_replace(category, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g')) AS cat, label FROM label_map)
SELECT m.msg_id, CAST(lm.label AS INTEGER) AS label,
       ('0x' || substr(md5('2018:' || CAST(m.msg_id AS VARCHAR)), 1, 13))::UBIGINT / 4503599627370496.0 < 0.7 AS is_train
FROM m JOIN lm ON lower(regexp_replace(m.category, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g')) = lm.cat
