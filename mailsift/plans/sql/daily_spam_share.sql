-- Per UTC delivery day: messages, labelled messages, spam among them and the spam share.
WITH m AS (SELECT DISTINCT msg_id, received_at, category FROM mail_archive),
lm AS (SELECT lower(regexp_replace(category, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g')) AS cat, label FROM label_map),
l AS (SELECT CAST(timezone('UTC', m.received_at) AS DATE) AS day, lm.label
      FROM m LEFT JOIN lm ON lower(regexp_replace(m.category, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g')) = lm.cat)
SELECT day, count(*) AS n, count(label) AS n_labelled,
       CAST(coalesce(sum(CASE WHEN label = 1 THEN 1 ELSE 0 END), 0) AS BIGINT) AS n_spam,
       CASE WHEN count(label) > 0 THEN sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) / count(label) END AS spam_share
FROM l GROUP BY day
