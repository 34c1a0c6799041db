-- Word tokens found in more than 1% of all messages, with their exact document frequency.
WITH m AS (SELECT DISTINCT msg_id, coalesce(message, '') AS message FROM mail_archive),
t AS (SELECT DISTINCT msg_id, unnest(regexp_extract_all(lower(message), '[\p{L}\p{N}_]{2,}')) AS token FROM m),
s AS (SELECT token, count(*) AS est_doc_freq FROM t GROUP BY token)
SELECT token, est_doc_freq FROM s WHERE est_doc_freq > 0.01 * (SELECT count(*) FROM m)
