-- Terms (ASCII word tokens) found in two or more messages, ranked by total count then term.
WITH m AS (SELECT DISTINCT msg_id, coalesce(message, '') AS message FROM mail_archive),
t AS (SELECT msg_id, unnest(regexp_extract_all(lower(message), '[A-Za-z0-9_]+')) AS term FROM m),
s AS (SELECT term, count(*) AS term_freq, count(DISTINCT msg_id) AS doc_freq FROM t GROUP BY term),
r AS (SELECT term, row_number() OVER (ORDER BY term_freq DESC, term) - 1 AS idx, term_freq, doc_freq
      FROM s WHERE doc_freq >= 2)
SELECT term, CAST(idx AS INTEGER) AS idx, term_freq, doc_freq FROM r WHERE idx < 262144
