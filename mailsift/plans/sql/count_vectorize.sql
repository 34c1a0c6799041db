-- Count of each vocabulary term (ASCII word tokens in two or more messages, ranked by total
-- count then term, at most 262,144) in each message; empty list when none match.
WITH m AS (SELECT DISTINCT msg_id, coalesce(message, '') AS message FROM mail_archive),
t AS (SELECT msg_id, unnest(regexp_extract_all(lower(message), '[A-Za-z0-9_]+')) AS term FROM m),
s AS (SELECT term, count(*) AS term_freq, count(DISTINCT msg_id) AS doc_freq FROM t GROUP BY term),
vocab AS (SELECT term, idx FROM (SELECT term, row_number() OVER (ORDER BY term_freq DESC, term) - 1 AS idx
                                 FROM s WHERE doc_freq >= 2) WHERE idx < 262144),
c AS (SELECT t.msg_id, CAST(v.idx AS INTEGER) AS idx, CAST(count(*) AS DOUBLE) AS val
      FROM t JOIN vocab v ON t.term = v.term GROUP BY 1, 2)
SELECT m.msg_id,
       coalesce(list(struct_pack(idx := c.idx, val := c.val) ORDER BY c.idx) FILTER (WHERE c.idx IS NOT NULL),
                []) AS features
FROM m LEFT JOIN c ON m.msg_id = c.msg_id GROUP BY m.msg_id
