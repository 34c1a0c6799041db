-- The 100-bucket unit vector of each message followed by its vocabulary counts with idx shifted
-- by 100; size is 100 plus the vocabulary size.
WITH m AS (SELECT DISTINCT msg_id, coalesce(message, '') AS message FROM mail_archive),
occ AS (SELECT * FROM (SELECT msg_id, unnest(regexp_extract_all(lower(message), '[\p{L}\p{N}_]{2,}')) AS tok FROM m)),
toks AS (SELECT DISTINCT tok FROM occ),
b AS (SELECT tok, hex(encode(tok)) AS hx, octet_length(encode(tok)) AS n FROM toks),
w AS (SELECT tok, n,
  list_transform(range(n // 4), lambda i:
    ('0x' || substr(hx, 8 * i + 7, 2) || substr(hx, 8 * i + 5, 2) || substr(hx, 8 * i + 3, 2) || substr(hx, 8 * i + 1, 2))::UBIGINT) AS blocks,
  CASE n % 4 WHEN 0 THEN 0::UBIGINT
    WHEN 1 THEN ('0x' || substr(hx, 2 * n - 1, 2))::UBIGINT
    WHEN 2 THEN ('0x' || substr(hx, 2 * n - 1, 2) || substr(hx, 2 * n - 3, 2))::UBIGINT
    ELSE ('0x' || substr(hx, 2 * n - 1, 2) || substr(hx, 2 * n - 3, 2) || substr(hx, 2 * n - 5, 2))::UBIGINT END AS tail
  FROM b),
k AS (SELECT tok, n, tail, list_transform(blocks, lambda x:
    ((((((x * 3432918353) % 4294967296) << 15) | (((x * 3432918353) % 4294967296) >> 17)) % 4294967296) * 461845907) % 4294967296) AS ks
  FROM w),
h0 AS (SELECT tok, n, tail, list_reduce(ks, lambda acc, x:
    ((((xor(acc, x) << 13) | (xor(acc, x) >> 19)) % 4294967296) * 5 + 3864292196) % 4294967296, 0::UBIGINT) AS h
  FROM k),
h1 AS (SELECT tok, xor(xor(h, ((((((tail * 3432918353) % 4294967296) << 15) | (((tail * 3432918353) % 4294967296) >> 17)) % 4294967296) * 461845907) % 4294967296), n::UBIGINT) AS h
  FROM h0),
f1 AS (SELECT tok, xor(h, h >> 16) AS h FROM h1),
f2 AS (SELECT tok, (h * 2246822507) % 4294967296 AS h FROM f1),
f3 AS (SELECT tok, xor(h, h >> 13) AS h FROM f2),
f4 AS (SELECT tok, (h * 3266489909) % 4294967296 AS h FROM f3),
f5 AS (SELECT tok, xor(h, h >> 16) AS h FROM f4),
hashed AS (SELECT tok, CASE WHEN h >= 2147483648 THEN h::BIGINT - 4294967296 ELSE h::BIGINT END AS h FROM f5),
cells AS (SELECT occ.msg_id, CAST(abs(hashed.h) % 100 AS INTEGER) AS idx,
                 CAST(sum(CASE WHEN hashed.h >= 0 THEN 1 ELSE -1 END) AS BIGINT) AS val
          FROM occ JOIN hashed ON occ.tok = hashed.tok GROUP BY 1, 2
          HAVING sum(CASE WHEN hashed.h >= 0 THEN 1 ELSE -1 END) <> 0),
norms AS (SELECT msg_id, sqrt(sum(val * val)) AS norm FROM cells GROUP BY msg_id),
t2 AS (SELECT msg_id, unnest(regexp_extract_all(lower(message), '[A-Za-z0-9_]+')) AS term FROM m),
s2 AS (SELECT term, count(*) AS term_freq, count(DISTINCT msg_id) AS doc_freq FROM t2 GROUP BY term),
vocab AS (SELECT term, idx FROM (SELECT term, row_number() OVER (ORDER BY term_freq DESC, term) - 1 AS idx
                                 FROM s2 WHERE doc_freq >= 2) WHERE idx < 262144),
c2 AS (SELECT t2.msg_id, CAST(v.idx + 100 AS INTEGER) AS idx, CAST(count(*) AS DOUBLE) AS val
       FROM t2 JOIN vocab v ON t2.term = v.term GROUP BY 1, 2),
hv AS (SELECT m.msg_id,
              coalesce(list(struct_pack(idx := c.idx, val := c.val / n.norm) ORDER BY c.idx)
                       FILTER (WHERE c.idx IS NOT NULL), []) AS hf
       FROM m LEFT JOIN cells c ON m.msg_id = c.msg_id LEFT JOIN norms n ON m.msg_id = n.msg_id
       GROUP BY m.msg_id),
cv AS (SELECT m.msg_id,
              coalesce(list(struct_pack(idx := c2.idx, val := c2.val) ORDER BY c2.idx)
                       FILTER (WHERE c2.idx IS NOT NULL), []) AS cf
       FROM m LEFT JOIN c2 ON m.msg_id = c2.msg_id GROUP BY m.msg_id)
SELECT hv.msg_id, CAST(100 + (SELECT count(*) FROM vocab) AS INTEGER) AS size, list_concat(hv.hf, cv.cf) AS features
FROM hv JOIN cv ON hv.msg_id = cv.msg_id
