-- Naive Bayes state after each training batch b (msg_id % 10 < 7, batch (msg_id div 10) % 4):
-- per label seen so far and bucket, n, mean and m2 over all examples of batches 0..b.
WITH lm AS (SELECT lower(regexp_replace(category, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g')) AS cat, label FROM label_map),
m AS (SELECT DISTINCT msg_id, coalesce(message, '') AS message, category FROM mail_archive),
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
lab AS (SELECT m.msg_id, CAST(lm.label AS INTEGER) AS label FROM m
        JOIN lm ON lower(regexp_replace(m.category, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g')) = lm.cat),
unit AS (SELECT c.msg_id, c.idx, c.val / n.norm AS val FROM cells c JOIN norms n ON c.msg_id = n.msg_id),
tr AS (SELECT * FROM lab WHERE msg_id % 10 < 7),
cls AS (SELECT label, count(*) AS n FROM tr GROUP BY label),
trb AS (SELECT tr.msg_id, tr.label, CAST((tr.msg_id // 10) % 4 AS BIGINT) AS b FROM tr),
upto AS (SELECT unnest([0, 1, 2, 3]) AS batch_id),
seen AS (SELECT u.batch_id, t.msg_id, t.label FROM upto u JOIN trb t ON t.b <= u.batch_id),
cnt AS (SELECT batch_id, label, count(*) AS n FROM seen GROUP BY 1, 2),
sm AS (SELECT s.batch_id, s.label, u.idx, sum(u.val) AS s1, sum(u.val * u.val) AS s2
       FROM seen s JOIN unit u ON s.msg_id = u.msg_id GROUP BY 1, 2, 3),
grid2 AS (SELECT batch_id, label, n, unnest(range(100)) AS idx FROM cnt)
SELECT CAST(g.batch_id AS BIGINT) AS batch_id, g.label, CAST(g.idx AS INTEGER) AS idx, g.n,
       coalesce(s.s1, 0) / g.n AS mean, greatest(coalesce(s.s2, 0) - coalesce(s.s1, 0) ^ 2 / g.n, 0) AS m2
FROM grid2 g LEFT JOIN sm s ON g.batch_id = s.batch_id AND g.label = s.label AND g.idx = s.idx
