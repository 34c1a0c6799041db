-- Naive Bayes over the hashed unit vectors (d = 100) of the labelled training messages
-- (msg_id % 10 < 7); held-out messages are msg_id % 10 >= 7.
-- Precision, recall, F1 and support per class, then macro and support-weighted averages.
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
sums AS (SELECT tr.label, u.idx, sum(u.val) AS s1, sum(u.val * u.val) AS s2 FROM tr JOIN unit u ON tr.msg_id = u.msg_id
         GROUP BY 1, 2),
grid AS (SELECT label, n, unnest(range(100)) AS idx FROM cls),
mom AS (SELECT g.label, CAST(g.idx AS INTEGER) AS idx, g.n, coalesce(s.s1, 0) / g.n AS mean,
               greatest(coalesce(s.s2, 0) / g.n - (coalesce(s.s1, 0) / g.n) ^ 2, 0) AS var, coalesce(s.s1, 0) AS s1,
               coalesce(s.s2, 0) AS s2
        FROM grid g LEFT JOIN sums s ON g.label = s.label AND g.idx = s.idx),
pooled AS (SELECT idx, greatest(sum(s2) / sum(n) - (sum(s1) / sum(n)) ^ 2, 0) AS v FROM mom GROUP BY idx),
eps AS (SELECT CASE WHEN max(v) > 0 THEN max(v) * 1e-9 ELSE 1e-9 END AS epsilon FROM pooled),
model AS (SELECT label, idx, n, mean, var, (SELECT epsilon FROM eps) AS epsilon,
                 var + (SELECT epsilon FROM eps) AS v FROM mom),
prior AS (SELECT label, ln(n / sum(n) OVER ()) AS lp FROM cls),
held AS (SELECT msg_id FROM m WHERE msg_id % 10 >= 7),
grid_h AS (SELECT msg_id, unnest(range(100)) AS idx FROM held),
dense AS (SELECT g.msg_id, g.idx, coalesce(u.val, 0) AS x
          FROM grid_h g LEFT JOIN unit u ON u.msg_id = g.msg_id AND u.idx = g.idx),
scores AS (SELECT d.msg_id, md.label, sum(ln(2 * pi() * md.v) + (d.x - md.mean) ^ 2 / md.v) AS q
           FROM dense d JOIN model md ON d.idx = md.idx GROUP BY 1, 2),
ranked AS (SELECT s.msg_id, s.label, row_number() OVER (PARTITION BY s.msg_id ORDER BY p.lp - 0.5 * s.q DESC, s.label) AS r
           FROM scores s JOIN prior p ON s.label = p.label),
pred AS (SELECT msg_id, CAST(label AS INTEGER) AS prediction FROM ranked WHERE r = 1),
scored AS (SELECT pred.msg_id, CAST((pred.msg_id // 10) % 4 AS BIGINT) AS batch_id, lab.label, pred.prediction
           FROM pred JOIN lab ON pred.msg_id = lab.msg_id),
per AS (SELECT cls, sum(tp) AS tp, sum(support) AS support, sum(predicted) AS predicted
        FROM (SELECT label AS cls, CASE WHEN label = prediction THEN 1 ELSE 0 END AS tp, 1 AS support, 0 AS predicted
              FROM scored
              UNION ALL
              SELECT prediction, 0, 0, 1 FROM scored)
        GROUP BY cls),
pr AS (SELECT cls, support, CASE WHEN predicted = 0 THEN 0.0 ELSE tp / predicted END AS precision,
              CASE WHEN support = 0 THEN 0.0 ELSE tp / support END AS recall FROM per),
f AS (SELECT *, CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM pr)
SELECT CAST(cls AS VARCHAR) AS row_name, precision, recall, f1, CAST(support AS BIGINT) AS support FROM f
UNION ALL
SELECT 'macro avg', avg(precision), avg(recall), avg(f1), CAST(sum(support) AS BIGINT) FROM f
UNION ALL
SELECT 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
       sum(f1 * support) / sum(support), CAST(sum(support) AS BIGINT) FROM f
