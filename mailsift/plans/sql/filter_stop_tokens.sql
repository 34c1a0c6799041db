-- Whitespace-split subject tokens without English stop words, compared ignoring case.
WITH sw AS (SELECT list(lower(word)) AS words FROM stop_words WHERE list_name = 'english'),
m AS (SELECT DISTINCT msg_id, lower(subject) AS s FROM mail_archive),
x AS (SELECT msg_id, s, regexp_replace(s, '[ \t\n\x0b\f\r]+$', '') AS s2 FROM m),
t AS (SELECT msg_id, CASE WHEN s IS NULL THEN NULL WHEN s = '' THEN [''] WHEN s2 = '' THEN []::VARCHAR[]
                          ELSE regexp_split_to_array(s2, '[ \t\n\x0b\f\r]') END AS toks FROM x)
SELECT msg_id, CASE WHEN toks IS NULL THEN NULL
                    ELSE list_filter(toks, lambda w: NOT list_contains(sw.words, lower(w))) END AS tokens
FROM t, sw
