-- Every score-feed delivery split at line feeds into its non-blank pieces, numbered in order;
-- copy ranks the deliveries of a line by arrival.
WITH r AS (SELECT line_id, value,
                  row_number() OVER (PARTITION BY line_id ORDER BY arrived_at, batch_seq) - 1 AS copy
           FROM score_feed WHERE value IS NOT NULL),
p AS (SELECT line_id, copy,
             list_filter(string_split(value, chr(10)), lambda s: NOT regexp_full_match(s, '[\s\p{Z}\x0b\x1c-\x1f\x85]*')) AS pieces
      FROM r)
SELECT line_id, CAST(copy AS INTEGER) AS copy, CAST(generate_subscripts(pieces, 1) - 1 AS INTEGER) AS seq,
       unnest(pieces) AS piece
FROM p
