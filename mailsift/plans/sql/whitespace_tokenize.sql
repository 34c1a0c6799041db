-- Subject and message lower-cased and split at every single white-space character;
-- trailing empty tokens dropped, an empty string gives one empty token.
WITH m AS (SELECT DISTINCT msg_id, lower(subject) AS s, lower(coalesce(message, '')) AS b FROM mail_archive),
x AS (SELECT msg_id, s, b,
             regexp_replace(s, '[ \t\n\x0b\f\r]+$', '') AS s2,
             regexp_replace(b, '[ \t\n\x0b\f\r]+$', '') AS b2 FROM m)
SELECT msg_id,
       CASE WHEN s IS NULL THEN NULL WHEN s = '' THEN [''] WHEN s2 = '' THEN []::VARCHAR[]
            ELSE regexp_split_to_array(s2, '[ \t\n\x0b\f\r]') END AS subject_tokens,
       CASE WHEN b = '' THEN [''] WHEN b2 = '' THEN []::VARCHAR[]
            ELSE regexp_split_to_array(b2, '[ \t\n\x0b\f\r]') END AS message_tokens
FROM x
