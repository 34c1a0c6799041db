-- Words (runs of non-white-space) that are not exactly an English stop word, joined by one space.
WITH sw AS (SELECT list(word) AS words FROM stop_words WHERE list_name = 'english'),
m AS (SELECT DISTINCT msg_id, coalesce(message, '') AS message FROM mail_archive)
SELECT msg_id,
       array_to_string(list_filter(regexp_extract_all(message, '[^\s\p{Z}\x0b\x1c-\x1f\x85]+'),
                                   lambda w: NOT list_contains(sw.words, w)), ' ') AS text
FROM m, sw
