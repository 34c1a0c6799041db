-- Lower-cased runs of two or more Unicode letters, digits or underscores.
SELECT msg_id, regexp_extract_all(lower(coalesce(message, '')), '[\p{L}\p{N}_]{2,}') AS tokens
FROM (SELECT DISTINCT msg_id, message FROM mail_archive)
