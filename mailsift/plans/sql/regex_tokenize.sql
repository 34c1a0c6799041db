-- Lower-cased messages split on runs of characters other than ASCII letters, digits and underscore.
SELECT msg_id, regexp_extract_all(lower(coalesce(message, '')), '[A-Za-z0-9_]+') AS tokens
FROM (SELECT DISTINCT msg_id, message FROM mail_archive)
