-- Every tags row with its text in lower case and with plain spacing.
SELECT *, trim(regexp_replace(lower(tags), '[ \t\r\n]+', ' ', 'g'), ' ') AS normal_form
FROM tags
