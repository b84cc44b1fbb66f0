-- The occurrences of the keyword.
WITH tokens AS (
    SELECT book_id, unnest(string_split(rtrim(line, ' '), ' ')) AS token
    FROM book_lines
    WHERE line = '' OR rtrim(line, ' ') <> ''
)
SELECT count(*) AS occurrences
FROM tokens
WHERE regexp_replace(lower(token), '\PL', '', 'g') = 'dulcinea'
