-- The number of tokens.
WITH tokens AS (
    SELECT book_id, unnest(string_split(rtrim(line, ' '), ' ')) AS token
    FROM book_lines
    WHERE line = '' OR rtrim(line, ' ') <> ''
)
SELECT count(*) AS tokens FROM tokens
