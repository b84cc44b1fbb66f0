-- The occurrences and books of each search word.
WITH tokens AS (
    SELECT book_id, unnest(string_split(rtrim(line, ' '), ' ')) AS token
    FROM book_lines
    WHERE line = '' OR rtrim(line, ' ') <> ''
)
SELECT word_id, word, count(token) AS occurrences, count(DISTINCT book_id) AS books
FROM search_words LEFT JOIN tokens ON regexp_replace(lower(token), '\PL', '', 'g') = lower(word)
GROUP BY word_id, word
