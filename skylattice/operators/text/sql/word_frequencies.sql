-- Every word with its counts.
WITH tokens AS (
    SELECT book_id, line_no, unnest(string_split(line, ' ')) AS token,
           generate_subscripts(string_split(line, ' '), 1) AS place
    FROM book_lines
), words AS (
    SELECT *, regexp_replace(lower(token), '\PL', '', 'g') AS word FROM tokens WHERE word <> ''
)
SELECT word, count(*) AS occurrences, count(DISTINCT book_id) AS books,
       count(*) / sum(count(*)) OVER () AS share
FROM words
GROUP BY word
