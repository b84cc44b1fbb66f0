-- The keyword with five words on either side.
WITH tokens AS (
    SELECT book_id, line_no, unnest(string_split(line, ' ')) AS token,
           generate_subscripts(string_split(line, ' '), 1) AS place
    FROM book_lines
), words AS (
    SELECT *, regexp_replace(lower(token), '\PL', '', 'g') AS word FROM tokens WHERE word <> ''
)
SELECT book_id, line_no,
       (row_number() OVER (PARTITION BY book_id, line_no ORDER BY place))::INT AS word_no,
       coalesce(string_agg(word, ' ') OVER (book ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING), '')
           AS words_before,
       coalesce(string_agg(word, ' ') OVER (book ROWS BETWEEN 1 FOLLOWING AND 5 FOLLOWING), '')
           AS words_after
FROM words
WINDOW book AS (PARTITION BY book_id ORDER BY line_no, place)
QUALIFY word = 'dulcinea'
