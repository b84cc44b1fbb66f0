-- Lines, tokens, words and vocabulary of each book.
WITH tokens AS (
    SELECT book_id, unnest(string_split(rtrim(line, ' '), ' ')) AS token
    FROM book_lines
    WHERE line = '' OR rtrim(line, ' ') <> ''
), word_counts AS (
    SELECT book_id, regexp_replace(lower(token), '\PL', '', 'g') AS word, count(*) AS uses
    FROM tokens
    WHERE word <> ''
    GROUP BY ALL
), books AS (
    SELECT book_id, count(*) AS lines,
           (SELECT count(*) FROM tokens WHERE tokens.book_id = book_lines.book_id) AS tokens
    FROM book_lines
    GROUP BY book_id
)
SELECT book_id, lines, tokens, coalesce(sum(uses), 0)::BIGINT AS words, count(word) AS vocabulary,
       count(*) FILTER (uses = 1) AS used_once, first(word ORDER BY uses DESC, word) AS top_word
FROM books LEFT JOIN word_counts USING (book_id)
GROUP BY book_id, lines, tokens
