-- Pairs of search words that share a paragraph.
WITH tokens AS (
    SELECT book_id, line_no, unnest(string_split(line, ' ')) AS token,
           generate_subscripts(string_split(line, ' '), 1) AS place
    FROM book_lines
), words AS (
    SELECT *, regexp_replace(lower(token), '\PL', '', 'g') AS word FROM tokens WHERE word <> ''
), paragraphs AS (
    SELECT book_id, line_no,
           count(*) FILTER (line SIMILAR TO '[ \t]*') OVER (PARTITION BY book_id ORDER BY line_no)
               AS paragraph
    FROM book_lines
), mentions AS (
    SELECT DISTINCT book_id, paragraph, word
    FROM words JOIN paragraphs USING (book_id, line_no)
    WHERE word IN (SELECT lower(word) FROM search_words)
)
SELECT a.word AS word_a, b.word AS word_b, count(*) AS paragraphs, count(DISTINCT book_id) AS books
FROM mentions AS a JOIN mentions AS b USING (book_id, paragraph)
WHERE a.word < b.word
GROUP BY a.word, b.word
