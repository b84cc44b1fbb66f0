-- The number of lines.
SELECT count(*) AS lines FROM book_lines
