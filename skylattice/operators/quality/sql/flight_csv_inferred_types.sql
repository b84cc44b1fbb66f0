-- The narrowest type of each column of each CSV file.
WITH headers AS (
    SELECT file_id, line AS header FROM flight_csv_lines WHERE line_no = 1
), header_fields AS (
    SELECT file_id, generate_subscripts(string_split(header, ','), 1)::INT AS position,
           unnest(string_split(header, ',')) AS column_name
    FROM headers
), cells AS (
    SELECT file_id, line_no, generate_subscripts(string_split(line, ','), 1) AS position,
           unnest(string_split(line, ',')) AS field
    FROM flight_csv_lines JOIN headers USING (file_id)
    WHERE line NOT IN ('', header) AND len(string_split(line, ',')) = len(string_split(header, ','))
), typed AS (
    SELECT *, nullif(nullif(field, 'NA'), '') AS value,
           value SIMILAR TO '[+-]?[0-9]+' AS whole,
           value SIMILAR TO '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?' AS number
    FROM cells
)
SELECT file_id, header_fields.position, column_name,
       CASE WHEN count(value) = 0 THEN 'string'
            WHEN bool_and(whole) AND count(try_cast(value AS INT)) = count(value) THEN 'int'
            WHEN bool_and(whole) AND count(try_cast(value AS BIGINT)) = count(value) THEN 'bigint'
            WHEN bool_and(number) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(line_no) - count(value) AS null_values
FROM header_fields LEFT JOIN typed USING (file_id, position)
GROUP BY ALL
