-- Each flight as of its last report, with corrections applied field by field.
SELECT year, month, dayofmonth, uniquecarrier, flightnum, origin,
       last(kind ORDER BY reported_at, report_id) FILTER (kind <> 'correction') AS status,
       bool_or(kind = 'correction') AS corrected,
       max(reported_at) AS as_of,
       last(dest ORDER BY kind = 'correction', reported_at, report_id)
           FILTER (dest IS NOT NULL) AS dest,
       last(depdelay ORDER BY kind = 'correction', reported_at, report_id)
           FILTER (depdelay IS NOT NULL) AS depdelay,
       last(arrdelay ORDER BY kind = 'correction', reported_at, report_id)
           FILTER (arrdelay IS NOT NULL) AS arrdelay
FROM flight_reports
WHERE COLUMNS(['year', 'month', 'dayofmonth', 'uniquecarrier', 'flightnum', 'origin']) IS NOT NULL
GROUP BY ALL
