WITH l AS (SELECT file, "offset", regexp_extract(line, '([^ \t\n\r\f]+)[ \t\n\r\f]*$', 1) AS last FROM gdpi_log),
d AS (SELECT file, "offset", CASE WHEN regexp_full_match(last, '[0-9]{8}')
                                  THEN CAST(try_strptime(last, '%Y%m%d') AS DATE) END AS date FROM l)
SELECT file, "offset", date, date IS NOT NULL AS is_valid FROM d
