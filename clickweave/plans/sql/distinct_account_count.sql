WITH l AS (SELECT regexp_extract_all(line, '[^ \t\n\r\f]+')[1] AS u FROM gdpi_log)
SELECT CAST(count(DISTINCT u) AS BIGINT) AS users FROM l WHERE starts_with(u, 'ad')
