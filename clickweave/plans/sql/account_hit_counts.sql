WITH l AS (SELECT regexp_extract_all(line, '[^ \t\n\r\f]+')[1] AS u FROM gdpi_log)
SELECT u AS user_id, CAST(count(*) AS BIGINT) AS freq FROM l WHERE starts_with(u, 'ad') GROUP BY u
