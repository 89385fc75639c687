WITH c AS (
  SELECT u, count(*) AS freq FROM (SELECT regexp_extract_all(line, '[^ \t\n\r\f]+')[1] AS u FROM gdpi_log)
  WHERE u IS NOT NULL GROUP BY u
)
SELECT CAST(length(bin(freq)) - 1 AS INTEGER) AS bucket, CAST(count(*) AS BIGINT) AS accounts,
       CAST(sum(freq) AS BIGINT) AS hits
FROM c GROUP BY 1
