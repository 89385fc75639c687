WITH c AS (
  SELECT u AS user_id, CAST(count(*) AS BIGINT) AS freq
  FROM (SELECT regexp_extract_all(line, '[^ \t\n\r\f]+')[1] AS u FROM gdpi_log) WHERE u IS NOT NULL AND u <> '-'
  GROUP BY u
)
SELECT CAST(row_number() OVER (ORDER BY freq DESC, user_id) AS INTEGER) AS rank, user_id, freq
FROM c QUALIFY rank <= 100
