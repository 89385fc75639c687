SELECT w AS word, CAST(count(*) AS BIGINT) AS freq
FROM (SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS w FROM gdpi_log) GROUP BY w
