WITH p AS (
  SELECT file, "offset", regexp_extract(line, '^(.*?)[ \t\n\r\f]+([^ \t\n\r\f]+)[ \t\n\r\f]*$', 1) AS key,
         regexp_extract(line, '^(.*?)[ \t\n\r\f]+([^ \t\n\r\f]+)[ \t\n\r\f]*$', 2) AS cnt
  FROM term_tallies
)
SELECT file, "offset", key, CAST(cnt AS BIGINT) AS freq FROM p
WHERE key <> '' AND regexp_full_match(cnt, '[0-9]+') AND try_cast(cnt AS BIGINT) IS NOT NULL
