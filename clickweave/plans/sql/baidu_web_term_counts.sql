WITH l AS (
  SELECT regexp_extract_all(line, '[^ \t\n\r\f]+') AS f FROM gdpi_log
  WHERE contains(line, 'www.baidu.com') AND contains(line, 's?wd=')
), s AS (
  SELECT CASE WHEN strpos(f[15], 'www.baidu.com') > 0 THEN substr(f[15], strpos(f[15], 'www.baidu.com') + 13)
              ELSE f[15] END AS seg FROM l
), v AS (
  SELECT nullif(regexp_extract(seg, 'wd=([^&]*)', 1), '') AS raw FROM s
), d AS (
  SELECT try(url_decode(replace(raw, '+', ' '))) AS keyword FROM v
  WHERE raw IS NOT NULL AND regexp_full_match(raw, '([^%]|%[0-9A-Fa-f]{2})*')
)
SELECT keyword, CAST(count(*) AS BIGINT) AS freq FROM d
WHERE keyword IS NOT NULL AND keyword <> '' GROUP BY keyword
