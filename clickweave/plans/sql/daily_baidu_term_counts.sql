WITH l AS (
  SELECT regexp_extract_all(line, '[^ \t\n\r\f]+') AS f FROM gdpi_log WHERE contains(line, 'www.baidu.com')
), dated AS (
  SELECT f, CAST(try_strptime(f[-1], '%Y%m%d') AS DATE) AS date FROM l
  WHERE len(f) > 0 AND regexp_full_match(f[-1], '[0-9]{8}') AND try_strptime(f[-1], '%Y%m%d') IS NOT NULL
), pick AS (
  SELECT date, list_filter(f, lambda x: contains(x, 'www.baidu.com') AND regexp_matches(x, '[?&#]wd='))[1] AS fld
  FROM dated
), v AS (
  SELECT date, nullif(regexp_extract(fld, '[?&#]wd=([^&]*)', 1), '') AS raw FROM pick WHERE fld IS NOT NULL
), d AS (
  SELECT date, try(url_decode(replace(raw, '+', ' '))) AS keyword FROM v
  WHERE raw IS NOT NULL AND regexp_full_match(raw, '([^%]|%[0-9A-Fa-f]{2})*')
)
SELECT 'baidu' AS engine, date, keyword, CAST(count(*) AS BIGINT) AS freq FROM d
WHERE keyword IS NOT NULL AND keyword <> '' GROUP BY date, keyword
