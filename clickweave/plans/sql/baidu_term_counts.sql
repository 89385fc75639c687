WITH l AS (
  SELECT regexp_extract_all(line, '[^ \t\n\r\f]+') AS f FROM gdpi_log WHERE contains(line, 'baidu.com')
), s AS (
  SELECT CASE WHEN strpos(f[15], 'baidu.com') > 0 THEN substr(f[15], strpos(f[15], 'baidu.com') + 9)
              ELSE f[15] END AS seg FROM l
), v AS (
  SELECT coalesce(nullif(regexp_extract(seg, '[?&#]wd=([^&]*)', 1), ''),
                  nullif(regexp_extract(seg, '[?&#]word=([^&]*)', 1), ''),
                  nullif(regexp_extract(seg, '[?&#]query=([^&]*)', 1), '')) AS raw FROM s
), d AS (
  SELECT CASE WHEN regexp_full_match(raw, '([^%]|%[0-9A-Fa-f]{2})*')
              THEN try(url_decode(replace(raw, '+', ' '))) ELSE raw END AS keyword
  FROM v WHERE raw IS NOT NULL
)
SELECT keyword, CAST(count(*) AS BIGINT) AS freq FROM d
WHERE keyword IS NOT NULL AND keyword <> '' GROUP BY keyword HAVING count(*) > 2
