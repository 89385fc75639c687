WITH u AS (
  SELECT DISTINCT trim(line, ' ' || chr(9) || chr(10) || chr(13) || chr(12)) AS url FROM watch_urls
), w AS (SELECT url FROM u WHERE url <> '')
SELECT w.url, CAST(count(*) AS BIGINT) AS freq FROM gdpi_log g JOIN w ON contains(g.line, w.url)
WHERE contains(g.line, 'eastmoney.com') GROUP BY w.url
