WITH u AS (
  SELECT DISTINCT trim(line, ' ' || chr(9) || chr(10) || chr(13) || chr(12)) AS url FROM watch_urls
), w AS (SELECT url FROM u WHERE url <> '')
SELECT url FROM w WHERE NOT EXISTS (SELECT 1 FROM gdpi_log g WHERE contains(g.line, w.url))
