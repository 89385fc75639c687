WITH pages AS (
  SELECT DISTINCT trim(company) AS company, lower(trim(site)) AS site, regexp_replace(trim(url), '^[A-Za-z][A-Za-z0-9+.-]*://', '') AS page
  FROM company_pages
), keyed AS (
  SELECT DISTINCT company, site, lower(split_part(regexp_extract(page, '^[^?#]*'), '/', 1))
    || substr(regexp_extract(page, '^[^?#]*'), length(split_part(regexp_extract(page, '^[^?#]*'), '/', 1)) + 1) AS page FROM pages
), opened AS (
  SELECT *, regexp_extract(regexp_replace(url, '^[A-Za-z][A-Za-z0-9+.-]*://', ''), '^[^?#]*') AS rest FROM clicks
), visits AS (
  SELECT company, cookie, event_ts, row_number() OVER () AS visit FROM opened
  JOIN keyed ON page = lower(split_part(rest, '/', 1)) || substr(rest, length(split_part(rest, '/', 1)) + 1)
), credited AS (
  SELECT v.company, v.cookie, v.visit, arg_max(s.keyword, (s.event_ts, s.file, s."offset")) AS keyword
  FROM visits v JOIN search_rows s ON s.cookie = v.cookie AND s.keyword <> ''
    AND s.event_ts < v.event_ts AND s.event_ts >= v.event_ts - INTERVAL 30 MINUTE
  GROUP BY ALL
)
SELECT company, keyword, CAST(count(*) AS BIGINT) AS visits, CAST(count(DISTINCT cookie) AS BIGINT) AS visitors
FROM credited GROUP BY company, keyword
