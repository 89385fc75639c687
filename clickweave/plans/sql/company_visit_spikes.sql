WITH pages AS (
  SELECT DISTINCT trim(company) AS company, lower(trim(site)) AS site, regexp_replace(trim(url), '^[A-Za-z][A-Za-z0-9+.-]*://', '') AS page
  FROM company_pages
), keyed AS (
  SELECT DISTINCT company, site, lower(split_part(regexp_extract(page, '^[^?#]*'), '/', 1))
    || substr(regexp_extract(page, '^[^?#]*'), length(split_part(regexp_extract(page, '^[^?#]*'), '/', 1)) + 1) AS page FROM pages
), opened AS (
  SELECT *, regexp_extract(regexp_replace(url, '^[A-Za-z][A-Za-z0-9+.-]*://', ''), '^[^?#]*') AS rest FROM clicks
), daily AS (
  SELECT company, date, count(*) AS freq FROM opened
  JOIN keyed ON page = lower(split_part(rest, '/', 1)) || substr(rest, length(split_part(rest, '/', 1)) + 1) GROUP BY company, date
), history AS (
  SELECT d.company, d.date, d.freq, coalesce(sum(p.freq), 0) AS before FROM daily d
  LEFT JOIN daily p ON p.company = d.company AND p.date BETWEEN d.date - 7 AND d.date - 1 GROUP BY ALL
)
SELECT company, date, CAST(freq AS BIGINT) AS freq, before / 7 AS usual FROM history
WHERE freq > 2 AND freq * 7 > before * 3 AND date >= (SELECT min(date) FROM clicks) + 7
