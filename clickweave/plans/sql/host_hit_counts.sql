SELECT lower(host) AS host, date, CAST(count(*) AS BIGINT) AS hits, CAST(count(DISTINCT account) AS BIGINT) AS accounts
FROM clicks WHERE host IS NOT NULL GROUP BY lower(host), date
