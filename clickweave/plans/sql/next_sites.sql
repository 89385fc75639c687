WITH steps AS (
  SELECT cookie, lower(host) AS host, event_ts, lead(lower(host)) OVER w AS next_host, lead(event_ts) OVER w AS next_ts
  FROM clicks WHERE cookie IS NOT NULL AND host IS NOT NULL AND event_ts IS NOT NULL
  WINDOW w AS (PARTITION BY cookie ORDER BY event_ts, file, "offset")
)
SELECT host, next_host, CAST(count(*) AS BIGINT) AS moves, CAST(count(DISTINCT cookie) AS BIGINT) AS visitors,
  count(*) / sum(count(*)) OVER (PARTITION BY host) AS share
FROM steps WHERE next_host <> host AND next_ts <= event_ts + INTERVAL 30 MINUTE GROUP BY host, next_host
