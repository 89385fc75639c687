WITH d AS (
  SELECT date, CAST(datediff('day', date, CAST(try_strptime(regexp_extract(file, 'dt=([0-9]{8})', 1), '%Y%m%d') AS DATE)) AS INTEGER) AS delay_days
  FROM clicks
)
SELECT date, delay_days, CAST(count(*) AS BIGINT) AS clicks FROM d WHERE delay_days > 0 GROUP BY date, delay_days
