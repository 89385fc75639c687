-- Shared CTEs (prepended to click-based oracle queries): tokens and typed clicks.
WITH toks AS (
  SELECT file, "offset", line, regexp_extract_all(line, '[^ \t\n\r\f]+') AS f FROM gdpi_log
), clicks AS (
  SELECT file, "offset", line,
    nullif(f[1], '-') AS account, nullif(f[2], '-') AS ip, nullif(f[3], '-') AS agent,
    nullif(f[4], '-') AS cookie, nullif(f[5], '-') AS referrer, nullif(f[13], '-') AS host,
    nullif(f[15], '-') AS url,
    CAST(try_strptime(f[16], '%Y%m%d') AS DATE) AS date,
    CASE WHEN regexp_full_match(f[6], '[0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(f[16] || ' ' || f[6], '%Y%m%d %H:%M:%S') END AS event_ts,
    CASE WHEN contains(f[3], 'Mobile') OR contains(f[3], 'Android') OR contains(f[3], 'iPhone')
              OR contains(f[3], 'iPad') THEN 'mobile' ELSE 'pc' END AS device
  FROM toks
  WHERE len(f) = 16 AND regexp_full_match(f[16], '[0-9]{8}') AND try_strptime(f[16], '%Y%m%d') IS NOT NULL
), searches AS (
  SELECT *, CASE
      WHEN lower(host) = 'baidu.com' OR ends_with(lower(host), '.baidu.com') THEN 'baidu'
      WHEN lower(host) = 'so.com' OR ends_with(lower(host), '.so.com') THEN '360'
      WHEN lower(host) = 'sogou.com' OR ends_with(lower(host), '.sogou.com') THEN 'sogou' END AS engine
  FROM clicks WHERE host IS NOT NULL
), search_raw AS (
  SELECT *, CASE engine
      WHEN 'baidu' THEN coalesce(nullif(regexp_extract(regexp_extract(url, '^[^?#]*([?][^#]*)', 1), '[?&]wd=([^&]*)', 1), ''),
                                 nullif(regexp_extract(regexp_extract(url, '^[^?#]*([?][^#]*)', 1), '[?&]word=([^&]*)', 1), ''))
      WHEN '360' THEN nullif(regexp_extract(regexp_extract(url, '^[^?#]*([?][^#]*)', 1), '[?&]q=([^&]*)', 1), '')
      WHEN 'sogou' THEN nullif(regexp_extract(regexp_extract(url, '^[^?#]*([?][^#]*)', 1), '[?&]query=([^&]*)', 1), '') END AS raw
  FROM searches WHERE engine IS NOT NULL
), search_rows AS (
  SELECT * EXCLUDE (raw), try(url_decode(replace(raw, '+', ' '))) AS keyword
  FROM search_raw WHERE raw IS NOT NULL AND regexp_full_match(raw, '([^%]|%[0-9A-Fa-f]{2})*')
)
