SELECT file, "offset", account, ip, agent, cookie, referrer, host, url, date, event_ts, device FROM clicks c
WHERE NOT (ends_with(file, '.retry') AND EXISTS (
  SELECT 1 FROM gdpi_log g WHERE g.file = left(c.file, length(c.file) - 6) AND g.line = c.line))
