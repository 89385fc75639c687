SELECT file, "offset", account, ip, agent, cookie, referrer, host, url, date, event_ts, device FROM clicks
