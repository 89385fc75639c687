SELECT file, "offset", account, date, device, engine, keyword FROM search_rows
WHERE keyword IS NOT NULL AND keyword <> ''
