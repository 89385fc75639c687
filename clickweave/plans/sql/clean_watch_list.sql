SELECT DISTINCT trim(line, ' ' || chr(9) || chr(10) || chr(13) || chr(12)) AS url FROM watch_urls
WHERE trim(line, ' ' || chr(9) || chr(10) || chr(13) || chr(12)) <> ''
