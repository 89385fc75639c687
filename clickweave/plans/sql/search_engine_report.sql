SELECT keyword, CAST(count(*) AS BIGINT) AS freq, engine, device, date FROM search_rows
WHERE keyword IS NOT NULL AND keyword <> '' GROUP BY keyword, engine, device, date HAVING count(*) > 2
