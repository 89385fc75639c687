SELECT line, CAST(count(*) AS BIGINT) AS copies, min({'f': file, 'o': "offset"}).f AS first_file,
       min({'f': file, 'o': "offset"}).o AS first_offset
FROM gdpi_log WHERE NOT regexp_full_match(line, '[ \t\n\r\f]*') GROUP BY line HAVING count(*) > 1
