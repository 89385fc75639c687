SELECT CAST(count(*) FILTER (WHERE contains(line, '股票') OR contains(line, '%E8%82%A1%E7%A5%A8')) AS BIGINT) AS freq
FROM gdpi_log
