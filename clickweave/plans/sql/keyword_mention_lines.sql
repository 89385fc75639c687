SELECT file, "offset", line FROM gdpi_log WHERE contains(line, '股票') OR contains(line, '%E8%82%A1%E7%A5%A8')
