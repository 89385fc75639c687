SELECT file, "offset", line FROM gdpi_log WHERE contains(line, 'www.baidu.com')
