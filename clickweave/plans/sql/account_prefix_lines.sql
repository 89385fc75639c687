SELECT file, "offset", line FROM gdpi_log WHERE starts_with(regexp_extract_all(line, '[^ \t\n\r\f]+')[1], 'mb')
