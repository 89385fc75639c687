"""Sources and sinks: Parquet tables, raw text files, text and Parquet outputs."""

from clickweave.sources.sinks import (write_counts, write_lines, write_partitioned,
                                      write_split_lines, write_tsv)
from clickweave.sources.tables import (read_log, read_log_lines, read_split_lines, read_table,
                                       split_starts, table_path)
from clickweave.sources.text import (clean_url_list, parse_count_lines, parse_matrix_lines,
                                     read_counts, read_matrix_entries, read_url_list)

__all__ = [
    "clean_url_list", "parse_count_lines", "parse_matrix_lines", "read_counts", "read_log",
    "read_log_lines", "read_matrix_entries", "read_split_lines", "read_table", "read_url_list",
    "split_starts", "table_path",
    "write_counts", "write_lines", "write_partitioned", "write_split_lines", "write_tsv",
]
