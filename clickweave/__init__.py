"""clickweave: click-log analytics as composable Spark DataFrame jobs.

The library turns raw deep-packet-inspection click logs, stored crawls,
term tallies and sparse-matrix text files into counts, reports and
link tables.  Every job is a plain function from DataFrames to
DataFrames; only the sinks in :mod:`clickweave.sources.sinks` trigger
actions.

Layout:

* :mod:`clickweave.functions` - column expressions (fields, URL
  decoding, dates, IPv4) that stay inside whole-stage codegen.
* :mod:`clickweave.sources` - readers for the log table and text
  files, sinks, and a small snapshot-table helper for incremental jobs.
* :mod:`clickweave.operators` - the operators (filters, term
  extraction, counts, joins, sorts, matrices, links, reports).
* :mod:`clickweave.plans` - named jobs of ``(spark, data_dir)`` that
  read the tables of one folder and return a result DataFrame.
* :mod:`clickweave.streaming` - Structured Streaming versions of the
  daily jobs.
"""

__version__ = "0.1.0"
