"""Text and Parquet sinks.  These are the only functions that run jobs.

Text outputs follow the layout downstream tools expect: one record per
line, fields joined by a tab.  Tabs and newlines inside keys are
written as spaces so each record stays one well-formed line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _flat(c):
    return F.regexp_replace(F.col(c).cast("string"), r"[\t\r\n]", " ")


def write_counts(df: DataFrame, path: str, keys: Sequence[str] | None = None,
                 value: str = "freq", mode: str = "errorifexists", key_sep: str | None = None) -> None:
    """Write ``key<TAB>value`` lines; fails if ``path`` exists unless ``mode`` says otherwise.

    ``keys`` defaults to every column other than ``value``.  Several key
    columns are joined by ``key_sep`` (default: a tab).
    """
    keys = list(keys) if keys is not None else [c for c in df.columns if c != value]
    key = (F.concat_ws(key_sep, *[_flat(k) for k in keys]) if key_sep is not None
           else F.concat_ws("\t", *[_flat(k) for k in keys]))
    out = df.select(F.concat_ws("\t", key, F.col(value).cast("string")).alias("value"))
    out.write.mode(mode).text(path)


def write_lines(df: DataFrame, path: str, column: str = "line", mode: str = "errorifexists") -> None:
    """Write one column unchanged, one row per line, without a shuffle."""
    df.select(F.col(column).alias("value")).write.mode(mode).text(path)


def write_tsv(df: DataFrame, path: str, columns: Sequence[str] | None = None,
              mode: str = "errorifexists") -> None:
    """Write the given columns as tab-separated text lines."""
    columns = list(columns) if columns is not None else df.columns
    df.select(F.concat_ws("\t", *[_flat(c) for c in columns]).alias("value")).write.mode(mode).text(path)


def write_partitioned(df: DataFrame, path: str, by: str | Sequence[str] = "date",
                      mode: str = "overwrite", dynamic: bool = True) -> None:
    """Write Parquet partitioned by ``by``.

    With ``dynamic`` an overwrite replaces only the partitions present in
    ``df`` and leaves the others as they were.
    """
    by = [by] if isinstance(by, str) else list(by)
    writer = df.write.mode(mode).partitionBy(*by)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def write_split_lines(df: DataFrame, path: str, is_valid: Column, column: str = "line", mode: str = "errorifexists") -> None:
    """Write lines to ``<path>/part=valid`` and ``<path>/part=rejected`` in one pass, unchanged."""
    part = F.when(is_valid, "valid").otherwise("rejected").alias("part")
    df.select(F.col(column).alias("value"), part).write.mode(mode).partitionBy("part").text(path)
