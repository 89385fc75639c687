"""Readers for the Parquet tables of a data folder and for raw text files."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder (``<data_dir>/<name>.parquet``)."""
    return spark.read.parquet(table_path(data_dir, name))


def read_log(spark: SparkSession, data_dir: str, name: str = "gdpi_log") -> DataFrame:
    """The click log as ``file, offset, line``: one row per delivered line."""
    return read_table(spark, data_dir, name).select("file", "offset", "line")


def read_split_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw text files as ``file, split, place, size, line``, in one pass without a shuffle.

    Spark reads a large file in splits, and a task sees only its own.
    ``split`` is where a line's split begins in the file, ``place`` counts the
    bytes from the split's first line on, and ``size`` is that of the line
    with its line end.  :func:`split_starts` tells where each first line is.
    """
    raw = spark.read.option("recursiveFileLookup", "true").text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
        (F.octet_length("value") + 1).cast("bigint").alias("size"), F.col("value").alias("line"))

    @F.arrow_udf("bigint")
    def place(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        last, reached = None, 0
        for column in batches:
            files, splits, sizes = (values.to_numpy() for values in column)
            if not len(sizes):
                yield column[2]
                continue
            fresh = np.r_[True, (files[1:] != files[:-1]) | (splits[1:] != splits[:-1])]
            before = np.cumsum(sizes) - sizes
            starts = np.flatnonzero(fresh)
            base = before[starts]
            if (files[0], splits[0]) == last:
                base[0] -= reached
            places = before - np.repeat(base, np.diff(np.r_[starts, len(sizes)]))
            last, reached = (files[-1], splits[-1]), int(places[-1] + sizes[-1])
            yield pa.array(places)

    # Only numbers go to Python.  Rows must not be dropped before they are counted, so the function is no subject of reordering.
    counted = place.asNondeterministic()(F.xxhash64("file"), "split", "size")
    return raw.select("file", "split", counted.alias("place"), "size", "line")


def split_starts(lines: DataFrame) -> DataFrame:
    """Byte offset ``start`` of the first line of each ``file`` and ``split``, from the sizes of all lines."""
    before = F.sum("bytes").over(Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1))
    return (lines.groupBy("file", "split").agg(F.sum("size").alias("bytes"))
            .select("file", "split", F.coalesce(before, F.lit(0)).cast("bigint").alias("start")))


def read_log_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw log text files (a file, folder or glob) as ``file, offset, line``.

    Each line of each file becomes one row; ``file`` is the file's path and
    ``offset`` the byte where the line begins, also in files that Spark splits.
    The sizes of lines are read once more for that.  Jobs that need few
    offsets can join :func:`split_starts` with the lines they keep.
    """
    lines = read_split_lines(spark, path)
    return lines.join(split_starts(lines), ["file", "split"]).select(
        "file", (F.col("start") + F.col("place")).alias("offset"), "line")
