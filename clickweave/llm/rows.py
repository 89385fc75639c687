"""Drop rows of stored tables by their place, so that missing or repeated ids do no harm."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.session import materialize

ROW = "__row"


def with_places(docs: DataFrame) -> DataFrame:
    """``docs`` with the file and the number in it of each row as ``__row``.

    A table read from Parquet files has these already, and reading it again
    gives the same ones.  Any other frame is written first.
    """
    place = F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("number")).alias(ROW)
    try:
        return docs.select("*", place)
    except AnalysisException:
        return materialize(docs, "documents").select("*", place)


def matching_rows(placed: DataFrame, rows: DataFrame, keep: bool) -> DataFrame:
    """The rows of :func:`with_places` that are among ``rows`` (``keep``), or those that are not.

    Texts are dealt out once by their place, whatever the number of rows, and
    only ``rows`` is held in memory.
    """
    return placed.join(rows.select(ROW).hint("shuffle_hash"), ROW, "left_semi" if keep else "left_anti").drop(ROW)
