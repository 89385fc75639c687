"""A persistent store of clicks that drops re-delivered lines, whichever file comes first.

A file that ends in ``.retry`` repeats a first file of the same name without
that ending.  A click of a retry is a copy if the first file holds the very same
line.  The first file may arrive later, so the store must be able to take rows
back: each run also writes the places of stored clicks that it found to be
copies, and readers leave these out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.operators.clicks import CLICK_COLUMNS, typed_clicks, with_fields
from clickweave.sources.batches import BatchTable

RETRY = ".retry"
FILES = "file string"
CLICKS = ("file string, offset bigint, account string, ip string, agent string, cookie string, referrer string, host string, "
          "url string, date date, event_ts timestamp, device string, digest binary")
COPIES = "file string, offset bigint"


def _first_file() -> Column:
    """Name of the file that a retry repeats."""
    return F.expr(f"left(file, length(file) - {len(RETRY)})")


def _first_files(files: DataFrame) -> DataFrame:
    """Names of the files that the retries among ``files`` repeat."""
    return files.where(F.col("file").endswith(RETRY)).select(_first_file().alias("file"))


def _repeated(clicks: DataFrame, firsts: DataFrame) -> DataFrame:
    """Places of clicks in retry files whose first file is one of ``firsts`` and has the same line."""
    lines = clicks.join(firsts, "file", "left_semi").select(F.col("file").alias("_first"), "digest")
    return (clicks.where(F.col("file").endswith(RETRY)).select("file", "offset", _first_file().alias("_first"), "digest")
            .join(lines, ["_first", "digest"], "left_semi")
            .select("file", "offset"))


class ClickStore:
    """Clicks of all log files added so far, without copies, under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = BatchTable(spark, path)

    def add(self, log: DataFrame) -> bool:
        """Add the files of a ``file, offset, line`` log that the store does not have yet.

        Returns whether there were any.  A run that stops half-way leaves the
        store as it was and can be repeated.  Only stored clicks of files whose
        names lie near the new ones are compared with them.
        """
        ids, batch = self.table.committed(), self.table.next_batch()
        known = self.table.read_part("files", FILES, ids).drop("_batch")
        files = self.table.write_part(batch, "files", log.select("file").distinct().join(
            known.select(F.col("file").alias("_file")), F.col("file").eqNullSafe(F.col("_file")), "left_anti"))
        low, high, new = files.agg(F.min("file"), F.max("file"), F.count(F.lit(1))).first()
        if not new:
            return False
        rows = log.join(files.select(F.col("file").alias("_file")), F.col("file").eqNullSafe(F.col("_file")), "left_semi")
        self.table.write_part(batch, "clicks", typed_clicks(with_fields(rows), F.unhex(F.sha2("line", 256)).alias("digest")))
        near = F.col("file").between((low or "").removesuffix(RETRY), (high or "") + RETRY)
        clicks = self.table.read_part("clicks", CLICKS, [*ids, batch]).where(near)
        # Copies are new only where the retry or its first file is new; earlier runs have compared all other pairs.
        firsts = _first_files(files).union(_first_files(known.where(near)).join(files, "file", "left_semi"))
        self.table.commit(batch, {"copies": _repeated(clicks, firsts)})
        return True

    def read(self) -> DataFrame:
        """One row for each click that is not a copy, with the columns of typed clicks."""
        ids = self.table.committed()
        copies = self.table.read_part("copies", COPIES, ids)
        return self.table.read_part("clicks", CLICKS, ids).join(copies, ["file", "offset"], "left_anti").select(CLICK_COLUMNS)

    def fold(self) -> None:
        """Put all batches into one, so that reading does not slow down with the number of runs."""
        ids = self.table.committed()
        if len(ids) > 1:
            self.table.commit(self.table.next_batch(), {
                name: self.table.read_part(name, schema, ids).drop("_batch")
                for name, schema in (("files", FILES), ("clicks", CLICKS), ("copies", COPIES))}, replaces=ids)
