"""Delivery-quality operators: defects per file, late lines, re-delivered lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.functions.dates import path_day
from clickweave.functions.fields import is_blank
from clickweave.operators.clicks import reject_reason, with_fields


def quality_by_file(log: DataFrame) -> DataFrame:
    """Per file: lines, blank, wrong_width, bad_date, late and good counts.

    ``late`` counts good lines dated before the ``dt=`` day of their file.
    One scan, one aggregate; ``blank + wrong_width + bad_date + good = lines``.
    """
    staged = with_fields(log)
    reason = reject_reason(F.col("line"), F.col("_t"), F.col("date"))
    delivered = path_day(F.col("file"))
    staged = staged.select("file", reason.alias("reason"), "date", delivered.alias("delivered"))

    def n(cond):
        return F.count_if(cond).cast("bigint")

    good = F.col("reason").isNull()
    return staged.groupBy("file").agg(
        F.count(F.lit(1)).alias("lines"),
        n(F.col("reason") == "blank").alias("blank"),
        n(F.col("reason") == "wrong_width").alias("wrong_width"),
        n(F.col("reason") == "bad_date").alias("bad_date"),
        n(good & (F.col("date") < F.col("delivered"))).alias("late"),
        n(good).alias("good"),
    )


def late_rows(clicks: DataFrame) -> DataFrame:
    """Clicks delivered on a later day than their date, per date and delay in days."""
    delay = F.datediff(path_day(F.col("file")), F.col("date")).cast("int")
    return (clicks.select("date", delay.alias("delay_days"))
                  .where(F.col("delay_days") > 0)
                  .groupBy("date", "delay_days").agg(F.count(F.lit(1)).alias("clicks")))


def redelivered(log: DataFrame) -> DataFrame:
    """Lines (byte for byte, blanks ignored) held by more than one row.

    ``first_file``/``first_offset`` is the smallest ``(file, offset)``.
    Hashes that occur once are ruled out first, so only lines that may be
    repeated are grouped by their text.
    """
    lines = log.where(~is_blank("line")).withColumn("_hash", F.xxhash64("line"))
    repeated = lines.groupBy("_hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("_hash")
    return (lines.join(repeated, "_hash", "left_semi")
               .groupBy("line")
               .agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("file", "offset")).alias("first"))
               .where(F.col("copies") > 1)
               .select("line", "copies", F.col("first.file").alias("first_file"),
                       F.col("first.offset").alias("first_offset")))
