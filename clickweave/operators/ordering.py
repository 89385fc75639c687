"""Global sorts.  ``orderBy`` range-partitions on sampled bounds, so the
output is ordered across partitions (and across written part files) and
a popular sort value is split by the tie-breaking column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweave.functions.fields import last_token, once

MAX_DIGITS = 38


def sort_by_count(counts: DataFrame, value: str = "freq", keys: Sequence[str] | None = None) -> DataFrame:
    """Rows by ``value`` descending, then by the key columns ascending (binary order)."""
    keys = list(keys) if keys is not None else [c for c in counts.columns if c != value]
    return counts.orderBy(F.col(value).desc(), *[F.col(k).asc() for k in keys])


def leading_integer(text: Column) -> Column:
    """Value of the longest leading ``[+-]?digits`` prefix as DECIMAL(38,0); 0 if none.

    Numbers longer than 38 digits saturate to 38 nines with their sign.
    """
    number = F.coalesce(F.regexp_extract(text, r"^[+-]?[0-9]+", 0), F.lit(""))
    dtype = f"decimal({MAX_DIGITS},0)"
    saturated = F.when(number.startswith("-"), F.lit("-" + "9" * MAX_DIGITS).cast(dtype)) \
                 .otherwise(F.lit("9" * MAX_DIGITS).cast(dtype))
    return (F.when(number == "", F.lit(0).cast(dtype))
             .otherwise(F.coalesce(number.try_cast(dtype), saturated)))


def last_field_key(line: str = "line") -> Column:
    return leading_integer(last_token(line))


def sort_by_last_field(df: DataFrame, line: str = "line") -> DataFrame:
    """Lines with ``sort_key`` (numeric value of their last field), key then line descending.

    The last field is extracted once per line (behind a generator) and
    the key is derived from it, so the regular expressions run once.
    """
    last = df.select(F.col(line).alias("line"), once(last_token(line)).alias("_last"))
    return (last.select("line", leading_integer(F.col("_last")).alias("sort_key"))
                .orderBy(F.col("sort_key").desc(), F.col("line").desc()))
