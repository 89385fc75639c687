"""Strict calendar dates written as ``yyyyMMdd``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EIGHT_DIGITS = r"^[0-9]{8}$"
CLOCK = r"^[0-9]{2}:[0-9]{2}:[0-9]{2}$"


def strict_date(s: Column) -> Column:
    """``s`` as a DATE if it is exactly eight digits forming a real day, else NULL."""
    return F.when(s.rlike(EIGHT_DIGITS), F.try_to_date(s, "yyyyMMdd"))


def date_time(day: Column, clock: Column) -> Column:
    """Timestamp of a ``yyyyMMdd`` day and an ``HH:mm:ss`` clock; NULL if either is invalid."""
    return F.when(day.rlike(EIGHT_DIGITS) & clock.rlike(CLOCK),
                  F.try_to_timestamp(F.concat_ws(" ", day, clock), F.lit("yyyyMMdd HH:mm:ss")))


def path_day(path: Column, key: str = "dt") -> Column:
    """Date of a ``key=yyyyMMdd`` segment in a file path (NULL if absent or invalid)."""
    return strict_date(F.regexp_extract(path, rf"{key}=([0-9]{{8}})(?:/|$)", 1))
