"""Line filters: literal substrings, keywords (raw or form-encoded), field prefixes.

All are narrow filters that Spark fuses into the scan stage; they never
shuffle, so a filtered dump is a map-only job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweave.functions.fields import field
from clickweave.functions.urls import form_encode


def contains_text(text: str, line: str = "line") -> Column:
    return F.col(line).contains(text)


def mentions_keyword(keyword: str, line: str = "line") -> Column:
    """Line contains ``keyword`` raw, or form-encoded in UTF-8 (upper-case hex, ``+`` for space)."""
    return F.col(line).contains(keyword) | F.col(line).contains(form_encode(keyword))


def filter_contains(df: DataFrame, text: str, line: str = "line") -> DataFrame:
    """Rows whose line contains ``text`` as a literal, case-sensitive substring."""
    return df.where(contains_text(text, line))


def filter_keyword(df: DataFrame, keyword: str, line: str = "line") -> DataFrame:
    """Rows whose line mentions ``keyword`` raw or in its UTF-8 form encoding.

    Lower-case hex, ``%20`` for a space, other charsets and double
    encoding are not recognised.
    """
    return df.where(mentions_keyword(keyword, line))


def filter_field_prefix(df: DataFrame, position: int, prefix: str, line: str = "line") -> DataFrame:
    """Rows whose ``position``-th field exists and starts with ``prefix`` (case-sensitive)."""
    return df.where(F.coalesce(field(line, position).startswith(prefix), F.lit(False)))
