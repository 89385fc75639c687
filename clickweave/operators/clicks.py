"""Typed clicks from raw log lines, with malformed lines quarantined.

A click is a line of exactly 16 whitespace fields whose 16th field is a
real ``yyyyMMdd`` day.  Everything else is a reject with a reason, so
clicks plus rejects always account for every input row.  The whole
parse is one narrow projection: no shuffle, no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweave.functions.dates import date_time, strict_date
from clickweave.functions.fields import is_blank, last_token, once, tokens

WIDTH = 16
# Field positions of the delivered log layout (1-based).
LAYOUT = {"account": 1, "ip": 2, "agent": 3, "cookie": 4, "referrer": 5, "clock": 6,
          "host": 13, "url": 15, "day": 16}
TEXT_FIELDS = ["account", "ip", "agent", "cookie", "referrer", "host", "url"]
# User-agent markers that make a click count as mobile.
MOBILE_MARKERS = ["Mobile", "Android", "iPhone", "iPad"]

CLICK_COLUMNS = ["file", "offset", "account", "ip", "agent", "cookie", "referrer", "host",
                 "url", "date", "event_ts", "device"]


def device_of(agent: Column) -> Column:
    """``mobile`` if the agent names a mobile marker, else ``pc``."""
    hit = None
    for m in MOBILE_MARKERS:
        cond = agent.contains(m)
        hit = cond if hit is None else hit | cond
    return F.when(F.coalesce(hit, F.lit(False)), "mobile").otherwise("pc")


def _dash_null(c: Column) -> Column:
    return F.when(c != "-", c)


def with_fields(log: DataFrame, line: str = "line") -> DataFrame:
    """Add the token array ``_t`` and the parsed ``date``, keeping every row."""
    staged = log.select("*", once(tokens(line)).alias("_t"))
    return staged.select("*", once(F.when(F.size("_t") == WIDTH, strict_date(F.get(F.col("_t"), WIDTH - 1)))).alias("date"))


def reject_reason(line: Column, t: Column, date: Column) -> Column:
    """Why a line is not a click (NULL for clicks)."""
    return F.when(date.isNull(), F.when(is_blank(line), F.lit("blank"))
                                  .when(F.size(t) != WIDTH, F.lit("wrong_width"))
                                  .otherwise(F.lit("bad_date")))


def parse_clicks(log: DataFrame) -> DataFrame:
    """Typed clicks of a ``file, offset, line`` log; see :func:`typed_clicks`."""
    return typed_clicks(with_fields(log))


def _click_columns() -> list[Column]:
    """Typed columns of :func:`with_fields` rows, but for file and offset."""
    t = F.col("_t")
    cols = {name: _dash_null(F.get(t, pos - 1)) for name, pos in LAYOUT.items() if name in TEXT_FIELDS}
    return [*[cols[n].alias(n) for n in TEXT_FIELDS],
            F.col("date"),
            date_time(F.get(t, LAYOUT["day"] - 1), F.get(t, LAYOUT["clock"] - 1)).alias("event_ts"),
            device_of(cols["agent"]).alias("device")]


def typed_clicks(fields: DataFrame, *carried: Column) -> DataFrame:
    """Clicks among the rows of :func:`with_fields` as typed columns, then the ``carried`` ones.

    ``-`` becomes NULL in text fields; ``event_ts`` is the day plus the
    ``HH:mm:ss`` field (NULL if that is invalid); ``device`` comes from
    the agent.  Nothing is decoded or lower-cased.
    """
    return fields.where(F.col("date").isNotNull()).select("file", "offset", *_click_columns(), *carried)


def typed_lines(fields: DataFrame, *carried: str) -> DataFrame:
    """Every row of :func:`with_fields`: typed columns of clicks, and the ``reason`` and ``line`` of all others.

    One pass over the log thus serves the clicks and the rejects.
    """
    reason = reject_reason(F.col("line"), F.col("_t"), F.col("date"))
    return (fields.select(*carried, *_click_columns(), reason.alias("reason"), "line")
                  .withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line"))))


def rejected_lines(fields: DataFrame) -> DataFrame:
    """Rows of :func:`with_fields` that are not clicks, as ``file, offset, line, reason``."""
    return (fields.select("file", "offset", "line",
                          reject_reason(F.col("line"), F.col("_t"), F.col("date")).alias("reason"))
            .where(F.col("reason").isNotNull()))


def split_clicks(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(clicks, rejects)``; rejects keep ``file, offset, line, reason``."""
    fields = with_fields(log)
    return typed_clicks(fields), rejected_lines(fields)


def split_dated(log: DataFrame, line: str = "line") -> DataFrame:
    """Every row with its trailing ``date`` (NULL unless a real ``yyyyMMdd``) and ``is_valid``."""
    last = log.select("*", once(last_token(line)).alias("_last"))
    dated = last.select(*log.columns, once(strict_date(F.col("_last"))).alias("date"))
    return dated.withColumn("is_valid", F.col("date").isNotNull())
