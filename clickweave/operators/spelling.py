"""Merge mistyped terms into the terms that were meant.

Two terms are one edit apart if they become equal when each loses the character
at the same place, or when one of them loses a character.  Every term is indexed
by what is left after each deletion, so such pairs meet in an equi-join and no
two terms are ever compared for nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweave.session import materialize


def _variants(term: str, typed: bool) -> Column:
    """Keys under which a ``typed`` term meets a meant one: what is left without one character, by its place, and both as a whole."""
    places = F.sequence(F.lit(1), F.length(term))
    left = lambda i: F.concat(F.substr(term, F.lit(1), i - 1), F.substr(term, i + 1))
    missing, extra = ("-", "+") if typed else ("+", "-")
    return F.array_distinct(F.concat(
        F.transform(places, lambda i: F.concat(i.cast("string"), F.lit("="), left(i))),
        F.array(F.concat(F.lit(missing), F.col(term))),
        F.transform(places, lambda i: F.concat(F.lit(extra), left(i)))))


def misspellings(counts: DataFrame, times: int = 10, min_length: int = 4) -> DataFrame:
    """``keyword, meant`` for each term of ``keyword, freq`` that is a misspelling.

    Both terms have at least ``min_length`` characters, one inserted, removed or
    replaced character turns one into the other, and the meant one is at least
    ``times`` as frequent.  The most frequent such term is meant, or the first in
    binary order; if it is a misspelling itself, the end of that chain is.
    """
    long = counts.where((F.length("keyword") >= min_length) & (F.col("freq") > 0))
    typed = long.select("keyword", "freq", F.explode(_variants("keyword", typed=True)).alias("key"))
    meant = long.where(F.col("freq") >= times).select(
        F.col("keyword").alias("other"), F.col("freq").alias("other_freq"), F.explode(_variants("keyword", typed=False)).alias("key"))
    links = materialize(
        typed.join(meant, "key").where((F.col("other_freq") >= F.col("freq") * times) & (F.col("keyword") != F.col("other")))
        .groupBy("keyword").agg(F.min(F.struct(-F.col("other_freq"), "other")).alias("best"))
        .select("keyword", F.col("best.other").alias("meant")), "misspellings")
    # Frequencies grow by ``times`` along a chain, which bounds its length; each round doubles the steps taken.
    most, steps = counts.agg(F.max("freq")).first()[0] or 0, 1
    while times ** (steps + 1) <= most:
        ends = links.select(F.col("keyword").alias("meant"), F.col("meant").alias("_end"))
        links = materialize(links.join(ends, "meant", "left").select("keyword", F.coalesce("_end", "meant").alias("meant")), "misspellings")
        steps *= 2
    return links


def merge_misspellings(counts: DataFrame, links: DataFrame) -> DataFrame:
    """``keyword, freq, spellings``: each term that is no misspelling, with all that count for it."""
    term = F.coalesce("meant", "keyword").alias("keyword")
    return counts.join(links, "keyword", "left").select(term, "freq").groupBy("keyword").agg(
        F.sum("freq").cast("bigint").alias("freq"), F.count(F.lit(1)).alias("spellings"))
