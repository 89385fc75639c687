"""Match log lines against a list of strings that may occur anywhere in a line.

A list of URLs has few beginnings.  Each place where one of them occurs in a line
gives one candidate per distinct URL length, and an equi-join keeps the
candidates that are listed.  This runs without Python code.

A list of any other strings is found by pieces.  A line can only contain a
listed string if it contains every piece of it, so each string is sought by one
piece of ``PIECE`` bytes, the rarest in the list (a shorter string is its own piece):

1. Scan all lines for pieces.  Each task has the sorted list of pieces, and a table
   that rules out most places before it looks there; lines without any piece are
   dropped on the spot.
2. Join lines and strings on the piece, and keep pairs where the line really
   contains the string.

The cost does not depend on what the strings have in common or on their lengths.
"""

from __future__ import annotations

from collections.abc import Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.functions.urls import literal_pattern
from clickweave.session import materialize

PIECE = 8
#: The table of pieces has at least so many slots, and at least this many for each piece.
SLOT_BITS = 22
SLOTS_EACH = 16
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def _eights(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on as one number (a view; zeros follow the end)."""
    return np.ndarray(len(data), "<u8", np.concatenate([data, np.zeros(PIECE, np.uint8)]), strides=(1,))


def _pieces(eights: np.ndarray, width: int) -> np.ndarray:
    """The first ``width`` bytes of each number, marked with the width if it is below ``PIECE``."""
    return eights if width == PIECE else (eights & np.uint64((1 << 8 * width) - 1)) | np.uint64(width << 56)


def _slots(pieces: np.ndarray, bits: int) -> np.ndarray:
    return ((pieces * _SPREAD) >> np.uint64(64 - bits)).astype(np.int64)


def with_pieces(strings: DataFrame, column: str) -> DataFrame:
    """``strings`` (no NULL or empty ones) with their ``_piece`` and its ``_width``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch.column(0).to_pylist():
                width = min(PIECE, len(text))
                found.append(_pieces(_eights(np.frombuffer(text, np.uint8)), width)[:len(text) - width + 1].astype(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int64()))], ["text", "pieces"])

    places = (strings.select(F.col(column).cast("binary").alias("text")).distinct()
              .mapInArrow(run, "text binary, pieces array<bigint>").select("text", F.posexplode("pieces").alias("at", "_piece")))
    often = places.groupBy("_piece").agg(F.count(F.lit(1)).alias("n"))
    rarest = places.join(often, "_piece").groupBy("text").agg(F.min(F.struct("n", -F.col("at"), "_piece")).alias("best"))
    return strings.join(rarest, F.col(column).cast("binary") == F.col("text")).select(
        *strings.columns, F.col("best._piece").alias("_piece"), F.least(F.lit(PIECE), F.octet_length("text")).alias("_width"))


def matching_strings(lines: DataFrame, strings: DataFrame, line: str = "line", string: str = "string") -> DataFrame:
    """One row per row of ``lines`` and row of ``strings`` that it contains, with the columns of both.

    Matching is case-sensitive and byte for byte.  A string repeated in one
    line still yields a single row; NULL and empty strings match nothing.
    """
    sought = materialize(with_pieces(strings.where(F.length(string) > 0), string), "pieces")
    listed = sought.select("_piece", "_width").distinct().toArrow()
    widths = listed["_width"].unique().to_pylist()
    listed = np.unique(listed["_piece"].to_numpy().astype(np.uint64))
    bits = max(SLOT_BITS, (SLOTS_EACH * len(listed)).bit_length())
    columns = lines.columns
    at = columns.index(line)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, begins = np.zeros(1 << bits, bool), np.zeros((256, 256), bool)
        table[_slots(listed, bits)] = True
        first, second = (listed & np.uint64(255)).astype(int), (listed >> np.uint64(8) & np.uint64(255)).astype(int)
        begins[first, second] = True
        begins[first[listed >> np.uint64(56) == 1]] = True  # a single byte, whatever follows
        for batch in batches:
            texts = batch.column(at).cast(pa.binary()).fill_null(b"")
            ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
            data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]]
            ends = ends - ends[0]
            eights = _eights(data)
            places = np.flatnonzero(begins[data, np.append(data[1:], np.uint8(0))])
            near, pairs = eights[places], [np.empty(0, np.int64)]
            for width in widths:
                pieces = _pieces(near, width)
                hits = np.flatnonzero(table[_slots(pieces, bits)])
                which = np.minimum(np.searchsorted(listed, pieces[hits]), len(listed) - 1)
                row = np.searchsorted(ends, places[hits], "right") - 1
                right = (listed[which] == pieces[hits]) & (places[hits] + width <= ends[row + 1])
                pairs.append(row[right] * len(listed) + which[right])
            row, which = np.divmod(np.unique(np.concatenate(pairs)), max(1, len(listed)))
            kept = batch.take(pa.array(row))
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(listed[which].astype(np.int64))], [*columns, "_piece"])

    schema = lines.select(*columns).schema.add("_piece", "long")
    return (lines.mapInArrow(run, schema).join(sought.drop("_width"), "_piece")
            .where(F.contains(F.col(line), F.col(string))).select(*columns, *strings.columns))


def contained_urls(lines: DataFrame, urls: DataFrame, line: str = "line", url: str = "url") -> DataFrame:
    """One row per (input row, listed URL it contains), with the URL as ``url``.

    ``urls`` must already be de-duplicated.  A URL repeated in one line
    still yields a single row.  URLs that share their first ``PIECE``
    characters are sought by all that they have in common, so a URL that
    looks like no other adds only its own places.
    """
    families = urls.where(F.length(url) > 0).groupBy(F.left(url, F.lit(PIECE))).agg(
        F.min(url).alias("first"), F.max(url).alias("last"), F.collect_set(F.length(url)).alias("sizes")).collect()
    if not families:
        return lines.where(F.lit(False)).withColumn(url, F.lit("").cast("string"))
    starts = "|".join(literal_pattern(p) for p in sorted({commonprefix([f["first"], f["last"]]) for f in families}, reverse=True))
    sizes = sorted({n for f in families for n in f["sizes"]})
    place = rf"(?s)(?=((?={starts}).{{1,{sizes[-1]}}}))"
    lengths = F.array(*map(F.lit, sizes))
    candidates = F.array_distinct(F.flatten(F.transform(
        F.regexp_extract_all(F.col(line), F.lit(place), F.lit(1)),
        lambda rest: F.transform(F.filter(lengths, lambda n: n <= F.length(rest)), lambda n: F.substr(rest, F.lit(1), n)))))
    found = lines.select("*", F.explode(candidates).alias("_url"))
    return found.join(urls.select(F.col(url).alias("_url")), "_url").select(*lines.columns, F.col("_url").alias(url))


def match_url_list(df: DataFrame, urls: DataFrame, line: str = "line") -> DataFrame:
    """Each row once per listed URL its line contains (an inner theta join)."""
    return contained_urls(df, urls, line)


def url_hit_counts(df: DataFrame, urls: DataFrame, line: str = "line") -> DataFrame:
    """Rows containing each listed URL as ``url, freq``; URLs without hits are absent."""
    return contained_urls(df.select(line), urls, line).groupBy("url").agg(F.count(F.lit(1)).alias("freq"))


def unvisited_urls(df: DataFrame, urls: DataFrame, line: str = "line") -> DataFrame:
    """Listed URLs that no row contains."""
    hit = contained_urls(df.select(line), urls, line).select("url").distinct()
    return urls.select("url").join(hit, "url", "left_anti")


def keyword_mentions(df: DataFrame, keywords: DataFrame, line: str = "line") -> DataFrame:
    """Rows mentioning each of many distinct keywords, raw or form-encoded, as ``keyword, mentions``.

    A row counts once per keyword, in whichever form it mentions it.  Keywords
    without a mention are absent.
    """
    forms = keywords.select("keyword", F.explode(F.array_distinct(F.array("keyword", F.url_encode("keyword")))).alias("form"))
    found = matching_strings(df.select(line), forms, line, "form")
    first = (F.col("form") == F.col("keyword")) | ~F.contains(F.col(line), F.col("keyword"))
    return found.where(first).groupBy("keyword").agg(F.count(F.lit(1)).alias("mentions"))
