"""Find evaluation passages in documents, by a prefix-filtered join on rare words.

An item's windows are its runs of ``window_words`` words; a shorter item is
one window.  A document contains a window only if it contains each of the
window's words, so it is enough to look where the rarest one occurs:

1. Count words over all documents (by hash slot, so that the counts have a
   fixed size) and order each window's words by rarity.  For exact
   containment the prefix that a match must share is one word, the rarest.
2. Scan the documents for prefix words that have a window's second-rarest word
   at the right distance, so that windows of common words leave few places, too.
   There, the word's position and the text's length tell which windows can
   fit; the words around it are kept for the check.
3. Join places and windows on the prefix word and compare all words.

What tasks share are tables of ``SLOTS`` slots, whatever the size of the
items or of the corpus; items and documents only ever meet in Spark's join.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickweave.llm.rows import ROW, matching_rows, with_places
from clickweave.session import materialize
from clickweave.sources.tables import read_table

#: Slots of the word-frequency table; words that share one only look more frequent.
SLOTS = 1 << 20

_LETTERS = bytes(range(0x61, 0x7B))
#: Keeps digits, lower-cased ASCII letters and all bytes of non-ASCII characters; the rest separates words.
_TO_WORDS = bytes(b if b >= 0x80 or 0x30 <= b <= 0x39 or b in _LETTERS else b + 32 if 0x41 <= b <= 0x5A else 0x20
                  for b in range(256))


def words_of(text: bytes | None) -> list[bytes]:
    """Lower-cased words of a UTF-8 text; none for NULL."""
    return (text or b"").translate(_TO_WORDS).split()


def slots_of(words: list[bytes]) -> np.ndarray:
    """Each word's slot in the frequency table."""
    return np.fromiter(map(zlib.crc32, words), np.int64, len(words)) & (SLOTS - 1)


def pair_slots(word: np.ndarray, other: np.ndarray, distance: np.ndarray) -> np.ndarray:
    """One slot for the slots of two words and the distance from the first to the second."""
    return (word * 0x9E3779B1 + other * 0x85EBCA77 + distance * 0xC2B2AE3D) & (SLOTS - 1)


def _utf8(column: str) -> Column:
    return F.col(column).cast("binary").alias(column)


def _slots_used(items: DataFrame, text_col: str) -> np.ndarray:
    """Marks the slots of all words of the items."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch.column(0).to_pylist():
                yield pa.RecordBatch.from_arrays([pa.array(np.unique(slots_of(words_of(text))))], ["slot"])

    used = np.zeros(SLOTS, bool)
    used[[r.slot for r in items.select(_utf8(text_col)).mapInArrow(run, "slot bigint").distinct().collect()]] = True
    return used


def word_counts(docs: DataFrame, text_col: str, used: np.ndarray) -> np.ndarray:
    """How often each used slot's words occur in all of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                slots = slots_of(words_of(text))
                np.add.at(counts, slots[used[slots]], 1)
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], ["slot", "n"])

    counts = np.zeros(SLOTS, np.int64)
    for row in (docs.select(_utf8(text_col)).mapInArrow(run, "slot bigint, n bigint")
                .groupBy("slot").agg(F.sum("n").alias("n")).collect()):
        counts[row.slot] = row.n
    return counts


def item_windows(items: DataFrame, counts: np.ndarray, id_col: str, text_col: str, window_words: int) -> DataFrame:
    """``item_id, prefix, pair, before, size, passage``: each window with its rarest word.

    ``before`` counts the words before that one; ``pair`` is its :func:`pair_slots` with the second-rarest word.
    """
    ids = items.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for item, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = words_of(text)
                slots = slots_of(words)
                often = counts[slots]
                size = min(window_words, len(words))
                for s in range(len(words) - size + 1) if words else ():
                    rarest = np.argsort(often[s:s + size], kind="stable")
                    before, second = int(rarest[0]), int(rarest[min(1, size - 1)])
                    pair = int(pair_slots(slots[s + before], slots[s + second], second - before))
                    rows.append((item, words[s + before], pair, before, size, b" ".join(words[s:s + size])))
            columns = list(zip(*rows)) or [[]] * 6
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, [batch.schema.types[0], pa.binary(), *[pa.int32()] * 3, pa.binary()])],
                ["item_id", "prefix", "pair", "before", "size", "passage"])

    return items.select(F.col(id_col).alias("item_id"), _utf8(text_col)).mapInArrow(
        run, f"item_id {ids}, prefix binary, pair int, before int, size int, passage binary").distinct()


def _places_with_pair(slots: np.ndarray, prefixes: np.ndarray, pairs: np.ndarray, reach: int) -> list[int]:
    """Positions of prefix words with a fitting second word at most ``reach`` words away."""
    at, distance = np.flatnonzero(prefixes[slots]), np.arange(-reach, reach + 1)
    kept = []
    for first in range(0, len(at), 1 << 16):  # in blocks, for very long texts
        part = at[first:first + (1 << 16), None]
        other = part + distance
        inside = (other >= 0) & (other < len(slots))
        fits = pairs[pair_slots(slots[part], slots[np.where(inside, other, 0)], distance)] & inside
        kept += part[fits.any(axis=1), 0].tolist()
    return kept


def _places(docs: DataFrame, prefixes: np.ndarray, pairs: np.ndarray, id_col: str, text_col: str, reach: int) -> DataFrame:
    """``row_id, doc_id, n_words, places``: where a window can stand in each document, with the words around."""
    ids = docs.schema[id_col].dataType.simpleString()
    place = pa.struct([("word", pa.binary()), ("position", pa.int32()), ("first", pa.int32()), ("around", pa.list_(pa.binary()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, found = [], []
            for text in batch.column(2).to_pylist():
                words = words_of(text)
                at = _places_with_pair(slots_of(words), prefixes, pairs, reach)
                sizes.append(len(words))
                found.append([{"word": words[p], "position": p, "first": max(0, p - reach),
                               "around": words[max(0, p - reach):p + reach + 1]} for p in at])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(found, pa.list_(place))],
                ["row_id", "doc_id", "n_words", "places"])

    return (docs.select(F.monotonically_increasing_id().alias("row_id"), F.col(id_col).alias("doc_id"), _utf8(text_col))
            .mapInArrow(run, f"row_id bigint, doc_id {ids}, n_words bigint, places array<struct<word: binary, "
                             "position: int, first: int, around: array<binary>>>"))


def benchmark_hits(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   item_id_col: str = "item_id", item_text_col: str = "text", window_words: int = 10) -> DataFrame:
    """Which words of each document lie in a passage of an item.

    Returns one row per row of ``docs``: ``doc_id``, ``n_words``, ``spans``
    (array of first word and end of each passage found, merged where they
    overlap or touch), ``n_hit`` (words inside) and ``items`` (sorted ids, as strings,
    of items with a window in the document).  NULL and empty texts have no
    words and match nothing.  Repeated items count once by their id; an item
    without an id marks words but is not listed.  Other columns are ignored.
    """
    windows = materialize(
        item_windows(items, word_counts(docs, text_col, _slots_used(items, item_text_col)),
                     item_id_col, item_text_col, window_words), "windows")
    prefixes, pairs = np.zeros(SLOTS, bool), np.zeros(SLOTS, bool)
    for marks, slot in ((prefixes, F.crc32("prefix").bitwiseAND(SLOTS - 1)), (pairs, F.col("pair"))):
        marks[[r.slot for r in windows.select(slot.alias("slot")).distinct().collect()]] = True

    scanned = materialize(_places(docs, prefixes, pairs, id_col, text_col, window_words - 1), "places")
    start = F.col("position") - F.col("before")
    fits = (start >= 0) & (start + F.col("size") <= F.col("n_words"))
    same = F.array_join(F.slice(F.transform("around", lambda w: w.cast("string")), start - F.col("first") + 1,
                                F.col("size")), " ") == F.col("passage").cast("string")
    found = (scanned.select("row_id", "n_words", F.inline("places"))
             .join(windows.drop("pair"), (F.col("word") == F.col("prefix")) & fits & same)
             .groupBy("row_id", start.alias("start"), (start + F.col("size")).alias("end"))
             .agg(F.collect_set(F.col("item_id").cast("string")).alias("ids")))
    earlier = Window.partitionBy("row_id").orderBy("start", "end")
    reached = F.max("end").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    ids = F.array_sort(F.array_distinct(F.flatten(F.collect_list("ids"))))
    spans = (found.withColumn("opens", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int"))
             .withColumn("span", F.sum("opens").over(earlier))
             .groupBy("row_id", "span").agg(F.min("start").alias("start"), F.max("end").alias("end"), ids.alias("ids"))
             .groupBy("row_id").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"),
                                    F.sum(F.col("end") - F.col("start")).alias("n_hit"), ids.alias("items")))
    return (scanned.drop("places").join(spans, "row_id", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("bigint")).alias("n_hit"),
                    F.coalesce("spans", F.array().cast("array<struct<start: int, end: int>>")).alias("spans"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def drop_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      item_id_col: str = "item_id", item_text_col: str = "text", window_words: int = 10) -> DataFrame:
    """The rows of ``docs`` whose text holds no passage of an item; columns are those of ``docs``.

    Rows are told apart by their place in the table, so only the hit ones go, whatever their ids.
    """
    rows = with_places(docs)
    hits = benchmark_hits(rows.select(ROW, F.col(text_col).alias("text")), items, ROW, "text", item_id_col, item_text_col, window_words)
    return matching_rows(rows, hits.where("n_hit > 0").select(F.col("doc_id").alias(ROW)), keep=False)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each document overlaps with the benchmark: counts, and a digest of the items found."""
    hits = benchmark_hits(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return hits.select("doc_id", "n_words", F.col("n_hit").cast("bigint").alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
                       F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
