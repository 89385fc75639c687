"""Find passages that repeat across documents, with a sparse suffix array.

A suffix array sorts every document from every word on.  Here only the
suffixes at content-selected places are kept: those where the hash of the next
few words is the lowest in a window (minimisers).  A passage that two documents
share holds the same such place in both, so

1. suffixes whose first words occur only once are dropped by a plain count,
2. the others are sorted over all tasks by their words, and each is compared
   with its nearest neighbours from other documents, also across the borders
   between tasks; a second sort, by the words before each place, finds those
   that share most to the left,
3. each pair is extended word by word to the left and right, and matches that
   go on from one place to the next in the same two documents are joined.

Sorting deals out ranges of rows, not keys, so a passage that very many
documents hold is spread over as many tasks as its rows need.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickweave.session import materialize
from clickweave.sources.tables import read_table

#: Words hashed to select a place.
_GRAM = 8
#: Bytes kept of the hash of each word around a place.
_CODE = 4
#: Places handed on at once.
_BATCH = 20_000
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def word_hashes(text: bytes | None) -> np.ndarray:
    """A 64-bit hash of each lower-cased word between white space."""
    words = (text or b"").lower().split()
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def kept_suffixes(words: np.ndarray, least: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the minimisers with ``least`` words after them, and a hash of those words."""
    n = len(words)
    if n < least:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(n, _BASE)]))
    inverse = np.cumprod(np.concatenate([[np.uint64(1)], np.full(n, _BASE_INVERSE)]))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(words * powers[:n])])
    run = lambda at, size: (sums[at + size] - sums[at]) * inverse[at]
    grams = run(np.arange(n - _GRAM + 1), _GRAM)
    grams ^= grams >> np.uint64(29)
    grams *= np.uint64(0xBF58476D1CE4E5B9)
    width = min(window, len(grams))
    lowest = sliding_window_view(grams, width).argmin(1) + np.arange(len(grams) - width + 1)
    at = np.unique(lowest)
    at = at[at + least <= n]
    return at, run(at, least).view(np.int64)


def _suffixes(docs: DataFrame, least: int, window: int) -> DataFrame:
    ids = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [kept_suffixes(word_hashes(t), least, window) for t in batch.column(1).to_pylist()]
            rows = np.repeat(np.arange(len(found)), [len(at) for at, _ in found])
            at, keys = (np.concatenate([np.zeros(0, np.int64), *c]) for c in zip(*found)) if found else ([], [])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows)), pa.array(at, pa.int64()).cast(pa.int32()), pa.array(keys, pa.int64())],
                ["doc_id", "at", "beginning"])

    return docs.mapInArrow(run, f"doc_id {ids}, at int, beginning bigint")


def _side_words(words: np.ndarray, at: np.ndarray, least: int, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Short hashes of the ``reach`` words before each place, nearest first, and after its first ``least``; zeros beyond the text."""
    codes = np.zeros((len(words) + 2 * reach, _CODE), np.uint8)
    codes[reach:reach + len(words)] = words.view(np.uint8).reshape(-1, 8)[:, :_CODE]
    inside = codes[reach:reach + len(words)]
    inside[~inside.any(1), 0] = 1
    steps = np.arange(reach)
    return codes[(at + reach - 1)[:, None] - steps], codes[(at + reach + least)[:, None] + steps]


def _binary(rows: np.ndarray) -> pa.Array:
    """One binary value for each row of an array of bytes."""
    size = int(np.prod(rows.shape[1:]))
    ends = np.arange(len(rows) + 1, dtype=np.int32) * np.int32(size)
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(rows))])


def _codes(column: pa.Array, reach: int) -> np.ndarray:
    """The word hashes that :func:`_binary` stored."""
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, reach, _CODE)


def _shared_places(texts: DataFrame, shared: DataFrame, least: int, window: int) -> DataFrame:
    """The kept suffixes with a ``beginning`` in ``shared``, with the words around them."""
    ids = texts.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "at", "beginning", "before", "after"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, rows = [], 0
            for row in range(batch.num_rows):
                words = word_hashes(batch.column(1)[row].as_py())
                at, keys = kept_suffixes(words, least, window)
                wanted = np.isin(keys, batch.column(2)[row].values.to_numpy())
                at, keys = at[wanted], keys[wanted]
                found.append((np.full(len(at), row), at, keys, *_side_words(words, at, least, window)))
                rows += len(at)
                if rows > _BATCH or row == batch.num_rows - 1:
                    row_of, at, keys, before, after = (np.concatenate(c) for c in zip(*found))
                    yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row_of)), pa.array(at.astype(np.int32)),
                                                      pa.array(keys), _binary(before), _binary(after)], names)
                    found, rows = [], 0

    wanted = shared.groupBy("doc_id").agg(F.collect_set("beginning").alias("beginnings"))
    return texts.join(wanted, "doc_id").select("doc_id", "text", "beginnings").mapInArrow(
        run, f"doc_id {ids}, at int, beginning bigint, before binary, after binary")


def _compare_neighbours(places: DataFrame, reach: int) -> DataFrame:
    """Compare each row of sorted partitions with the nearest rows of other documents before and after it.

    Returns matches (``doc_id, at, other_doc_id, other_at`` and how many words
    are alike on the ``left`` and ``right``), and, with their own columns and
    no other document, the rows at both ends of each partition whose
    neighbours may lie in the next one.
    """
    ids = places.schema["doc_id"].dataType.simpleString()
    kind = lambda batch: pa.schema([*batch.schema, ("other_doc_id", batch.schema.types[0]), ("other_at", pa.int32()),
                                    ("left", pa.int32()), ("right", pa.int32())])

    def alike(here: pa.Array, there: pa.Array) -> pa.Array:
        a, b = _codes(here, reach), _codes(there, reach)
        same = (a == b).all(2) & a.any(2)
        return pa.array(np.logical_and.accumulate(same, 1).sum(1).astype(np.int32))

    def matches(rows: pa.RecordBatch, own: np.ndarray, other: np.ndarray) -> pa.RecordBatch:
        keys = rows.column(2).to_numpy()
        same = keys[own] == keys[other]
        here, there = rows.take(pa.array(own[same])), rows.take(pa.array(other[same]))
        none = lambda i: pa.nulls(here.num_rows, rows.schema.types[i])
        return pa.RecordBatch.from_arrays(
            [here.column(0), here.column(1), none(2), none(3), none(4), there.column(0), there.column(1),
             alike(here.column(3), there.column(3)), alike(here.column(4), there.column(4))], schema=kind(rows))

    def ends(rows: pa.RecordBatch) -> pa.RecordBatch:
        extra = [pa.nulls(rows.num_rows, t) for t in kind(rows).types[5:]]
        return pa.RecordBatch.from_arrays([*rows.columns, *extra], schema=kind(rows))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows of one document in a row have the same neighbours. The last such run waits for the next
        # batch, with one row of the run before it, which is compared already.
        rows, compared = None, 0
        for batch in batches:
            rows = batch if rows is None else pa.Table.from_batches([rows, batch]).combine_chunks().to_batches()[0]
            docs = rows.column(0)
            starts = np.flatnonzero(pc.not_equal(docs[1:], docs[:-1]).to_numpy(zero_copy_only=False)) + 1
            if not len(starts):
                continue
            own = np.arange(compared, starts[-1])
            run_of = np.searchsorted(starts, own, "right")
            yield matches(rows, own, starts[run_of])
            yield matches(rows, own[run_of > 0], starts[run_of[run_of > 0] - 1] - 1)
            if not compared:
                yield ends(rows.slice(0, starts[0] + 1))
            rows, compared = rows.slice(starts[-1] - 1), 1
        if rows is not None:
            own = np.arange(1, rows.num_rows) if compared else np.arange(0)
            yield matches(rows, own, np.zeros_like(own))
            yield ends(rows)

    return places.mapInArrow(run, f"doc_id {ids}, at int, beginning bigint, before binary, after binary, "
                                  f"other_doc_id {ids}, other_at int, left int, right int")


def _sorted_matches(places: DataFrame, side: str, reach: int) -> DataFrame:
    """Matches between neighbours when places are sorted by their first words and those on one ``side``."""
    order = ["beginning", side, "doc_id", "at"]
    # Left of a place with all words alike lies another kept place, which tells the same.
    news = F.lit(True) if side == "after" else F.col("left").between(1, reach - 1)
    found = materialize(_compare_neighbours(places.repartitionByRange(*order).sortWithinPartitions(*order), reach)
                        .where(F.col("other_doc_id").isNull() | news), f"neighbours-{side}")
    # A few rows for each partition of the sort: one task compares them across the borders.
    borders = found.where("other_doc_id is null").select(places.columns).repartition(1).sortWithinPartitions(*order)
    return found.union(_compare_neighbours(borders, reach)).where("other_doc_id is not null").drop("beginning", "before", "after")


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      sure_words: int = 50, slack: int = 10) -> DataFrame:
    """Passages of each document that another one holds, too.

    Every word of a shared passage of ``sure_words`` words or more lies in a
    match, and no match is shorter than ``sure_words - slack``.  Returns
    ``doc_id``, ``start`` and ``end`` (in words), ``other_doc_id`` and
    ``other_start``: one row per match with a neighbour in sorted order.  All
    documents that hold a passage are linked by such rows, directly or through
    one another, without a row for every pair.  Words are compared in lower case.
    NULL, empty and short texts have no passages.  Rows without an id are left
    out, and rows that repeat an id are one document.  Other columns are ignored.
    """
    least, reach = sure_words - slack, slack + 1
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text")).where("doc_id is not null")
    kept = materialize(_suffixes(texts, least, reach), "suffixes")
    # Most beginnings are unique: a plain count drops them before anything wider is shuffled.
    more = kept.groupBy("beginning").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("beginning")
    places = materialize(_shared_places(texts, kept.join(more, "beginning"), least, reach), "places")
    matches = (_sorted_matches(places, "after", reach).union(_sorted_matches(places, "before", reach))
               .select("doc_id", "other_doc_id", (F.col("other_at") - F.col("at")).alias("shift"),
                       (F.col("at") - F.col("left")).alias("start"), (F.col("at") + least + F.col("right")).alias("end")))
    pair = Window.partitionBy("doc_id", "other_doc_id", "shift").orderBy("start", "end")
    reached = F.max("end").over(pair.rowsBetween(Window.unboundedPreceding, -1))
    return (matches.withColumn("opens", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int"))
            .withColumn("match", F.sum("opens").over(pair.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("doc_id", "other_doc_id", "shift", "match").agg(F.min("start").alias("start"), F.max("end").alias("end"))
            .select("doc_id", "start", "end", "other_doc_id", (F.col("start") + F.col("shift")).alias("other_start")))


def repeated_document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that documents share."""
    return repeated_passages(read_table(spark, data_dir, "documents"))
