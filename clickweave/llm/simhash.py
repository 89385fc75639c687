"""Near-duplicate texts by SimHash fingerprints within a small Hamming distance.

A text's 64-bit fingerprint has a bit set where over half of its word
shingles' hashes have it.  Two fingerprints that differ in few bits agree
on some part of them, so links are searched by the general pigeonhole
principle:

1. Over all distinct fingerprints, count how often bits occur together and
   put bits that go together into the same partition.  Values of the
   partitions are then as independent of each other as the data allow.
2. Give each partition a threshold of its own.  Any thresholds that sum to
   ``distance - partitions + 1`` find every link (-1 skips a partition);
   dynamic programming picks those with the fewest expected probes and
   candidates.
3. Every fingerprint probes with the parts that it must share exactly, and
   pairs that meet are verified by their true distance.

A probe that very many fingerprints share (a large family of near copies)
is not expanded into pairs.  Its members send themselves to every code
within half the distance instead.  Members that meet at a code are within
the distance of each other, every link's two ends meet at some code, and a
code has no more members than it has neighbours.  No link is lost either way.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.llm.rows import ROW, matching_rows, with_places
from clickweave.operators.components import connected_components
from clickweave.session import materialize
from clickweave.sources.tables import read_table

BITS = 64
HASH_SEED = 42
#: Shingles whose bits are counted at once.
_CHUNK = 1 << 16
#: A probe shared by more fingerprints than this goes by codes, which cost about as much as so many pairs.
PAIRED_PROBE = 64


def fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """SimHash of a UTF-8 text as an unsigned 64-bit integer; 0 if it has no words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = [e - 1 for e in accumulate(len(w) + 1 for w in words)]
    starts = [0, *(e + 1 for e in ends[:-1])]
    spans = list(zip(starts, ends[shingle_words - 1:])) or [(0, len(line))]
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(spans), _CHUNK):
        digests = b"".join([xxhash.xxh64_digest(line[s:e], HASH_SEED) for s, e in spans[i:i + _CHUNK]])
        ones += np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, BITS).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(spans)).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """``doc_id, fp`` for each row of ``docs``; ``fp`` holds the 64 bits as a signed bigint."""
    ids = docs.schema[id_col].dataType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = np.array([fingerprint(t, shingle_words) for t in batch.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fps.view(np.int64))], ["doc_id", "fp"])

    return (docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
            .mapInArrow(run, f"doc_id {ids.simpleString()}, fp bigint"))


def bit_moments(fps: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints and, for each pair of bits, how many have both set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = np.zeros((BITS, BITS))
        n = 0
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            bits = np.unpackbits(values.astype(">i8").view(np.uint8)).reshape(-1, BITS)[:, ::-1].astype(np.float32)
            both += bits.T @ bits
            n += len(values)
        cells = np.append(both.ravel(), n)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(cells))), pa.array(cells)], ["cell", "n"])

    cells = np.zeros(BITS * BITS + 1)
    for row in fps.select("fp").mapInArrow(run, "cell bigint, n double").groupBy("cell").agg(F.sum("n").alias("n")).collect():
        cells[row.cell] = row.n
    return int(cells[-1]), cells[:-1].reshape(BITS, BITS)


def group_bits(n: int, both: np.ndarray, partitions: int) -> list[list[int]]:
    """Split the bits into partitions of about equal width, correlated bits together."""
    share = np.diag(both) / max(n, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    tied = np.abs(both / max(n, 1) - np.outer(share, share)) / np.outer(spread, spread)
    left, groups = list(range(BITS)), []
    for k in range(partitions, 0, -1):
        width = -(-len(left) // k)
        group = [max(left, key=lambda b: tied[b, left].sum())]
        left.remove(group[0])
        while len(group) < width:
            nearest = max(left, key=lambda b: tied[b, group].sum())
            left.remove(nearest)
            group.append(nearest)
        groups.append(sorted(group))
    return groups


def allocate_thresholds(n: int, share: np.ndarray, groups: list[list[int]], distance: int) -> tuple[float, list[int]]:
    """Thresholds, one per partition, with the least expected work, and that work.

    ``share`` is each bit's share of ones.  A threshold of t means one
    probe for every way to leave out t of the partition's bits.
    """
    agree = 1 - 2 * share * (1 - share)

    def work(group: list[int], t: int) -> float:
        if t < 0:
            return 0.0
        apart = sorted(agree[group])[:t]  # leaving these bits out lets the most pairs in
        pairs = n * n / 2 * float(np.prod(agree[group]) / max(np.prod(apart), 1e-9))
        return comb(len(group), t) * (n + pairs)

    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for group in groups:
        step: dict[int, tuple[float, list[int]]] = {}
        for total, (cost, chosen) in best.items():
            for t in range(-1, distance + 1):
                option = (cost + work(group, t), [*chosen, t])
                if total + t not in step or option < step[total + t]:
                    step[total + t] = option
        best = step
    return best[distance - len(groups) + 1]


def probe_masks(n: int, both: np.ndarray, distance: int) -> list[int]:
    """Masks of bits to share exactly: fingerprints within ``distance`` agree under at least one."""
    share = np.diag(both) / max(n, 1)
    plans = []
    for partitions in range(1, distance + 2):
        groups = group_bits(n, both, partitions)
        cost, thresholds = allocate_thresholds(n, share, groups, distance)
        plans.append((cost, groups, thresholds))
    _, groups, thresholds = min(plans)
    return [sum(1 << b for b in set(group) - set(out))
            for group, t in zip(groups, thresholds) if t >= 0 for out in combinations(group, t)]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _longs(values: list[int]) -> Column:
    return F.array(*(F.lit(_signed(v)).cast("bigint") for v in values))


def link_fingerprints(fps: DataFrame, distance: int) -> DataFrame:
    """Links ``a, b`` that connect all distinct ``fp`` within ``distance`` of each other.

    Each link is a true one.  Within a large family some are left out, but
    only between fingerprints that the others connect.
    """
    masks = probe_masks(*bit_moments(fps), distance)
    probes = fps.select("fp", F.posexplode(F.transform(_longs(masks), lambda m: F.col("fp").bitwiseAND(m)))
                        .alias("probe", "part"))
    sizes = probes.groupBy("probe", "part").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    shared = materialize(probes.join(sizes, ["probe", "part"]), "probes")

    few = shared.where(F.col("members") <= PAIRED_PROBE)
    near = F.bit_count(F.col("l.fp").bitwiseXOR(F.col("r.fp"))) <= distance
    pairs = (few.alias("l").join(few.alias("r"), (F.col("l.probe") == F.col("r.probe")) & (F.col("l.part") == F.col("r.part"))
                                 & (F.col("l.fp") < F.col("r.fp")) & near)
             .select(F.col("l.fp").alias("a"), F.col("r.fp").alias("b")))

    flips = [sum(1 << b for b in bits) for r in range(distance // 2 + 1) for bits in combinations(range(BITS), r)]
    met = (shared.where(F.col("members") > PAIRED_PROBE).select("fp").distinct()
           .select("fp", F.explode(F.transform(_longs(flips), lambda m: F.col("fp").bitwiseXOR(m))).alias("code"))
           .groupBy("code").agg(F.collect_list("fp").alias("fps")).where(F.size("fps") > 1)
           .select(F.array_min("fps").alias("a"), F.explode("fps").alias("b")).where("a != b"))
    return pairs.union(met).distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 3, distance: int = 2) -> DataFrame:
    """Fingerprint and near-duplicate group of every document.

    Returns one row per row of ``docs``: ``doc_id``, ``fingerprint`` (16
    hexadecimal digits) and ``component_id``, the smallest id among all
    documents reachable over links of at most ``distance`` differing bits
    (``distance`` must be even).  A NULL text, an empty one and one of white
    space have no words and share fingerprint 0.  Rows that repeat an id are
    kept; NULL ids are never chosen as ``component_id``.  Other columns are
    ignored.
    """
    if distance % 2:
        raise ValueError("distance must be even")
    rows = materialize(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    firsts = materialize(rows.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    parts = connected_components(link_fingerprints(firsts, distance))
    named = firsts.join(parts, firsts.fp == parts.node, "left").select(
        "fp", "first_id", F.coalesce("component", "fp").alias("component"))
    lowest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = named.join(lowest, "component").select("fp", "component_id")
    return rows.join(groups, "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       shingle_words: int = 3, distance: int = 2) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group the one with the smallest id.

    Rows are told apart by their place in the table.  Different texts that
    share an id both stay, and rows without an id come after all others of
    their group.  Columns are those of ``docs``.
    """
    rows = with_places(docs)
    place = F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"), F.col(ROW).alias("row"))
    groups = near_duplicates(rows.select(place.alias("place"), F.col(text_col).alias("text")), "place", "text", shingle_words, distance)
    kept = groups.where(F.col("doc_id") == F.col("component_id")).select(F.col("doc_id.row").alias(ROW))
    return matching_rows(rows, kept, keep=True)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, two differing bits."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
