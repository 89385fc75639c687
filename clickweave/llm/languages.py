"""Tell the language of texts with hyperdimensional letter profiles.

Every letter has a fixed random vector of +1 and -1.  A run of letters is
bound into one vector by turning each letter's vector by its place in the run
and multiplying them, so that different runs are almost orthogonal.  A text is
the bundle (sum) of its runs, and a language the bundle of its texts.  The
language whose vector has the highest cosine with a text's wins.

Bundling is a plain sum, so learning is one aggregate over all labelled texts.
What reaches the driver has a fixed size for each language.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.sources.tables import read_table

DIMENSIONS = 1024
RUN = 3
SEED = 42
UNKNOWN = "und"
#: Steps in which vectors are summed up; whole numbers make the sum independent of its order.
STEPS = 1 << 20
#: Texts told apart, texts learned and runs bound at once, which bounds a task's memory whatever the length of a text.
_TEXTS, _LEARNED, _RUNS = 64, 512, 4096

_WORD = re.compile(r"[^\W\d_]+")


@lru_cache(maxsize=1 << 16)
def letter_vector(letter: int) -> np.ndarray:
    """The fixed vector of a code point."""
    return np.random.default_rng([SEED, letter]).integers(0, 2, DIMENSIONS, np.int8) * 2 - 1


def letter_runs(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct runs of ``RUN`` letters (a space between words), packed into 64 bits, and how often each occurs."""
    words = _WORD.findall((text or "").lower())
    if not words:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    codes = np.frombuffer(f" {' '.join(words)} ".encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
    return np.unique((codes[:-2] << 42) | (codes[1:-1] << 21) | codes[2:], return_counts=True)


def bind_runs(runs: np.ndarray) -> np.ndarray:
    """One vector for each packed run."""
    out = np.ones((len(runs), DIMENSIONS), np.int8)
    for place in range(RUN):
        letters, at = np.unique((runs >> (21 * place)) & 0x1FFFFF, return_inverse=True)
        out *= np.stack([np.roll(letter_vector(int(c)), place) for c in letters])[at]
    return out.astype(np.float32)


def text_vectors(texts: list[str | None]) -> np.ndarray:
    """Unit vectors of texts; zero for a text without letters.  Frequent runs count by their root."""
    found = [letter_runs(t) for t in texts]
    runs = np.unique(np.concatenate([r for r, _ in found]))
    out = np.zeros((len(texts), DIMENSIONS), np.float32)
    for start in range(0, len(runs), _RUNS):
        block = runs[start:start + _RUNS]
        weights = np.zeros((len(texts), len(block)), np.float32)
        for i, (own, counts) in enumerate(found):
            lo, hi = np.searchsorted(own, [block[0], block[-1] + 1])
            weights[i, np.searchsorted(block, own[lo:hi])] = np.sqrt(counts[lo:hi])
        out += weights @ bind_runs(block)
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def bundle(texts: list[str | None]) -> np.ndarray:
    """Sum of the texts' vectors in whole steps, each brought to about the same length.

    Runs are almost orthogonal, so the root of their number is a text's length,
    and each run needs to be bound only once for all texts.
    """
    found = [letter_runs(t) for t in texts]
    runs, at = np.unique(np.concatenate([r for r, _ in found]), return_inverse=True)
    weights = np.bincount(at, np.concatenate([np.sqrt(c / max(c.sum(), 1)) for _, c in found]), len(runs))
    total = np.zeros(DIMENSIONS, np.int64)
    for start in range(0, len(runs), _RUNS):
        part = weights[start:start + _RUNS].astype(np.float32) @ bind_runs(runs[start:start + _RUNS])
        total += np.rint(part * STEPS).astype(np.int64)
    return total


def _chunks(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Vectors of a column's texts, a few texts at a time, with the place of the first."""
    for start in range(0, len(column), _TEXTS):
        yield start, text_vectors(column.slice(start, _TEXTS).to_pylist())


def learn_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> tuple[list[str], np.ndarray]:
    """Names and vectors of all languages in ``docs``, from every row with a language.

    What all languages have in common is taken off their vectors.  Texts
    without letters add nothing; without any labelled text the list is empty.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column(1).to_pylist(), object)
            for start in range(0, len(batch), _LEARNED):
                own = langs[start:start + _LEARNED]
                texts = batch.column(0).slice(start, _LEARNED).to_pylist()
                for lang in set(own):
                    total = bundle([t for t, name in zip(texts, own) if name == lang])
                    sums[lang] = sums.get(lang, 0) + total
        for lang, total in sums.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * DIMENSIONS), pa.array(np.arange(DIMENSIONS)), pa.array(total)], ["lang", "axis", "total"])

    rows = (docs.where(F.col(lang_col).isNotNull()).select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
            .mapInArrow(run, "lang string, axis bigint, total bigint")
            .groupBy("lang", "axis").agg(F.sum("total").alias("total")).collect())
    names = sorted({r.lang for r in rows})
    vectors = np.zeros((len(names), DIMENSIONS))
    for r in rows:
        vectors[names.index(r.lang), r.axis] = r.total
    unit = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    if len(names) > 1:
        unit -= unit.mean(0)
        unit /= np.maximum(np.linalg.norm(unit, axis=1, keepdims=True), 1e-9)
    return names, unit.astype(np.float32)


def tell_languages(docs: DataFrame, languages: tuple[list[str], np.ndarray], text_col: str = "text") -> DataFrame:
    """``docs`` with the language of each text as ``lang_pred`` and its cosine, at least 0, as ``score``.

    Texts that are NULL or have no letters, and all texts if no language was
    learned, get ``und`` and 0.  Equal cosines go to the first name.  Columns of
    ``docs`` with these two names are replaced.
    """
    names, prototypes = languages
    out_names = np.array([*names, UNKNOWN], object)
    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    places = list(range(len(kept)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, scores = np.full(len(batch), len(names)), np.zeros(len(batch))
            for start, vectors in _chunks(batch.column(len(kept))) if names else ():
                cosines = np.clip(vectors @ prototypes.T, 0, 1)
                spoken = vectors.any(1)
                part = slice(start, start + len(vectors))
                best[part] = np.where(spoken, (vectors @ prototypes.T).argmax(1), len(names))
                scores[part] = np.where(spoken, cosines.max(1), 0)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i) for i in places), pa.array(out_names[best], pa.string()), pa.array(scores, pa.float64())],
                [*kept, "lang_pred", "score"])

    schema = docs.select(*kept).schema.add("lang_pred", "string").add("score", "double")
    return docs.select(*kept, F.col(text_col).alias("__text")).mapInArrow(run, schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them; ``held_out`` marks the rest."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.crc32(F.col("doc_id").cast("string")) % 4 == 2).alias("held_out"), "text", "lang")
    languages = learn_languages(docs.where(~F.coalesce("held_out", F.lit(False))))
    return tell_languages(docs.select("doc_id", F.coalesce("held_out", F.lit(False)).alias("held_out"), "text"), languages).drop("text")
