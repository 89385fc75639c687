"""Score texts for insults with a subsequence-kernel support vector machine.

The kernel compares two words by the letter subsequences of length three that
they share, and counts those with gaps for less.  An insult with letters put in or
left out therefore stays close to the plain one.  Signs mark each word's start and end, and
letters set apart by spaces are read as one word.

The kernel between a word and a few landmark words (Nyström's method) gives a
word as many numbers, on which a linear machine is trained.  Only sentences and texts
are labelled, not their words: a text counts by its most toxic words.  Training
therefore alternates between picking a word in each text and fitting the machine
to the words picked.  A logistic curve turns the values of a text's worst
words into its score.

The trained machine is linear in the subsequences themselves, so scoring looks up
each subsequence's weight in one table, however many landmarks there are.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.sources.tables import read_table

START, END = "^$"
#: What each letter that a subsequence spans multiplies its weight by.
DECAY = 0.5
#: Distinct words of a text that decide its score.
WORST = 3
#: Letters compared at once; longer words are compared in overlapping parts.
_WIDTH = 16
_BLOCK = 4096
#: Hash slots for runs of letters in the first view of the words.
_SLOTS = 1 << 21
#: Words remembered by a task before it starts anew.
_REMEMBERED = 1_000_000
_SPACED = re.compile(r"(?<!\S)\w(?:[^\w\n]{1,3}\w(?!\w)){3,}")
_PUNCTUATION = ".,;:!?\"'()[]{}<>*#$%&|-"


def words_of(text: str | None) -> set[str]:
    """Distinct lower-cased words between white space, and runs of single letters as one word each."""
    text = (text or "").lower()
    words = set(text.split())
    words.update(re.sub(r"\W+", "", run) for run in _SPACED.findall(text))
    return words


def parts_of(word: str) -> list[str]:
    """What is compared of a word: its letters between a start and an end sign, in parts of at most ``_WIDTH``."""
    word = START + word.strip(_PUNCTUATION) + END
    return [word[i:i + _WIDTH] for i in range(0, max(len(word) - _WIDTH // 2, 1), _WIDTH // 2)]


@cache
def _triples(width: int) -> tuple[np.ndarray, np.ndarray]:
    """All places of three letters in order, and the weight of each."""
    at = np.array(list(combinations(range(width), 3)), int).reshape(-1, 3)
    return at.T, (DECAY ** (at[:, 2] - at[:, 0] + 1)).astype(np.float32)


def subsequences(part: str) -> dict[str, float]:
    """Weight of each subsequence of three letters."""
    out: dict[str, float] = defaultdict(float)
    at, weights = _triples(len(part))
    for i, j, k, weight in zip(*at.tolist(), weights.tolist()):
        out[part[i] + part[j] + part[k]] += weight
    return out


def kernel(left: str, right: str) -> float:
    """Normalised subsequence kernel of two parts: 1 for equal ones, 0 for those that share nothing."""
    a, b = subsequences(left), subsequences(right)
    dot = lambda x, y: sum(v * y.get(k, 0.0) for k, v in x.items())
    return dot(a, b) / max((dot(a, a) * dot(b, b)) ** 0.5, 1e-12)


class LetterTable:
    """A linear function of subsequences, of one or more columns, for many words at once."""

    def __init__(self, columns: list[dict[str, float]]):
        letters = sorted({c for column in columns for key in column for c in key})
        self.number = {ord(c): i + 1 for i, c in enumerate(letters)}
        side = len(letters) + 1
        self.table = np.zeros((side ** 3, len(columns)), np.float32)
        for i, column in enumerate(columns):
            for key, weight in column.items():
                a, b, c = (self.number[ord(x)] for x in key)
                self.table[(a * side + b) * side + c, i] = weight
        self.side = side

    def __call__(self, parts: list[str]) -> np.ndarray:
        """One row per part, divided by the part's own norm."""
        out = np.zeros((len(parts), self.table.shape[1]), np.float32)
        by_width = defaultdict(list)
        for row, part in enumerate(parts):
            if len(part) > 2:
                by_width[len(part)].append(row)
        for width, rows in by_width.items():
            at, weights = _triples(width)
            for start in range(0, len(rows), _BLOCK):
                block = rows[start:start + _BLOCK]
                codes = np.array([parts[r] for r in block], f"<U{width}").view(np.uint32).reshape(-1, width)
                seen, place = np.unique(codes, return_inverse=True)
                known = np.array([self.number.get(int(c), 0) for c in seen])[place.reshape(codes.shape)].T
                total = np.zeros((len(block), self.table.shape[1]), np.float32)
                for i, j, k, weight in zip(*at, weights):
                    total += weight * self.table[(known[i] * self.side + known[j]) * self.side + known[k]]
                out[block] = total / _norms(codes)[:, None]
        return out


def _norms(codes: np.ndarray) -> np.ndarray:
    """Root of each row's kernel with itself, by dynamic programming over pairs of letters."""
    n, width = codes.shape
    d = np.float32(DECAY)
    total = np.full(n, 1e-12, np.float32)
    above = np.zeros((width + 1, 2, n), np.float32)
    for i in range(width):
        here = np.zeros_like(above)
        for j in range(width):
            same = (codes[:, i] == codes[:, j]) * (d * d)
            total += same * above[j, 1]
            ends = np.stack([same, same * above[j, 0]])
            here[j + 1] = ends + d * (above[j + 1] + here[j]) - d * d * above[j]
        above = here
    return np.sqrt(total)


class ToxicityModel:
    """Weights of subsequences, and the curve from the worst words' values to a score."""

    def __init__(self, landmarks: list[str] = (), weights: np.ndarray = (), bias: float = -1.0):
        self.landmarks, self.bias = list(landmarks), bias
        whole: dict[str, float] = defaultdict(float)
        for mark, weight in zip(landmarks, weights):
            own = subsequences(mark)
            norm = sum(v * v for v in own.values()) ** 0.5
            for key, value in own.items():
                whole[key] += weight * value / norm
        self.table = LetterTable([whole])
        self.curve = np.array([0.0] * WORST + [-3.0])

    def values(self, words: list[str]) -> np.ndarray:
        """The machine's value of each word; of a long word its most toxic part counts."""
        out = [np.zeros(0, np.float32)]
        for i in range(0, len(words), 1 << 16):
            parts = [parts_of(w) for w in words[i:i + (1 << 16)]]
            flat = self.table([p for ps in parts for p in ps])[:, 0] + self.bias
            out.append(np.maximum.reduceat(flat, np.cumsum([0, *map(len, parts)])[:-1]))
        return np.concatenate(out)

    def worst(self, values: Iterable[float]) -> list[float]:
        """The highest values in order; a text with too few words gets the value of a word without any sign."""
        return (sorted(values, reverse=True)[:WORST] + [self.bias] * WORST)[:WORST]

    def scores(self, worst: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(worst @ self.curve[:-1] + self.curve[-1], -30, 30)))


def _grams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hash slots of the runs of 4 to 6 letters in each word, and where each word's slots start."""
    by_width, found = defaultdict(list), []
    for row, word in enumerate(words):
        for part in parts_of(word):
            by_width[len(part)].append((row, part))
    for width, pairs in by_width.items():
        rows, parts = zip(*pairs)
        codes = np.array(parts, f"<U{width}").view(np.uint32).reshape(-1, width)
        for size in range(min(4, width), min(6, width) + 1):
            for i in range(width - size + 1):
                slot = np.full(len(rows), size, np.uint32)
                for k in range(i, i + size):
                    slot = slot * np.uint32(0x01000193) ^ codes[:, k]
                found.append(np.stack([np.array(rows, np.int32), (slot ^ slot >> 15) % _SLOTS]).astype(np.int32))
    rows, slots = np.concatenate(found, axis=1)
    order = np.argsort(rows, kind="stable")
    return slots[order], np.searchsorted(rows[order], np.arange(len(words) + 1))


def _first_view(texts: list[set[str]], toxic: np.ndarray) -> dict[str, float]:
    """For each word, how much more often toxic texts hold one of its parts than clean texts do."""
    words = sorted(set().union(*texts))
    slots, starts = _grams(words)
    place = {w: i for i, w in enumerate(words)}
    seen = np.zeros((2, _SLOTS))
    for text, bad in zip(texts, toxic):
        seen[int(bad), np.unique(np.concatenate([slots[starts[i]:starts[i + 1]] for i in map(place.get, text)]))] += 1
    p, q = (seen[1] + 0.1) / (toxic.sum() + 1), (seen[0] + 0.5) / ((~toxic).sum() + 1)
    worth = np.where((p > q) & (seen[1] > 1), np.sqrt(seen[1]) * np.log(p / q), 0.0)
    return dict(zip(words, np.maximum.reduceat(worth[slots], starts[:-1]).tolist()))


def _pick_landmarks(ranked: Iterable[str], count: int) -> list[str]:
    """The first parts of ``ranked`` that are not close to one picked before."""
    chosen: list[str] = []
    for word in ranked:
        part = parts_of(word)[0]
        if len(part) > 3 and all(kernel(part, c) < 0.5 for c in chosen):
            chosen.append(part)
        if len(chosen) == count:
            break
    return chosen


def _fit_svm(features: np.ndarray, labels: np.ndarray, cost: np.ndarray, steps: int = 50) -> np.ndarray:
    """Linear machine with squared hinge loss, by Newton's method; the last weight is the bias."""
    x = np.hstack([features, np.ones((len(features), 1))])
    ridge = np.diag([1.0] * features.shape[1] + [1e-3])
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        inside = labels * (x @ w) < 1
        a = x[inside] * cost[inside, None]
        new = np.linalg.solve(a.T @ x[inside] + ridge, a.T @ labels[inside])
        if np.allclose(new, w, atol=1e-6):
            break
        w = (w + new) / 2
    return w


def _fit_curve(worst: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Logistic regression from the worst words' values to the label."""
    x = np.hstack([worst, np.ones((len(worst), 1))])
    curve = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ curve, -30, 30)))
        curve -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(curve)), x.T @ (p - toxic) + 0.1 * curve)
    return curve


def train(texts: list[set[str]], toxic: np.ndarray, landmarks: int = 64, rounds: int = 4) -> ToxicityModel:
    """Fit a model to texts, given as sets of words, and their labels.

    Without a text of each label, the model gives all texts the same low score.
    """
    texts, toxic = [t for t in texts if t], toxic[[bool(t) for t in texts]]
    if toxic.all() or not toxic.any():
        return ToxicityModel()
    view = _first_view(texts, toxic)
    leading = [sorted(words, key=lambda w: (-view[w], w))[:WORST] for words in texts]
    lists = {side: Counter(w for words, t in zip(leading, toxic) if t == side for w in words) for side in (True, False)}
    by_weight = lambda side: sorted(lists[side], key=lambda w: (-view[w] * lists[side][w] ** 0.5, w))
    marks = _pick_landmarks(by_weight(True), landmarks * 3 // 4)
    marks = list(dict.fromkeys(marks + _pick_landmarks(by_weight(False), landmarks - len(marks))))

    near = LetterTable([{k: v / kept for k, v in own.items()} for own in map(subsequences, marks)
                        for kept in [sum(v * v for v in own.values()) ** 0.5]])
    words = sorted(view)
    plain = words[::len(words) // 2000 + 1]
    for _ in range(rounds):
        plus = [w for picked, t in zip(leading, toxic) if t for w in picked[:2]]
        minus = [w for picked, t in zip(leading, toxic) if not t for w in picked[:2]] + plain
        features = near([max(parts_of(w), key=len) if len(w) < _WIDTH else parts_of(w)[0] for w in plus + minus])
        labels = np.repeat([1.0, -1.0], [len(plus), len(minus)])
        w = _fit_svm(features, labels, np.where(labels > 0, 10.0, 5.0))
        model = ToxicityModel(marks, w[:-1], float(w[-1]))
        value = dict(zip(words, model.values(words).tolist()))
        leading = [sorted(text, key=lambda w: (-value[w], w))[:WORST] for text in texts]
    model.curve = _fit_curve(np.array([model.worst(value[w] for w in picked) for picked in leading]), toxic)
    return model


def train_on(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
             max_texts: int = 3000) -> ToxicityModel:
    """Fit a model to at most ``max_texts`` labelled texts, picked by the hash of their id.

    ``labels`` has an id and a label (1 for toxic).  Rows with a NULL id,
    label or text are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = pa.array([sorted(words_of(t)) for t in batch.column(0).to_pylist()], pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([words, batch.column(1)], ["words", "toxic"])

    picked = (labels.select(F.col(id_col).alias("id"), (F.col(label_col) == 1).alias("toxic")).dropna()
              .orderBy(F.xxhash64("id"), "id", "toxic").limit(max_texts))
    rows = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).dropna()
            .join(F.broadcast(picked), "id").select("text", "toxic")  # no more than max_texts rows
            .mapInArrow(run, "words array<string>, toxic boolean"))
    known: dict[str, str] = {}
    texts, toxic = [], []
    for row in rows.toLocalIterator():
        texts.append({known.setdefault(w, w) for w in row.words})
        toxic.append(row.toxic)
    return train(texts, np.array(toxic, bool))


def score_texts(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``worst`` (the word that decides it) for every row of ``docs``.

    Empty and NULL texts get the score of a text without any suspicious word,
    and no word.  Repeated rows are kept; other columns are ignored.
    """
    ids = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, float] = {}
        for batch in batches:
            texts = [words_of(t) for t in batch.column(1).to_pylist()]
            if len(known) > _REMEMBERED:
                known.clear()
            new = list(set().union(*texts).difference(known))
            known.update(zip(new, model.values(new).tolist()))
            worst = np.array([model.worst(map(known.__getitem__, words)) for words in texts])
            words = [max(words, key=known.__getitem__, default=None) for words in texts]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.scores(worst)), pa.array(words, pa.string())],
                                             ["doc_id", "score", "worst"])

    return (docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
            .mapInArrow(run, f"doc_id {ids}, score double, worst string"))


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents, by a model that a quarter of the ids is held out from.

    Returns ``doc_id``, ``held_out``, ``score``, ``predicted`` (1 from a score
    of 0.3) and ``worst``.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    labels = read_table(spark, data_dir, "labels").where(~held_out).select("doc_id", "toxic")
    return score_texts(docs, train_on(docs, labels)).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "worst")
