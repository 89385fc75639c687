"""Split texts into SentencePiece tokens and put them together again.

Encoding is a unigram search: of all ways to write a text as pieces of the
vocabulary, Viterbi's algorithm finds the one with the highest sum of log
scores.  Pieces are looked up in a double-array trie over UTF-8 bytes.  A
character without a piece becomes byte pieces, so every text can be encoded.

A space is written as a marker inside pieces, and one is put before the text.
Since no piece goes on after a marker that follows other characters, words can
be searched one by one, and common words only once.  A literal marker character
in a text becomes byte pieces and so comes back unchanged.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.sources.tables import read_table

MARKER = "▁"
MODEL_FILE = "piece_bpe_32k.model"
#: How much worse than the worst piece a character without a piece is.
_UNKNOWN_PENALTY = 10.0
#: Words remembered by a Python worker before it starts anew.
_REMEMBERED = 400_000
_WORDS = re.compile(rb" *[^ ]+| +")


class DoubleArrayTrie:
    """Maps byte strings to numbers; a node's child by byte ``b`` is at ``base[node] + b`` if ``owner`` says so."""

    def __init__(self, keys: dict[bytes, int]):
        self.base, self.owner, self.value = (array("i", [x]) for x in (0, 0, -1))
        tree: dict = {}
        for key, number in keys.items():
            node = tree
            for byte in key:
                node = node.setdefault(byte, {})
            node[-1] = number
        self._extend(256)
        free, todo = 256, [(0, tree)]
        while todo:
            at, node = todo.pop()
            self.value[at] = node.get(-1, -1)
            children = sorted(b for b in node if b >= 0)
            if not children:
                continue
            if len(children) == 1:  # fits any gap; several children go behind all others
                self._extend(1)
                free = self.owner.index(-1, free)
                start = free - children[0]
            else:
                start = len(self.owner) - children[0]
                self._extend(children[-1] - children[0] + 1)
            self.base[at] = start
            for b in children:
                self.owner[start + b] = at
                todo.append((start + b, node[b]))

    def _extend(self, slots: int) -> None:
        self.base.extend([0] * slots)
        self.owner.extend([-1] * slots)
        self.value.extend([-1] * slots)


class PieceModel:
    """Vocabulary with scores, read from a SentencePiece model file that has byte pieces."""

    def __init__(self, path: str):
        import sentencepiece

        vocabulary = sentencepiece.SentencePieceProcessor(model_file=path)
        size = vocabulary.get_piece_size()
        pieces = [vocabulary.id_to_piece(i) for i in range(size)]
        special = [vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_unused(i) for i in range(size)]
        byte = [vocabulary.is_byte(i) for i in range(size)]
        if any(re.search(f"[^{MARKER}]{MARKER}", p) for p, s, b in zip(pieces, special, byte) if not s and not b):
            raise ValueError("pieces that hold a marker after other characters are not supported")
        self.byte_ids = {int(pieces[i][3:-1], 16): i for i in range(size) if byte[i]}
        if len(self.byte_ids) < 256:
            raise ValueError("the vocabulary needs a piece for every byte")
        self.surface = [b"" if special[i] else bytes([int(pieces[i][3:-1], 16)]) if byte[i]
                        else pieces[i].replace(MARKER, " ").encode() for i in range(size)]
        normal = {self.surface[i]: i for i in reversed(range(size)) if not special[i] and not byte[i]}
        self.scores = array("d", (vocabulary.get_score(i) for i in range(size)))
        self.unknown = min(self.scores[i] for i in normal.values()) - _UNKNOWN_PENALTY
        self.trie = DoubleArrayTrie(normal)

    def search(self, word: bytes) -> tuple[float, list[int]]:
        """Best score and pieces of a UTF-8 string in which spaces stand for markers."""
        base, owner, value, scores = self.trie.base, self.trie.owner, self.trie.value, self.scores
        n, limit, missing = len(word), len(owner), float("-inf")
        best, came = [0.0] + [missing] * n, [(0, -1)] * (n + 1)
        for i in range(n):
            so_far = best[i]
            if so_far == missing:
                continue
            first = word[i]
            width = 1 if first < 0x80 else 2 if first < 0xE0 else 3 if first < 0xF0 else 4
            node, j, alone = 0, i, False
            while j < n:
                child = base[node] + word[j]
                if child >= limit or owner[child] != node or not child:
                    break
                node, j = child, j + 1
                piece = value[node]
                if piece >= 0:
                    alone = alone or j == i + width
                    if so_far + scores[piece] > best[j]:
                        best[j], came[j] = so_far + scores[piece], (i, piece)
            if not alone and so_far + self.unknown > best[i + width]:
                best[i + width], came[i + width] = so_far + self.unknown, (i, -1)
        ids, j = [], n
        while j:
            i, piece = came[j]
            ids += [piece] if piece >= 0 else [self.byte_ids[b] for b in reversed(word[i:j])]
            j = i
        return best[n], ids[::-1]

    def decode(self, ids: list[int]) -> bytes:
        """The text that the pieces spell, as UTF-8."""
        return b"".join(map(self.surface.__getitem__, ids))[1:]


class _Words(dict):
    """Packed piece ids of each word met so far."""

    def __init__(self, model: PieceModel):
        super().__init__()
        self.model = model

    def __missing__(self, word: bytes) -> bytes:
        packed = array("i", self.model.search(word)[1]).tobytes()
        if len(word) < 64:
            if len(self) >= _REMEMBERED:
                self.clear()
            self[word] = packed
        return packed

    def encode(self, text: bytes) -> np.ndarray:
        if not text:
            return np.zeros(0, np.int32)
        return np.frombuffer(b"".join(map(self.__getitem__, _WORDS.findall(b" " + text))), np.int32)


@cache
def load_words(path: str) -> _Words:
    """The model at ``path`` with its remembered words, once per process."""
    return _Words(PieceModel(path))


def default_model() -> str:
    """The model file in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def tokenize(docs: DataFrame, model_path: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pieces of every text, and the text that they decode to.

    ``model_path`` must be readable on every executor.  Returns ``doc_id``,
    ``pieces`` (ids), ``n_pieces`` and ``decoded``, which equals the text.
    An empty text has no pieces; a NULL one has NULL in all three.  Repeated
    rows are kept; other columns are ignored.
    """
    path = model_path or default_model()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = load_words(path)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            gone = pa.array([t is None for t in texts], pa.bool_())
            ids = [words.encode(t or b"") for t in texts]
            ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            pieces = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int32), *ids])), mask=gone)
            decoded = [None if t is None else words.model.decode(i.tolist()) for t, i in zip(texts, ids)]
            sizes = pa.array([None if t is None else len(i) for t, i in zip(texts, ids)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), pieces, sizes, pa.array(decoded, pa.binary()).cast(pa.string())],
                                             ["doc_id", "pieces", "n_pieces", "decoded"])

    ids = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
            .mapInArrow(run, f"doc_id {ids}, pieces array<int>, n_pieces bigint, decoded string"))


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of all documents."""
    return tokenize(read_table(spark, data_dir, "documents"))
