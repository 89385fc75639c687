"""Repair the order of roles and the turns of damaged conversations at the least cost.

A conversation may open with a system turn and then alternates between user
and assistant, ending with the assistant; an empty one is fine as well.  Turns
can be kept, given another role, deleted, or inserted without text.  The
cheapest edits are the shortest way through a graph whose nodes are places
between turns and states of that order.

The weight of a way is one whole number.  Its high digits carry the cost, and
its low digits the edits' initials, one byte each from the left, with zeros
after the last.  The smallest number is thus the cheapest way and, of equally
cheap ones, the first in ASCII order, so that one ``min`` decides everything.

Turns stream through a task in order.  Each state keeps its best way alone, so
a conversation's texts are never held together unless they are asked for.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5
#: The state that follows each state after a role's initial; conversations start and may end in "".
ORDER = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
ENDS = ("", "a")
ROLES = {"u": "user", "a": "assistant"}
FAULTS = ("blank", "duplicate", "truncated")

_VISIBLE = re.compile(r"[^\x20\x09-\x0D]")
_SPACE = " \t\n\v\f\r"


@dataclass(frozen=True)
class Way:
    """The best edits that lead to a state: their weight, their number, and what they write."""

    weight: int
    edits: int
    written: object


class Repair:
    """Shortest way over the turns given to :meth:`add`, one at a time.

    ``write(written, role, text)`` returns what a way has written after one more turn.
    """

    def __init__(self, write: Callable, written: object):
        self.write = write
        self.width = 64
        self.ways = {"": Way(0, 0, written)}
        self.seen: set[bytes] = set()
        self.counts = dict.fromkeys((*FAULTS, "illegal"), 0)
        self.turns: set[int] = set()
        self.last = None
        self._insert()

    def _step(self, way: Way, cost: int, initial: str) -> int:
        """Weight of a way after one more edit."""
        return way.weight + (cost << 8 * self.width) + (ord(initial) << 8 * (self.width - 1 - way.edits))

    def _insert(self) -> None:
        """Reach further states by inserted turns; as these cost something, three rounds reach all."""
        for _ in range(3):
            for (state, initial), after in ORDER.items():
                if state in self.ways and initial in ROLES:
                    way = self.ways[state]
                    weight = self._step(way, INSERT, "I")
                    if after not in self.ways or weight < self.ways[after].weight:
                        self.ways[after] = Way(weight, way.edits + 1, self.write(way.written, ROLES[initial], ""))

    def fault(self, role: str, text: str) -> str | None:
        """The first fault of a turn, given those before it."""
        key = hashlib.sha256(f"{len(role)}:{role}{text}".encode("utf-8", "surrogatepass")).digest()
        repeated = key in self.seen
        self.seen.add(key)
        if not _VISIBLE.search(text):
            return "blank"
        if repeated:
            return "duplicate"
        return None if text.rstrip(_SPACE)[-1] in ".!?" else "truncated"

    def add(self, turn: int | None, role: str, text: str) -> None:
        """Take the next turn."""
        if turn is not None:
            self.turns.add(turn)
        if self.last is not None and self.last + role[:1] not in ("su", "ua", "au"):
            self.counts["illegal"] += 1
        self.last = role[:1]
        fault = self.fault(role, text)
        if fault:
            self.counts[fault] += 1
        if max(w.edits for w in self.ways.values()) + 4 > self.width:  # more room for initials
            self.ways = {s: Way(w.weight << 8 * self.width, w.edits, w.written) for s, w in self.ways.items()}
            self.width *= 2

        options: dict[str, list[tuple[int, Way, str | None]]] = {}
        for state, way in self.ways.items():
            options.setdefault(state, []).append((self._step(way, DELETE, "D"), way, None))
            if fault in ("blank", "duplicate"):
                continue
            extra = TRUNCATED if fault else 0
            if (state, role[:1]) in ORDER:
                options.setdefault(ORDER[state, role[:1]], []).append((self._step(way, KEEP + extra, "K"), way, role))
            for initial, name in ROLES.items():
                if (state, initial) in ORDER:
                    options.setdefault(ORDER[state, initial], []).append((self._step(way, REROLE + extra, "R"), way, name))
        self.ways = {}
        for state, found in options.items():
            weight, way, name = min(found, key=lambda option: option[0])
            self.ways[state] = Way(weight, way.edits + 1, way.written if name is None else self.write(way.written, name, text))
        self._insert()

    def result(self) -> tuple[dict[str, int], str, object]:
        """Counts of faults and the cost, the edits' initials, and what the best way wrote."""
        best = min((self.ways[s] for s in ENDS if s in self.ways), key=lambda w: w.weight)
        cost, initials = divmod(best.weight, 1 << 8 * self.width)
        gaps = max(self.turns) - min(self.turns) + 1 - len(self.turns) if self.turns else 0
        audit = initials.to_bytes(self.width, "big").rstrip(b"\0").decode()
        return {"gaps": gaps, **self.counts, "cost": cost}, audit, best.written


def _write_digest(written: tuple, role: str, text: str) -> tuple:
    digest, started = written
    digest = digest.copy()
    digest.update(f"{chr(10) * started}{role}:{text}".encode("utf-8", "replace"))
    return digest, True


def _write_turns(written: tuple | None, role: str, text: str) -> tuple:
    return written, role, text


def _unwind(written: tuple | None) -> list[dict[str, str]]:
    turns = []
    while written is not None:
        written, role, text = written
        turns.append({"role": role, "text": text})
    return turns[::-1]


COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def _repair(turns: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str, start: Callable[[], Repair],
            finish: Callable, column: str, kind: str, arrow_kind: pa.DataType) -> DataFrame:
    ids = turns.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, repair, id_type = None, None, None

        def row() -> pa.RecordBatch:
            counts, audit, written = repair.result()
            return pa.RecordBatch.from_arrays(
                [pa.array([current], id_type), *(pa.array([counts[c]], pa.int64()) for c in COUNTS), pa.array([audit]),
                 pa.array([finish(written)], arrow_kind)], ["conv_id", *COUNTS, "audit", column])

        for batch in batches:
            id_type = batch.schema.types[0]
            for conv, turn, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if repair is None or conv != current:
                    if repair is not None:
                        yield row()
                    current, repair = conv, start()
                repair.add(turn, role, text)
        if repair is not None:
            yield row()

    filled = lambda c, name: F.coalesce(F.col(c), F.lit(" ")).alias(name)
    return (turns.select(F.col(id_col).alias("conv_id"), F.col(turn_col).cast("bigint").alias("turn"),
                         filled(role_col, "role"), filled(text_col, "text"))
            .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .mapInArrow(run, f"conv_id {ids}, {', '.join(f'{c} bigint' for c in COUNTS)}, audit string, {column} {kind}"))


def repair_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> DataFrame:
    """Each conversation with its faults and its repaired turns.

    Returns one row per id: ``gaps`` (turn numbers missing between the lowest
    and the highest), the number of ``blank``, ``duplicate`` and ``truncated``
    turns, ``illegal`` (neighbours whose roles must not follow each other), the
    ``cost`` of the cheapest edits, ``audit`` (their initials in order: Keep,
    Rerole, Delete, Insert) and ``turns`` (array of ``role`` and ``text``).

    Turns are taken by number, NULL first, ties by role and text.  A NULL role
    or text counts as one space.  Blank and repeated turns are always deleted.
    Rows without an id form one conversation; an empty table gives no rows.
    Other columns are ignored.
    """
    turn = pa.struct([("role", pa.string()), ("text", pa.string())])
    return _repair(turns, id_col, turn_col, role_col, text_col, lambda: Repair(_write_turns, None), _unwind,
                   "turns", "array<struct<role: string, text: string>>", pa.list_(turn))


def repair_digests(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                   text_col: str = "text") -> DataFrame:
    """As :func:`repair_conversations`, with a digest in place of the repaired turns.

    ``repaired_sha256`` covers their lines ``role:text``, joined by newlines.  It grows with
    each way, so memory does not depend on the length of a conversation's texts.
    """
    return _repair(turns, id_col, turn_col, role_col, text_col, lambda: Repair(_write_digest, (hashlib.sha256(), False)),
                   lambda written: written[0].hexdigest(), "repaired_sha256", "string", pa.string())
