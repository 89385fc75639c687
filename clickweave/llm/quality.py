"""Reject low-quality texts with a short-circuit cascade of rules.

Each rule is a Spark column over a text and its basic counts.  On a sample
the cascade measures what each rule costs and how many texts it rejects,
and puts the rules with the most rejections per cost first.  A text that
one rule rejects is not looked at by those after it, so the order changes
the work, never the verdict.

Everything here is built from Spark's own column functions.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.functions.fields import once
from clickweave.session import materialize
from clickweave.sources.tables import read_table

_SPACES = "\t\n\x0b\f\r"
_SYMBOLS = "#*$%&|<>"
#: Words in a window whose repetition counts.
WINDOW = 5


@dataclass(frozen=True)
class QualityRule:
    """A named condition under which a text is rejected."""

    name: str
    rejects: Callable[[], Column]


def _without(text: Column, chars: str) -> Column:
    return reduce(lambda t, c: F.replace(t, F.lit(c), F.lit("")), chars, text)


def _letters(pattern: str) -> Column:
    return F.length(F.regexp_replace("text", pattern, ""))


def _unspaced() -> Column:
    """Whether most letters belong to scripts that put no spaces between words."""
    scripts = "".join(rf"\p{{Is{s}}}" for s in ("Han", "Hiragana", "Katakana", "Thai", "Lao", "Khmer", "Myanmar", "Tibetan"))
    return _letters(f"[^{scripts}]+") > 0.5 * _letters(r"[^\p{L}]+")


#: Limits follow published heuristics for web text and leave room for lists, verse and tables.
CONTENT_RULES = (
    QualityRule("symbols", lambda: F.col("n_symbols") > 0.1 * F.col("n_words")),
    QualityRule("word_length", lambda: (F.col("word_chars") < 2 * F.col("n_words"))
                | ((F.col("word_chars") > 15 * F.col("n_words")) & ~_unspaced())),
    QualityRule("duplicate_lines", lambda: F.col("n_dup_lines") > 0.3 * F.size(F.split("text", "\n"))),
    QualityRule("exclamations", lambda: F.length("text") - F.length(_without(F.col("text"), "!?")) > 0.5 * F.col("n_words")),
    QualityRule("capitals", lambda: _letters(r"[^\p{Lu}]+") > 0.6 * _letters(r"[^\p{L}]+")),
    QualityRule("few_letters", lambda: _letters(r"[^\p{L}]+") < 0.5 * F.col("word_chars")),
)


def _plain_counts(texts: DataFrame) -> DataFrame:
    """``texts`` (``doc_id, text``) with its ``words`` and all counts but that of repeated words."""
    spaced = reduce(lambda t, c: F.replace(t, F.lit(c), F.lit(" ")), _SPACES, F.col("text"))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    long = lambda value, name: value.cast("bigint").alias(name)
    return (texts.select("doc_id", "text", once(F.array_remove(F.split(spaced, " "), "")).alias("words"))
            .select("doc_id", "text", "words", long(F.size("words"), "n_words"),
                    long(F.length(_without(F.col("text"), " " + _SPACES)), "word_chars"),
                    long(F.length("text") - F.length(_without(F.col("text"), _SYMBOLS)), "n_symbols"),
                    long(F.size(lines) - F.size(F.array_distinct(lines)), "n_dup_lines")))


def _with_repeats(counted: DataFrame) -> DataFrame:
    """``counted`` with ``n_repeat_words`` in place of ``words``."""
    word = lambda i: F.get(F.col("words"), i)
    # Hashes of all runs, then for texts that repeat any, the runs in order of hash and place.
    runs = F.transform(F.slice("words", 1, F.greatest(F.size("words") - (WINDOW - 1), F.lit(0))),
                       lambda w, i: F.xxhash64(w, *(word(i + k) for k in range(1, WINDOW))))
    by_hash = F.when(F.size(F.array_distinct("runs")) < F.size("runs"), F.sort_array(
        F.transform("runs", lambda h, i: F.struct(h.alias("hash"), i.alias("at")))))
    near = lambda i: F.get(F.col("by_hash"), i)["hash"]
    repeated = F.array_sort(F.transform(
        F.filter("by_hash", lambda r, i: F.coalesce(near(i - 1) == r["hash"], F.lit(False))
                 | F.coalesce(near(i + 1) == r["hash"], F.lit(False))), lambda r: r["at"]))
    covered = F.aggregate(
        repeated, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda seen, at: F.struct((seen["n"] + at + WINDOW - F.greatest(at, seen["end"])).alias("n"), (at + WINDOW).alias("end")))
    kept = [c for c in counted.columns if c != "words"]
    return (counted.select(*kept, once(runs).alias("runs"))
            .select(*kept, once(by_hash).alias("by_hash"))
            .select(*kept, once(F.coalesce(covered["n"], F.lit(0)).cast("bigint")).alias("n_repeat_words")))


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).alias("doc_id"), once(F.coalesce(F.col(text_col), F.lit(""))).alias("text"))


def text_counts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``doc_id, text`` and the counts that rules build on, one row per row of ``docs``.

    ``n_words``; ``word_chars`` (characters in words); ``n_symbols`` (of
    ``#*$%&|<>``); ``n_dup_lines`` (lines with a word that equal an earlier
    one); ``n_repeat_words`` (words inside runs of five words that occur twice
    or more in the text, the first occurrence included).
    """
    return _with_repeats(_plain_counts(_texts(docs, id_col, text_col)))


#: Base rules: too short, or over a fifth of the words repeat.
FEW_WORDS = QualityRule("few_words", lambda: F.col("n_words") < 10)
REPEATED_WORDS = QualityRule("repeated_words", lambda: 100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def base_failed() -> Column:
    """Whether a text fails one of the base rules."""
    return FEW_WORDS.rejects() | REPEATED_WORDS.rejects()


def _passes(rules: list[QualityRule]) -> Column:
    """Whether no rule rejects a text; those after the first that does are not looked at."""
    return reduce(lambda cascade, rule: cascade.when(rule.rejects(), False), rules, F.when(F.lit(False), False)).otherwise(True)


def sample_texts(docs: DataFrame, text_col: str, rows: int, files: int = 100) -> DataFrame:
    """About ``rows`` texts from all over ``docs``, as ``doc_id`` (always 0) and ``text``.

    Of a table with more files than ``files``, about that many are read, chosen by a hash of their names.
    """
    stored = len(docs.inputFiles())
    if stored > files:
        try:
            docs = docs.where(F.pmod(F.xxhash64("_metadata.file_path"), F.lit(stored)) < files)
        except AnalysisException:
            pass  # made from tables, but not one itself: all of it is read
    bodies = docs.select(F.lit(0).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return bodies.sample(min(1.0, rows / max(bodies.count(), 1)), seed=1)


def order_rules(docs: DataFrame, text_col: str, rules: tuple[QualityRule, ...], sample_rows: int = 1000) -> list[QualityRule]:
    """The rules by rejections per cost on a sample of ``docs``, highest first.

    The cost of :data:`REPEATED_WORDS` includes that of counting them.  The
    sample is written in one piece, so that times are those of one task.
    """
    sample = materialize(_plain_counts(sample_texts(docs, text_col, sample_rows).repartition(1)), "quality-sample")

    def run(counted: DataFrame, condition: Column) -> tuple[float, int]:
        began = time.perf_counter()
        hits = counted.select(F.count_if(condition)).first()[0]
        return time.perf_counter() - began, hits

    run(sample, F.length("text") < 0)
    idle = run(sample, F.length("text") < 0)[0]
    worth = {}
    for rule in rules:
        seconds, rejected = run(_with_repeats(sample) if rule is REPEATED_WORDS else sample, rule.rejects())
        worth[rule.name] = rejected / max(seconds - idle, 1e-3)
    return sorted(rules, key=lambda r: -worth[r.name])


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  rules: tuple[QualityRule, ...] = CONTENT_RULES) -> DataFrame:
    """Counts and verdict for every row of ``docs``.

    Returns ``doc_id``, the counts of :func:`text_counts`, ``base_failed``
    and ``kept``.  NULL and empty texts have no words and fail.  Repeated rows
    are judged each; other columns are ignored.
    """
    counted = text_counts(docs, id_col, text_col)
    cascade = [QualityRule("base", base_failed), *order_rules(docs, text_col, rules)]
    return counted.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                          base_failed().alias("base_failed"), _passes(cascade).alias("kept"))


def keep_good(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
              rules: tuple[QualityRule, ...] = CONTENT_RULES) -> DataFrame:
    """The rows of ``docs`` that :func:`judge_quality` keeps, with their own columns.

    Repeated words, the dearest count, are looked for only in texts that the
    rules ordered before that one let pass.
    """
    texts = _texts(docs.select(F.struct(*docs.columns).alias("row")).select("row", F.col("row")[text_col].alias("body")), "row", "body")
    ordered = order_rules(docs, text_col, (FEW_WORDS, REPEATED_WORDS, *rules))
    turn = ordered.index(REPEATED_WORDS)
    return (_with_repeats(_plain_counts(texts).where(_passes(ordered[:turn])))
            .where(_passes(ordered[turn:])).select("doc_id.*"))


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdicts for all documents."""
    return judge_quality(read_table(spark, data_dir, "documents"))
