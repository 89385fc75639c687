"""Judge page addresses by rules, and by a learned model where no rule fits.

The model is a logistic regression on hashed character n-grams of host and
path.  It is trained from a small table of labelled addresses; the addresses
that rules decide are such a table, so the model carries the rules' judgement
over to hosts that they do not name.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.sources.tables import read_table

FEATURES = 1 << 18
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class UrlRule:
    """Allow or block a host, its subdomains and all paths that start with ``path``."""

    host: str
    path: str
    verdict: str

    def __str__(self) -> str:
        return self.host + self.path


#: The rules that :func:`judged_pages` applies.
PAGE_RULES = (
    UrlRule("org", "/", "allow"),
    UrlRule("example.org", "/es/", "block"),
    UrlRule("example.org", "/en/1", "block"),
    UrlRule("com", "/fr/", "allow"),
    UrlRule("com", "/de/", "block"),
)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for NULL and for an address without ``://``."""
    pattern = r"(?s)\A.*?://([^/?#]*)([^?#]*)"
    part = lambda i: F.coalesce(F.regexp_extract(url, pattern, i), F.lit(""))
    return F.translate(part(1), _UPPER, _LOWER), part(2)


def matching_rule(host: Column, path: Column, rules: tuple[UrlRule, ...]) -> Column:
    """The longest rule that fits, as ``rule`` and ``verdict``; of equally long ones a block wins."""
    ordered = sorted(rules, key=lambda r: (-len(str(r)), r.verdict != "block", str(r)))
    fits = lambda r: ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
    return F.coalesce(*(F.when(fits(r), F.struct(F.lit(str(r)).alias("rule"), F.lit(r.verdict).alias("verdict")))
                        for r in ordered), F.lit(None).cast("struct<rule: string, verdict: string>"))


def ngram_slots(host: str, path: str, sizes: range = range(2, 6)) -> np.ndarray:
    """Distinct hashed n-grams of an address; host and path have n-grams of their own."""
    grams = {text[i:i + n] if i else kind + text[:n]
             for kind, text in (("h", f"^{host}$"), ("p", f"^{path}$")) for n in sizes for i in range(len(text) - n + 1)}
    grams |= {f"h.{label}" for label in host.split(".")} | {f"p/{name}" for name in path.split("/")[:-1]}
    return np.fromiter((zlib.crc32(g.encode("utf-8", "replace")) % FEATURES for g in grams), np.int64, len(grams))


def train_url_model(labelled: DataFrame, max_rows: int = 20_000, steps: int = 200, penalty: float = 1e-4) -> np.ndarray:
    """Weights of the n-grams (the last is the bias) for the chance that an address is allowed.

    ``labelled`` has ``host``, ``path`` and ``verdict``.  At most ``max_rows``
    distinct addresses are used, picked by their hash.  Without any, all
    weights are 0 and every address gets a chance of one half.
    """
    rows = (labelled.select("host", "path", (F.col("verdict") == "allow").alias("allow")).distinct()
            .orderBy(F.xxhash64("host", "path"), "host", "path", "allow").limit(max_rows).collect())
    weights = np.zeros(FEATURES + 1)
    if not rows:
        return weights
    slots = [np.append(ngram_slots(r.host, r.path), FEATURES) for r in rows]
    row_of, slot = np.repeat(np.arange(len(rows)), [len(s) for s in slots]), np.concatenate(slots)
    value = (1 / np.sqrt([len(s) for s in slots]))[row_of]
    wanted, seen = np.array([r.allow for r in rows], float), np.full(FEATURES + 1, 1e-8)
    for _ in range(steps):  # gradient descent with a step size of its own for each weight
        chance = 1 / (1 + np.exp(-np.bincount(row_of, weights[slot] * value, len(rows))))
        slope = np.bincount(slot, (chance - wanted)[row_of] * value, FEATURES + 1) / len(rows) + penalty * weights
        seen += slope ** 2
        weights -= 0.5 * slope / np.sqrt(seen)
    return weights


def allow_chance(host: Column, path: Column, weights: np.ndarray) -> Column:
    """The model's chance that an address is allowed."""

    @F.pandas_udf("double")
    def chance(hosts: pd.Series, paths: pd.Series) -> pd.Series:
        out = []
        for h, p in zip(hosts, paths):
            slots = np.append(ngram_slots(h, p), FEATURES)
            out.append(1 / (1 + np.exp(-weights[slots].sum() / np.sqrt(len(slots)))))
        return pd.Series(out, dtype=float)

    return chance(host, path)


def judge_urls(pages: DataFrame, rules: tuple[UrlRule, ...], id_col: str = "page_id", url_col: str = "url",
               max_rows: int = 20_000) -> DataFrame:
    """Verdict for every row of ``pages``.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (the longest that fits,
    or NULL), ``verdict`` (``allow`` or ``block``: the rule's, else the
    model's) and ``allow_chance`` (the model's view of every address).
    Repeated rows are kept; other columns are ignored.
    """
    host, path = url_parts(F.col(url_col))
    parts = pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path"))
    ruled = parts.select("*", matching_rule(F.col("host"), F.col("path"), rules).alias("by"))
    weights = train_url_model(ruled.where("by is not null").select("host", "path", "by.verdict"), max_rows)
    return (ruled.withColumn("allow_chance", allow_chance(F.col("host"), F.col("path"), weights))
            .select("page_id", "host", "path", "by.rule",
                    F.coalesce("by.verdict", F.when(F.col("allow_chance") >= 0.5, "allow").otherwise("block")).alias("verdict"),
                    "allow_chance"))


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts for all stored pages, by :data:`PAGE_RULES`."""
    return judge_urls(read_table(spark, data_dir, "pages"), PAGE_RULES)
