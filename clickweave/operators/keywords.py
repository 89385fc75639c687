"""Search-term extraction from click-log lines and typed clicks.

Two entry points:

* :func:`extract_search_terms` works on raw lines: a line qualifies if it
  mentions the site anywhere, and the term comes from one field.
* :func:`search_terms` works on typed clicks with a list of
  :class:`SiteRule`: the request host picks the engine (first rule
  wins) and the term comes from the URL query.  All engines are served
  by one scan.

Both are projections plus filters with built-in expressions only.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field as dc_field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweave.functions.fields import bind, field, keep_if, nonempty, once, tokens
from clickweave.functions.urls import (after_first, deep_clean, form_decode, literal_pattern,
                                       param_value, trim_ascii)


def _anchor_class(anchors: str | None) -> str:
    return "" if not anchors else "[" + "".join("\\" + a for a in anchors) + "]"


def extract_search_terms(df: DataFrame, site: str, prefixes: Sequence[str], position: int | None = 15,
                         terminator: str = "&", anchored: bool = True, deep: bool = False,
                         charset: str = "UTF-8", on_error: str = "keep", line: str = "line",
                         anchors: str = "?&#") -> DataFrame:
    """Rows of a site's search requests with the decoded term as ``keyword``.

    * A line qualifies if it contains ``site`` anywhere.
    * With ``position`` the term comes from that field, searched after the
      first occurrence of ``site`` (or all of it if the site is absent).
      With ``position=None`` it comes from the first field that contains
      both the site and an (anchored) prefix.
    * A prefix counts only right after one of ``anchors`` unless
      ``anchored`` is false; the first prefix with a non-empty value wins
      and the value runs to ``terminator``.
    * ``deep`` applies :func:`~clickweave.functions.urls.deep_clean`
      (whose failures keep the raw term); otherwise the value is
      form-decoded and a malformed escape keeps the raw value
      (``on_error="keep"``) or drops the row (``"drop"``).
    * Empty terms are dropped.
    """
    lead = anchors if anchored else None
    cols = df.columns
    base = df.where(F.col(line).contains(site))
    if position is not None:
        text = field(line, position)
    else:
        prefix_re = "|".join(literal_pattern(p) for p in prefixes)
        text = F.try_element_at(F.filter(tokens(line), lambda t: t.contains(site)
                                         & t.rlike(_anchor_class(lead) + f"(?:{prefix_re})")), F.lit(1))
    staged = base.select("*", once(text).alias("_text"))
    segment = after_first(F.col("_text"), site) if position is not None else F.col("_text")
    staged = staged.select("*", once(param_value(segment, prefixes, lead, terminator)).alias("_raw"))
    raw = F.col("_raw")
    if deep:
        term = deep_clean(raw, charset)
    else:
        decoded = form_decode(raw, charset)
        if on_error == "keep":
            term = F.when(raw.isNotNull(), F.coalesce(decoded, raw))
        elif on_error == "drop":
            term = decoded
        else:
            raise ValueError("on_error must be 'keep' or 'drop'")
    return staged.select(*cols, keep_if(term, lambda k: k.isNotNull() & (k != "")).alias("keyword"))


@dataclass(frozen=True)
class SiteRule:
    """How to read search terms of one site from typed clicks.

    ``host`` matches the request host itself or any subdomain of it,
    case-insensitive.  ``prefixes`` are tried in order right after one
    of ``anchors`` in the URL; the value runs to ``terminator``.
    ``deep`` selects the deeper cleaning of upstream tallies, and
    ``trim`` removes ASCII spaces and controls from the decoded term.
    """
    name: str
    host: str
    prefixes: tuple[str, ...]
    charset: str = "UTF-8"
    anchors: str = "?&"
    terminator: str = "&"
    on_error: str = "drop"
    deep: bool = False
    trim: bool = False
    path_term: str | None = dc_field(default=None)


# Search engines of the daily report, first match wins.
SEARCH_ENGINES = (
    SiteRule("baidu", "baidu.com", ("wd=", "word=")),
    SiteRule("360", "so.com", ("q=",)),
    SiteRule("sogou", "sogou.com", ("query=",)),
)


def host_matches(host: Column, site_host: str) -> Column:
    """Whether a lower-cased ``host`` is ``site_host`` or a subdomain of it."""
    s = site_host.lower()
    return (host == s) | host.endswith("." + s)


def mentions_rule_host(rules: Sequence[SiteRule], line: str = "line") -> Column:
    """Cheap pre-filter for raw lines: the line names one of the rule hosts (any case).

    A click whose host matches a rule contains that host in its line, so
    this filter drops only lines that cannot be searches on ``rules`` and
    saves tokenising them.
    """
    low = F.lower(F.col(line))
    cond = None
    for r in rules:
        c = low.contains(r.host.lower())
        cond = c if cond is None else cond | c
    return cond


def rule_raw(url: Column, rule: SiteRule) -> Column:
    """Undecoded term of one rule from a URL; NULL when there is none."""
    if rule.path_term is not None:
        return nonempty(F.regexp_extract(url, rule.path_term, 1))
    query = F.regexp_extract(url, r"^[^?#]*(\?[^#]*)", 1)
    return bind(query, lambda q: param_value(q, rule.prefixes, rule.anchors, rule.terminator))


def rule_decode(raw: Column, rule: SiteRule) -> Column:
    """Decoded term of one rule; NULL when empty or (unless kept raw) malformed."""
    if rule.deep:
        term = deep_clean(raw, rule.charset)
    else:
        decoded = form_decode(raw, rule.charset)
        term = F.when(raw.isNotNull(), F.coalesce(decoded, raw)) if rule.on_error == "keep" else decoded
    if rule.trim:
        term = trim_ascii(term)
    return nonempty(term)


def search_terms(clicks: DataFrame, rules: Sequence[SiteRule] = SEARCH_ENGINES,
                 label: str = "engine", host: str = "host", url: str = "url") -> DataFrame:
    """Clicks that are searches on one of ``rules``, with ``label`` and ``keyword``.

    The first rule whose host matches the click's host names the site;
    clicks without a term (none, empty or malformed) are dropped.  One
    CASE expression covers every rule, so all sites come from one scan.
    """
    u = F.col(url)
    cols = clicks.columns

    def site_of(h: Column) -> Column:
        engine = None
        for r in rules:
            m = host_matches(h, r.host)
            engine = F.when(m, F.lit(r.name)) if engine is None else engine.when(m, F.lit(r.name))
        return engine

    labelled = clicks.where(F.col(host).isNotNull()).select(
        "*", keep_if(bind(F.lower(host), site_of), lambda e: e.isNotNull()).alias(label))

    def by_rule(make):
        out = None
        for r in rules:
            cond = F.col(label) == r.name
            out = F.when(cond, make(r)) if out is None else out.when(cond, make(r))
        return out

    staged = labelled.select("*", once(by_rule(lambda r: rule_raw(u, r))).alias("_raw"))
    term = by_rule(lambda r: rule_decode(F.col("_raw"), r))
    return staged.select(*cols, label, keep_if(term, lambda k: k.isNotNull()).alias("keyword"))
