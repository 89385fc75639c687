"""Whitespace fields of raw log lines.

A field is a run of characters other than space, tab, CR, LF and form
feed, numbered from 1; a run of separators is one separator, so doubled
spaces and tabs never create empty fields.  All helpers are JVM-side
regular expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator characters and the token pattern (Java regex syntax).
SEPARATORS = r" \t\n\r\f"
TOKEN_PATTERN = r"[^ \t\n\r\f]+"
BLANK_PATTERN = r"^[ \t\n\r\f]*$"
# The last token: it must start at a token boundary and is matched possessively,
# so the search is linear even for tokens of many kilobytes.
LAST_TOKEN_PATTERN = r"(?<![^ \t\n\r\f])[^ \t\n\r\f]++(?=[ \t\n\r\f]*+$)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(line="line") -> Column:
    """Array of the whitespace fields of ``line``.

    Most lines have single spaces between fields and no other separators.
    These are split at spaces, which is much faster than a search by pattern.
    """
    text = _col(line)
    odd = (text == "") | text.startswith(" ") | text.endswith(" ")
    for separator in ("  ", "\t", "\r", "\n", "\f"):
        odd = odd | text.contains(separator)
    return F.when(odd, F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), F.lit(0))).otherwise(F.split(text, " "))


def field_at(arr: Column, n: int) -> Column:
    """The n-th element of a token array (``-1`` is the last); NULL if absent."""
    return F.try_element_at(arr, F.lit(n))


def field(line, n: int) -> Column:
    """The n-th whitespace field of a line (``-1`` is the last); NULL if absent."""
    return field_at(tokens(line), n)


def last_token(line="line") -> Column:
    """Final run of non-whitespace of a line; empty for blank lines."""
    return F.regexp_extract(_col(line), LAST_TOKEN_PATTERN, 0)


def last_field(line="line") -> Column:
    """Final run of non-whitespace of a line; NULL for blank lines."""
    value = last_token(line)
    return F.when(value != "", value)


def rstrip_separators(value) -> Column:
    """``value`` without trailing separators (a character-set trim, linear time)."""
    return F.rtrim(_col(value), F.lit(" \t\n\r\f"))


def is_blank(line="line") -> Column:
    """True for empty lines and lines of separators only."""
    return _col(line).rlike(BLANK_PATTERN)


def once(value: Column) -> Column:
    """Generator column holding ``value``: one output row per input row.

    Columns produced by a generator are not substituted back into
    earlier operators, so a costly value (a token array, a decoded term)
    is computed once even when later filters and projections use it.
    """
    return F.explode(F.array(value))


def bind(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def nonempty(value: Column) -> Column:
    """``value``, or NULL if it is an empty string; computed once."""
    return F.get(F.filter(F.array(value), lambda v: v != ""), F.lit(0))


def keep_if(value: Column, predicate) -> Column:
    """Generator column: ``value`` where ``predicate(value)`` holds, no row otherwise.

    Filtering inside the generator evaluates the value a single time; a
    separate ``where`` would be pushed below the projection with a copy
    of the whole expression.
    """
    return F.explode(F.filter(F.array(value), predicate))
