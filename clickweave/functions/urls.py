"""URL expressions: form decoding in any charset, hosts, paths and page keys.

UTF-8 decoding uses Spark's ``try_url_decode`` (the JDK's form decoder:
``+`` is a space, invalid UTF-8 bytes become U+FFFD, a malformed escape
gives NULL).  Other charsets are decoded natively: each ``%XX`` escape
gives one byte and each literal run its bytes in the charset, the
bytes are joined with ``unhex`` and decoded once with the charset.
That route needs two session settings, switched on by
:func:`enable_charset_decoding`.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from clickweave.functions.fields import bind, nonempty

SCHEME = r"^[A-Za-z][A-Za-z0-9+.-]*://"
WITHOUT_SCHEME = r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?([^?#]*)"
# A '%' not followed by two hex digits; a single scan, no nested repetition.
MALFORMED_ESCAPE = r"%(?![0-9A-Fa-f]{2})"
ESCAPE_OR_TEXT = r"%[0-9A-Fa-f]{2}|[^%]+"
ASCII_EDGE = r"^[\x00-\x20]+|[\x00-\x20]+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def literal_pattern(text: str) -> str:
    """Java regex matching ``text`` literally."""
    return r"\Q" + text.replace(r"\E", r"\E\\E\Q") + r"\E"


def enable_charset_decoding(spark: SparkSession) -> None:
    """Allow ``decode`` with any JVM charset, with U+FFFD for bad bytes.

    Both settings are session-wide: every ``decode`` of the session then
    replaces malformed bytes instead of failing.
    """
    spark.conf.set("spark.sql.legacy.javaCharsets", "true")
    spark.conf.set("spark.sql.legacy.codingErrorAction", "true")


def is_utf8(charset: str) -> bool:
    return charset.replace("-", "").replace("_", "").upper() == "UTF8"


def form_decode(value, charset: str = "UTF-8") -> Column:
    """Form-decode ``value`` in ``charset``; NULL when an escape is malformed.

    ``+`` is a space and undecodable bytes become U+FFFD.  Charsets other
    than UTF-8 require :func:`enable_charset_decoding`.
    """
    v = _col(value)
    if is_utf8(charset):
        return F.try_url_decode(v)
    pieces = F.regexp_extract_all(v, F.lit(ESCAPE_OR_TEXT), F.lit(0))
    hex_pieces = F.transform(
        pieces,
        lambda p: F.when(p.startswith("%"), F.substring(p, 2, 2))
                  .otherwise(F.hex(F.encode(F.regexp_replace(p, r"\+", " "), charset))))
    return F.when(~v.rlike(MALFORMED_ESCAPE), F.decode(F.unhex(F.array_join(hex_pieces, "")), charset))


def form_encode(text: str) -> Column:
    """Form encoding of a literal in UTF-8 (upper-case hex, ``+`` for space).

    Built from Spark's ``url_encode`` on a literal, so Catalyst folds it
    to a constant.
    """
    return F.url_encode(F.lit(text))


def trim_ascii(value) -> Column:
    """Remove ASCII controls and spaces (U+0000..U+0020) at both ends."""
    return F.regexp_replace(_col(value), F.lit(ASCII_EDGE), F.lit(""))


def url_host(url) -> Column:
    """Lower-cased host of an absolute URL; NULL if there is none."""
    return nonempty(F.lower(F.regexp_extract(_col(url), SCHEME + r"(?:[^/?#@]*@)?([^/?#:]*)", 1)))


def page_host(url) -> Column:
    """Lower-cased host of a URL with or without a scheme; URLs with the same :func:`page_key` have the same."""
    return F.lower(F.regexp_extract(_col(url), r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#:]*)", 1))


def url_path(url) -> Column:
    """Path of an absolute URL (may be empty); NULL if the URL has no scheme."""
    u = _col(url)
    return F.when(u.rlike(SCHEME),
                  F.regexp_extract(u, SCHEME + r"[^/?#]*([^?#]*)", 1))


def page_key(url) -> Column:
    """URL without scheme, query or fragment, with the host lower-cased."""
    def lower_host(rest: Column) -> Column:
        host = F.substring_index(rest, "/", 1)
        return F.concat(F.lower(host), F.substring(rest, F.length(host) + 1, 1 << 30))

    return bind(F.regexp_extract(_col(url), WITHOUT_SCHEME, 1), lower_host)


def after_first(value, marker: str) -> Column:
    """Text after the first occurrence of ``marker``, or all of it if absent."""
    v = _col(value)
    pos = F.instr(v, marker)
    return F.when(pos > 0, v.substr(pos + F.lit(len(marker)), F.lit(1 << 30))).otherwise(v)


def param_value(text, prefixes, anchors: str | None = "?&#", terminator: str = "&") -> Column:
    """Value of the first prefix (in order) that has a non-empty value.

    A prefix counts only right after one of ``anchors`` (``None`` lifts
    this).  The value runs to the next ``terminator`` or the end of
    ``text``.  NULL if no prefix has a value.
    """
    t = _col(text)
    lead = "" if not anchors else "[" + "".join("\\" + a for a in anchors) + "]"
    stop = "".join("\\" + ch if not ch.isalnum() else ch for ch in terminator)
    if len(terminator) == 1:
        value = f"([^{stop}]*)"
    else:
        value = f"((?:(?!{literal_pattern(terminator)}).)*)"
    vals = [nonempty(F.regexp_extract(t, lead + literal_pattern(p) + value, 1)) for p in prefixes]
    return vals[0] if len(vals) == 1 else F.coalesce(*vals)


def deep_clean(raw, charset: str = "UTF-8") -> Column:
    """Clean a raw search term the way upstream tallies need it.

    Trim; cut at the first ``/`` or ``?``; form-decode; cut again; if a
    ``%`` is still followed by a character, decode once more without
    cutting; trim.  If either decode fails the raw term is returned
    unchanged.  The result may be empty.
    """
    r = _col(raw)
    cut = r"^[^/?]*"
    first = F.regexp_extract(trim_ascii(r), cut, 0)
    again_cut = F.regexp_extract(form_decode(first, charset), cut, 0)
    twice = bind(again_cut, lambda term: F.when(term.rlike(r"(?s)%."), form_decode(term, charset)).otherwise(term))
    return F.coalesce(trim_ascii(twice), r)
