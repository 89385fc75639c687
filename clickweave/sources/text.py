"""Parsers for the small text formats around the click log.

* URL lists: one URL per line, hand-kept, with blanks and repeats.
* Count lines: ``key<whitespace>count`` as the count jobs write them.
* Matrix lines: ``row col value`` triples tagged by their file name.

Each parser keeps the source ``file`` and ``offset`` so malformed lines
can be set aside and traced back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.functions.fields import last_token, once, rstrip_separators, tokens
from clickweave.functions.urls import trim_ascii

INTEGER = r"^[+-]?[0-9]+$"
DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def clean_url_list(df: DataFrame, column: str = "line") -> DataFrame:
    """Trimmed, non-blank, de-duplicated URLs as ``url``; case is kept."""
    url = trim_ascii(F.col(column))
    return df.select(url.alias("url")).where(F.col("url") != "").distinct()


def read_url_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a text URL list, failing if it is missing (Spark raises on a missing path)."""
    return clean_url_list(spark.read.text(path), "value")


def parse_count_lines(df: DataFrame, column: str = "line") -> DataFrame:
    """Split count lines into ``key``, ``freq`` and an ``is_valid`` flag with a ``reason``.

    The last token is the count; everything before the whitespace run in
    front of it is the key, inner spaces kept.  A line is valid if the
    count is all digits and fits a signed 64-bit integer and the key is
    not empty.
    """
    line = F.col(column)
    body = rstrip_separators(line)
    raw = last_token(body)
    key = rstrip_separators(F.substring(body, F.lit(1), F.length(body) - F.length(raw)))
    freq = F.when(raw.rlike(r"^[0-9]+$"), raw.try_cast("bigint"))
    reason = (F.when(raw == "", F.lit("blank"))
              .when(key == "", F.lit("empty_key"))
              .when(~raw.rlike(r"^[0-9]+$"), F.lit("bad_count"))
              .when(freq.isNull(), F.lit("count_overflow")))
    return df.select("*", key.alias("key"), freq.alias("freq"), reason.alias("reason")) \
             .withColumn("is_valid", F.col("reason").isNull())


def read_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read ``key<TAB>count`` text files into valid ``key, freq`` rows."""
    parsed = parse_count_lines(spark.read.text(path), "value")
    return parsed.where("is_valid").select("key", "freq")


def parse_matrix_lines(df: DataFrame, tags: Sequence[tuple[str, str]] = (("matrixA", "A"), ("matrixB", "B")),
                       file_col: str = "file", line_col: str = "line") -> DataFrame:
    """Tag matrix lines by file name and parse ``row col value`` triples.

    A line is tagged with every matrix whose marker its file name
    contains (a name with two markers yields two rows); other files are
    ignored.  ``i``, ``j`` and ``v`` are set only for lines of exactly
    three tokens parsing as integer, integer and finite number.
    ``is_valid`` also needs both indices to be at least 1.
    """
    name = F.col(file_col)
    tagged = F.filter(F.array(*[F.when(name.contains(marker), F.lit(label)) for marker, label in tags]),
                      lambda t: t.isNotNull())
    # Tokens and typed values are produced by generators so each is
    # computed once per line instead of being inlined into every use.
    out = (df.select("*", F.explode(tagged).alias("matrix"))
             .select("*", once(tokens(line_col)).alias("_t")))
    t = F.col("_t")
    ok = ((F.size(t) == 3)
          & F.get(t, 0).rlike(INTEGER) & F.get(t, 1).rlike(INTEGER) & F.get(t, 2).rlike(DECIMAL))
    typed = F.when(ok, F.struct(F.get(t, 0).try_cast("bigint").alias("_i"),
                                F.get(t, 1).try_cast("bigint").alias("_j"),
                                F.get(t, 2).try_cast("double").alias("_v")))
    out = out.select("*", once(typed).alias("_typed"))
    raw = F.col("_typed")
    parsed = (raw["_i"].isNotNull() & raw["_j"].isNotNull() & raw["_v"].isNotNull()
              & ~F.isnan(raw["_v"]) & (F.abs(raw["_v"]) < F.lit(float("inf"))))
    out = out.select("*", once(F.when(parsed, raw)).alias("_e"))
    out = out.select(*[c for c in df.columns], "matrix",
                     *[F.col("_e")[f"_{c}"].alias(c) for c in ("i", "j", "v")])
    return out.withColumn("is_valid", F.coalesce(
        F.col("i").isNotNull() & F.col("j").isNotNull() & (F.col("i") >= 1) & (F.col("j") >= 1)
        & F.col("v").isNotNull(), F.lit(False)))


def read_matrix_entries(spark: SparkSession, path: str,
                        tags: Sequence[tuple[str, str]] = (("matrixA", "A"), ("matrixB", "B"))) -> DataFrame:
    """Read matrix text files (file name tags the matrix) as valid ``matrix, i, j, v`` entries."""
    raw = spark.read.text(path).select(F.col("_metadata.file_name").alias("file"),
                                       F.col("value").alias("line"))
    return parse_matrix_lines(raw, tags).where("is_valid").select("matrix", "i", "j", "v")
