"""Structured Streaming versions of the daily jobs.

The log is read with the file source: every new Parquet file of
``file, offset, line`` rows in a landing folder is a new piece of the
stream.  Aggregations run in update mode and every micro-batch is
committed to a :class:`~clickweave.sources.batches.BatchTable` under its
epoch id.  A replayed epoch (after a restart) rewrites the same batch,
so the sink is exactly-once together with the query checkpoint; the
final result is the latest value per key over committed batches.

Lateness is measured in calendar days behind the file day.  A click's day
for the watermark is the earlier of its own date and its file's day, so a
click with a wrong future date cannot make later ones late.  State and
stored counts are kept by that day as well and summed on read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.functions.dates import path_day
from clickweave.operators.clicks import parse_clicks, rejected_lines, typed_clicks, with_fields
from clickweave.operators.keywords import SEARCH_ENGINES, search_terms
from clickweave.operators.matching import contained_urls
from clickweave.operators.reports import app_logins, company_visits, visitors
from clickweave.session import materialize, temporary_tables
from clickweave.sources.batches import MANY_BATCHES, BatchTable

LOG_SCHEMA = "file string, offset bigint, line string"
LATENESS = "4 days"


def stream_path(path: str) -> str:
    """A path the file source accepts for a folder and for a single file: a glob that only ``path`` matches."""
    p = path.rstrip("/")
    return p[:-1] + "[" + p[-1] + "]"


def log_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The click log at ``path`` (landing folder or file) as a stream, oldest files first."""
    reader = spark.readStream.schema(LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(path))


def run_available(df: DataFrame, table: BatchTable, part: str, checkpoint: str, mode: str = "update",
                  split: Callable[[DataFrame], dict[str, DataFrame]] | None = None) -> None:
    """Process everything available now, committing each micro-batch to ``table``.

    ``split`` makes several parts of a micro-batch, which is then computed and stored once for all of them.
    Tasks read the stored rows in file splits of bounded size, however large the pieces are that the stream came in.
    """

    def sink(batch: DataFrame, epoch: int) -> None:
        if split is None:
            table.commit(int(epoch), {part: batch})
            return
        with temporary_tables(batch.sparkSession):
            table.commit(int(epoch), split(materialize(batch, "micro-batch")))

    q = (df.writeStream.outputMode(mode).foreachBatch(sink)
           .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def with_seen_day(clicks: DataFrame) -> DataFrame:
    """Add the watermarked ``seen_day``: the click's date, but no later than its file's day (or today)."""
    day = F.least("date", F.coalesce(path_day(F.col("file")), F.current_date()))
    return clicks.withColumn("seen_day", day.cast("timestamp")).withWatermark("seen_day", LATENESS)


def read_counts(table: BatchTable, schema: str, keys: list[str], value: str) -> DataFrame:
    """Latest count of each key and seen day, summed per key; many stored epochs become one first."""
    stored = ("data", f"{schema}, seen_day timestamp", [*keys, "seen_day"], value, "latest")
    table.fold(*stored, at_least=MANY_BATCHES)
    latest = table.read_merged(*stored)
    return latest.groupBy(*keys).agg(F.sum(value).alias(value))


TERM_SCHEMA = "engine string, date date, keyword string, freq bigint"


def term_counts(spark: SparkSession, log_path: str, state_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running search-term counts per engine, date and term; restartable from ``state_dir``."""
    rows = search_terms(parse_clicks(log_stream(spark, log_path, max_files_per_trigger)), SEARCH_ENGINES)
    agg = with_seen_day(rows).groupBy("engine", "date", "keyword", "seen_day").agg(F.count(F.lit(1)).alias("freq"))
    table = BatchTable(spark, f"{state_dir}/table")
    run_available(agg, table, "data", f"{state_dir}/checkpoint")
    return read_counts(table, TERM_SCHEMA, ["engine", "date", "keyword"], "freq")


LOGIN_SCHEMA = "app string, window_start timestamp, logins bigint"


def hourly_app_logins(spark: SparkSession, log_path: str, endpoints: DataFrame, state_dir: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Hourly login counts per app over the log stream."""
    clicks = parse_clicks(log_stream(spark, log_path, max_files_per_trigger))
    logins = app_logins(clicks, endpoints).where(F.col("event_ts").isNotNull())
    hour = F.date_trunc("hour", "event_ts").alias("window_start")
    agg = with_seen_day(logins).groupBy("app", hour, "seen_day").agg(F.count(F.lit(1)).alias("logins"))
    table = BatchTable(spark, f"{state_dir}/table")
    run_available(agg, table, "data", f"{state_dir}/checkpoint")
    return read_counts(table, LOGIN_SCHEMA, ["app", "window_start"], "logins")


HITS_SCHEMA = "url string, date date, freq bigint"


def daily_url_hits(spark: SparkSession, log_path: str, urls: DataFrame, state_dir: str,
                   site: str = "eastmoney.com", max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily clicks (lines mentioning ``site``) containing each watched URL over the log stream."""
    raw = log_stream(spark, log_path, max_files_per_trigger).where(F.col("line").contains(site))
    dated = with_fields(raw).where(F.col("date").isNotNull()).select("file", "offset", "line", "date")
    hits = contained_urls(dated, urls, "line")
    agg = with_seen_day(hits).groupBy("url", "date", "seen_day").agg(F.count(F.lit(1)).alias("freq"))
    table = BatchTable(spark, f"{state_dir}/table")
    run_available(agg, table, "data", f"{state_dir}/checkpoint")
    return read_counts(table, HITS_SCHEMA, ["url", "date"], "freq")


SEEN_SCHEMA = "cookie string, company string, site string, first_date date"


def first_seen_visitors(spark: SparkSession, log_path: str, company_pages: DataFrame, state_dir: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """First visit date per cookie, company and site, kept as streaming state."""
    clicks = parse_clicks(log_stream(spark, log_path, max_files_per_trigger))
    v = visitors(company_visits(clicks, company_pages))
    agg = v.groupBy("cookie", "company", "site").agg(F.min("date").alias("first_date"))
    table = BatchTable(spark, f"{state_dir}/table")
    run_available(agg, table, "data", f"{state_dir}/checkpoint")
    stored = ("data", SEEN_SCHEMA, ["cookie", "company", "site"], "first_date", "min")
    table.fold(*stored, at_least=MANY_BATCHES)
    return table.read_merged(*stored)


CLICK_SCHEMA = ("file string, offset bigint, account string, ip string, agent string, cookie string, "
                "referrer string, host string, url string, date date, event_ts timestamp, device string")
REJECT_SCHEMA = "file string, offset bigint, line string, reason string"


def quarantine(spark: SparkSession, log_path: str, state_dir: str,
               max_files_per_trigger: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Parse the log stream into committed clicks and rejects; returns both outputs."""
    fields = with_fields(log_stream(spark, log_path, max_files_per_trigger))
    table = BatchTable(spark, f"{state_dir}/table")

    run_available(fields, table, "clicks", f"{state_dir}/checkpoint", mode="append",
                  split=lambda rows: {"clicks": typed_clicks(rows), "rejects": rejected_lines(rows)})
    return (table.read_part("clicks", CLICK_SCHEMA).drop("_batch"),
            table.read_part("rejects", REJECT_SCHEMA).drop("_batch"))
