"""Incremental and streaming jobs: upserts, partition overwrites, streams.

Each job keeps its state (tables, checkpoints, report folders) under a
new folder inside the session's checkpoint folder, so runs never share
state by accident.  The ``(spark, data_dir)`` functions replay the log
in delivery order - earlier delivery days first, then later ones, then
a repeated run - and return the resulting table, which must equal the
one-shot batch result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.functions.dates import path_day
from clickweave.operators.clicks import parse_clicks
from clickweave.operators.counts import count_by, min_frequency, traffic_by_period, traffic_cells
from clickweave.operators.keywords import SEARCH_ENGINES, search_terms
from clickweave.operators.reports import company_visits, first_seen
from clickweave.session import scratch_path
from clickweave.sources.batches import MANY_BATCHES, BatchTable
from clickweave.sources.click_store import RETRY, ClickStore
from clickweave.sources.sinks import write_partitioned
from clickweave.sources.tables import read_log, read_table, table_path
from clickweave.sources.text import clean_url_list
from clickweave.streaming import jobs as streams

TERM_KEYS = ["engine", "date", "keyword"]
TERM_SCHEMA = "engine string, date date, keyword string, freq bigint"
SEEN_KEYS = ["cookie", "company", "site"]
SEEN_SCHEMA = "cookie string, company string, site string, first_date date"
REPORT_SCHEMA = "keyword string, freq bigint, engine string, device string, date date"
TRAFFIC_SCHEMA = "date date, host string, device string, hits bigint, users binary"
FILES_SCHEMA = "file string"


def _of_files(rows: DataFrame, files: DataFrame, how: str) -> DataFrame:
    """Rows whose file is (``left_semi``) or is not (``left_anti``) among ``files``."""
    return rows.join(files.select(F.col("file").alias("_file")), F.col("file").eqNullSafe(F.col("_file")), how)


def _absorb(table: BatchTable, batch: DataFrame, summarise: Callable[[DataFrame], DataFrame]) -> bool:
    """Commit what ``summarise`` makes of the clicks in files that ``table`` has not absorbed yet.

    Files already absorbed are skipped, so re-applying a batch or
    repeating a failed run changes nothing.  Returns whether a batch
    was committed.
    """
    ids = table.committed()
    files = _of_files(batch.select("file").distinct(), table.read_part("files", FILES_SCHEMA, ids), "left_anti").checkpoint()
    if files.isEmpty():
        return False
    rows = summarise(parse_clicks(_of_files(batch, files, "left_semi")))
    table.commit(table.next_batch(), {"data": rows, "files": files})
    return True


def absorb_term_counts(table: BatchTable, batch: DataFrame) -> bool:
    """Add search-term counts of new files in ``batch``; many stored batches become one first."""
    table.fold("data", TERM_SCHEMA, TERM_KEYS, "freq", "sum", {"files": FILES_SCHEMA}, MANY_BATCHES)
    return _absorb(table, batch, lambda clicks: count_by(search_terms(clicks, SEARCH_ENGINES), TERM_KEYS))


def read_term_counts(table: BatchTable) -> DataFrame:
    return table.read_merged("data", TERM_SCHEMA, TERM_KEYS, "freq", "sum")


def absorb_first_seen(table: BatchTable, batch: DataFrame, company_pages: DataFrame) -> bool:
    """Merge first visit dates of new files into ``table`` (earlier date wins); many stored batches become one first."""
    table.fold("data", SEEN_SCHEMA, SEEN_KEYS, "first_date", "min", {"files": FILES_SCHEMA}, MANY_BATCHES)
    return _absorb(table, batch, lambda clicks: first_seen(company_visits(clicks, company_pages)))


def read_first_seen(table: BatchTable) -> DataFrame:
    return table.read_merged("data", SEEN_SCHEMA, SEEN_KEYS, "first_date", "min")


def delivery_halves(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The log's files up to about the middle delivery day, and the others.

    The files are told apart by one comparison with a file name, which the
    Parquet reader uses to skip row groups.
    """
    firsts = sorted(r[0] for r in log.where(F.col("file").isNotNull()).groupBy(path_day(F.col("file")))
                    .agg(F.min("file")).select("min(file)").collect())  # one row per day
    earlier = F.col("file") < F.lit(firsts[len(firsts) // 2] if firsts else "")
    return log.where(earlier), log.where(~earlier | F.col("file").isNull())


def term_counts_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative daily term counts after absorbing the log in several batches, one repeated."""
    earlier, later = delivery_halves(read_log(spark, data_dir))
    table = BatchTable(spark, scratch_path(spark, "term-counts"))
    for batch in (later, earlier, earlier):
        absorb_term_counts(table, batch)
    return read_term_counts(table)


def visitor_first_seen_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-seen dates per cookie, company and site after merging the log in several runs."""
    earlier, later = delivery_halves(read_log(spark, data_dir))
    pages = read_table(spark, data_dir, "company_pages")
    table = BatchTable(spark, scratch_path(spark, "first-seen"))
    for batch in (later, earlier, earlier):
        absorb_first_seen(table, batch, pages)
    return read_first_seen(table)


def refresh_report(table: BatchTable, batch: DataFrame, out: str, threshold: int = 2) -> list:
    """Bring the search-engine report at ``out`` up to date with the files in ``batch``.

    ``table`` keeps the counts of all files received so far, below the
    threshold too, so only new files are parsed.  Every date in the runs
    that brought the batch's files is written anew from those counts; other
    date partitions stay.  A restart writes the same partitions again.
    Returns the dates.
    """
    keys = ["keyword", "engine", "device", "date"]
    _absorb(table, batch, lambda clicks: count_by(search_terms(clicks, SEARCH_ENGINES), keys))
    runs = _of_files(table.read_part("files", FILES_SCHEMA), batch.select("file").distinct(), "left_semi")
    ids = sorted(r[0] for r in runs.select("_batch").distinct().collect())
    touched = sorted(r[0] for r in table.read_part("data", REPORT_SCHEMA, ids).select("date").distinct().collect())
    counts = table.read_merged("data", REPORT_SCHEMA, keys, "freq").where(F.col("date").isin(touched))
    report = min_frequency(counts, threshold).select("keyword", "freq", "engine", "device", "date")
    write_partitioned(report, out, by="date", mode="overwrite", dynamic=True)
    return touched


def daily_report_partition_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored search-engine report after runs over successive deliveries, one repeated."""
    earlier, later = delivery_halves(read_log(spark, data_dir))
    table, out = BatchTable(spark, scratch_path(spark, "report-counts")), scratch_path(spark, "engine-report")
    for batch in (earlier, later, later):
        refresh_report(table, batch, out)
    return spark.read.schema(REPORT_SCHEMA).parquet(out).select("keyword", "freq", "engine", "device", "date")


def site_traffic_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and distinct users per site, device and day, week or month, from figures stored run by run."""
    earlier, later = delivery_halves(read_log(spark, data_dir))
    table = BatchTable(spark, scratch_path(spark, "site-traffic"))
    for batch in (later, earlier, later):
        _absorb(table, batch, traffic_cells)
    return traffic_by_period(table.read_part("data", TRAFFIC_SCHEMA))


def deduplicated_click_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks without re-delivered copies, from a store whose retry files came before most first files."""
    log = read_log(spark, data_dir)
    earlier, later = delivery_halves(log)
    store = ClickStore(spark, scratch_path(spark, "click-store"))
    for batch in (log.where(F.col("file").endswith(RETRY)), later, earlier, later):
        store.add(batch)
    store.fold()
    return store.read()


def streaming_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Term counts per engine and date from the log read as a stream."""
    return streams.term_counts(spark, table_path(data_dir, "gdpi_log"), scratch_path(spark, "stream-terms"))


def streaming_app_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly app login counts from the log read as a stream."""
    return streams.hourly_app_logins(spark, table_path(data_dir, "gdpi_log"),
                                     read_table(spark, data_dir, "app_endpoints"),
                                     scratch_path(spark, "stream-logins"))


def streaming_stock_page_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily hits per watched stock URL from the log read as a stream."""
    urls = clean_url_list(read_table(spark, data_dir, "watch_urls"), "line")
    return streams.daily_url_hits(spark, table_path(data_dir, "gdpi_log"), urls,
                                  scratch_path(spark, "stream-stock-hits"))


def streaming_new_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """New company-page visitors per day from per-cookie streaming state."""
    seen = streams.first_seen_visitors(spark, table_path(data_dir, "gdpi_log"),
                                       read_table(spark, data_dir, "company_pages"),
                                       scratch_path(spark, "stream-visitors"))
    return (seen.groupBy("company", "site", F.col("first_date").alias("date"))
                .agg(F.count(F.lit(1)).alias("new_users")))


def streaming_log_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks parsed from the log read as a stream (rejects are committed beside them)."""
    clicks, _ = streams.quarantine(spark, table_path(data_dir, "gdpi_log"), scratch_path(spark, "stream-parse"))
    return clicks
