"""Round trips through the text sinks and readers, and restartable streams."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from clickweave.operators.clicks import split_clicks
from clickweave.operators.keywords import search_terms
from clickweave.operators.clicks import parse_clicks
from clickweave.sources.batches import BatchTable
from clickweave.sources.sinks import write_counts, write_lines, write_partitioned
from clickweave.sources.tables import read_log_lines
from clickweave.sources.text import read_counts, read_url_list
from clickweave.streaming import jobs
from tests.conftest import bag, log_df


def test_counts_round_trip_keeps_multiword_and_chinese_keys(spark, tmp_dir):
    df = spark.createDataFrame([("red shoes", 5), ("一农", 3000000000), ("tab\tkey", 2)], "keyword string, freq bigint")
    out = os.path.join(tmp_dir, "counts")
    write_counts(df, out)
    back = {r.key: r.freq for r in read_counts(spark, out).collect()}
    assert back == {"red shoes": 5, "一农": 3000000000, "tab key": 2}
    with pytest.raises(Exception):
        write_counts(df, out)


def test_lines_round_trip_unchanged(spark, tmp_dir):
    lines = ["a\tb c", "  lead", "股票 x"]
    out = os.path.join(tmp_dir, "lines")
    write_lines(log_df(spark, lines), out)
    assert sorted(r.line for r in read_log_lines(spark, out).collect()) == sorted(lines)


def test_url_list_missing_fails(spark, tmp_dir):
    with pytest.raises(AnalysisException):
        read_url_list(spark, os.path.join(tmp_dir, "missing.txt")).collect()


def test_partition_overwrite_keeps_untouched_dates(spark, tmp_dir):
    out = os.path.join(tmp_dir, "report")
    a = spark.createDataFrame([("x", 1, "2024-03-01"), ("y", 2, "2024-03-02")], "k string, n int, date string")
    write_partitioned(a, out)
    b = spark.createDataFrame([("z", 3, "2024-03-02")], "k string, n int, date string")
    write_partitioned(b, out)
    got = sorted((r.k, str(r.date)) for r in spark.read.parquet(out).collect())
    assert got == [("x", "2024-03-01"), ("z", "2024-03-02")]


def test_batch_table_ignores_uncommitted(spark, tmp_dir):
    t = BatchTable(spark, os.path.join(tmp_dir, "t"))
    df = spark.createDataFrame([("a", 1)], "k string, n bigint")
    t.commit(0, {"data": df})
    df.write.parquet(os.path.join(tmp_dir, "t", "batches", "b=000000000001", "data"))
    assert t.committed() == [0]
    t.commit(1, {"data": df})
    assert {r.k: r.n for r in t.read_merged("data", "k string, n bigint", ["k"], "n").collect()} == {"a": 2}


@pytest.mark.parametrize("merge, want", [("sum", {"a": 15, "b": 3}), ("min", {"a": 1, "b": 3}), ("latest", {"a": 8, "b": 3})])
def test_folded_batches_read_as_before(spark, tmp_dir, merge, want):
    t, stored = BatchTable(spark, os.path.join(tmp_dir, "t")), ("data", "k string, n bigint", ["k"], "n", merge)
    read = lambda: {r.k: r.n for r in t.read_merged(*stored).collect()}
    assert not t.fold(*stored)
    for batch, rows in enumerate([[("a", 1)], [("a", 6), ("b", 3)], [("a", 8)]]):
        frame = spark.createDataFrame(rows, "k string, n bigint")
        t.commit(t.next_batch(), {"data": frame, "names": frame.select("k")})
        if batch == 1:  # a later batch still counts as the latest
            assert t.fold(*stored, others={"names": "k string"}) and t.committed() == [-1] and t.next_batch() == 2
    assert read() == want and t.committed() == [-1, 2]
    assert not t.fold(*stored, at_least=3) and t.fold(*stored, others={"names": "k string"})
    assert read() == want and t.committed() == [-2]
    assert sorted(r.k for r in t.read_part("names", "k string").collect()) == ["a", "a", "a", "b"]


def _line(day, clock, query, file_day):
    # Made-up log lines for the test, in the delivered 16-field layout.
    return (" ".join(["ad1", "10.0.0.1", "UA", "uid=1", "-", clock, "GET", "200", "1", "text/html",
                      "1.1.1.1", "80", "www.baidu.com", "5", "http://www.baidu.com/s?wd=" + query, day]),
            f"gdpi/dt={file_day}/hh=00/p.log")


def _land(spark, folder, name, rows):
    """Drop one Parquet file of log rows into the landing folder, as a delivery would."""
    os.makedirs(folder, exist_ok=True)
    table = pa.table({"file": [f for _, f in rows], "offset": pa.array(range(len(rows)), pa.int64()),
                      "line": [ln for ln, _ in rows]})
    pq.write_table(table, os.path.join(folder, name + ".parquet"))


@pytest.mark.parametrize("many", [2, 50])
def test_stream_restart_neither_loses_nor_double_counts(spark, tmp_dir, monkeypatch, many):
    monkeypatch.setattr(jobs, "MANY_BATCHES", many)  # epochs are folded between the runs, or not
    landing = os.path.join(tmp_dir, "landing")
    state = os.path.join(tmp_dir, "state")
    day1 = [_line("20240301", "10:00:00", "a", "20240301"), _line("20240301", "11:00:00", "b", "20240301")]
    day4 = [_line("20240304", "09:00:00", "a", "20240304"), _line("20240301", "00:10:00", "a", "20240304"),
            _line("bad", "00:00:00", "a", "20240304")]
    _land(spark, landing, "f1", day1)
    jobs.term_counts(spark, landing, state, max_files_per_trigger=1)
    _land(spark, landing, "f2", day4)
    got = jobs.term_counts(spark, landing, state, max_files_per_trigger=1)
    again = jobs.term_counts(spark, landing, state, max_files_per_trigger=1)
    all_rows = log_df(spark, [r[0] for r in day1 + day4])
    want = search_terms(parse_clicks(all_rows)).groupBy("engine", "date", "keyword").count()
    assert bag(got.collect()) == bag(want.collect()) == bag(again.collect())


def test_quarantine_stream_is_exactly_once(spark, tmp_dir):
    landing = os.path.join(tmp_dir, "landing")
    state = os.path.join(tmp_dir, "state")
    rows = [_line("20240301", "10:00:00", "a", "20240301"), ("short line", "gdpi/dt=20240301/hh=00/p.log"), ("", "x")]
    _land(spark, landing, "f1", rows)
    jobs.quarantine(spark, landing, state)
    _land(spark, landing, "f2", rows[:1])
    clicks, rejects = jobs.quarantine(spark, landing, state)
    assert clicks.count() == 2 and rejects.count() == 2
    batch_clicks, batch_rejects = split_clicks(spark.read.parquet(landing))
    assert clicks.count() + rejects.count() == batch_clicks.count() + batch_rejects.count()


def test_split_micro_batches_are_stored_not_cached(spark, tmp_dir):
    landing, seen = os.path.join(tmp_dir, "landing"), []
    _land(spark, landing, "f1", [("a line", "x")])

    def split(rows):
        seen.append((rows.storageLevel.useMemory, rows.inputFiles()))
        return {"all": rows}

    table = BatchTable(spark, f"{tmp_dir}/table")
    jobs.run_available(jobs.log_stream(spark, landing), table, "all", f"{tmp_dir}/checkpoint", mode="append", split=split)
    [(cached, files)] = seen
    assert not cached and files and not any(os.path.exists(f.removeprefix("file://")) for f in files)  # gone after the commit
    assert table.read_part("all", jobs.LOG_SCHEMA).count() == 1
