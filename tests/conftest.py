import collections
import datetime
import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[4]")
               .appName("clickweave-tests")
               .config("spark.sql.shuffle.partitions", "4")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="clickweave-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture()
def tmp_dir():
    return tempfile.mkdtemp(prefix="clickweave-test-")


def norm(v):
    if isinstance(v, float):
        return round(v, 6) if v == v else "nan"
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if hasattr(v, "as_tuple"):
        return str(v)
    return v


def bag(rows):
    """Rows as a multiset of normalised tuples."""
    return collections.Counter(tuple(norm(x) for x in r) for r in rows)


def log_df(spark, lines, file="gdpi/dt=20240301/hh=00/a.log"):
    """A tiny log table built from literal lines."""
    rows, off = [], 0
    for ln in lines:
        rows.append((file, off, ln))
        off += len(ln.encode("utf-8")) + 1
    return spark.createDataFrame(rows, "file string, offset bigint, line string")
