"""A persistent table built from committed batches, for incremental and streaming jobs.

Each run (or micro-batch) writes its rows under ``batches/b=<id>/<part>``
and then a commit marker under ``_commits/<id>``.  Readers only see
batches that have a marker, so a run that stops half-way leaves nothing
visible and can simply be repeated: re-writing a batch id overwrites its
uncommitted files.  Rows of all committed batches are merged on read
(sum, min or latest per key).  A batch can also take the place of earlier
ones: its marker names them, and from then on nobody reads them.

This is append-and-merge storage in plain Parquet, so it runs on any
file system Spark can write, without extra table-format libraries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MERGES = ("sum", "min", "latest")
#: Jobs that run for long fold their batches when there are this many.
MANY_BATCHES = 50


class BatchTable:
    """Committed batches of one or more named parts under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _batch_dir(self, batch: int, part: str) -> str:
        return f"{self.path}/batches/b={batch:012d}/{part}"

    def _markers(self) -> list[tuple[int, list[int]]]:
        """Each committed batch with those it replaces (a small driver-side list)."""
        try:
            marks = self.spark.read.option("recursiveFileLookup", "true").schema("batch bigint, replaces array<bigint>") \
                .json(f"{self.path}/_commits")
            rows = marks.where("batch IS NOT NULL").collect()
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        return [(r["batch"], r["replaces"] or []) for r in rows]

    def committed(self) -> list[int]:
        """Ids of the committed batches that count, ascending."""
        marks = self._markers()
        return sorted({batch for batch, _ in marks} - {old for _, replaced in marks for old in replaced})

    def next_batch(self) -> int:
        return max((batch for batch, _ in self._markers()), default=-1) + 1

    def write_part(self, batch: int, part: str, df: DataFrame) -> DataFrame:
        """Write a part of a batch that is not committed yet, and read it back."""
        path = self._batch_dir(batch, part)
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def commit(self, batch: int, parts: dict[str, DataFrame], replaces: Sequence[int] = ()) -> None:
        """Write every part of ``batch``, then its commit marker; from then on ``replaces`` are no longer read."""
        for name, df in parts.items():
            df.write.mode("overwrite").parquet(self._batch_dir(batch, name))
        marker = self.spark.createDataFrame([(batch, list(replaces))], "batch bigint, replaces array<bigint>")
        marker.coalesce(1).write.mode("overwrite").json(f"{self.path}/_commits/{batch:012d}")

    def read_part(self, part: str, schema: str, batches: Sequence[int] | None = None) -> DataFrame:
        """Rows of ``part`` from committed batches, with the batch id as ``_batch``."""
        ids = self.committed() if batches is None else list(batches)
        paths = [self._batch_dir(b, part) for b in ids]
        if not paths:
            return self.spark.createDataFrame([], schema).withColumn("_batch", F.lit(None).cast("bigint"))
        batch = F.regexp_extract(F.col("_metadata.file_path"), r"/b=(-?[0-9]+)/", 1).cast("bigint")
        return self.spark.read.schema(schema).parquet(*paths).withColumn("_batch", batch)

    def read_merged(self, part: str, schema: str, keys: Sequence[str], value: str, merge: str = "sum",
                    batches: Sequence[int] | None = None) -> DataFrame:
        """One row per key with ``value`` merged over committed batches."""
        if merge not in MERGES:
            raise ValueError(f"merge must be one of {MERGES}")
        rows = self.read_part(part, schema, batches)
        if merge == "sum":
            agg = F.sum(value).cast(rows.schema[value].dataType).alias(value)
        elif merge == "min":
            agg = F.min(value).alias(value)
        else:
            agg = F.max_by(value, "_batch").alias(value)
        return rows.groupBy(*keys).agg(agg)

    def fold(self, part: str, schema: str, keys: Sequence[str], value: str, merge: str = "sum",
             others: Mapping[str, str] | None = None, at_least: int = 2) -> bool:
        """Put the committed batches into one if there are ``at_least`` so many, so that reads stay fast after many runs.

        ``part`` is merged as in :meth:`read_merged`; ``others`` (names and
        schemas) keep all their rows.  The new batch has a negative id: it
        counts as the oldest one, and no later run or stream epoch takes its
        place.  Returns whether batches were folded.
        """
        ids = self.committed()
        if len(ids) < at_least:
            return False
        kept = {name: self.read_part(name, of, ids).drop("_batch") for name, of in (others or {}).items()}
        oldest = min(0, *(batch for batch, _ in self._markers()))
        self.commit(oldest - 1, {part: self.read_merged(part, schema, keys, value, merge, ids), **kept}, replaces=ids)
        return True
