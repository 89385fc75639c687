"""Turn raw documents into token sequences for training a language model.

``STAGES`` lists the steps in order.  Each takes the session, the documents
that the step before it kept, and the folder of input tables.  All but the last
return documents with their own columns; the last returns their tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.llm import decontamination, pieces, pii, quality, simhash
from clickweave.session import delete_folder, scratch_path, temporary_tables
from clickweave.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.keep_one_per_group(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return decontamination.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put surrogates in place of personal data; ``n_chars`` follows the new text."""
    return pii.pseudonymise(docs, pii.surrogate_key(spark)).select(
        *(F.length("text").cast(docs.schema[c].dataType).alias(c) if c == "n_chars" else c for c in docs.columns))


def split_into_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document that is left."""
    return pieces.tokenize(docs)


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("personal data", replace_personal_data),
    ("sentencepiece", split_into_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``; what each keeps is written before the next reads it.

    Tables that no later stage reads are deleted on the way.  The last stage
    is not run yet; its input stays in the checkpoint folder.
    """
    docs, previous = read_table(spark, data_dir, "documents"), None
    for name, stage in STAGES[:-1]:
        path = scratch_path(spark, name.replace(" ", "-"))
        with temporary_tables(spark):
            stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.schema(docs.schema).parquet(path)
        if previous:
            delete_folder(spark, previous)
        previous = path
    return STAGES[-1][1](spark, docs, data_dir)
