"""From raw documents to packed training sequences, in five stages.

Each stage takes what the one before it kept and is written before the next
one starts, so a run that loses executors repeats one stage at most:

1. toxicity: documents with toxic texts go, disguised spelling included;
2. near duplicates: one document of each group stays;
3. benchmark: documents that hold benchmark items go;
4. secrets: the texts stay, with their secrets masked;
5. packing: the place of every piece of every document in training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from medalytics.llm import decontamination, near_duplicates, packing, secret_scan, toxicity
from medalytics.session import new_run_dir
from medalytics.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose text is not toxic, as learned from the stored labels."""
    return toxicity.drop_toxic(docs, toxicity.fit_toxicity(docs, read_table(spark, data_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without items of the stored benchmark."""
    blocks = decontamination.prepare_items(docs, read_table(spark, data_dir, "benchmark"))
    return decontamination.drop_contaminated(docs, blocks)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with their secrets masked."""
    return secret_scan.mask_secrets(docs, secret_scan.fit_ratio(docs))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The sequence and offset of every piece of every document."""
    return packing.pack(packing.cut_documents(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; returns the packed pieces."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = new_run_dir(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
