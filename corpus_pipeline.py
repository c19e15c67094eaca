"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that its predecessor kept and returns those that go on, with
the same columns; the last returns the layout of the training sequences. ``run`` stores
every stage's result before the next one reads it. Given the folder of a run that stopped, it goes
on after the last stored stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from podium.llm.line_dedup import drop_boilerplate
from podium.llm.mixing import mix_documents
from podium.llm.near_duplicates import keep_first_of_groups
from podium.llm.packing import pack_documents
from podium.llm.quality_rules import keep_good_documents
from podium.session import run_dir
from podium.sources.lakehouse import read_written
from podium.sources.tables import read_table


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return keep_good_documents(docs)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that their source repeats on many of its pages."""
    return drop_boilerplate(docs).select(*docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_first_of_groups(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document stands in the training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", keep_quality),
    ("line dedup", remove_boilerplate),
    ("near-duplicate removal", remove_near_duplicates),
    ("source mixing", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Apply all stages to the stored documents.

    Results go to ``folder``, or to a new one if none is given; stages whose results are there already are skipped.
    """
    docs = read_table(spark, sf_dir, "documents")
    folder = folder or run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stored = read_written(spark, path)
        if stored is None:
            stage(spark, docs, sf_dir).write.mode("overwrite").parquet(path)
            stored = spark.read.parquet(path)
        docs = stored
    return docs
