"""Turn a table of documents into packed training sequences.

Each stage takes what the stage before it kept, and its result is written as
Parquet before the next one starts, so a lost executor or a restart never goes
back more than one stage.  All stages but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hydrolens.llm import mixing, packing, secrets, simhash, toxicity
from hydrolens.session import saved


def reject_toxic(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Drop documents whose toxicity score reaches the threshold; ``labels`` teach the terms."""
    return toxicity.without_toxic(docs, spark.read.parquet(f"{source}/labels.parquet").select("doc_id", "toxic"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.without_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Keep all documents and replace credentials in their texts by the name of their kind."""
    return secrets.without_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Repeat and thin documents until each source has its share of words."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Tokenize the documents and give each piece its place in a training sequence."""
    return packing.packed_sequences(docs)


STAGES = [
    ("toxicity", reject_toxic),
    ("near duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source: str) -> DataFrame:
    """All stages over the ``documents`` table in the folder ``source``."""
    docs = spark.read.parquet(f"{source}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, source), name.replace(" ", "-"))
    return docs
