"""From raw documents to packed training sequences.

Each stage takes (spark, docs, sf_dir) and returns what the next one reads.
All but the last return the columns of `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chirpwork.llm import queries
from chirpwork.llm.mixture import mix_sources
from chirpwork.llm.near_duplicates import drop_near_duplicates
from chirpwork.llm.packing import pack_documents
from chirpwork.llm.quality_bands import keep_quality
from chirpwork.llm.toxicity import drop_toxic
from chirpwork.sources.sinks import new_state_dir


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the classifier chain finds toxic."""
    return drop_toxic(docs, queries.toxicity_chain(spark, sf_dir))


def of_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out short, repetitive and random texts."""
    return keep_quality(docs, queries.quality_limits(spark, sf_dir))


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and leave out documents so that sources reach their target shares."""
    return mix_sources(docs).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and place them in sequences."""
    return pack_documents(docs, queries.word_tokenizer())


STAGES = [
    ("toxicity", without_toxic),
    ("quality rules", of_quality),
    ("near duplicates", one_of_each),
    ("source mix", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; each result is stored before the next stage reads it."""
    docs = queries.documents(spark, sf_dir)
    folder = new_state_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{i}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
