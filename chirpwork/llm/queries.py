"""Ready-made corpus jobs `f(spark, data_dir)` over a folder with documents.parquet and the other tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpwork.llm import mixture, near_duplicates, packing, page_text, quality_bands, shards, text_frames, toxicity, web_archives
from chirpwork.sources.sinks import new_state_dir

#: The labelled columns, in the order of the chain: low quality, then toxicity.
CATEGORIES = ["low_quality", "toxic"]

#: Bytes of text in a shard, at most.
SHARD_BYTES = 1 << 26

WORD_TOKENIZER = "word_bpe_49k.json"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def word_tokenizer() -> str:
    """The word tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)


def toxicity_chain(spark: SparkSession, data_dir: str) -> list[toxicity.LinearModel]:
    """The chain fitted on the folder's labelled documents."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    marked = labels.select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")
    return toxicity.train_toxicity(documents(spark, data_dir), marked, CATEGORIES)


def quality_limits(spark: SparkSession, data_dir: str) -> quality_bands.Limits:
    """Compression limits fitted on the folder's good documents."""
    return quality_bands.fit_limits(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet"))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_text.extract_main_text(spark.read.parquet(f"{data_dir}/pages.parquet"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document."""
    placed = shards.assign_shards(documents(spark, data_dir), SHARD_BYTES)
    return placed.select("doc_id", "shard", "shard_bytes")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality_bands.assess_quality(documents(spark, data_dir), quality_limits(spark, data_dir))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    return toxicity.score_toxicity(documents(spark, data_dir), toxicity_chain(spark, data_dir), CATEGORIES)


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    return near_duplicates.near_duplicate_classes(documents(spark, data_dir))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return mixture.mix_sources(documents(spark, data_dir))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each piece with a checksum of its token ids in place of the ids."""
    pieces = packing.pack_documents(documents(spark, data_dir), word_tokenizer())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all pages as WARC files, and read from these what kind of record each page has."""
    path = new_state_dir(spark, "archives")
    web_archives.write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), path)
    pages = web_archives.reassemble(web_archives.read_records(spark, path))
    refers_to = web_archives.page_of("refers_to").alias("refers_to")
    page_id = web_archives.page_of("record_id").alias("page_id")
    return pages.select(page_id, "payload_bytes", "payload_digest", "record_type", refers_to, "complete")


def middle_filling_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's form for fill-in-the-middle training, with digests of the new and the restored text."""
    return text_frames.text_digests(text_frames.fill_in_middle(documents(spark, data_dir)))
