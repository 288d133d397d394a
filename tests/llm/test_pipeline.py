"""The whole corpus pipeline on made-up documents with a known fate."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.rows import prose

INSULT = "grumblefoot"
DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def write_corpus(spark, folder):
    """(good, copies, toxic, poor): the ids of each kind of document in the tables written to `folder`."""
    rng = random.Random(8)
    texts, labels = {}, []
    good, toxic, poor = range(0, 160), range(160, 240), range(240, 280)
    for i in [*good, *toxic]:
        words = prose(i, 150).split()
        if i in toxic:
            words[rng.randrange(len(words))] = f"{INSULT} {INSULT}"
        texts[i] = " ".join(words)
    for i in poor:
        texts[i] = " ".join(prose(i, 10).split() * 30)
    # An exact copy, a copy with another last word, and a third that only resembles the second.
    copies = {300: texts[0], 301: texts[1] + " more", 302: texts[1] + " and more"}
    labels = [(i, int(i not in poor), int(i in toxic)) for i in texts if i % 2 == 0]
    rows = [(i, t, "en", "ab"[i % 2], len(t)) for i, t in (texts | copies).items()]
    rows += [(400, None, None, None, None), (401, "", "en", "a", 0), rows[5], rows[5]]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return set(good), set(copies), set(toxic), set(poor)


def test_each_stage_takes_out_its_own_documents(spark, scratch_dir):
    good, copies, toxic, poor = write_corpus(spark, scratch_dir)
    docs = spark.read.parquet(f"{scratch_dir}/documents.parquet")
    columns, left = docs.columns, {}
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES[:3]):
        stage(spark, docs, scratch_dir).write.parquet(f"{scratch_dir}/{i}")
        docs = spark.read.parquet(f"{scratch_dir}/{i}")
        assert docs.columns == columns
        left[name] = [r.doc_id for r in docs.select("doc_id").collect()]
    assert not toxic & set(left["toxicity"]) and good | copies <= set(left["toxicity"])
    assert not poor & set(left["quality rules"]) and good | copies <= set(left["quality rules"])
    assert sorted(left["near duplicates"]) == sorted(good)

    packed = corpus_pipeline.run(spark, scratch_dir).collect()
    assert packed and {r.doc_id for r in packed} <= good


def test_quality_limits_of_the_pipeline_know_every_labelled_text(spark, scratch_dir):
    # Made-up texts: 50 of 30,000 are long and compress unusually well, yet are labelled good.
    word = lambda i: F.repeat(F.when(i % 2 == 0, "a").otherwise("b"), (i / 2 + 1).cast("int"))
    long = F.rpad(F.array_join(F.transform(F.sequence(F.lit(1), F.lit(50)), word), " "), 1024, "a")
    docs = spark.range(30_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 600 == 0, long).otherwise(F.lit("short")).alias("text"))
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    docs.select("doc_id", F.lit(1).alias("quality")).write.parquet(f"{scratch_dir}/labels.parquet")
    assert corpus_pipeline.of_quality(spark, docs, scratch_dir).count() == 50
