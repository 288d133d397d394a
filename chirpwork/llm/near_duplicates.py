"""Near-duplicate documents: MinHash bands find pairs, full n-gram sets confirm them."""

from __future__ import annotations

from math import ceil, log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chirpwork.functions.common import ship_with_tasks
from chirpwork.llm.frames import few_rows, lookup_side
from chirpwork.llm.shingles import Shingler, mixed, powers
from chirpwork.operators.graph import connected_components
from chirpwork.sources.sinks import reliable_checkpoint

#: Texts, and n-grams of their texts, in a part of a bucket; two parts are compared in one task's memory.
PART_TEXTS = 500
PART_GRAMS = 4_000_000

#: N-grams whose texts are compared in one step.
STEP_GRAMS = 4096


def band_layout(similarity: float, recall: float, max_hashes: int = 128) -> tuple[int, int]:
    """(bands, rows): the most rows per band with which pairs at `similarity` still reach `recall`.

    A pair at similarity s shares a band of r hashes with probability s ** r,
    and at least one of b bands with 1 - (1 - s ** r) ** b.  More rows mean
    fewer pairs that must be refused later.
    """
    for rows in range(max_hashes, 0, -1):
        shares = similarity**rows
        bands = 1 if shares == 1 else ceil(log1p(-recall) / log1p(-shares))
        if bands * rows <= max_hashes:
            return bands, rows
    raise ValueError(f"no layout of {max_hashes} hashes reaches recall {recall} at similarity {similarity}")


def band_hashes(grams: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One 64-bit hash per band of a text's MinHash signature."""
    factors = powers(0xD1342543DE82EF95, bands * rows + 1)[1:, None]
    least = np.full(bands * rows, 2**64 - 1, np.uint64)
    for start in range(0, len(grams), 4096):
        np.minimum(least, mixed(grams[start : start + 4096] * factors).min(axis=1), out=least)
    weights = powers(0x9FB21C651E98DF25, rows + 1)[1:]
    with_band = (least.reshape(bands, rows) * weights).sum(axis=1) + np.arange(bands, dtype=np.uint64)
    return mixed(with_band).view(np.int64)


def _keyed(docs: DataFrame) -> DataFrame:
    """Each row with a hash of its text and one of its id and text."""
    return docs.select(
        "doc_id",
        F.coalesce("text", F.lit("")).alias("text"),
    ).select("doc_id", "text", F.xxhash64("text").alias("node"), F.xxhash64("doc_id", "text").alias("row"))


def _signatures(docs: DataFrame, words: int, bands: int, rows: int) -> DataFrame:
    """(doc_id, node, row, size, buckets) of every document; `size` is its number of n-grams."""

    def sign(batches):
        shingler = Shingler(words)
        for batch in few_rows(batches):
            grams = [shingler.hashes(t) for t in batch.column(1).to_pylist()]
            found = [band_hashes(g, bands, rows) for g in grams]
            if found:
                sizes = pa.array([len(g) for g in grams], pa.int64())
                lists = pa.ListArray.from_arrays(
                    pa.array(np.arange(len(found) + 1) * bands, pa.int32()), pa.array(np.concatenate(found))
                )
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).cast(pa.int64()), batch.column(2), batch.column(3), sizes, lists],
                    ["doc_id", "node", "row", "size", "buckets"],
                )

    return _keyed(docs).mapInArrow(sign, "doc_id long, node long, row long, size long, buckets array<long>")


def _shared_buckets(texts: DataFrame) -> DataFrame:
    """(node, buckets): the buckets in which each text meets others, in order, with their number of parts.

    Of several buckets with the same texts, one is kept.
    """
    placed = texts.select("node", "size", F.explode("buckets").alias("bucket"))
    shared = placed.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("size").alias("grams"),
        F.min("node").alias("least"),
        F.bit_xor(F.xxhash64("node")).alias("members"),
    )
    parts = F.ceil(F.greatest(F.col("n") / PART_TEXTS, F.col("grams") / PART_GRAMS))
    kept = (
        shared.filter("n > 1")
        .groupBy("n", "grams", "least", "members")
        .agg(F.min("bucket").alias("bucket"))
        .select("bucket", parts.alias("parts"))
    )
    met = placed.join(lookup_side(kept), "bucket").select("node", F.struct("bucket", "parts").alias("bucket"))
    return met.groupBy("node").agg(F.sort_array(F.collect_list("bucket")).alias("buckets"))


def _gram_sets(docs: DataFrame, texts: DataFrame, words: int) -> DataFrame:
    """(node, grams): all distinct n-grams of each text in `texts`, as 32-bit hashes."""

    def collect(batches):
        shingler = Shingler(words)
        for batch in few_rows(batches):
            found = [np.unique(shingler.hashes(t).astype(np.uint32)).view(np.int32) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found, pa.list_(pa.int32()))], ["node", "grams"]
            )

    chosen = _keyed(docs).join(lookup_side(texts.select("row")), "row", "left_semi").select("node", "text")
    return chosen.mapInArrow(collect, "node long, grams array<int>").dropDuplicates(["node"])


def common_values(owners: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """How many values each two of `n` sets share; `values[i]` belongs to set `owners[i]`.

    The counts are float64, so that a limit for them can be compared without loss.
    """
    _, column, times = np.unique(values, return_inverse=True, return_counts=True)
    repeated = times > 1
    chosen = repeated[column]
    owners, column = owners[chosen], (np.cumsum(repeated) - 1)[column[chosen]]
    order = np.argsort(column)
    owners, column = owners[order], column[order]
    common = np.zeros((n, n))
    total = int(repeated.sum())
    for start in range(0, total, STEP_GRAMS):
        first, last = np.searchsorted(column, [start, start + STEP_GRAMS])
        holds = np.zeros((n, min(STEP_GRAMS, total - start)), np.float32)
        holds[owners[first:last], column[first:last] - start] = 1
        common += holds @ holds.T
    return common


def _lists(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(owners, values, lengths) of a column of lists."""
    lists = column.combine_chunks()
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
    return np.repeat(np.arange(len(lengths)), lengths), lists.flatten().to_numpy(zero_copy_only=False), lengths


def _matches(placed: DataFrame, similarity: float) -> DataFrame:
    """(node, root, partners) per task: what the comparison of all texts of two parts of a bucket found.

    A pair of texts counts in the first bucket that both are in.  `partners` has
    the documents whose texts match the node's, and `root` is a text to which
    the node is connected by matches.
    """

    def compare(table: pa.Table) -> pa.Table:
        nodes, copies, own = (table.column(c).to_numpy() for c in ("node", "copies", "part"))
        bucket, low, high = (table.column(c)[0].as_py() for c in ("bucket", "low", "high"))
        n = len(nodes)
        owners, grams, sizes = _lists(table.column("grams"))
        common = common_values(owners, grams, n)
        # Rounding must not refuse a pair that lies exactly at the limit.
        match = common * (1 + similarity) >= similarity * np.add.outer(sizes, sizes) - 1e-6
        owners, buckets, _ = _lists(table.column("shared"))
        earlier = buckets < bucket
        match &= common_values(owners[earlier], buckets[earlier], n) == 0
        if low != high:
            match &= own[:, None] != own
        np.fill_diagonal(match, False)
        root = np.arange(n)
        while True:
            reached = np.minimum(root, np.where(match, root, n).min(axis=1))
            if (reached == root).all():
                break
            root = reached
        some = match.any(axis=1)
        found = [nodes[some], nodes[root[some]], (match @ copies)[some]]
        return pa.table([pa.array(c, pa.int64()) for c in found], ["node", "root", "partners"])

    def places(b):
        part = F.pmod(F.xxhash64("node"), b["parts"])
        return F.transform(
            F.sequence(F.lit(0).cast("long"), b["parts"] - 1),
            lambda other: F.struct(
                b["bucket"].alias("bucket"),
                F.least(part, other).alias("low"),
                F.greatest(part, other).alias("high"),
                part.alias("part"),
            ),
        )

    spots = F.explode(F.flatten(F.transform("buckets", places))).alias("spot")
    spread = placed.select("node", "copies", "grams", F.col("buckets.bucket").alias("shared"), spots)
    tasks = spread.select("node", "copies", "grams", "shared", "spot.*").groupBy("bucket", "low", "high")
    return tasks.applyInArrow(compare, "node long, root long, partners long")


def similar_texts(docs: DataFrame, similarity: float = 0.8, words: int = 5, recall: float = 0.999):
    """(texts, matches) of a corpus.

    `texts` has a row per distinct text: node, its number of copies, the id and
    row hash of its first document.  `matches` has (node, root, partners), once
    or more per text whose n-gram set reaches the similarity with another's: a
    text connected to it, and a number of similar documents.  The numbers of
    all its rows add up to all documents with a similar text.

    Every two texts that share a band are compared, in tasks that hold two
    parts of a bucket.  Only sums and one connection per text leave a task, so
    the result grows with the texts and not with their pairs.
    """
    bands, rows = band_layout(similarity, recall)
    signed = reliable_checkpoint(_signatures(docs, words, bands, rows))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")).alias("first")
    texts = reliable_checkpoint(
        signed.groupBy("node").agg(F.count(F.lit(1)).alias("copies"), first).select(
            "node", "copies", F.col("first.doc_id").alias("doc_id"), F.col("first.row").alias("row")
        )
    )
    once = signed.join(texts.select("row"), "row", "left_semi").select("node", "size", "buckets")
    shared = reliable_checkpoint(_shared_buckets(once.dropDuplicates(["node"])))
    met = texts.join(shared, "node")
    placed = met.select("node", "copies", "buckets").join(_gram_sets(docs, met, words), "node")
    return texts, reliable_checkpoint(_matches(placed, similarity))


def _classes(texts: DataFrame, matches: DataFrame) -> DataFrame:
    """(node, class_id, leads) of texts with matches; each class has one leading text, with its smallest id."""
    links = matches.select(F.col("node").alias("a"), F.col("root").alias("b"))
    groups = connected_components(links).select(F.col("name").alias("node"), "component")
    named = reliable_checkpoint(groups.join(texts.select("node", "doc_id"), "node"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "node")).alias("first")
    leaders = named.groupBy("component").agg(first)
    return named.join(leaders, "component").select(
        "node", F.col("first.doc_id").alias("class_id"), (F.col("node") == F.col("first.node")).alias("leads")
    )


def near_duplicate_classes(docs: DataFrame, similarity: float = 0.8, words: int = 5, recall: float = 0.999) -> DataFrame:
    """Class and number of links of every document in `docs` (doc_id, text).

    Two documents are linked if their sets of word n-grams have a Jaccard
    similarity of at least `similarity`.  Texts that share a MinHash band are
    candidates; the sets themselves decide.  A class holds documents that are
    connected by links.  Copies of a text are found by its hash and never
    compared with each other.

    Returns doc_id, class_id (the smallest document id of the class) and n_links:
    the copies of the document, and all documents with a similar text that share
    a band with it, which pairs at the similarity do with probability `recall`.

    A NULL text counts as empty.  All texts without words are alike, and a text
    with fewer words than an n-gram has is one n-gram.  Repeated rows count as
    copies.  An empty table gives no rows.
    """
    texts, matches = similar_texts(docs, similarity, words, recall)
    partners = matches.groupBy("node").agg(F.sum("partners").alias("partners"))
    told = (
        texts.join(_classes(texts, matches), "node", "left")
        .join(partners, "node", "left")
        .select(
            "node",
            F.coalesce("class_id", "doc_id").alias("class_id"),
            (F.col("copies") - 1 + F.coalesce("partners", F.lit(0))).alias("n_links"),
        )
    )
    return _keyed(docs).select("doc_id", "node").join(told, "node").select("doc_id", "class_id", "n_links")


def drop_near_duplicates(docs: DataFrame, similarity: float = 0.8, words: int = 5, recall: float = 0.999) -> DataFrame:
    """`docs` with one document of each near-duplicate class: the one with the smallest id.

    All columns are kept.  See `near_duplicate_classes` for the odd cases.
    """
    texts, matches = similar_texts(docs, similarity, words, recall)
    followers = _classes(texts, matches).filter("not leads")
    keep = texts.join(followers, "node", "left_anti").select("row")
    rows = docs.select(F.struct("*").alias("doc"), F.xxhash64("doc_id", F.coalesce("text", F.lit(""))).alias("row"))
    return rows.join(keep, "row", "left_semi").dropDuplicates(["row"]).select("doc.*")


ship_with_tasks(__name__)
