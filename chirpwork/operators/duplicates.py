"""Near-duplicate texts: MinHash bands find candidates, full shingle sets confirm them.

Texts are cleaned and lower-cased, and exact copies collapsed.  Each distinct
text gets a MinHash signature over its word shingles, cut into bands; texts
that share a band value meet in a bucket and are compared there.  A large
bucket is cut by one more hash of the signature, which similar texts mostly
share, and what is still large at random, with some texts that all parts
compare.  So the work grows with the texts, also when one text is posted in
very many small variations.  A task returns one connection per text and not
its pairs; connected components close the connections into groups.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chirpwork.functions.common import ship_with_tasks
from chirpwork.functions.text import clean_text
from chirpwork.operators.graph import connected_components
from chirpwork.operators.layout import spread_for_cpu
from chirpwork.operators.text import small_side
from chirpwork.sources.sinks import reliable_checkpoint, stored

#: Texts, and shingles of their texts, in a part of a bucket.
PART_TEXTS = 500
PART_SHINGLES = 2_000_000

#: Texts that all parts of a large bucket compare with theirs, about.
SHARED_TEXTS = 25

#: Buckets of several texts that each task may look up, at most; of more, all band values are shuffled.
SHARED_BUCKETS = 5_000_000


def text_keys(posts: DataFrame) -> DataFrame:
    """Distinct cleaned, lower-cased, non-empty texts with their number of rows."""
    keyed = posts.filter(F.col("text").isNotNull()).select(F.lower(clean_text("text")).alias("text_key"))
    keyed = keyed.filter(F.col("text_key") != F.lit(""))
    return keyed.groupBy("text_key").agg(F.count(F.lit(1)).alias("posts"))


def shingles(text_key: F.Column, size: int) -> F.Column:
    """Word shingles of `size` words; a shorter text is its own single shingle."""
    words = F.split(text_key, " ")
    n = F.size(words)
    grams = F.transform(
        F.sequence(F.lit(0), F.greatest(n - F.lit(size), F.lit(0))),
        lambda i: F.array_join(F.slice(words, i + 1, size), " "),
    )
    return F.when(n >= F.lit(size), grams).otherwise(F.array(text_key))


def band_values(texts: DataFrame, bands: int, rows_per_band: int) -> DataFrame:
    """(node, size, bucket, finer): the number of shingles of each text, and one row per band with one hash of the next band.

    `texts` has (node, grams), the hashes of its shingles.  Each is mixed anew for
    every place of the signature, which holds the least value of each place.
    """
    draw = np.random.default_rng(0)
    starts, factors = (draw.integers(1, 2**63, bands * rows_per_band, np.uint64) * np.uint64(2) + np.uint64(1) for _ in range(2))

    def banded(batches):
        for batch in batches:
            grams = batch.column("grams")
            if not len(grams):
                continue
            sizes = grams.value_lengths().to_numpy().astype(np.int64)
            hashes, first = grams.flatten().to_numpy().view(np.uint64), np.cumsum(sizes) - sizes
            least = []
            for start, factor in zip(starts, factors):
                mixed = (hashes ^ start) * factor
                least.append(np.minimum.reduceat((mixed ^ mixed >> np.uint64(32)) * factor, first))
            for b in range(bands):
                bucket = np.full(len(sizes), starts[b])
                for value in least[b * rows_per_band : (b + 1) * rows_per_band]:
                    bucket = (bucket ^ value) * factors[0]
                    bucket ^= bucket >> np.uint64(32)
                finer = least[(b + 1) * rows_per_band % len(least)]
                columns = [batch.column("node"), pa.array(sizes), pa.array(bucket.view(np.int64)), pa.array(finer.view(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, ["node", "size", "bucket", "finer"])

    return texts.select("node", "grams").mapInArrow(banded, "node long, size long, bucket long, finer long")


def _shared_bands(texts: DataFrame, bands: int, rows_per_band: int) -> DataFrame:
    """The `band_values` in buckets of several texts.

    Most texts share none, so buckets are counted first, by their values alone.
    """
    banded = band_values(texts, bands, rows_per_band)
    shared = stored(banded.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("bucket"))
    return banded.join(small_side(shared, SHARED_BUCKETS), "bucket", "left_semi").select(banded.columns)


def _parts() -> F.Column:
    return F.ceil(F.greatest(F.col("n") / PART_TEXTS, F.col("total") / PART_SHINGLES))


def _comparisons(banded: DataFrame) -> DataFrame:
    """(node, bucket, part): the tasks in which each text is compared with others.

    Of several buckets with the same texts, one is kept.
    """
    count = [F.count(F.lit(1)).alias("n"), F.sum("size").alias("total")]
    shared = (
        banded.groupBy("bucket")
        .agg(*count, F.bit_xor(F.xxhash64("node")).alias("members"))
        .filter(F.col("n") > 1)
        .groupBy("n", "total", "members")
        .agg(F.min("bucket").alias("bucket"))
        .select("bucket", (_parts() > 1).alias("large"))
    )
    met = banded.join(shared, "bucket")
    small = met.filter(~F.col("large")).select("node", "bucket", F.lit(0).cast("long").alias("part"))
    finer = met.filter("large").select("node", "size", F.xxhash64("bucket", "finer").alias("bucket"))
    cut = finer.groupBy("bucket").agg(*count).filter(F.col("n") > 1).select("bucket", "n", _parts().alias("parts"))
    draw = F.xxhash64("node", "bucket")
    everywhere = F.pmod(draw, F.col("n")) < SHARED_TEXTS
    own = F.pmod(F.shiftrightunsigned(draw, 20), F.col("parts"))
    places = F.when(everywhere, F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).otherwise(F.array(own))
    return small.unionByName(finer.join(cut, "bucket").select("node", "bucket", F.explode(places).alias("part")))


def connect_similar(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """For each set, the first set that it is connected to by pairs with at least this Jaccard similarity."""
    sizes = np.array([len(s) for s in sets])
    order = np.argsort(np.concatenate(sets), kind="stable")
    values, owners = np.concatenate(sets)[order], np.repeat(np.arange(len(sets)), sizes)[order]
    same = np.diff(values) == 0
    shared = np.append(same, False) | np.insert(same, 0, False)
    values, owners = values[shared], owners[shared]
    common = np.zeros((len(sets), len(sets)), np.int32)
    for holders in np.split(owners, np.flatnonzero(np.diff(values)) + 1):
        common[np.ix_(holders, holders)] += 1
    np.fill_diagonal(common, sizes)
    similar = common >= threshold * (np.add.outer(sizes, sizes) - common) - 1e-9
    first = np.arange(len(sets))
    while True:
        reached = np.where(similar, first, len(sets)).min(axis=1)
        if (reached == first).all():
            return first
        first = reached


def near_duplicate_groups(
    posts: DataFrame,
    shingle_words: int = 5,
    bands: int = 16,
    rows_per_band: int = 4,
    threshold: float = 0.8,
) -> DataFrame:
    """Groups of two or more different texts that are nearly the same.

    Two texts are linked if their sets of word shingles have a Jaccard
    similarity of at least `threshold`; a group holds texts connected by links.
    With the default bands, a pair at 0.8 is compared with probability 0.9998
    as long as its buckets hold up to `PART_TEXTS` texts.  Larger ones may miss
    a few pairs, which other texts of their group then mostly connect.

    One row per text of such a group: the group's smallest text as
    `group_key`, the text, its rows, and the group's number of texts.
    """

    def compare(table: pa.Table) -> pa.Table:
        nodes = table.column("node").to_numpy()
        first = connect_similar([np.asarray(g, np.int64) for g in table.column("grams").to_pylist()], threshold)
        linked = first != np.arange(len(nodes))
        return pa.table({"a": nodes[linked], "b": nodes[first[linked]]})

    keyed = spread_for_cpu(text_keys(posts))
    hashes = F.array_distinct(F.transform(shingles(F.col("text_key"), shingle_words), lambda s: F.xxhash64(s)))
    texts = stored(keyed.select(F.xxhash64("text_key").alias("node"), "text_key", "posts", hashes.alias("grams")))
    banded = stored(_shared_bands(texts, bands, rows_per_band))
    tasks = _comparisons(banded).join(texts.select("node", "grams"), "node").groupBy("bucket", "part")
    links = reliable_checkpoint(tasks.applyInArrow(compare, "a bigint, b bigint"))
    groups = connected_components(links).select(F.col("name").alias("node"), "component", F.col("size").alias("group_texts"))
    members = reliable_checkpoint(groups.join(texts.select("node", "text_key", "posts"), "node"))
    keys = members.groupBy("component").agg(F.min("text_key").alias("group_key"))
    return members.join(keys, "component").select("group_key", "text_key", "posts", "group_texts")


ship_with_tasks(__name__)
