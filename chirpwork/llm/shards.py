"""Sharding by extendible hashing: only shards over the byte limit are split further."""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chirpwork.llm.frames import lookup_side
from chirpwork.sources.sinks import reliable_checkpoint

#: Bits of the row hash that can tell shards apart.
HASH_BITS = 60

#: Bits by which oversized shards are looked into at a time, after the first look.
MORE_BITS = 6


def row_hash() -> Column:
    """60 hash bits of a row's id and text."""
    return F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - HASH_BITS)


def _prefix(column: str, bits: int) -> Column:
    return F.shiftright(column, HASH_BITS - bits) if bits else F.lit(0).cast("long")


def shard_directory(sizes: DataFrame, limit: int) -> DataFrame:
    """The shards (depth, prefix, bytes) for rows given as (hash, bytes).

    All rows start in one shard.  A shard over the limit splits on its next
    hash bit, and so on.  One pass sums bytes by many bits at once; the sums of
    all shorter prefixes follow from these few numbers, and a shard is the
    shortest prefix that fits.  Only rows of prefixes that are still too large
    are looked at again.  Rows with one and the same hash cannot be split and
    share a shard, whatever its size.
    """
    total = sizes.agg(F.sum("bytes")).first()[0] or 0
    base, deep = 0, min(HASH_BITS, max(1, ceil(log2(max(1.0, total / limit))) + 2))
    open_rows, found = sizes, None
    while True:
        cells = open_rows.groupBy(_prefix("hash", deep).alias("cell")).agg(
            F.sum("bytes").alias("bytes"), F.min("hash").alias("low"), F.max("hash").alias("high")
        )
        depths = F.explode(F.sequence(F.lit(base), F.lit(deep))).alias("depth")
        summed = (
            cells.select("*", depths)
            .groupBy("depth", F.expr(f"shiftright(cell, {deep} - depth)").alias("prefix"))
            .agg(F.sum("bytes").alias("bytes"), F.min("low").alias("low"), F.max("high").alias("high"))
        )
        fits = (F.col("bytes") <= limit) | (F.col("low") == F.col("high"))
        tree = reliable_checkpoint(summed.select("depth", "prefix", "bytes", fits.alias("fits")))
        split = tree.filter("not fits").select((F.col("depth") + 1).alias("depth"), F.col("prefix").alias("parent"))
        shards = (
            tree.filter("fits")
            .withColumn("parent", F.shiftright("prefix", 1))
            .join(split, ["depth", "parent"], "left_semi")
            .select("depth", "prefix", "bytes")
        )
        if base == 0:
            shards = shards.union(tree.filter("fits and depth = 0").select("depth", "prefix", "bytes"))
        found = shards if found is None else found.union(shards)
        large = tree.filter(f"not fits and depth = {deep}").select("prefix")
        if large.isEmpty():
            return found
        open_rows = open_rows.withColumn("prefix", _prefix("hash", deep)).join(lookup_side(large), "prefix", "left_semi")
        base, deep = deep, min(HASH_BITS, deep + MORE_BITS)


def assign_shards(docs: DataFrame, limit: int) -> DataFrame:
    """`docs` with the shard of each row and that shard's bytes, at most `limit`.

    `shard` is the shard's hash prefix in binary digits ('' if all rows fit in
    one), and `shard_bytes` the UTF-8 bytes of its texts.  Both replace columns
    of the same name.  A single text over the limit has a shard of its own, and
    rows that are equal in id and text stay together.  A NULL text has no
    bytes.  An empty table gives no rows.
    """
    sizes = docs.select(row_hash().alias("hash"), F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("bytes"))
    shards = reliable_checkpoint(shard_directory(reliable_checkpoint(sizes), limit))
    # The directory is indexed by so many bits that most entries hold one shard.
    bits = max(0, ceil(log2(max(1, shards.count()))))
    first = F.expr(f"shiftleft(prefix, {HASH_BITS} - depth)")
    entries = F.when(
        F.col("depth") <= bits,
        F.expr(f"sequence(shiftleft(prefix, greatest(0, {bits} - depth)), shiftleft(prefix + 1, greatest(0, {bits} - depth)) - 1)"),
    ).otherwise(F.array(F.expr(f"shiftright(prefix, greatest(0, depth - {bits}))")))
    name = F.when(F.col("depth") == 0, "").otherwise(F.expr("lpad(bin(prefix), depth, '0')"))
    directory = (
        shards.select(F.explode(entries).alias("entry"), F.struct(first.alias("first"), name.alias("shard"), "bytes").alias("s"))
        .groupBy("entry")
        .agg(F.sort_array(F.collect_list("s")).alias("shards"))
    )
    rows = docs.select(F.struct("*").alias("doc"), row_hash().alias("hash")).withColumn("entry", _prefix("hash", bits))
    placed = rows.join(lookup_side(directory), "entry").withColumn(
        "place", F.element_at(F.expr("filter(shards, s -> s.first <= hash)"), -1)
    )
    kept = [F.col("doc")[c].alias(c) for c in docs.columns if c not in ("shard", "shard_bytes")]
    return placed.select(*kept, F.col("place.shard").alias("shard"), F.col("place.bytes").alias("shard_bytes"))


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write each shard of `assign_shards` as one Parquet file in a folder named after it."""
    named = assigned.withColumn("shard", F.concat(F.lit("s"), "shard"))
    named.repartition("shard").write.partitionBy("shard").parquet(path)
