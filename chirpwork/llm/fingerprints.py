"""Fingerprints of texts that add up: the sum of wide vectors, one per paragraph."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Whole-paragraph hashes; each gives two sums modulo 2 ** 32.
EXACT_HASHES = 4

#: Hashes of word runs; each gives 60 counters, packed two to a number, 30 bits apart.
RUN_HASHES = 2
FIELDS, FIELD_BITS = 2, 30
FIELD_MASK = sum(1 << FIELD_BITS * f for f in range(FIELDS))

#: Words in a run.  A run starts at every word that has enough words after it, so an edit changes only the runs around it.
RUN_WORDS = 4


def fingerprint_texts(texts: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """The fingerprint of each text: `keys`, `exact`, `alike` and `runs`.

    A paragraph is a line of the text.  Its vector has two parts, and a text's
    fingerprint is the sum of its paragraphs' vectors, so their order does not
    matter, and adding or taking away a paragraph's vector updates it.

    - `exact`: hashes of the whole paragraph, summed modulo 2 ** 32.  Texts with
      the same paragraphs, and only those, agree in it (256 bits).
    - `alike`: for each hash bit, how many of the paragraph's runs of four words
      have it set; `runs` is their number.  Runs overlap, and a shorter paragraph
      is one run.  `likeness` compares these counters.

    `keys` must tell the rows apart; rows that agree in them are summed as one
    text.  A NULL text counts as empty, which is one empty paragraph.
    """
    lines = texts.select(*keys, F.explode(F.split(F.coalesce(text, F.lit("")), "\n")).alias("_line"))
    words = lines.select(*keys, "_line", F.regexp_extract_all("_line", F.lit(r"\S+"), F.lit(0)).alias("_words"))
    # The paragraph has a row of its own, so that it is not copied to each of its runs.
    parts = F.expr(
        f"""concat(array(named_struct('line', _line, 'run', cast(null as array<string>))),
        transform(if(size(_words) = 0, array(), sequence(1, greatest(1, size(_words) - {RUN_WORDS - 1}))),
            i -> named_struct('line', cast(null as string), 'run', slice(_words, i, {RUN_WORDS}))))"""
    )
    runs = words.select(*keys, F.explode(parts).alias("_part")).select(
        *keys, F.col("_part.line").alias("_line"), F.col("_part.run").alias("_run")
    )
    hashes = [F.when(F.col("_line").isNotNull(), F.xxhash64(F.lit(i), "_line")).alias(f"_e{i}") for i in range(EXACT_HASHES)]
    bits = [F.when(F.col("_run").isNotNull(), F.xxhash64(F.lit(-1 - i), "_run")).alias(f"_r{i}") for i in range(RUN_HASHES)]
    hashed = runs.select(*keys, "_run", *hashes, *bits)
    exact = [
        f"pmod(sum({half}), 4294967296)"
        for i in range(EXACT_HASHES)
        for half in (f"_e{i} & 4294967295", f"shiftrightunsigned(_e{i}, 32)")
    ]
    alike = [
        f"coalesce(sum(shiftrightunsigned(_r{i}, {b}) & {FIELD_MASK}), 0)"
        for i in range(RUN_HASHES)
        for b in range(FIELD_BITS)
    ]
    return hashed.groupBy(*keys).agg(
        F.expr(f"array({', '.join(exact)})").alias("exact"),
        F.expr(f"array({', '.join(alike)})").alias("alike"),
        F.count("_run").alias("runs"),
    )


def fingerprint_string() -> Column:
    """All numbers of a fingerprint in hexadecimal digits."""
    digits = F.expr("concat_ws('', transform(exact, x -> lpad(hex(x), 8, '0')), transform(alike, x -> lpad(hex(x), 15, '0')))")
    return digits


def counters() -> Column:
    """A fingerprint's counters about zero: bits set minus bits not set, one per hash bit."""
    low = (1 << FIELD_BITS) - 1
    fields = ", ".join(f"2 * (shiftrightunsigned(x, {FIELD_BITS * f}) & {low}) - runs" for f in range(FIELDS))
    return F.expr(f"flatten(transform(alike, x -> array({fields})))")


def likeness(a: str, b: str) -> Column:
    """How alike two texts are by their `counters`, from 0 to 1.

    The product of the counters estimates how many word runs the texts share,
    with a standard error of about a tenth; so the result is near the shared
    part of all runs.  Two texts without words are alike.
    """
    product = "aggregate(zip_with({0}, {1}, (x, y) -> x * y), 0L, (s, x) -> s + x)"
    both, own, other = product.format(a, b), product.format(a, a), product.format(b, b)
    return F.expr(f"coalesce(greatest(0D, least(1D, try_divide(2D * {both}, {own} + {other}))), 1D)")
