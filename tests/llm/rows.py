"""Made-up documents for the tests, with odd rows."""

from __future__ import annotations

import os
import random

WORDS = [a + b for a in "ba ko mi tu re sa lo ne vi du".split() for b in "n rt lm st x ck ps d".split()]

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

#: Columns beside those of a document whose names operators use for results or on the way.
CLASHING = ["copy", "shard", "shard_bytes", "node", "row", "doc", "rate", "place", "hash", "entry", "copies", "kept"]

SCHEMA = "doc_id long, text string, lang string, source string, " + ", ".join(f"{c} string" for c in CLASHING)


def prose(seed: int, words: int) -> str:
    """Invented sentences without repeated passages."""
    rng = random.Random(seed)
    return ". ".join(" ".join(rng.choices(WORDS, k=10)).capitalize() for _ in range(words // 10)) + "."


def odd_documents(spark):
    """NULL in each column, empty and very long texts, repeated rows and repeated ids."""
    rows = [
        (1, prose(1, 200), "en", "a"),
        (2, prose(1, 200), "en", "b"),
        (3, prose(3, 200), None, None),
        (4, None, "en", "a"),
        (5, "", "en", "a"),
        (6, " \n\t ", "en", "a"),
        (None, prose(7, 200), "en", "a"),
        (None, None, None, None),
        (8, prose(8, 60_000), "en", "a"),
        (9, "Ünïcödé \U0001f600 don't </s> <|end|>", "de", "b"),
        (10, prose(10, 100), "en", "b"),
        (10, prose(10, 100), "en", "b"),
        (10, prose(11, 100), "en", "b"),
    ]
    return spark.createDataFrame([(*r, *["x"] * len(CLASHING)) for r in rows], SCHEMA)


def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
