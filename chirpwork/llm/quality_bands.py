"""Quality rules on word statistics and compression ratios of whole texts."""

from __future__ import annotations

import math
from collections import Counter

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chirpwork.functions.common import ship_with_tasks
from chirpwork.llm.frames import few_rows

WHITE = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"

#: From this many bytes on, the lowest and highest compressed share of a text
#: where no limits are fitted.  Longer texts compress better, so both fall.
TEXT_BANDS = ((0, 0.0, 9.9), (128, 0.35, 1.1), (512, 0.30, 0.85), (2048, 0.25, 0.75), (8192, 0.20, 0.70))

#: Lengths with limits of their own: powers of two, by their exponents.
SIZES = range(5, 28)

#: Labelled good texts that a length needs for limits of its own.
LEAST_TEXTS = 50

#: Decimal places to which ratios are counted for the limits, which bounds the counts whatever the number of texts.
RATIO_PLACES = 5

#: The share of good texts below the lowest and above the highest ratio, and how much wider the limits are set.
TAIL = 0.005
WIDER = (0.98, 1.1)

#: Bytes of a chunk, how much wider its limits are than those of a text of that
#: length, and the share of a text's chunks that may lie outside.
CHUNK_BYTES = 2048
CHUNK_WIDER = (0.9, 1.1)
CHUNKS_OUTSIDE = 0.25

RESULT = """doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, kept boolean, ratio double, chunks_outside double"""


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of three words found at least twice in the text."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    covered, reach = 0, 0
    for i, window in enumerate(windows):
        if counts[window] > 1:
            covered += i + 3 - max(i, reach)
            reach = i + 3
    return covered


class Limits:
    """The lowest and highest compressed share by length, read off between powers of two."""

    def __init__(self, fitted: dict[int, tuple[float, float]] | None = None):
        usual = {k: next(b[1:] for b in reversed(TEXT_BANDS) if 1 << k >= b[0]) for k in SIZES}
        self.low, self.high = zip(*({**usual, **(fitted or {})}[k] for k in SIZES))
        low, high = self.at(CHUNK_BYTES)
        self.chunk = low * CHUNK_WIDER[0], high * CHUNK_WIDER[1]

    def at(self, size: int) -> tuple[float, float]:
        place = min(max(math.log2(size or 1) - SIZES[0], 0), len(SIZES) - 1.001)
        i, part = int(place), place % 1
        return tuple(side[i] * (1 - part) + side[i + 1] * part for side in (self.low, self.high))


def compression(data: bytes, compress, chunk: tuple[float, float]) -> tuple[float, float]:
    """Compressed share of a text, and the share of its chunks outside their limits.

    The last chunk ends with the text and may overlap the one before.  A text of less than a chunk has none.
    """
    if not data:
        return 0.0, 0.0
    starts = list(range(0, len(data) - CHUNK_BYTES + 1, CHUNK_BYTES))
    if starts and len(data) % CHUNK_BYTES:
        starts.append(len(data) - CHUNK_BYTES)
    shares = [len(compress(data[i : i + CHUNK_BYTES])) / CHUNK_BYTES for i in starts]
    outside = sum(not chunk[0] <= s <= chunk[1] for s in shares)
    return len(compress(data)) / len(data), outside / max(1, len(shares))


def assess(text: str, compress, limits: Limits) -> tuple:
    """The result columns of one text, without its id."""
    data = text.encode("utf-8", "replace")
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip(WHITE)]
    repeats = repeated_words(words)
    base_failed = len(words) < 50 or 100 * repeats > 50 * len(words)
    ratio, outside = compression(data, compress, limits.chunk)
    low, high = limits.at(len(data))
    kept = not base_failed and low <= ratio <= high and outside <= CHUNKS_OUTSIDE
    return (
        len(words),
        len(text) - (len(data) - len(data.translate(None, WHITE))),
        len(data) - len(data.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeats,
        base_failed,
        kept,
        ratio,
        outside,
    )


def fit_limits(docs: DataFrame, labels: DataFrame) -> Limits:
    """Limits from the ratios of good texts: those in `labels` (doc_id, quality) with quality 1.

    All of them count.  Every text is compressed where it lies, and only its
    length and ratio are joined with the labels.  Lengths with too few texts
    keep the usual limits.
    """
    good = labels.filter("quality = 1").select("doc_id").distinct()

    def ratios(batches):
        compress = zstandard.ZstdCompressor(level=3).compress
        for batch in few_rows(batches):
            found = [(round(math.log2(len(t))), len(compress(t)) / len(t)) for t in batch.column(1).to_pylist()]
            if found:
                yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int64()), *(pa.array(c) for c in zip(*found))], ["doc_id", "size", "ratio"])

    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text")).filter(F.length("text") > 0)
    known = texts.mapInArrow(ratios, "doc_id long, size long, ratio double").join(good, "doc_id", "left_semi")
    counts = known.groupBy("size", F.round("ratio", RATIO_PLACES).alias("ratio")).agg(F.count(F.lit(1)).alias("texts"))
    tails = F.percentile("ratio", F.array(F.lit(TAIL), F.lit(1 - TAIL)), F.col("texts"))
    sizes = counts.groupBy("size").agg(F.sum("texts").alias("n"), tails.alias("tails"))
    rows = sizes.filter((F.col("n") >= LEAST_TEXTS) & F.col("size").between(SIZES[0], SIZES[-1])).collect()
    return Limits({r["size"]: (r.tails[0] * WIDER[0], r.tails[1] * WIDER[1]) for r in rows})


def assess_quality(docs: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Word statistics and the verdict of the compression bands for every whole text.

    Words are runs without ASCII white space.  A text fails the base rules with
    under 50 words, or if over half of its words lie in repeated three-word
    windows.  Repetitive text compresses too well and random text too badly; a
    text is kept if its ratio lies within the limits for its length, and no
    more than a quarter of its 2 KB chunks lie outside theirs.  `fit_limits`
    gives limits that suit the corpus.

    Returns one row per document.  A NULL text counts as empty and is not
    kept.  Repeated rows each get their row, and an empty table gives none.
    Columns other than doc_id and text are not read.
    """

    def rows(batches):
        compress = zstandard.ZstdCompressor(level=3).compress
        for batch in few_rows(batches):
            found = [assess(t or "", compress, limits) for t in batch.column(1).to_pylist()]
            if found:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).cast(pa.int64()), *(pa.array(c) for c in zip(*found))],
                    ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
                    + ["base_failed", "kept", "ratio", "chunks_outside"],
                )

    return docs.select("doc_id", "text").mapInArrow(rows, RESULT)


def keep_quality(docs: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """The rows of `docs`, with all their columns, whose text `assess_quality` keeps."""
    text = docs.columns.index("text")

    def kept(batches):
        compress = zstandard.ZstdCompressor(level=3).compress
        for batch in few_rows(batches):
            yield batch.filter(pa.array([assess(t or "", compress, limits)[6] for t in batch.column(text).to_pylist()], pa.bool_()))

    return docs.mapInArrow(kept, docs.schema)


ship_with_tasks(__name__)
