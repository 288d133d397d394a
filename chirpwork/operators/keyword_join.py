"""Finding which of very many keywords a text contains, by a join on short pieces."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters of a keyword that it is joined on.
PIECE_CHARS = 4


def text_pieces(text: Column, chars: int = PIECE_CHARS) -> Column:
    """The distinct pieces of up to `chars` characters of a text, and the empty one."""
    of_length = [F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{n}}}))"), F.lit(1)) for n in range(1, chars + 1)]
    return F.array_distinct(F.concat(F.array(F.lit("")), *of_length))


def containing_rows(rows: DataFrame, text: str, keywords: DataFrame, keyword: str) -> DataFrame:
    """Each row joined with every row of `keywords` whose `keyword` its text contains.

    A text that contains a keyword also contains the keyword's first few
    characters, so those are the join key; the whole keyword decides.  It suits
    keyword tables that are too large to travel with a plan, and works on streams.
    """
    starts = keywords.withColumn("_piece", F.substring(keyword, 1, PIECE_CHARS))
    pieces = rows.withColumn("_piece", F.explode(text_pieces(F.col(text))))
    return pieces.join(starts, "_piece").filter(F.contains(text, F.col(keyword))).drop("_piece")
