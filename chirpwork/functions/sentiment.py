"""Column expressions for lexicon sentiment scores and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chirpwork.functions.common import as_column
from chirpwork.functions.text import lexicon_tokens

# Normalisation constant of the compound score s / sqrt(s^2 + alpha).
DEFAULT_ALPHA = 15.0
# Scores strictly above this are positive, strictly below its negation negative.
DEFAULT_THRESHOLD = 0.05

POSITIVE, NEUTRAL, NEGATIVE = "positive", "neutral", "negative"
LABELS = (POSITIVE, NEUTRAL, NEGATIVE)


#: Parts of an inlined lexicon.  A token's hash names its part, so a lookup
#: compares the token with a few entries however large the lexicon is.
LEXICON_PARTS = 4096


def lexicon_part(token: Column, parts: Column) -> Column:
    """The part, of so many, of the lexicon that holds a token."""
    return F.pmod(F.xxhash64(token), parts).cast("int")


def token_valence(lexicon: Column, token: Column) -> Column:
    """A token's valence in an inlined lexicon, an array of map<token, valence>; 0 if it has none."""
    return F.coalesce(F.try_element_at(F.get(lexicon, lexicon_part(token, F.size(lexicon))), token), F.lit(0.0))


def normalise_score(s: Column, alpha: float = DEFAULT_ALPHA) -> Column:
    """Squash a valence sum into (-1, 1); 0 stays 0."""
    return s / F.sqrt(s * s + F.lit(alpha))


def valence_sum(text, lexicon: Column) -> Column:
    """Sum of lexicon valences over the text's tokens, every occurrence counted.

    `lexicon` is an inlined lexicon, as in `token_valence`.  NULL text sums to 0.
    """
    text = as_column(text)
    tokens = lexicon_tokens(text)
    total = F.aggregate(
        tokens,
        F.lit(0.0),
        lambda acc, t: acc + token_valence(lexicon, t),
    )
    return F.coalesce(F.when(text.isNotNull(), total), F.lit(0.0))


def lexicon_score(text, lexicon: Column, alpha: float = DEFAULT_ALPHA) -> Column:
    """Compound lexicon score of the raw text; NULL or empty text scores 0.0."""
    return normalise_score(valence_sum(text, lexicon), alpha)


def sentiment_label(score, threshold: float = DEFAULT_THRESHOLD) -> Column:
    """`positive` above the threshold, `negative` below its negation, else `neutral`."""
    s = as_column(score)
    return (
        F.when(s > F.lit(threshold), F.lit(POSITIVE))
        .when(s < F.lit(-threshold), F.lit(NEGATIVE))
        .otherwise(F.lit(NEUTRAL))
    )


def normalise_annotation_label(c="label") -> Column:
    """Trimmed, lower-cased human label; short forms expanded; anything else NULL."""
    v = F.lower(F.trim(as_column(c)))
    return (
        F.when(v.isin(*LABELS), v)
        .when(v == F.lit("pos"), F.lit(POSITIVE))
        .when(v == F.lit("neg"), F.lit(NEGATIVE))
        .when(v == F.lit("neu"), F.lit(NEUTRAL))
    )
