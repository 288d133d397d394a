"""A rule-based sentiment score after the published VADER heuristics.

Hutto and Gilbert, "VADER: A Parsimonious Rule-based Model for Sentiment
Analysis of Social Media Text", ICWSM 2014, adjust each word's lexicon
valence for capitals, degree words, negation and a contrastive "but", and
the sum for exclamation and question marks.  The weights
are parameters; the word lists below are a short English set of our own.

A text is split once into columns (`text_facts`), from which `rule_score`
computes its score within the row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from chirpwork.functions.sentiment import DEFAULT_ALPHA, normalise_score, token_valence
from chirpwork.functions.text import lexicon_tokens, split_whitespace

# Degree words that raise the intensity of the word they precede.
BOOSTERS = [
    "absolutely", "completely", "deeply", "enormously", "especially", "extremely", "highly",
    "hugely", "incredibly", "really", "so", "totally", "truly", "very",
]
# Degree words that lower it.
DAMPENERS = ["barely", "hardly", "kinda", "less", "little", "marginally", "partly", "slightly", "somewhat"]
# Words that negate a following sentiment word (also any word ending in n't).
NEGATIONS = ["not", "no", "never", "none", "nobody", "nothing", "neither", "nor", "nowhere", "cannot", "without"]


@dataclass(frozen=True)
class RuleWeights:
    alpha: float = DEFAULT_ALPHA
    caps: float = 0.733
    degree: float = 0.293
    negation: float = -0.74
    before_but: float = 0.5
    after_but: float = 1.5
    exclamation: float = 0.292
    max_exclamations: int = 4
    question: float = 0.18
    max_question_bonus: float = 0.96


def _is_caps(token: Column) -> Column:
    return token.rlike(r"\p{Lu}") & (token == F.upper(token))


def _count_char(text: Column, ch: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(ch), F.lit("")))


def _degree(word: Column, w: RuleWeights) -> Column:
    return (
        F.when(word.isin(*BOOSTERS), F.lit(w.degree))
        .when(word.isin(*DAMPENERS), F.lit(-w.degree))
        .otherwise(F.lit(0.0))
    )


def _negates(word: Column) -> Column:
    return F.coalesce(word.isin(*NEGATIONS) | word.endswith("n't") | word.endswith("n’t"), F.lit(False))


def text_facts(text: Column) -> list[Column]:
    """Per-text columns the rules need: raw pieces, words and emphasis."""
    return [
        split_whitespace(text).alias("_raw"),
        lexicon_tokens(text).alias("_words"),
        _count_char(text, "!").alias("_bangs"),
        _count_char(text, "?").alias("_questions"),
    ]


def _adjusted(place: Column, v: Column, w: RuleWeights) -> Column:
    """The valence `v` of the word at a place, with its degree words, capitals, negation and contrast."""
    raw, words = F.col("_raw"), F.col("_words")
    before = [F.get(words, place - F.lit(k)) for k in (1, 2, 3)]
    boost = _degree(before[0], w) + _degree(before[1], w) * F.lit(0.95) + _degree(before[2], w) * F.lit(0.9)
    # Capitals stress a word only in a text that is not all in capitals.
    mixed = F.exists(raw, lambda t: t.rlike(r"\p{L}") & ~_is_caps(t))
    caps = F.when(_is_caps(F.get(raw, place)) & mixed, F.lit(w.caps)).otherwise(F.lit(0.0))
    negated = _negates(before[0]) | _negates(before[1]) | _negates(before[2])
    but_at = F.array_position(words, "but") - F.lit(1)
    contrast = (
        F.when((but_at < 0) | (place == but_at), F.lit(1.0))
        .when(place < but_at, F.lit(w.before_but))
        .otherwise(F.lit(w.after_but))
    )
    return (v + F.signum(v) * (boost + caps)) * F.when(negated, F.lit(w.negation)).otherwise(F.lit(1.0)) * contrast


def rule_score(lexicon: Column, w: RuleWeights = RuleWeights()) -> Column:
    """The compound score of a row with the columns of `text_facts`; 0.0 for a NULL text."""
    bangs, questions = F.col("_bangs"), F.col("_questions")
    valences = F.transform(
        "_words", lambda word, i: F.struct(i.alias("place"), token_valence(lexicon, word).alias("v"))
    )
    known = F.filter(valences, lambda x: x["v"] != F.lit(0.0))
    total = F.aggregate(known, F.lit(0.0), lambda acc, x: acc + _adjusted(x["place"], x["v"], w))
    quest = F.when(questions > 3, F.lit(w.max_question_bonus)).when(questions > 1, questions * F.lit(w.question)).otherwise(
        F.lit(0.0)
    )
    emphasis = F.least(bangs, F.lit(w.max_exclamations)) * F.lit(w.exclamation) + quest

    def emphasised(t: Column) -> Column:
        return normalise_score(t + F.signum(t) * emphasis, w.alpha)

    # An array of one binds the sum to a variable, so that it is computed once.
    return F.coalesce(F.get(F.transform(F.array(total), emphasised), 0), F.lit(0.0))
