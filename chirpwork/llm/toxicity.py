"""A chain of linear models that predicts the toxicity categories of documents."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chirpwork.functions.common import ship_with_tasks
from chirpwork.llm.frames import few_rows

#: Words, and single marks between them.
TERM = re.compile(r"\w+|[^\w\s]")

#: Labelled documents that are fetched to fit the models, at most.
SAMPLE_DOCUMENTS = 8000

#: Terms of a model, the documents that must hold each, and how many standard
#: errors its share must differ between the two labels.
MAX_TERMS, MIN_DOCUMENTS, MIN_DISTANCE = 256, 4, 4.0

FOLDS = 4


def terms(text: str) -> set[str]:
    return set(TERM.findall(text.lower()))


@dataclass
class LinearModel:
    """Log-odds of a category: a start value, and what each term and earlier category adds."""

    start: float
    weights: dict[str, float]
    earlier: list[float]

    def probability(self, found: set[str], before: list[float]) -> float:
        odds = self.start + sum(self.weights[t] for t in found & self.weights.keys())
        odds += sum(w * p for w, p in zip(self.earlier, before))
        return 1 / (1 + float(np.exp(-np.clip(odds, -30, 30))))


def telling_terms(texts: list[set[str]], labels: np.ndarray) -> list[str]:
    """The terms whose share of documents differs most between the labels."""
    held: dict[str, list[int]] = {}
    for found, label in zip(texts, labels.tolist()):
        for t in found:
            held.setdefault(t, [0, 0])[label] += 1
    held = {t: c for t, c in held.items() if sum(c) >= MIN_DOCUMENTS}
    if not held:
        return []
    names, counts = list(held), np.array(list(held.values()), float)
    sizes = np.array([np.sum(labels == 0), np.sum(labels == 1)], float)
    share = counts.sum(axis=1) / sizes.sum()
    error = np.sqrt(share * (1 - share) * (1 / sizes).sum()) + 1e-9
    distance = np.abs(counts[:, 1] / sizes[1] - counts[:, 0] / sizes[0]) / error
    best = np.lexsort((names, -distance))[:MAX_TERMS]
    return [names[i] for i in best if distance[i] >= MIN_DISTANCE]


def fit_linear(texts: list[set[str]], before: np.ndarray, labels: np.ndarray, penalty: float = 0.1) -> LinearModel:
    """Logistic regression on the telling terms and the earlier probabilities, by Newton steps."""
    if len(labels) == 0 or labels.min() == labels.max():
        return LinearModel(30.0 if len(labels) and labels[0] else -30.0, {}, [0.0] * before.shape[1])
    names = telling_terms(texts, labels)
    x = np.ones((len(texts), 1 + len(names) + before.shape[1]))
    for j, name in enumerate(names, 1):
        x[:, j] = [name in found for found in texts]
    x[:, 1 + len(names) :] = before
    w, shrink = np.zeros(x.shape[1]), np.full(x.shape[1], penalty)
    shrink[0] = 1e-6
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p) + 1e-9)) @ x + np.diag(shrink), x.T @ (labels - p) - shrink * w)
        w += step
        if np.abs(step).max() < 1e-4:
            break
    return LinearModel(float(w[0]), dict(zip(names, w[1:].tolist())), w[1 + len(names) :].tolist())


def fit_chain(texts: list[set[str]], labels: np.ndarray) -> list[LinearModel]:
    """One model per column of `labels`, each fed the probabilities of the columns before it.

    While fitting, those probabilities come from models that have not seen the
    document: each fold is predicted by a model fitted on the other folds.
    """
    before, chain = np.zeros((len(texts), 0)), []
    fold = np.arange(len(texts)) % FOLDS
    for j in range(labels.shape[1]):
        y = labels[:, j]
        chain.append(fit_linear(texts, before, y))
        unseen = np.zeros(len(texts))
        for k in range(FOLDS if j + 1 < labels.shape[1] else 0):
            others = np.flatnonzero(fold != k)
            model = fit_linear([texts[i] for i in others], before[others], y[others])
            for i in np.flatnonzero(fold == k):
                unseen[i] = model.probability(texts[i], before[i].tolist())
        before = np.column_stack([before, unseen])
    return chain


def predict(chain: list[LinearModel], text: str) -> list[float]:
    """The probability of each category."""
    found, out = terms(text), []
    for model in chain:
        out.append(model.probability(found, out))
    return out


def train_toxicity(docs: DataFrame, labels: DataFrame, categories: list[str]) -> list[LinearModel]:
    """Fit the chain on labelled documents.

    `labels` has doc_id and a 0/1 column per category; rows with a NULL in any
    are left out.  At most `SAMPLE_DOCUMENTS` of them are used, chosen by a
    hash of the id, whatever the size of the tables.  A category without both
    labels gets a constant probability.
    """
    full = labels.select("doc_id", *[F.col(c).cast("int").alias(f"y{i}") for i, c in enumerate(categories)]).dropna()
    chosen = full.dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCUMENTS)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    columns = [f"y{i}" for i in range(len(categories))]

    def found(batches):
        for batch in few_rows(batches):
            lists = [" ".join(sorted(terms(t or ""))) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(lists, pa.string()), *[batch.column(c) for c in columns]],
                ["doc_id", "terms", *columns],
            )

    schema = ", ".join(["doc_id long", "terms string", *[f"{c} int" for c in columns]])
    sample = rows.mapInArrow(found, schema).toArrow().sort_by([("doc_id", "ascending"), ("terms", "ascending")])
    # A term in too few documents cannot tell anything; without those the sample is small.
    lists = sample.column("terms")
    held = Counter(term for text in lists for term in text.as_py().split())
    common = {term: term for term, n in held.items() if n >= MIN_DOCUMENTS}
    texts = [{common[t] for t in text.as_py().split() if t in common} for text in lists]
    return fit_chain(texts, np.column_stack([sample.column(c).to_numpy() for c in columns]))


def score_toxicity(docs: DataFrame, chain: list[LinearModel], categories: list[str], limit: float = 0.5) -> DataFrame:
    """doc_id, a probability per category, and `rejected`: whether the last one reaches `limit`.

    Whole texts are read.  A NULL text counts as empty, repeated rows each get
    their row, and an empty table gives none.
    """
    names = [f"p_{c}" for c in categories]

    def scored(batches):
        for batch in few_rows(batches):
            p = [predict(chain, t or "") for t in batch.column(1).to_pylist()]
            if p:
                columns = [pa.array(c, pa.float64()) for c in zip(*p)]
                rejected = pa.array([x[-1] >= limit for x in p], pa.bool_())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).cast(pa.int64()), *columns, rejected], ["doc_id", *names, "rejected"]
                )

    schema = ", ".join(["doc_id long", *[f"`{n}` double" for n in names], "rejected boolean"])
    return docs.select("doc_id", "text").mapInArrow(scored, schema)


def drop_toxic(docs: DataFrame, chain: list[LinearModel], limit: float = 0.5) -> DataFrame:
    """The rows of `docs`, with all their columns, whose last category stays below `limit`."""
    text = docs.columns.index("text")

    def kept(batches):
        for batch in few_rows(batches):
            keep = [predict(chain, t or "")[-1] < limit for t in batch.column(text).to_pylist()]
            yield batch.filter(pa.array(keep, pa.bool_()))

    return docs.mapInArrow(kept, docs.schema)


ship_with_tasks(__name__)
