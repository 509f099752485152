"""Toxicity scores from a classifier that is kept from judging identity terms.

A logistic model over the words present in a text is fitted with a penalty
for every labelled text that names a group of people: the text is repeated
with another group in place of the first, and the squared difference of the
two scores is added to the loss.  Neutral mentions of a group then do not
raise the score just because toxic texts often name it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.llm.linear import Indicators, sigmoid
from courtline.llm.samples import labelled_texts

# Words that name groups of people; words of one line can stand for each other.
IDENTITY_TERMS = [
    "women men girls boys",
    "woman man girl boy",
    "female male transgender nonbinary",
    "muslims christians jews hindus buddhists atheists catholics",
    "muslim christian jewish hindu buddhist atheist catholic",
    "gay lesbian bisexual straight queer heterosexual homosexual",
    "black white asian latino hispanic indigenous",
    "african american european mexican chinese indian arab turkish polish russian",
    "immigrants refugees foreigners natives citizens",
    "immigrant refugee foreigner native citizen",
    "disabled blind deaf autistic paralyzed",
    "old young elderly teenage",
]
_SWAPS = {word: [w for w in line.split() if w != word] for line in IDENTITY_TERMS for word in line.split()}

_WORD = re.compile(r"\w+")


def words_present(text: str | None) -> set[str]:
    return set(_WORD.findall((text or "").lower()))


def swap_identities(words: set[str], turn: int) -> set[str]:
    """The words with every identity term replaced by another of its line; ``turn`` chooses which."""
    return {_SWAPS[w][turn % len(_SWAPS[w])] if w in _SWAPS else w for w in words}


@dataclass
class WordModel:
    """Logistic model over present words; words it does not know count nothing."""

    weights: dict[str, float] = field(default_factory=dict)
    bias: float = 0.0

    def score(self, text: str | None) -> float:
        return float(sigmoid(self.bias + sum(self.weights[w] for w in self.weights.keys() & words_present(text))))


def fit_counterfactual(texts: list[str], y: np.ndarray, prior: float, pairing: float = 5.0, ridge: float = 1e-4,
                       min_texts: int = 5, min_lift: float = 3.0, steps: int = 300) -> WordModel:
    """Fit on texts with labels 0 and 1, by accelerated gradient steps.

    ``pairing`` weighs the squared score difference between a text and its
    copy with other identity terms.  The classes count as if ``prior`` were
    the share of label 1.  Identity terms always take part; other words do when
    at least ``min_texts`` texts have them and their shares in the two
    classes differ by ``min_lift`` standard errors or more.
    """
    present = [words_present(t) for t in texts]
    y = np.asarray(y, dtype=float)
    if not len(y) or y.min() == y.max():
        return WordModel({}, 0.0 if not len(y) else 6.0 * (2 * y[0] - 1))
    seen, toxic = Counter(), Counter()
    for ws, label in zip(present, y):
        seen.update(ws)
        if label == 1:
            toxic.update(ws)
    share = y.mean()
    vocabulary = sorted({w for w, n in seen.items() if n >= min_texts
                         and abs(toxic[w] - share * n) >= min_lift * (n * share * (1 - share)) ** 0.5} | _SWAPS.keys())
    at = {w: i for i, w in enumerate(vocabulary)}

    def row(words: set[str]) -> np.ndarray:
        return np.array(sorted(at[w] for w in words if w in at), dtype=np.int64)

    x = Indicators([row(ws) for ws in present], len(at))
    named = [(ws, swap_identities(ws, i)) for i, ws in enumerate(present) if ws & _SWAPS.keys()]
    one, other = Indicators([row(a) for a, _ in named], len(at)), Indicators([row(b) for _, b in named], len(at))
    each = np.where(y == 1, prior / share, (1 - prior) / (1 - share)) / len(y)

    def gradient(w: np.ndarray, b: float) -> tuple[np.ndarray, float]:
        error = each * (sigmoid(x.times(w) + b) - y)
        g = x.transposed_times(error) + ridge * w
        if named:
            gap = 2 * pairing * (one.times(w) - other.times(w)) / len(y)
            g += one.transposed_times(gap) - other.transposed_times(gap)
        return g, float(error.sum())

    # A bound on the curvature, from a few power steps on the fixed quadratic above the loss.
    v = np.ones(len(at) + 1)
    for _ in range(15):
        v /= np.linalg.norm(v)
        r = 0.25 * each * (x.times(v[:-1]) + v[-1])
        u = np.append(x.transposed_times(r) + ridge * v[:-1], r.sum())
        if named:
            gap = 2 * pairing * (one.times(v[:-1]) - other.times(v[:-1])) / len(y)
            u[:-1] += one.transposed_times(gap) - other.transposed_times(gap)
        v = u
    rate = 0.9 / np.linalg.norm(v)
    now, ahead = np.zeros(len(at) + 1), np.zeros(len(at) + 1)
    now[-1] = ahead[-1] = np.log(prior / (1 - prior))
    for k in range(steps):
        g, gb = gradient(ahead[:-1], ahead[-1])
        after = ahead - rate * np.append(g, gb)
        ahead = after + k / (k + 3) * (after - now)
        now = after
    return WordModel({w: float(now[i]) for w, i in at.items() if now[i]}, float(now[-1]))


def score_column(model) -> Callable[[Column], Column]:
    """Column function from a text to the score of ``model`` (0 to 1)."""

    @F.pandas_udf("double")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([model.score(t) for t in texts], dtype="float64")

    return run


def scored(docs: DataFrame, model, learn_from: Callable[[Column], Column]) -> DataFrame:
    """``doc_id, held_out, score, predicted`` of every document; only its text is read for the score."""
    rows = docs.select("doc_id", (~learn_from(F.col("doc_id"))).alias("held_out"),
                       score_column(model)(F.col("text").cast("string")).alias("score"))
    return rows.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def toxicity_model(docs: DataFrame, labels: DataFrame, learn_from: Callable[[Column], Column],
                   per_class: int = 3000) -> WordModel:
    """Fit on about ``per_class`` toxic and as many other documents among those to learn from."""
    sample, sizes = labelled_texts(docs, labels, "toxic", learn_from, per_class)
    prior = sizes.get(1, 0) / max(1, sum(sizes.values()))
    return fit_counterfactual(list(sample["text"]), sample["label"].to_numpy(), min(max(prior, 1e-3), 1 - 1e-3))


def score_toxicity(docs: DataFrame, labels: DataFrame, learn_from: Callable[[Column], Column],
                   per_class: int = 3000) -> DataFrame:
    """Toxicity of every whole text: ``doc_id, held_out, score, predicted``.

    Null and empty texts get the score of a text without known words.
    Without labels every score is 0.5.  Repeated rows each get a result.
    """
    return scored(docs, toxicity_model(docs, labels, learn_from, per_class), learn_from)
