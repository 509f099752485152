"""Text quality scores from a support vector machine over naive Bayes features.

A text is described by which n-grams it has: its words, and runs of one to
three word shapes (``Aa.`` for a capitalised word with a full stop).  Each
indicator is scaled by the logarithm of how much more common the n-gram is
in good texts than in poor ones, then a linear machine with the hinge loss
is fitted by dual coordinate descent.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass, field
from operator import and_, eq

import numpy as np
from pyspark.sql import Column, DataFrame

from courtline.llm.linear import fit_svm, sigmoid
from courtline.llm.samples import labelled_texts
from courtline.llm.toxicity import scored

# Upper-case letters become A, other letters and all bytes beyond ASCII a, digits 0.
_KINDS = bytes(65 if 65 <= b <= 90 else 97 if 97 <= b <= 122 or b > 127 else 48 if 48 <= b <= 57 else b
               for b in range(256))
_RUN = re.compile(rb"(.)\1+", re.DOTALL)
SAME_AGAIN = b"<same word three times>"


class _Shapes(dict):
    """Shape of a word of character kinds, with runs of one kind cut to a single character."""

    def __missing__(self, word: bytes) -> bytes:
        shape = _RUN.sub(rb"\1", word)
        if len(self) < 100_000 and len(word) < 1000:
            self[word] = shape
        return shape


_SHAPES = _Shapes()


def ngrams_present(text: str | None) -> set:
    """Words and shape n-grams of a text, each once."""
    raw = (text or "").encode()
    words = raw.lower().split()
    shapes = list(map(_SHAPES.__getitem__, raw.translate(_KINDS).split()))
    found = set(words) | set(zip(shapes)) | set(zip(shapes, shapes[1:])) | set(zip(shapes, shapes[1:], shapes[2:]))
    same = list(map(eq, words, words[1:]))
    if any(map(and_, same, same[1:])):
        found.add(SAME_AGAIN)
    return found


@dataclass
class NgramModel:
    """Linear model over present n-grams, each text scaled to length one."""

    weights: dict = field(default_factory=dict)
    ratios: dict = field(default_factory=dict)
    bias: float = 0.0
    slope: float = 4.0

    def score(self, text: str | None) -> float:
        known = self.weights.keys() & ngrams_present(text)
        length = sum(self.ratios[g] ** 2 for g in known) ** 0.5
        margin = sum(self.weights[g] for g in known) / length if length else 0.0
        return float(sigmoid(self.slope * (margin + self.bias)))


def fit_quality(texts: list[str], y: np.ndarray, min_texts: int = 5, c: float = 1.0) -> NgramModel:
    """Fit on texts with labels 0 and 1; n-grams in fewer than ``min_texts`` texts are left out."""
    y = np.asarray(y, dtype=float)
    if not len(y) or y.min() == y.max():
        return NgramModel(bias=0.0 if not len(y) else 2 * y[0] - 1)
    present = [ngrams_present(t) for t in texts]
    seen = Counter(g for gs in present for g in gs)
    grams = [g for g, n in seen.items() if n >= min_texts]
    at = {g: i for i, g in enumerate(grams)}
    rows = [np.array(sorted(at[g] for g in gs if g in at), dtype=np.int64) for gs in present]
    good, poor = np.ones(len(at)), np.ones(len(at))
    for r, label in zip(rows, y):
        (good if label == 1 else poor)[r] += 1
    ratio = np.log(good / good.sum()) - np.log(poor / poor.sum())
    values = [ratio[r] / max(float(np.linalg.norm(ratio[r])), 1e-12) for r in rows]
    w, b = fit_svm(rows, values, np.where(y == 1, 1.0, -1.0), len(at), c=c)
    return NgramModel({g: float(w[i] * ratio[i]) for g, i in at.items()}, {g: float(ratio[i]) for g, i in at.items()}, b)


def score_quality(docs: DataFrame, labels: DataFrame, learn_from: Callable[[Column], Column],
                  per_class: int = 2000) -> DataFrame:
    """Quality of every whole text: ``doc_id, held_out, score, predicted``.

    The model is fitted on about ``per_class`` good and as many poor texts
    among those to learn from.  Null and empty texts get the score of a text
    without known n-grams; without labels every score is 0.5.  Repeated rows
    each get a result.
    """
    sample, _ = labelled_texts(docs, labels, "quality", learn_from, per_class)
    model = fit_quality(list(sample["text"]), sample["label"].to_numpy())
    return scored(docs, model, learn_from)
