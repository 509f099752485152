"""Language identification in two steps: language family, then the language within it.

A text becomes the square roots of the shares of its hashed letter triples,
a vector of length one.  One linear support vector machine per family
decides between families; within the chosen family, one machine for each
pair of languages votes on the language, since close relatives differ in
few triples and each pair can weigh its own.

The machines always choose one of the learned languages.  Whether a text is
in it at all shows in how many of its letter triples that language has.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.llm.linear import fit_svm, sigmoid
from courtline.llm.samples import labelled_texts

UNKNOWN = "und"

# ISO 639-1 codes by language family; any other code is a family of its own.
FAMILIES = {
    "germanic": "af da de en fo fy is lb nb nl nn no sv yi",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "indo-aryan": "bn gu hi mr ne pa si ur",
    "turkic": "az kk ky tk tr tt ug uz",
    "uralic": "et fi hu",
    "semitic": "am ar he mt",
    "celtic": "br cy ga gd",
    "baltic": "lt lv",
}
_FAMILY = {code: name for name, codes in FAMILIES.items() for code in codes.split()}

DIM = 1 << 12
_BLOCK = 1 << 20
_SCALE = 6.0
_NOT_LETTERS = re.compile(r"[\W\d_]+")
_KNOWN_BITS = 16
# A text fits with this part of the known triples that all but 1% of the held-out texts of its language reach.
_FIT = 0.75
# So many unknown triples, as of one name, never tell against a text.
_FREE = 3


def family_of(lang: str) -> str:
    return _FAMILY.get(lang.lower().split("-")[0], lang)


def has_letter(text: str | None) -> bool:
    return bool(text) and any(map(str.isalpha, text))


def triple_counts(text: str, bits: int) -> np.ndarray:
    """Counts of the byte triples of a text, hashed to ``bits`` bits and taken in blocks."""
    raw = np.frombuffer(text.encode(), dtype=np.uint8)
    counts = np.zeros(1 << bits)
    for at in range(0, len(raw) - 2, _BLOCK):
        b = raw[at:at + _BLOCK + 2].astype(np.uint32)
        codes = (b[:-2] << 16 | b[1:-1] << 8 | b[2:]) * np.uint32(2654435761)
        counts += np.bincount(codes >> np.uint32(32 - bits), minlength=1 << bits)
    return counts


def triple_shares(text: str) -> np.ndarray:
    """Square roots of the shares of hashed byte triples of the lower-cased text."""
    counts = triple_counts(f"  {text.lower()} ", DIM.bit_length() - 1)
    return np.sqrt(counts / counts.sum())


def letter_triples(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashed triples of the letters of a text, and how often each occurs."""
    counts = triple_counts(f" {_NOT_LETTERS.sub(' ', text.lower()).strip()} ", _KNOWN_BITS)
    found = np.flatnonzero(counts)
    return found, counts[found]


@dataclass
class LanguageModel:
    """Weights of the family machines and of the pair machines of each family."""

    families: dict[str, tuple[np.ndarray, float]] = field(default_factory=dict)
    members: dict[str, list[str]] = field(default_factory=dict)
    pairs: dict[tuple[str, str], tuple[np.ndarray, float]] = field(default_factory=dict)

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and confidence; ``und`` and 0 for a text without letters."""
        if not self.members or not has_letter(text):
            return UNKNOWN, 0.0
        x = triple_shares(text)
        sure = {f: float(w @ x) + b for f, (w, b) in self.families.items()}
        family = max(sorted(sure), key=sure.get)
        among = np.exp(_SCALE * (np.array(list(sure.values())) - sure[family]))
        won = {lang: [] for lang in self.members[family]}
        for a, b in combinations(self.members[family], 2):
            w, bias = self.pairs[a, b]
            p = float(sigmoid(_SCALE * (float(w @ x) + bias)))
            won[a].append(p)
            won[b].append(1.0 - p)
        lang = max(sorted(won), key=lambda k: (sum(p > 0.5 for p in won[k]), sum(won[k])))
        return lang, float(min([1.0, *won[lang]]) / among.sum())


def fit_language_model(sample: pd.DataFrame) -> LanguageModel:
    """Fit all machines on a table of ``text`` and ``label`` (the language)."""
    sample = sample[sample["text"].map(has_letter).astype(bool)]
    langs = np.array([str(x) for x in sample["label"]], dtype=object)
    xs = [triple_shares(t) for t in sample["text"]]
    rows = [np.flatnonzero(x) for x in xs]
    values = [x[i] for x, i in zip(xs, rows)]
    model = LanguageModel()
    for lang in sorted(set(langs)):
        model.members.setdefault(family_of(lang), []).append(lang)
    families = np.array([family_of(x) for x in langs], dtype=object)

    def machine(use: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, float]:
        at = np.flatnonzero(use)
        return fit_svm([rows[i] for i in at], [values[i] for i in at], np.where(first[at], 1.0, -1.0), DIM, c=10.0)

    everything = np.ones(len(langs), dtype=bool)
    for f in model.members:
        model.families[f] = machine(everything, families == f)
        for a, b in combinations(model.members[f], 2):
            model.pairs[a, b] = machine((langs == a) | (langs == b), langs == a)
    return model


@dataclass
class KnownTriples:
    """Letter triples seen in each language, and the share of them that a text needs to fit."""

    seen: dict[str, np.ndarray] = field(default_factory=dict)
    least: dict[str, float] = field(default_factory=dict)

    def fits(self, text: str, lang: str) -> bool:
        found, counts = letter_triples(text)
        return counts[~self.seen[lang][found]].sum() <= (1 - self.least[lang]) * counts.sum() + _FREE


def learn_triples(sample: pd.DataFrame) -> KnownTriples:
    """Triples of each language in a table of ``text`` and ``label``.

    The share needed is set by every second text, held against the others;
    a language with a single text has none to hold out and takes every text.
    """
    known = KnownTriples()
    sample = sample[sample["text"].map(has_letter).astype(bool)]
    for lang, texts in sample.groupby(sample["label"].astype(str))["text"]:
        triples = [letter_triples(t) for t in texts]
        seen = np.zeros(1 << _KNOWN_BITS, dtype=bool)
        for found, _ in triples[::2]:
            seen[found] = True
        shares = [counts[seen[found]].sum() / counts.sum() for found, counts in triples[1::2]]
        for found, _ in triples[1::2]:
            seen[found] = True
        known.seen[lang] = seen
        known.least[lang] = _FIT * float(np.quantile(shares, 0.01)) if shares else 0.0
    return known


def language_sample(docs: DataFrame, learn_from: Callable[[Column], Column], per_language: int) -> pd.DataFrame:
    """About ``per_language`` documents of each language among those to learn from."""
    labels = docs.select("doc_id", F.col("lang").cast("string").alias("lang"))
    return labelled_texts(docs, labels, "lang", learn_from, per_language)[0]


def language_model(docs: DataFrame, learn_from: Callable[[Column], Column], per_language: int = 500) -> LanguageModel:
    return fit_language_model(language_sample(docs, learn_from, per_language))


def identify(model: LanguageModel) -> Callable[[Column], Column]:
    """Column function from a text to a struct of ``lang`` and ``score`` (0 to 1)."""

    @F.pandas_udf("lang string, score double")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([model.predict(t) for t in texts], columns=["lang", "score"])

    return run


def predict_languages(docs: DataFrame, learn_from: Callable[[Column], Column], per_language: int = 500) -> DataFrame:
    """Language of every whole text: ``doc_id, held_out, lang_pred, score``.

    Only texts are read for a prediction.  A null text or one without
    letters, and every text when no document has a language to learn from,
    gets ``und`` with score 0.  Repeated rows each get their own result;
    other columns are ignored.
    """
    model = language_model(docs, learn_from, per_language)
    out = docs.select("doc_id", (~learn_from(F.col("doc_id"))).alias("held_out"),
                      identify(model)(F.col("text").cast("string")).alias("p"))
    return out.select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), F.col("p.score").alias("score"))


def drop_unidentified(docs: DataFrame, learn_from: Callable[[Column], Column] = lambda doc_id: F.lit(True),
                      per_language: int = 500) -> DataFrame:
    """The documents, all columns kept, whose language is recognised.

    A document goes when its text is null, has no letter, or has too few of
    the letter triples of the learned language that is nearest to it.  If no
    text has a language to learn from, nothing can be told and all stay.
    """
    sample = language_sample(docs, learn_from, per_language)
    if not sample["text"].map(has_letter).any():
        return docs
    model, known = fit_language_model(sample), learn_triples(sample)

    @F.pandas_udf("boolean")
    def recognised(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            langs = [model.predict(t)[0] for t in texts]
            yield pd.Series([lang != UNKNOWN and bool(known.fits(t, lang)) for t, lang in zip(texts, langs)], dtype=bool)

    return docs.where(recognised(F.col("text").cast("string")))
