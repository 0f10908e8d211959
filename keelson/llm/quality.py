"""Quality scores learned from preferences between documents.

A Bradley-Terry model gives each document a strength, linear in features of
its whole text, such that the odds of preferring one document to another are
the exponent of their difference.  Preference pairs come from a labelled
table: each accepted document is preferred to each rejected one it is paired
with.  The decision threshold is a quantile of the strengths.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.tables import free_name, labelled_sample, read_table, text_or_empty

FEATURES = ("size", "word_length", "distinct_words", "repeated_neighbours", "capitals", "digits", "stops",
            "marks", "marked_words", "bars", "line_breaks", "non_ascii", "distinct_lines")
#: Labelled documents of each label read by a fit, lowest hash of the id first.
LABELLED_PER_CLASS = 10_000
#: Preference pairs a fit learns from.
PAIRS = 60_000
#: The score at the decision threshold.
ACCEPTED_SCORE = 0.3

_BYTES = np.arange(256)
_CLASSES = np.stack([
    (_BYTES >= 65) & (_BYTES <= 90),                                # capitals
    (_BYTES >= 48) & (_BYTES <= 57),                                # digits
    np.isin(_BYTES, list(b".,;:?'-")),                              # stops
    np.isin(_BYTES, list(b"!\"#$%&()*+/<=>@[\\]^_`{|}~")),          # marks
    _BYTES == ord("|"),
    _BYTES == ord("\n"),
    _BYTES >= 192,                                                  # first bytes of other letters
]).astype(np.float64).T
_MARK, _SPACE = _CLASSES[:, 3] > 0, np.isin(_BYTES, list(b" \n\t\r"))


def text_features(text: str) -> list[float]:
    """FEATURES of one text; all zero for text without words.

    Shares enter as square roots, which keeps small ones apart from none.
    """
    words = text.split()
    if not words:
        return [0.0] * len(FEATURES)
    n = len(words)
    letters = np.frombuffer(text.encode(), dtype=np.uint8)
    counts = np.bincount(letters, minlength=256)
    capitals, digits, stops, marks, bars, breaks, other = np.sqrt(counts @ _CLASSES / len(text)).tolist()
    distinct = len(set(words))
    lines = text.split("\n")
    # Words that repeat grow slower than the text; this measure does not depend on its length.
    variety = np.log(distinct + 1) / np.log(n + 1)
    marked = np.count_nonzero(_MARK[letters[:-1]] & _SPACE[letters[1:]]) + int(_MARK[letters[-1]])
    return [float(np.log1p(n)) / 10, min(len(text) / n, 30.0) / 10, float(variety),
            (sum(map(eq, words, words[1:])) / n) ** 0.5, capitals, digits, stops, marks,
            min(1.0, marked / n) ** 0.5, bars, breaks, other, len(set(lines)) / len(lines)]


@dataclass(frozen=True)
class PreferenceModel:
    """Strength = weights . features; the threshold is the strength that separates the labels best."""

    weights: tuple[float, ...]
    threshold: float

    def score(self, column: str = "features") -> Column:
        """Between 0 and 1, rising with strength, and ACCEPTED_SCORE at the threshold."""
        strength = sum((F.col(column)[i] * w for i, w in enumerate(self.weights)), F.lit(0.0))
        at = float(np.log(ACCEPTED_SCORE / (1 - ACCEPTED_SCORE)))
        return 1 / (1 + F.exp(-(strength - self.threshold + at)))


def fit_preferences(x: np.ndarray, accepted: np.ndarray, pairs: int = PAIRS, seed: int = 11,
                    steps: int = 400, penalty: float = 1e-4) -> PreferenceModel:
    """Fit strengths by the logistic loss of feature differences over random preference pairs.

    With one label only there is no preference: every document then scores 0.5.
    """
    good, bad = x[accepted], x[~accepted]
    if not len(good) or not len(bad):
        return PreferenceModel((0.0,) * len(FEATURES), float(np.log(ACCEPTED_SCORE / (1 - ACCEPTED_SCORE))))
    rng = np.random.default_rng(seed)
    scale = x.std(axis=0) + 1e-6
    difference = (good[rng.integers(0, len(good), pairs)] - bad[rng.integers(0, len(bad), pairs)]) / scale
    w, speed = np.zeros(x.shape[1]), np.zeros(x.shape[1])
    for _ in range(steps):
        preferred = 1 / (1 + np.exp(np.clip(difference @ w, -50, 50)))
        gradient = penalty * w - difference.T @ preferred / pairs
        speed = 0.9 * speed - 0.5 * gradient
        w = w + speed
    w = w / scale
    return PreferenceModel(tuple(w.tolist()), _best_quantile(good @ w, bad @ w))


def _best_quantile(good: np.ndarray, bad: np.ndarray) -> float:
    """The quantile of all strengths that errs least, counting both labels alike."""
    cuts = np.unique(np.quantile(np.concatenate([good, bad]), np.linspace(0, 1, 2001)))
    errors = (np.searchsorted(np.sort(good), cuts) / len(good)
              + 1 - np.searchsorted(np.sort(bad), cuts) / len(bad))
    best = np.flatnonzero(errors <= errors.min() + 1e-12)
    return float(cuts[best[0]] + cuts[best[-1]]) / 2


def with_features(docs: DataFrame, name: str = "features") -> DataFrame:
    """docs with the features of the whole text in column name; a null text counts as empty."""
    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([text_features(t) for t in texts], dtype=object)

    return docs.withColumn(name, features(text_or_empty()))


def learn_quality(docs: DataFrame, labels: DataFrame, per_class: int = LABELLED_PER_CLASS) -> PreferenceModel:
    """Fit on at most per_class documents of each label; labels has doc_id and quality (0, 1 or null)."""
    sample = labelled_sample(labels, "quality", (0, 1), per_class)
    rows = with_features(docs.select("doc_id", "text").join(sample, "doc_id")).select("quality", "features").collect()
    x = np.array([r["features"] for r in rows], dtype=np.float64).reshape(len(rows), len(FEATURES))
    return fit_preferences(x, np.array([r["quality"] == 1 for r in rows], dtype=bool))


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of docs that score at least ACCEPTED_SCORE, with their columns, whatever their names; other text is rejected."""
    model = learn_quality(docs, labels)
    name = free_name(docs, "features")
    return with_features(docs, name).where(model.score(name) >= ACCEPTED_SCORE).select(*docs.columns)


def held_out(column: str = "doc_id") -> Column:
    """A fifth of the ids, kept from every fit."""
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")) % 5 == 0, F.lit(True))


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score and predicted of every row; held-out rows teach nothing.

    Repeated rows are scored each; an empty table gives no rows.
    """
    model = learn_quality(docs, labels.where(~held_out()))
    return (with_features(docs.select("doc_id", "text"))
            .select("doc_id", held_out().alias("held_out"), model.score().alias("score"))
            .withColumn("predicted", (F.col("score") >= ACCEPTED_SCORE).cast("int")))


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all documents, learned from the labels outside the held-out fifth."""
    return score_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
