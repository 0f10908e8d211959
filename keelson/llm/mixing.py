"""Mixing documents to target weights by soft domain membership.

A classifier learned from a labelled table gives every document a probability
per domain.  Nonnegative rates, one per document, are then fitted by projected
gradient descent so that the expected tokens per domain match the targets.  A
rate of 1.5 means that the document is read one and a half times on average.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.tables import free_name, labelled_sample, read_table, staged, text_or_empty

#: Wanted shares of tokens by domain; here the domains are languages.
TARGETS = {"en": 0.5, "fr": 0.2, "de": 0.2, "es": 0.1}
#: Labelled documents of each domain read by the classifier's fit.
LABELLED_PER_DOMAIN = 1500
BUCKETS = 512
#: The fit of the rates ends when every domain is this close to its target, as a share of all tokens.
TOLERANCE = 1e-4
MOST_STEPS = 80


def word_shares(text: str) -> tuple[int, np.ndarray]:
    """Number of words, and the square roots of the shares of hashed words."""
    words = text.lower().split()
    hashed = np.fromiter(map(crc32, map(str.encode, words)), dtype=np.int64, count=len(words)) % BUCKETS
    return len(words), np.sqrt(np.bincount(hashed, minlength=BUCKETS) / max(1, len(words)))


@dataclass(frozen=True)
class DomainModel:
    """Softmax regression from word shares to domains."""

    domains: tuple[str, ...]
    weights: np.ndarray = field(repr=False)

    def posteriors(self, shares: np.ndarray) -> np.ndarray:
        z = shares @ self.weights[:-1] + self.weights[-1]
        e = np.exp(z - z.max(axis=1, keepdims=True))
        return e / e.sum(axis=1, keepdims=True)


def fit_domains(shares: np.ndarray, labels: np.ndarray, domains: tuple[str, ...], steps: int = 300,
                penalty: float = 1e-4) -> DomainModel:
    """Fit on rows of shares and indices into domains; without rows all domains are equally likely."""
    w = np.zeros((BUCKETS + 1, len(domains)))
    if len(labels):
        x = np.hstack([shares, np.ones((len(shares), 1))])
        y = np.eye(len(domains))[labels]
        speed = np.zeros_like(w)
        for _ in range(steps):
            p = DomainModel(domains, w).posteriors(shares)
            speed = 0.9 * speed - 1.0 * (x.T @ (p - y) / len(x) + penalty * w)
            w = w + speed
    return DomainModel(domains, w)


def learn_domains(docs: DataFrame, labelled: DataFrame, domains: tuple[str, ...],
                  per_domain: int = LABELLED_PER_DOMAIN) -> DomainModel:
    """Learn from the texts of docs that labelled, a table of (doc_id, domain), names; other domains are left out."""
    sample = labelled_sample(labelled, "domain", domains, per_domain)

    def shares(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"domain": batch["domain"], "shares": [word_shares(t)[1] for t in batch["text"]]})

    texts = docs.select("doc_id", text_or_empty().alias("text")).join(sample, "doc_id").select("domain", "text")
    found = texts.mapInPandas(shares, "domain string, shares array<double>").collect()
    return fit_domains(np.array([r["shares"] for r in found], dtype=np.float64).reshape(len(found), BUCKETS),
                       np.array([domains.index(r["domain"]) for r in found], dtype=np.int64), domains)


def with_posteriors(docs: DataFrame, model: DomainModel) -> DataFrame:
    """doc_id, n_tokens (words) and posterior of every row; a null text has no tokens."""
    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                sizes, shares = zip(*map(word_shares, batch["text"]))
                yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "n_tokens": sizes,
                                    "posterior": list(model.posteriors(np.stack(shares)))})

    return docs.select("doc_id", text_or_empty().alias("text")).mapInPandas(
        predict, "doc_id long, n_tokens long, posterior array<double>")


def rates_after(posteriors: np.ndarray, gradients: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Rates after the given steps, and the point at which the next gradient is due.

    A document's rate depends on its posterior and the steps alone, so no
    per-document state is kept between them.  Steps are accelerated by Nesterov's
    method and start from every document read once.
    """
    rates = ahead = np.ones(len(posteriors))
    for k, gradient in enumerate(gradients):
        new = np.maximum(0, ahead - posteriors @ gradient)
        ahead = new + k / (k + 3) * (new - rates)
        rates = new
    return rates, ahead


def domain_moments(members: DataFrame, width: int) -> tuple[int, np.ndarray, np.ndarray]:
    """All tokens, the mean posterior per token, and the mean of its products, width x width."""
    p = [F.col("posterior")[i] for i in range(width)]
    tokens = F.col("n_tokens")
    row = members.agg(F.sum(tokens), *[F.sum(x * tokens) for x in p],
                      *[F.sum(x * y * tokens) for x in p for y in p]).first()
    total = row[0] or 1
    sums = np.array([x or 0.0 for x in row[1:]]) / total
    return total, sums[:width], sums[width:].reshape(width, width)


def fit_rates(members: DataFrame, targets: np.ndarray, tolerance: float = TOLERANCE,
              most_steps: int = MOST_STEPS) -> list[np.ndarray]:
    """The gradients whose steps bring the expected tokens per domain to the targets.

    members has n_tokens and posterior; targets are multiples of all tokens.
    Each step is one pass over members that returns a single row.  Squares are
    weighted by the inverse moments of the domains, so small domains are
    corrected as fast as large ones and a step length of one is safe.  A domain
    that no document may belong to stays short of its target.
    """
    width = len(targets)
    total, now, moments = domain_moments(members, width)
    if not now.any():
        return []
    weights = np.linalg.inv(moments + 1e-6 * np.eye(width))
    columns = [f"d{i}" for i in range(2 * width)]
    schema = ", ".join(f"{c} double" for c in columns)
    gradients = [weights @ (now - targets)]
    while len(gradients) < most_steps:
        def expected(batches: Iterator[pd.DataFrame], steps: list[np.ndarray] = list(gradients)) -> Iterator[pd.DataFrame]:
            for batch in batches:
                if len(batch):
                    p = np.stack(batch["posterior"].to_numpy())
                    tokens = batch["n_tokens"].to_numpy(dtype=np.float64)
                    sums = [p.T @ (tokens * r) for r in rates_after(p, steps)]
                    yield pd.DataFrame([np.concatenate(sums)], columns=columns)

        row = members.select("n_tokens", "posterior").mapInPandas(expected, schema).agg(*map(F.sum, columns)).first()
        now, ahead = np.array(row[:width]) / total, np.array(row[width:]) / total
        if np.abs(now - targets).max() <= tolerance:
            break
        gradients.append(weights @ (ahead - targets))
    return gradients


def least_upsampling(members: DataFrame, weights: np.ndarray) -> np.ndarray:
    """Targets in the ratio of weights, as multiples of all tokens, at which no domain has to shrink."""
    _, shares, _ = domain_moments(members, len(weights))
    return weights * float(np.max(shares / weights)) if shares.any() else weights


def _fitted(docs: DataFrame, labelled: DataFrame, weights: dict[str, float]):
    model = learn_domains(docs, labelled, tuple(weights))
    members = staged(with_posteriors(docs, model), "domains")
    share = np.array(list(weights.values())) / sum(weights.values())
    return model, members, fit_rates(members, least_upsampling(members, share))


def mixing_rates(docs: DataFrame, labelled: DataFrame, weights: dict[str, float]) -> DataFrame:
    """doc_id, n_tokens, posterior and rate of every row of docs.

    weights are positive.  Rates bring the domains to the ratio of the weights
    without shrinking any.  Documents without words get the rate of their
    posterior too, which changes no total.  An empty table gives no rows.
    """
    _, members, steps = _fitted(docs, labelled, weights)

    @F.pandas_udf("double")
    def rate(posteriors: pd.Series) -> pd.Series:
        return pd.Series(rates_after(np.stack(posteriors.to_numpy()), steps)[0]) if len(posteriors) else pd.Series([], dtype=float)

    return members.withColumn("rate", rate("posterior"))


def copies_at(rate: Column, *key: str) -> Column:
    """Whole copies whose mean is the rate, fixed by a hash of the key; every document stays once at least."""
    chance = F.pmod(F.xxhash64(*key), F.lit(1_000_003)) / 1_000_003
    return F.greatest(F.lit(1), F.floor(rate + chance)).cast("int")


def mix_documents(docs: DataFrame, labelled: DataFrame, weights: dict[str, float]) -> DataFrame:
    """docs with every row repeated by its rate; no row is lost, no column is added or changed, whatever its name."""
    model, _, steps = _fitted(docs, labelled, weights)

    @F.pandas_udf("double")
    def rate(texts: pd.Series) -> pd.Series:
        if not len(texts):
            return pd.Series([], dtype=float)
        return pd.Series(rates_after(model.posteriors(np.stack([word_shares(t)[1] for t in texts])), steps)[0])

    copies = F.array_repeat(F.lit(0), copies_at(rate(text_or_empty()), "doc_id"))
    copy = free_name(docs, "copy")
    return docs.select("*", F.explode(copies).alias(copy)).drop(copy)


def labelled_languages(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, domain) of the documents that labels marks as good; their language is the domain."""
    good = labels.where("quality = 1").select("doc_id")
    return docs.select("doc_id", F.col("lang").alias("domain")).join(good, "doc_id", "left_semi")


def document_rates(spark: SparkSession, folder: str) -> DataFrame:
    """How often to read each document so that the languages' tokens meet their target weights."""
    docs = read_table(spark, folder, "documents")
    rated = mixing_rates(docs, labelled_languages(docs, read_table(spark, folder, "labels")), TARGETS)
    return rated.select("doc_id", "n_tokens", *[F.col("posterior")[i].alias(f"p_{d}") for i, d in enumerate(TARGETS)], "rate")
