"""Toxicity scores from a factorization machine over hashed terms.

The terms of a text are its distinct words and the beginnings of longer words, hashed. The machine
adds a weight for each term and, for each pair of terms, the product of their factor vectors. It so
learns that two terms together mean more or less than their sum, such as an insult and the mention of
a group.

Only terms that go with the label more than by chance take part, so the thousands of neutral words of
a long text add nothing to its score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from social_stream.llm.labelled_sample import sample_per_label
from social_stream.llm.text_bytes import SpanHasher, add_columns, bytes_of, words

TERM_BITS = 24
BEGINNINGS = (4, 5, 6)


def terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hashed term of every word and word beginning, with repetitions."""
    data, offsets = bytes_of(texts)
    starts, ends = words(data, offsets)
    text = np.searchsorted(offsets, starts, "right") - 1
    spans = SpanHasher(data)
    found, owners = [spans(starts, ends)], [text]
    for n in BEGINNINGS:
        longer = ends - starts > n
        found.append(spans(starts[longer], starts[longer] + n) ^ np.uint64(n << 40))
        owners.append(text[longer])
    return np.concatenate(owners), np.concatenate(found) >> np.uint64(64 - TERM_BITS)


@dataclass
class FactorizationMachine:
    """``terms`` in ascending order, and the weight and factors of each."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, text: np.ndarray, term: np.ndarray, texts: int) -> np.ndarray:
        """Probability of the label for each of ``texts`` texts, each term counted once."""
        if not hasattr(self, "_known"):
            self._known = np.zeros(1 << TERM_BITS, bool)
            self._known[self.terms] = True
        seen = self._known[term]
        place = np.searchsorted(self.terms, term[seen])
        pairs = np.unique(text[seen] * max(1, len(self.terms)) + place)
        owner, place = np.divmod(pairs, max(1, len(self.terms)))
        logit = self.bias + np.bincount(owner, self.weights[place], texts)
        for f in self.factors.T:
            total = np.bincount(owner, f[place], texts)
            logit += 0.5 * (total**2 - np.bincount(owner, f[place]**2, texts))
        return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "_known"}


def _telling_terms(owner: np.ndarray, term: np.ndarray, y: np.ndarray, least: float) -> np.ndarray:
    """Terms whose chi-square value against the label is at least ``least``."""
    values, n = np.unique(term, return_counts=True)
    positive, hits = np.unique(term[y[owner] == 1], return_counts=True)
    hit = np.zeros(len(values))
    hit[np.searchsorted(values, positive)] = hits
    share = y.mean()
    spread = n * share * (1 - share) * (1 - n / len(y))
    chi = (hit - n * share) ** 2 / np.maximum(spread, 1e-9)
    return values[(chi >= least) & (n >= 2)]


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", text: str = "text",
                 key: str = "doc_id", per_label: int = 3000, least_chi_square: float = 15.0,
                 n_factors: int = 4, epochs: int = 100, seed: int = 1) -> FactorizationMachine:
    """Fit on the texts of about ``per_label`` rows of each label, chosen by a hash of ``key``.

    ``labels`` has ``key`` and ``label``, 0 or 1; rows with another label are left out. Whole texts
    are read, and equal texts count once. Without rows of both labels, every text gets the share of
    label 1 among them (0.01 at least, 0.99 at most) or, without any row, 0.01."""
    sample = sample_per_label(labels.where(F.col(label).isin(0, 1)).select(key, label), label,
                              per_label, key)

    def distinct_terms(texts: pa.Array) -> list[pa.Array]:
        owner, term = terms(texts)
        owner, term = np.divmod(np.unique((owner << TERM_BITS) | term.astype(np.int64)),
                                1 << TERM_BITS)
        edges = np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)
        return [pa.ListArray.from_arrays(pa.array(edges), pa.array(term.astype(np.int32)))]

    # The sample is bounded by ``per_label``, so it always fits a broadcast.
    read = docs.select(key, F.lower(F.coalesce(F.col(text), F.lit(""))).alias("lower")).join(
        F.broadcast(sample), key)
    rows = add_columns(read, F.col("lower"), "terms array<int>", distinct_terms,
                       keep=[label]).toArrow().to_batches()
    once = {t.tobytes(): (y, t) for batch in rows for y, t in zip(
        batch.column(label).to_pylist(), batch.column("terms").to_numpy(zero_copy_only=False))}
    once = [once[k] for k in sorted(once)]
    y = np.array([v for v, _ in once], float)
    if len(y) == 0 or y.min() == y.max():
        share = min(max(float(y.mean()) if len(y) else 0.0, 0.01), 0.99)
        return FactorizationMachine(np.empty(0, np.int64), float(np.log(share / (1 - share))),
                                    np.empty(0), np.empty((0, n_factors)))
    owner = np.repeat(np.arange(len(once), dtype=np.int32), [len(t) for _, t in once])
    term = np.concatenate([t for _, t in once])
    chosen = _telling_terms(owner, term, y, least_chi_square)
    taken = np.isin(term, chosen)
    x = np.zeros((len(once), len(chosen)), np.float32)
    x[owner[taken], np.searchsorted(chosen, term[taken])] = 1
    return _descend(chosen.astype(np.int64), x, y, n_factors, epochs, np.random.default_rng(seed))


def _descend(chosen: np.ndarray, x: np.ndarray, y: np.ndarray, n_factors: int, epochs: int,
             random: np.random.Generator) -> FactorizationMachine:
    """Logistic loss by AdaGrad in small batches. A lasso step keeps weights of weak terms at 0."""
    bias, w = float(np.log(y.mean() / (1 - y.mean()))), np.zeros(x.shape[1])
    v = random.normal(0, 0.01, (x.shape[1], n_factors))
    past_b, past_w, past_v = 1e-6, np.full_like(w, 1e-6), np.full_like(v, 1e-6)
    rate, lasso, ridge = 0.5, 2e-5, 1e-3
    for _ in range(epochs):
        for rows in np.array_split(random.permutation(len(y)), max(1, len(y) // 256)):
            part = x[rows]
            mixed = part @ v
            logit = bias + part @ w + 0.5 * (mixed**2 - part @ v**2).sum(1)
            error = (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - y[rows]) / len(rows)
            g_w = error @ part
            g_v = part.T @ (error[:, None] * mixed) - v * g_w[:, None] + ridge * v
            past_b += error.sum() ** 2
            past_w += g_w**2
            past_v += g_v**2
            bias -= rate * error.sum() / np.sqrt(past_b)
            step = rate / np.sqrt(past_w)
            w -= step * g_w
            w = np.sign(w) * np.maximum(np.abs(w) - step * lasso, 0)
            v -= rate * 0.3 * g_v / np.sqrt(past_v)
    return FactorizationMachine(chosen, bias, w, v)


def score_toxicity(docs: DataFrame, model: FactorizationMachine, text: str = "text",
                   keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher for likelier toxic), from the whole text.

    Null and empty texts get the score of a text without any telling term. An input column named
    ``score`` is replaced. ``keep`` limits the input columns that are returned."""
    def score(texts: pa.Array) -> list[pa.Array]:
        owner, term = terms(texts)
        return [pa.array(model.score(owner, term.astype(np.int64), len(texts)))]

    return add_columns(docs, F.lower(F.coalesce(F.col(text), F.lit(""))), "score double", score,
                       keep=keep)
