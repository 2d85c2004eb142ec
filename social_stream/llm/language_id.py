"""Language identification in two steps: the language family first, then the language within it.

Texts are compared by their byte trigrams. One linear support vector machine per family tells it from
the others. Closely related languages are then separated by one machine per pair within the family,
which can give all its weight to the few spellings that differ between the two.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from social_stream.llm.labelled_sample import sample_per_label
from social_stream.llm.text_bytes import add_columns, bytes_of

#: ISO 639-1 codes by family. A language that is not listed is a family of its own.
FAMILIES = {
    "germanic": "af da de en fy is lb nl nn no sv",
    "romance": "ca es fr gl it oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "uralic": "et fi hu",
    "turkic": "az kk ky tr tt uz",
    "indic": "bn gu hi mr ne pa ur",
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}
UNDETERMINED = "und"
BINS_LOG2 = 13
BINS = 1 << BINS_LOG2


def trigram_profiles(texts: pa.Array) -> np.ndarray:
    """One row per text: counts of its byte trigrams in hashed bins, scaled to length 1."""
    data, offsets = bytes_of(texts)
    profiles = np.zeros((len(texts), BINS), np.float32)
    if len(data) >= 3:
        wide = data.astype(np.uint32)
        grams = (wide[:-2] << 16) | (wide[1:-1] << 8) | wide[2:]
        bins = (grams * np.uint32(2654435761)) >> np.uint32(32 - BINS_LOG2)
        row = np.repeat(np.arange(len(texts)), np.diff(offsets))[:-2]
        whole = np.arange(len(grams)) + 3 <= offsets[row + 1]
        counts = np.bincount(row[whole] * BINS + bins[whole], minlength=profiles.size)
        profiles += counts.reshape(profiles.shape)
    norms = np.sqrt(np.einsum("ij,ij->i", profiles, profiles))
    return profiles / np.maximum(norms, 1)[:, None]


def fit_svm(x: np.ndarray, positive: np.ndarray, cost: float = 100.0,
            steps: int = 150) -> tuple[np.ndarray, float]:
    """Weights and bias of a linear machine with squared hinge loss, by accelerated gradient steps.

    Both sides weigh the same, however many rows they have."""
    y = np.where(positive, 1.0, -1.0).astype(np.float32)
    share = np.where(positive, 0.5 / max(1, positive.sum()), 0.5 / max(1, (~positive).sum()))
    share = (cost * share).astype(np.float32)
    w, b = np.zeros(x.shape[1], np.float32), 0.0
    ahead, ahead_b, momentum = w, b, 1.0
    rate = 1.0 / (1.0 + 4 * cost)
    for _ in range(steps):
        slack = np.maximum(0, 1 - y * (x @ ahead + ahead_b)) * y * share
        new_w = ahead - rate * (ahead - 2 * (slack @ x))
        new_b = ahead_b + rate * 2 * float(slack.sum())
        following = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        push = (momentum - 1) / following
        ahead, ahead_b = new_w + push * (new_w - w), new_b + push * (new_b - b)
        w, b, momentum = new_w, new_b, following
    return w, b


@dataclass
class LanguageModel:
    """Families with their languages, and the machines that tell them apart."""

    families: list[list[str]] = field(default_factory=list)
    family_weights: np.ndarray | None = None
    family_bias: np.ndarray | None = None
    pairs: dict[tuple[str, str], tuple[np.ndarray, float]] = field(default_factory=dict)

    def predict(self, profiles: np.ndarray) -> tuple[list[str], np.ndarray]:
        """The language of each row and the certainty of the least certain decision, 0 to 1."""
        n = len(profiles)
        if not self.families:
            return [UNDETERMINED] * n, np.zeros(n)
        family, margin = np.zeros(n, int), np.full(n, np.inf)
        if len(self.families) > 1:
            scores = profiles @ self.family_weights + self.family_bias
            family = scores.argmax(1)
            top = np.sort(scores, 1)
            margin = (top[:, -1] - top[:, -2]) / 2
        labels = np.empty(n, object)
        for k, languages in enumerate(self.families):
            rows = np.flatnonzero(family == k)
            votes = np.zeros((len(rows), len(languages)))
            closest = np.full((len(rows), len(languages)), np.inf)
            for (i, a), (j, b) in combinations(enumerate(languages), 2):
                w, bias = self.pairs[a, b]
                d = profiles[rows] @ w + bias
                votes[:, i] += d > 0
                votes[:, j] += d <= 0
                closest[:, i] = np.minimum(closest[:, i], d)
                closest[:, j] = np.minimum(closest[:, j], -d)
            # Most pairwise wins; among equals, the smallest loss.
            best = (votes + 0.5 * np.tanh(np.minimum(closest, 1e3))).argmax(1)
            labels[rows] = np.array(languages, object)[best]
            margin[rows] = np.minimum(margin[rows], closest[np.arange(len(rows)), best])
        return list(labels), 1 / (1 + np.exp(-4 * np.clip(margin, -20, 20)))


def _spelled(text: str):
    return F.concat(F.lit(" "), F.lower(F.coalesce(F.col(text), F.lit(""))), F.lit(" "))


def fit_languages(labelled: DataFrame, language: str = "lang", text: str = "text",
                  key: str = "doc_id", per_language: int = 500) -> LanguageModel:
    """Fit on about ``per_language`` rows of each language, chosen by a hash of ``key``.

    Whole texts are read. Without labelled rows, the model calls every text undetermined."""
    sample = sample_per_label(labelled, language, per_language, key)

    def sparse(texts: pa.Array) -> list[pa.Array]:
        profiles = trigram_profiles(texts)
        bins = [np.flatnonzero(p).astype(np.int32) for p in profiles]
        return [pa.array(bins, pa.list_(pa.int32())),
                pa.array([p[b] for p, b in zip(profiles, bins)], pa.list_(pa.float32()))]

    rows = add_columns(sample, _spelled(text), "bins array<int>, counts array<float>", sparse,
                       most_rows=256, keep=[language]).toArrow()
    if not len(rows):
        return LanguageModel()
    x = np.zeros((len(rows), BINS), np.float32)
    row = 0
    for batch in rows.to_batches():
        for bins, counts in zip(*(batch.column(c).to_numpy(zero_copy_only=False)
                                  for c in ("bins", "counts"))):
            x[row, bins] = counts
            row += 1
    labels = np.array(rows.column(language).to_pylist(), object)
    by_family: dict[str, list[str]] = {}
    for code in sorted(set(labels)):
        by_family.setdefault(FAMILY_OF.get(code.lower()[:2], code), []).append(code)
    model = LanguageModel(list(by_family.values()))
    if len(by_family) > 1:
        fits = [fit_svm(x, np.isin(labels, languages)) for languages in model.families]
        model.family_weights = np.stack([w for w, _ in fits], 1)
        model.family_bias = np.array([b for _, b in fits])
    for languages in model.families:
        for a, b in combinations(languages, 2):
            rows_of_pair = (labels == a) | (labels == b)
            model.pairs[a, b] = fit_svm(x[rows_of_pair], labels[rows_of_pair] == a)
    return model


def identify(docs: DataFrame, model: LanguageModel, text: str = "text",
             keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (certainty, 0 to 1), from the whole text.

    A text that is null or has no letter is ``und`` with score 0. Input columns with these names are
    replaced. ``keep`` limits the input columns that are returned."""
    def predict(texts: pa.Array) -> list[pa.Array]:
        labels, scores = model.predict(trigram_profiles(texts))
        empty = np.diff(bytes_of(texts)[1]) == 0
        return [pa.array([UNDETERMINED if e else x for e, x in zip(empty, labels)], pa.string()),
                pa.array(np.where(empty, 0.0, scores), pa.float64())]

    spelled = F.when(F.col(text).rlike(r"\p{L}"), _spelled(text)).otherwise("")
    return add_columns(docs, spelled, "lang_pred string, score double", predict, most_rows=256,
                       keep=keep)
