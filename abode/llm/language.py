"""Language identification from averaged subword embeddings.

Every run of three bytes of the lower-cased text is hashed to an embedding; their mean feeds a linear softmax. Both are
trained together by stochastic gradient descent in numpy. Since the classifier is linear, embeddings and weights fold
into one table of scores per subword, and predicting a text of any length is one table lookup per byte.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from abode.llm.rolling import LOWER
from abode.llm.texts import map_texts

BUCKETS = 1 << 14
UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")


def subwords(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed byte trigrams of all texts, and where each text begins; every text has at least one."""
    data = [b" " + t.encode() + b"  " for t in texts]
    b = LOWER[np.frombuffer(b"".join(data), np.uint8)].astype(np.uint32)
    h = np.zeros(len(b), np.uint32)
    h[:-2] = (b[:-2] * np.uint32(0x01000193) ^ b[1:-1]) * np.uint32(0x01000193) ^ b[2:]
    h *= np.uint32(0x9E3779B1)
    return (h >> np.uint32(32 - 14)).astype(np.int32), np.cumsum([0, *map(len, data)])[:-1]


@dataclass
class LanguageModel:
    """Scores per subword and language, the softmax temperature, and the score below which a prediction is unsure."""

    languages: list[str]
    scores: np.ndarray
    temperature: float = 1.0
    unsure: float = 0.0

    def probabilities(self, means: np.ndarray) -> np.ndarray:
        z = means / self.temperature
        e = np.exp(z - z.max(1, keepdims=True))
        return e / e.sum(1, keepdims=True)

    def predict(self, texts: list[str]) -> list[tuple[str, float, bool]]:
        """Language, score and whether the score is too low to rely on."""
        if not self.languages or not texts:
            return [(UNKNOWN, 0.0, True)] * len(texts)
        grams, first = subwords(texts)
        sums = np.stack([np.add.reduceat(self.scores[:, k][grams], first, dtype=np.float64)
                         for k in range(len(self.languages))], 1)
        p = self.probabilities(sums / np.diff([*first, len(grams)])[:, None])
        return [(self.languages[k], float(row[k]), bool(row[k] < self.unsure)) if LETTER.search(text)
                else (UNKNOWN, 0.0, True) for text, row, k in zip(texts, p, p.argmax(1))]


def train(samples: list[tuple[str, bytes, bytes]], width: int = 12, epochs: int = 12, rate: float = 20.0,
          trusted: float = 0.99, seed: int = 7) -> LanguageModel:
    """Fit embeddings and softmax on (language, subword ids, counts) samples.

    A fifth of the samples is kept out of the training. It sets the temperature that makes scores match how often they
    are right, and the lowest score at which ``trusted`` of the predictions are right.
    """
    languages = sorted({s[0] for s in samples})
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32))
    rng = np.random.default_rng(seed)
    label = np.array([languages.index(s[0]) for s in samples])

    def dense(rows):
        x = np.zeros((len(rows), BUCKETS), np.float32)
        for k, row in enumerate(rows):
            x[k, np.frombuffer(samples[row][1], "<i4")] = np.frombuffer(samples[row][2], "<i4")
        return x / x.sum(1, keepdims=True)

    order = rng.permutation(len(samples))
    held, used = order[:len(order) // 5], order[len(order) // 5:]
    embed = rng.normal(0, 0.1, (BUCKETS, width)).astype(np.float32)
    weight = rng.normal(0, 0.1, (width, len(languages))).astype(np.float32)
    for epoch in range(epochs):
        for rows in np.array_split(rng.permutation(used), -(-len(used) // 64)):
            x = dense(rows)
            mean = x @ embed
            z = mean @ weight
            p = np.exp(z - z.max(1, keepdims=True))
            p /= p.sum(1, keepdims=True)
            p[np.arange(len(rows)), label[rows]] -= 1
            step = rate * (1 - epoch / epochs) / len(rows)
            back = x.T @ (p @ weight.T)
            weight -= 0.1 * step * mean.T @ p
            embed -= step * 10 * back
    model = LanguageModel(languages, embed @ weight)
    if len(held):
        means = np.concatenate([dense(rows) @ model.scores for rows in np.array_split(held, -(-len(held) // 64))])

        def loss(t):
            model.temperature = t
            return -np.log(model.probabilities(means)[np.arange(len(held)), label[held]] + 1e-12).mean()
        model.temperature = min(np.geomspace(0.02, 5, 40), key=loss)
        p = model.probabilities(means)
        order = np.argsort(-p.max(1))
        right = np.cumsum((p.argmax(1) == label[held])[order]) / np.arange(1, len(held) + 1)
        enough = np.flatnonzero(right >= trusted)
        model.unsure = float(p.max(1)[order[enough[-1]]]) if len(enough) else 1.0
    return model


def fit_languages(docs: DataFrame, usable: Column, most_rows: int = 3000) -> LanguageModel:
    """Train on rows of ``docs`` for which ``usable`` holds and ``text`` and ``lang`` are not null.

    At most ``most_rows`` rows are used, picked by a hash of their id. Tasks turn their whole texts into subword counts;
    only these reach the Spark driver.
    """
    known = docs.filter(usable & F.col("lang").isNotNull() & F.col("text").isNotNull())
    picked = known.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows)
    rows = known.select("doc_id", "text", "lang").join(F.broadcast(picked), "doc_id").select(
        F.struct("doc_id", "lang").alias("row"), "text")

    def make():
        def counts(texts):
            for text in texts:
                ids, n = np.unique(subwords([text])[0], return_counts=True)
                yield ids.astype("<i4").tobytes(), n.astype("<i4").tobytes()
        return counts

    found = map_texts(rows, make, "ids binary, counts binary", key="row").collect()
    found.sort(key=lambda r: (r["row"]["doc_id"], bytes(r["ids"])))
    return train([(r["row"]["lang"], bytes(r["ids"]), bytes(r["counts"])) for r in found])


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``unsure`` for every document, from its whole text alone.

    A null text or one without a letter is ``und`` with score 0. Repeated rows are predicted each, an empty table gives
    an empty result and other columns are ignored.
    """
    return map_texts(docs, lambda: model.predict, "lang_pred string, score double, unsure boolean")
