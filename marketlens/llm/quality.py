"""A supervised quality classifier on subword embeddings.

Every word and every 2- to 4-gram of characters is hashed to a bucket with a learned vector; a
word that repeats the one before it also counts in a bucket of its own. A document is the average
of its vectors, and a softmax layer turns it into class probabilities. Vectors and layer are
trained together by stochastic gradient descent on a bounded sample of labelled rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.common import training_sample

STEP = np.uint64(0x9E3779B97F4A7C15)
PIECE = 1 << 20
AGAIN = 0  # the bucket of every word that repeats the one before it


def _mix(codes: np.ndarray, bits: int) -> np.ndarray:
    return ((codes ^ codes >> np.uint64(29)) * STEP >> np.uint64(64 - bits)).astype(np.int64)


def buckets(text: str | None, bits: int) -> Iterator[np.ndarray]:
    """The buckets of the words and character n-grams of ``text``, a piece of it at a time."""
    text = f" {text or ''} "
    for start in range(0, len(text) - 1, PIECE):  # pieces share a character, so few n-grams are cut
        points = np.frombuffer(text[start:start + PIECE + 1].encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
        gram, found = points, []
        for n in range(2, 5):
            gram = gram[:-1] * STEP + points[n - 1:]
            found.append(_mix(gram + np.uint64(n), bits))
        word = points > 32
        edges = np.flatnonzero(word[1:] != word[:-1]) + 1
        edges = np.concatenate([[0] * bool(word[0]), edges, [len(points)] * bool(word[-1])]).astype(np.int64)
        if len(edges):
            # A word's hash is the difference of a running sum of mixed characters, weighted by place.
            first, last = edges[::2], edges[1::2]
            place = np.arange(len(points)) - np.repeat(np.concatenate([[0], first]), np.diff(np.concatenate([[0], first, [len(points)]])))
            total = np.concatenate([[0], np.cumsum((points * STEP ^ points >> np.uint64(7)) * (place * 2 + 1).astype(np.uint64))]).astype(np.uint64)
            words = total[last] - total[first]
            again = np.count_nonzero(words[1:] == words[:-1])
            found += [_mix(words, bits), np.full(again, AGAIN)]
        yield np.concatenate(found)


@dataclass(frozen=True)
class QualityModel:
    """``weights[b]`` is bucket b's vector times the output layer; ``bias`` is the layer's own part."""

    weights: np.ndarray
    bias: float
    bits: int

    def score(self, text: str | None) -> float:
        total, n = 0.0, 0
        for ids in buckets(text, self.bits):
            total += float(self.weights[ids].sum(dtype=np.float64))
            n += len(ids)
        return float(1 / (1 + np.exp(-np.clip(total / max(n, 1) + self.bias, -500, 500))))


def fit(examples: list[tuple[np.ndarray, np.ndarray, int]], bits: int, dim: int, epochs: int, rate: float,
        seed: int) -> tuple[np.ndarray, float]:
    """Train on (bucket ids, their shares of the document, class 0 or 1); returns what ``QualityModel`` holds."""
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / dim, 1 / dim, (1 << bits, dim)).astype(np.float32)
    layer, bias = np.zeros((dim, 2), np.float32), np.zeros(2, np.float32)
    layer[:] = rng.normal(0, 0.1, layer.shape)
    steps, done = epochs * len(examples), 0
    for _ in range(epochs):
        for i in rng.permutation(len(examples)):
            ids, share, label = examples[i]
            here = vectors[ids]
            doc = share @ here
            logits = doc @ layer + bias
            p = np.exp(logits - logits.max())
            p /= p.sum()
            p[label] -= 1
            step = np.float32(rate * (1 - done / steps))
            back = layer @ p
            layer -= step * np.outer(doc, p)
            bias -= step * np.float32(0.1) * p
            vectors[ids] = here - step * len(ids) ** 0.5 * share[:, None] * back
            done += 1
    return (vectors @ (layer[:, 1] - layer[:, 0])).astype(np.float32), float(bias[1] - bias[0])


def train_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
                  sample: int = 8_000, bits: int = 18, dim: int = 8, epochs: int = 6, rate: float = 1.0,
                  seed: int = 7) -> QualityModel:
    """Learn ``label`` (0 or 1) from whole texts, on about ``sample`` labelled rows.

    Texts are turned into bucket counts where they lie; one task trains on those of the
    sample, and only the finished weights reach the driver. Null labels and texts teach
    nothing. Without any example every text scores 0.5.
    """
    known = labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label")).where("label in (0, 1)")
    chosen = F.broadcast(training_sample(known, F.col("key"), sample))  # bounded by ``sample``
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).dropna().join(chosen, "key")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for k, body, y in zip(batch["key"], batch["text"], batch["label"]):
                ids, n = np.unique(np.concatenate(list(buckets(body, bits))), return_counts=True)
                out.append((k, ids.astype(np.int32).tobytes(), (n / n.sum()).astype(np.float32).tobytes(), y))
            yield pd.DataFrame(out, columns=["key", "ids", "share", "label"])

    def train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        examples = [(k, np.frombuffer(i, np.int32), np.frombuffer(s, np.float32), y)
                    for b in batches for k, i, s, y in zip(b["key"], b["ids"], b["share"], b["label"])]
        examples.sort(key=lambda e: (e[0], e[3]))
        if examples:
            weights, bias = fit([e[1:] for e in examples], bits, dim, epochs, rate, seed)
            yield pd.DataFrame({"weights": [weights.tobytes()], "bias": [bias]})

    counted = rows.mapInPandas(count, "key long, ids binary, share binary, label int")
    found = counted.repartition(1).mapInPandas(train, "weights binary, bias double").collect()
    if not found:
        return QualityModel(np.zeros(1 << bits, np.float32), 0.0, bits)
    return QualityModel(np.frombuffer(found[0].weights, np.float32), found[0].bias, bits)


def quality_score(text: Column, model: QualityModel) -> Column:
    """The probability of class 1 for each text; a null text scores like an empty one."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype="float64")

    return score(text)
