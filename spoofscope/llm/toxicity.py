"""Toxicity by multiple-instance learning.

Labels mark whole documents, though single sentences offend. Each sentence gets
a probability from its words, a document is toxic unless all its sentences are
harmless (noisy-or), and the weights are trained through that combination from
document labels alone. The sentence probabilities then locate the offence.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spoofscope.llm.labelled import labelled_sample

SENTENCE = re.compile(r"[^.!?\n]+[.!?]*")
WORD = re.compile(r"[^\W_]+")
#: Words are known by themselves and by their beginnings of these lengths, so that inflections share weight.
STEMS = (4, 5, 6)
BUCKETS = 1 << 20
#: Bounds of the training sample, which is fitted on the driver.
SAMPLE_ROWS = 12_000
SAMPLE_CHARS = 20_000
#: Buckets that take part in training: those most associated with the label.
FEATURES = 4_096
MIN_DOCUMENTS = 4
EPOCHS = 300
#: Parts of smaller weight are left out of the model.
LEAST_WEIGHT = 0.05
#: Distinct tokens whose weight a task remembers.
REMEMBERED = 300_000


def token_parts(token: str) -> list[str]:
    """The words of a lower-case token (punctuation doesn't count), marked as whole, and their stems."""
    words = [token] if token.isalnum() else WORD.findall(token)
    return [p for w in words for p in (w + "$", *[w[:n] for n in STEMS if len(w) >= n])]


def bucket(part: str) -> int:
    return crc32(part.encode("utf-8", "surrogatepass")) % BUCKETS


class TokenWeights(dict):
    """Token -> summed weight of its parts, filled as tokens turn up."""

    def __init__(self, parts: dict[str, float]):
        super().__init__()
        self.parts = parts

    def __missing__(self, token: str) -> float:
        if len(self) >= REMEMBERED:
            self.clear()
        self[token] = weight = sum([self.parts[p] for p in token_parts(token) if p in self.parts])
        return weight


def train(texts: list[str], labels: np.ndarray) -> tuple[dict[str, float], float]:
    """Weights of word parts and the bias of the sentence score, from documents and their labels."""
    base = labels.mean() if len(labels) else 0.0
    if not 0 < base < 1:
        return {}, 0.0
    positive = np.zeros(BUCKETS, np.int32)
    seen = np.zeros(BUCKETS, np.int32)
    lowered = [t.lower() for t in texts]
    for text, label in zip(lowered, labels):
        found = {bucket(p) for token in set(text.split()) for p in token_parts(token)}
        ids = np.fromiter(found, np.int64, len(found))
        seen[ids] += 1
        positive[ids] += int(label)
    surprise = np.where(seen >= MIN_DOCUMENTS, np.abs(positive - seen * base) / np.sqrt(np.maximum(seen, 1)), 0)
    chosen = {int(b) for b in np.argsort(-surprise, kind="stable")[:FEATURES] if surprise[b] > 0}
    column: dict[str, int] = {}
    known: dict[str, list[int]] = {}
    document, sentence, feature = [], [], []
    for d, text in enumerate(lowered):
        for match in SENTENCE.finditer(text):
            hits: set[int] = set()
            for token in set(match.group().split()):
                if token not in known:
                    parts = [p for p in token_parts(token) if bucket(p) in chosen]
                    known[token] = [column.setdefault(p, len(column)) for p in parts]
                hits.update(known[token])
            if hits:
                feature.extend(hits)
                sentence.extend([len(document)] * len(hits))
                document.append(d)
    weights = _fit(np.array(document, np.int64), np.array(sentence, np.int64), np.array(feature, np.int64), labels, len(column))
    return {p: float(weights[i]) for p, i in column.items() if abs(weights[i]) > LEAST_WEIGHT}, float(weights[-1])


def _fit(document, sentence, feature, labels, features: int) -> np.ndarray:
    """Adam on the noisy-or likelihood; sentences without a known bucket count as harmless."""
    n = features + 1
    weights, first, second = np.zeros(n), np.zeros(n), np.zeros(n)
    weights[-1] = -3.0
    for step in range(1, EPOCHS + 1):
        z = weights[-1] + np.bincount(sentence, weights[feature], len(document))
        p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        harmless = np.exp(-np.bincount(document, np.logaddexp(0, z), len(labels)))
        pull = np.where(labels == 1, -harmless / np.maximum(1 - harmless, 1e-6), 1.0)
        slope = pull[document] * p
        gradient = np.append(np.bincount(feature, slope[sentence], n - 1), slope.sum()) / len(labels)
        gradient[:-1] += 2e-5 * weights[:-1]
        first = 0.9 * first + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient**2
        weights -= 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return weights


def score_text(text: str, tokens: TokenWeights, bias: float, offensive: float) -> tuple[float, list[int], list[int]]:
    """Score of a text, and the starts and ends of the sentences that score at least ``offensive``."""
    harmless, starts, ends = 1.0, [], []
    for match in SENTENCE.finditer(text):
        weight = sum(map(tokens.__getitem__, set(match.group().lower().split())))
        if weight:
            p = 1 / (1 + np.exp(-min(30.0, max(-30.0, weight + bias))))
            harmless *= 1 - p
            if p >= offensive:
                starts.append(match.start())
                ends.append(match.end())
    return 1 - harmless, starts, ends


class ToxicityModel:
    """A trained sentence model, applied to text columns."""

    def __init__(self, spark: SparkSession, weights: dict[str, float], bias: float, offensive: float = 0.3):
        shared = spark.sparkContext.broadcast(weights)  # the parts in FEATURES buckets

        @F.pandas_udf("score double, starts array<int>, ends array<int>")
        def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            tokens = TokenWeights(shared.value)
            for texts in batches:
                rows = [score_text(t, tokens, bias, offensive) for t in texts]
                yield pd.DataFrame(rows, columns=["score", "starts", "ends"])

        self._score = score

    def score(self, text: Column) -> Column:
        """Struct of ``score`` (0 to 1; null and empty texts 0) and ``starts``, ``ends`` of offending sentences."""
        return self._score(F.coalesce(text.cast("string"), F.lit("")))


def train_toxicity(
    documents: DataFrame, labels: DataFrame, max_rows: int = SAMPLE_ROWS, max_chars: int = SAMPLE_CHARS
) -> ToxicityModel:
    """A model learnt from at most ``max_rows`` documents with a ``toxic`` label, none of them held out.

    Only the text is an input. Without labels of both kinds there is nothing to
    tell apart and every text scores 0.
    """
    sample = labelled_sample(documents, labels, "toxic", ["text"], max_rows, max_chars)
    weights, bias = train(sample["text"].tolist(), sample["label"].to_numpy())
    return ToxicityModel(documents.sparkSession, weights, bias)
