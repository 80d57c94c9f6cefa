"""Text quality by co-training.

Two classifiers see different views of a document: its content (which kinds of
characters follow each other, how often words repeat) and its page metadata
(source, language, size, layout). Labels are few, so over several rounds each
view labels the unlabelled documents it is sure of for the other one. At the
end both are calibrated on labelled documents that neither has seen, and their
calibrated log-odds are added up with fitted weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spoofscope.llm.labelled import labelled_sample

#: Bounds of the samples that are fitted on the driver.
SAMPLE_ROWS = 8_000
UNLABELLED_ROWS = 8_000
SAMPLE_CHARS = 20_000
ROUNDS = 4
#: A view passes on a label only when it is this sure of it, and at most this share of the pool a round.
SURE = 0.95
PASSED_ON = 0.1
RIDGE = 1.0
#: Kinds of characters: lower case, upper case, digit, blank, line end, sentence mark, other sign.
KINDS = 7
SOURCE_BUCKETS = 32
LANGUAGE_BUCKETS = 8


def _kinds() -> np.ndarray:
    """Kind of every code point of the basic plane; beyond it, characters count as lower-case letters."""
    def kind(c: str) -> int:
        if c == "\n":
            return 4
        if c.isspace():
            return 3
        if c.isdigit():
            return 2
        if c.isalpha():
            return 1 if c.isupper() else 0
        return 5 if c in ".,;:?'\"()-" else 6

    return np.array([kind(chr(i)) for i in range(1 << 16)], np.uint8)


KIND_OF = _kinds()


def content_view(text: str) -> np.ndarray:
    """Shares of neighbouring character kinds, share of repeated words, share of distinct words."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    kinds = KIND_OF[np.where(points < 1 << 16, points, ord("a"))].astype(np.int64)
    pairs = np.bincount(kinds[:-1] * KINDS + kinds[1:], minlength=KINDS * KINDS) / max(1, len(kinds) - 1)
    words = text.split()
    repeated = sum(map(str.__eq__, words, words[1:])) / max(1, len(words))
    distinct = len(set(words)) / max(1, len(words)) ** 0.8
    return np.append(np.sqrt(pairs), [repeated, distinct])


def metadata_view(text: str, source: str | None, lang: str | None) -> np.ndarray:
    """Source and language (hashed), size, and layout of lines, sentences and words."""
    view = np.zeros(SOURCE_BUCKETS + LANGUAGE_BUCKETS + 10)
    view[crc32(str(source or "").encode()) % SOURCE_BUCKETS] = 1
    view[SOURCE_BUCKETS + crc32(str(lang or "").encode()) % LANGUAGE_BUCKETS] = 1
    chars, blanks, lines, stops = len(text), text.count(" "), text.count("\n") + 1, text.count(".")
    layout = np.log1p([chars, chars / (blanks + lines), blanks / lines, blanks / (stops + 1), chars / lines])
    view[-10:] = np.append(layout, layout**2)
    return view


@dataclass
class Logistic:
    """Ridge logistic regression on standardised inputs."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, ridge: float = RIDGE) -> Logistic:
        mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-6
        z = np.column_stack([(x - mean) / scale, np.ones(len(x))])
        weights = np.zeros(z.shape[1])
        penalty = np.diag([ridge] * (z.shape[1] - 1) + [1e-3])
        for _ in range(25):
            p = 1 / (1 + np.exp(-np.clip(z @ weights, -30, 30)))
            slope = z.T @ (y - p) - penalty @ weights
            move = np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z + penalty, slope)
            weights = weights + move * min(1.0, 5.0 / (np.abs(move).max() + 1e-12))
            if np.abs(move).max() < 1e-6:
                break
        return cls(mean, scale, weights)

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.mean) / self.scale, -20, 20) @ self.weights[:-1] + self.weights[-1]

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.log_odds(x), -30, 30)))


@dataclass
class QualityModel:
    """Two co-trained views and the calibration that joins them."""

    views: tuple[Logistic, Logistic]
    calibrations: tuple[Logistic, Logistic]
    combined: Logistic

    def scores(self, content: np.ndarray, metadata: np.ndarray) -> np.ndarray:
        """Columns: combined, content and metadata probability of good quality."""
        odds = [c.log_odds(v.log_odds(x)[:, None]) for v, c, x in zip(self.views, self.calibrations, (content, metadata))]
        return np.column_stack([self.combined.probability(np.column_stack(odds)),
                                *(1 / (1 + np.exp(-np.clip(o, -30, 30))) for o in odds)])


def co_train(views: tuple[np.ndarray, np.ndarray], labels: np.ndarray) -> QualityModel | None:
    """Fit both views; ``labels`` is NaN for unlabelled rows. None unless both labels occur often enough."""
    known = np.flatnonzero(~np.isnan(labels))
    kept_back, taught = known[::4], np.setdiff1d(known, known[::4])
    if min(len(np.unique(labels[kept_back])), len(np.unique(labels[taught]))) < 2:
        return None
    pool = np.flatnonzero(np.isnan(labels))
    # What each view learns from: the labelled rows and what the other view has passed on.
    lessons = [dict(zip(taught, labels[taught])) for _ in views]
    for round_ in range(ROUNDS + 1):
        fitted = []
        for x, lesson in zip(views, lessons):
            rows = np.fromiter(lesson, np.int64, len(lesson))
            fitted.append(Logistic.fit(x[rows], np.fromiter(lesson.values(), float, len(lesson))))
        if round_ == ROUNDS or not len(pool):
            break
        for view, x, pupil in zip(fitted, views, reversed(lessons)):
            p = view.probability(x[pool])
            surest = np.argsort(-np.abs(p - 0.5), kind="stable")[: max(1, int(len(pool) * PASSED_ON * (round_ + 1)))]
            for i in surest[np.maximum(p, 1 - p)[surest] >= SURE]:
                pupil.setdefault(pool[i], float(p[i] > 0.5))
    odds = [v.log_odds(x[kept_back])[:, None] for v, x in zip(fitted, views)]
    calibrations = [Logistic.fit(o, labels[kept_back]) for o in odds]
    both = np.column_stack([c.log_odds(o) for c, o in zip(calibrations, odds)])
    return QualityModel(tuple(fitted), tuple(calibrations), Logistic.fit(both, labels[kept_back]))


def _views(texts, sources, langs) -> tuple[np.ndarray, np.ndarray]:
    content = [content_view(t) for t in texts]
    metadata = [metadata_view(t, s, la) for t, s, la in zip(texts, sources, langs)]
    return np.array(content).reshape(-1, KINDS * KINDS + 2), np.array(metadata).reshape(
        -1, SOURCE_BUCKETS + LANGUAGE_BUCKETS + 10
    )


def quality_scorer(
    documents: DataFrame, labels: DataFrame, max_rows: int = SAMPLE_ROWS, unlabelled_rows: int = UNLABELLED_ROWS,
    max_chars: int = SAMPLE_CHARS,
):
    """A function of (text, source, lang) columns giving a struct of three probabilities of good quality.

    ``score`` joins both views, ``content_score`` and ``metadata_score`` are the
    calibrated views. Learnt from at most ``max_rows`` labelled and
    ``unlabelled_rows`` other documents, no held-out ones among the labelled.
    Null texts count as empty. Without labels of both kinds every score is 0.5.
    """
    sample = labelled_sample(documents, labels, "quality", ["text", "source", "lang"], max_rows, max_chars, unlabelled_rows)
    model = co_train(_views(sample["text"], sample["source"], sample["lang"]), sample["label"].to_numpy(float))

    @F.pandas_udf("score double, content_score double, metadata_score double")
    def score(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, sources, langs in batches:
            found = np.full((len(texts), 3), 0.5) if model is None or texts.empty else model.scores(*_views(texts, sources, langs))
            yield pd.DataFrame(found, columns=["score", "content_score", "metadata_score"])

    def of(text: Column, source: Column, lang: Column) -> Column:
        return score(F.coalesce(text.cast("string"), F.lit("")), source.cast("string"), lang.cast("string"))

    return of
