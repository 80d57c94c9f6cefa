"""Calibration curves and exact percentiles against plain calculations."""

import random

import numpy as np
import pytest

from spoofscope.operators.calibration import calibrated, calibration_curves
from spoofscope.operators.scoring import score_summary

HELD_OUT = "run_id bigint, time bigint, fold int, label int, prob double"
SCORES = "run_id bigint, log_id string, time bigint, prob double"


def test_chances_worked_out_by_hand(spark):
    held_out = [(1, i, 0, y, p) for i, (p, y) in enumerate([(0.1, 0), (0.2, 1), (0.3, 0), (0.4, 1)])]
    held_out += [(2, 0, 0, 1, 0.5), (2, 1, 0, 0, 0.5)]
    asked = [(1, "L", i, p) for i, p in enumerate([0.0, 0.1, 0.15, 0.2, 0.25, 0.35, 0.4, 0.9, 1.0])] + [(2, "L", 0, 0.7), (3, "L", 0, 0.7)]
    got = calibrated(spark.createDataFrame(asked, SCORES), calibration_curves(spark.createDataFrame(held_out, HELD_OUT)))
    chances = [r.chance for r in got.orderBy("run_id", "time").collect()]
    assert chances[:9] == pytest.approx([0, 0, 0.25, 0.5, 0.5, 0.75, 1, 1, 1]) and chances[9:] == [0.5, None]


def least_squares(labels):
    """The best rising sequence by its min-max formula."""
    n, sums = len(labels), np.concatenate([[0], np.cumsum(labels)])
    return [max(min((sums[b] - sums[a]) / (b - a) for b in range(i + 1, n + 1)) for a in range(i + 1)) for i in range(n)]


def test_curve_is_the_best_rising_one(spark):
    rng = random.Random(4)
    probs = sorted(rng.sample([i / 5000 for i in range(5001)], 150))
    labels = [int(rng.random() < p**2) for p in probs]
    curves = calibration_curves(spark.createDataFrame([(7, i, 0, y, p) for i, (p, y) in enumerate(zip(probs, labels))], HELD_OUT))
    got = calibrated(spark.createDataFrame([(7, "L", i, p) for i, p in enumerate(probs)], SCORES), curves).orderBy("prob")
    chances = [r.chance for r in got.collect()]
    assert chances == pytest.approx(least_squares(labels)) and sum(chances) == pytest.approx(sum(labels))
