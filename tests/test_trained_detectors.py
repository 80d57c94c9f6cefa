"""Small detectors trained on the smallest data set: saved, reported, published as tables, and trained from CSV files."""

import math

import numpy as np
import pandas as pd
import pytest
from spoofscope.operators import epochs
from spoofscope.plans import  training


def test_larger_training_tables_get_larger_tasks_not_more():
    epoch = len(epochs.feature_names())
    assert [training.training_tasks(n * epoch, 12) for n in (0, 1_000, 60_000, 134_000, 1_340_000)] == [1, 1, 3, 6, 6]
    # Only tasks that would grow too large are split further.
    assert training.training_tasks(100 * training.MOST_VALUES_PER_TASK, 12) == 100
