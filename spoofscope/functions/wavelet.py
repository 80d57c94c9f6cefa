"""Wavelet spectral entropy of a 16-sample window.

One level of the Daubechies-8 discrete wavelet transform with symmetric
extension gives 15 detail coefficients of the window. Their normalised
absolute values form a distribution whose entropy (in bits) measures how
spread the high-frequency energy is: a clean tracking loop gives a peaked
distribution, a chaotic one a flat one.

The transform is linear, so it folds into one constant 15 x 16 matrix applied
to the window's values; in Spark that is plain arithmetic over lagged
columns, inside generated code, with no Python in the loop.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

WINDOW = 16

# Daubechies-8 high-pass decomposition filter taps g[0..15].
DB8_HIGH_PASS = (
    -0.05441584224310401,
    0.31287159091429995,
    -0.6756307362972898,
    0.5853546836542067,
    0.015829105256349306,
    -0.2840155429615469,
    -0.0004724845739132828,
    0.12874742662047847,
    0.017369301001807547,
    -0.044088253930794755,
    -0.013981027917398282,
    0.008746094047405777,
    0.004870352993451574,
    -0.00039174037337694705,
    -0.0006754494064505693,
    -0.00011747678412476953,
)

# Added to each absolute coefficient so that an all-but-zero window stays defined.
COEFF_FLOOR = 1e-9


def _symmetric_index(i: int, n: int) -> int:
    """Index into x[0..n-1] of extended sample i under half-sample symmetry."""
    while i < 0 or i >= n:
        i = -1 - i if i < 0 else 2 * n - 1 - i
    return i


def detail_matrix(n: int = WINDOW) -> np.ndarray:
    """Matrix D with d = D @ x: the detail coefficients of one DWT level.

    d[k] = sum_j g[j] * x_ext[2k + 1 - j], k = 0 .. (n + len(g) - 1) // 2 - 1.
    """
    g = np.asarray(DB8_HIGH_PASS)
    n_out = (n + len(g) - 1) // 2
    mat = np.zeros((n_out, n))
    for k in range(n_out):
        for j, tap in enumerate(g):
            mat[k, _symmetric_index(2 * k + 1 - j, n)] += tap
    return mat


def entropy_numpy(x: np.ndarray) -> float:
    """Reference implementation for tests: entropy of one window of 16 values."""
    x = np.asarray(x, dtype=float)
    if len(x) < WINDOW or np.isnan(x).any() or not np.any(x != 0):
        return 0.0
    d = np.abs(detail_matrix(len(x)) @ x) + COEFF_FLOOR
    p = d / d.sum()
    return float(-(p * np.log2(p)).sum())


def _double(v: float) -> str:
    """A Spark SQL double literal that parses back to exactly ``v``."""
    return f"{float(v)!r}D"


def coefficient_sql(window: list[str]) -> list[str]:
    """Detail coefficients as SQL expressions over the window's 16 column names (oldest first).

    Built as SQL text so that a wide plan costs one call into the JVM per
    column rather than one per arithmetic node.
    """
    mat = detail_matrix(len(window))
    out = []
    for row in mat:
        terms = [f"({_double(w)} * `{x}`)" for w, x in zip(row, window) if w != 0.0]
        out.append(" + ".join(terms))
    return out


def magnitude_sql(coeff: str) -> str:
    """SQL for one coefficient's floored absolute value."""
    return f"abs(`{coeff}`) + {_double(COEFF_FLOOR)}"


def entropy_sql(mags: list[str], total: str, valid: str) -> str:
    """SQL for -sum p log2 p with p = magnitude / total; 0 where ``valid`` is false."""
    terms = [f"(`{m}` / `{total}`) * log2(`{m}` / `{total}`)" for m in mags]
    return f"CASE WHEN {valid} THEN -({' + '.join(terms)}) ELSE 0.0D END"
