"""Per-channel series features.

A series is the surviving rows of one (``log_id``, ``channel``), ordered by
``time`` then ``ingest_ts``. Offsets count rows, not elapsed time, and do not
reset when the satellite (``PRN``) changes. All features look back at most
:data:`LOOKBACK` rows, except the lag fills, so they run on
:func:`spoofscope.operators.ordered.chunked_windows`.

Feature groups:

* rolling means and sample deviations over 5 and 20 rows
* differences over 1 and 3 rows
* lags over 1 and 3 rows, gaps filled from later rows (``back``) or, for live
  use, only from earlier rows (``forward``)
* residuals: Doppler and range rates, phase acceleration, clock-correction
  deviation and the Doppler-pseudorange consistency residual
* wavelet spectral entropy of the last 16 correlator values
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from spoofscope.functions import signal, wavelet
from spoofscope.functions.parsing import finite
from spoofscope.operators.ordered import DEFAULT_CHUNK_MS, Fill, chunked_windows
from spoofscope.schema import SERIES_KEYS, SERIES_ORDER

# Longest look-back of any bounded feature: the 20-row rolling window.
LOOKBACK = 19

ROLL_COLUMNS = ("CN0", "Carrier_Doppler_hz", "Carrier_phase", "PC")
TEMPORAL_COLUMNS = (*ROLL_COLUMNS, "delta_metric", "ratio_metric", "qsqm")
ROLL_SIZES = (5, 20)
DIFF_STEPS = (1, 3)
LAG_STEPS = (1, 3)
ENTROPY_COLUMNS = ("PC", "EC", "LC")
RESIDUALS = ("doppler_rate", "pseudorange_rate", "carrier_phase_acc", "tcd_deviation", "doppler_pseudo_residual")

# Range change per Doppler hertz: the L1 wavelength in metres with the sign of a closing range.
DOPPLER_TO_RANGE = 0.1903
TCD_WINDOW = 10


def _frame(w: WindowSpec, n: int) -> WindowSpec:
    return w.rowsBetween(-(n - 1), 0)


def rolling_mean(c: str, n: int, w: WindowSpec) -> Column:
    """Mean of the non-NULL values among this row and the n-1 before it."""
    return F.avg(c).over(_frame(w, n))


def rolling_std(c: str, n: int, w: WindowSpec) -> Column:
    """Sample deviation over the trailing n rows; 0 with fewer than two values."""
    return F.coalesce(F.stddev_samp(c).over(_frame(w, n)), F.lit(0.0))


def diff(c: str, k: int, w: WindowSpec) -> Column:
    """c minus its value k rows earlier; 0 without such a row or with a NULL end."""
    return F.coalesce(finite(F.col(c) - F.lag(c, k).over(w)), F.lit(0.0))


def lag_source(c: str, k: int) -> str:
    return f"_lag_{c}_{k}"


def rolling_mean_columns(w: WindowSpec, cols: Sequence[str] = ROLL_COLUMNS) -> list[Column]:
    return [rolling_mean(c, n, w).alias(f"{c}_rollmean{n}") for c in cols for n in ROLL_SIZES]


def rolling_std_columns(w: WindowSpec, cols: Sequence[str] = ROLL_COLUMNS) -> list[Column]:
    return [rolling_std(c, n, w).alias(f"{c}_rollstd{n}") for c in cols for n in ROLL_SIZES]


def diff_columns(w: WindowSpec, cols: Sequence[str] = ROLL_COLUMNS, by_step: bool = False) -> list[Column]:
    if by_step:
        return [diff(c, k, w).alias(f"{c}_diff{k}") for k in DIFF_STEPS for c in cols]
    return [diff(c, k, w).alias(f"{c}_diff{k}") for c in cols for k in DIFF_STEPS]


def lag_source_columns(w: WindowSpec, cols: Sequence[str]) -> list[Column]:
    return [F.lag(c, k).over(w).alias(lag_source(c, k)) for c in cols for k in LAG_STEPS]


def lag_fills(cols: Sequence[str], direction: str, by_step: bool = False) -> list[Fill]:
    pairs = [(c, k) for k in LAG_STEPS for c in cols] if by_step else [(c, k) for c in cols for k in LAG_STEPS]
    return [Fill(f"{c}_lag{k}", lag_source(c, k), direction) for c, k in pairs]


def residual_columns(w: WindowSpec) -> list[Column]:
    """Doppler and range rates, phase acceleration, clock deviation, consistency residual."""
    dop, rng, phase, tcd = (F.col(c) for c in ("Carrier_Doppler_hz", "Pseudorange_m", "Carrier_phase", "TCD"))
    doppler_rate = F.coalesce(finite(dop - F.lag(dop, 1).over(w)), F.lit(0.0))
    pseudorange_rate = F.coalesce(finite(rng - F.lag(rng, 1).over(w)), F.lit(0.0))
    p1, p2 = F.lag(phase, 1).over(w), F.lag(phase, 2).over(w)
    carrier_phase_acc = F.coalesce(finite((phase - p1) - (p1 - p2)), F.lit(0.0))
    tcd_deviation = finite(tcd - F.avg(tcd).over(_frame(w, TCD_WINDOW)))
    residual = finite(pseudorange_rate + dop * F.lit(DOPPLER_TO_RANGE))
    return [
        doppler_rate.alias("doppler_rate"),
        pseudorange_rate.alias("pseudorange_rate"),
        carrier_phase_acc.alias("carrier_phase_acc"),
        tcd_deviation.alias("tcd_deviation"),
        residual.alias("doppler_pseudo_residual"),
    ]


def _entropy_stage(df: DataFrame, w: WindowSpec, cols: Sequence[str]) -> DataFrame:
    """Lags -> coefficients -> entropy in separate projections, so no expression is expanded 15 times."""
    n = wavelet.WINDOW
    lagged = df.select(
        "*",
        *[F.lag(c, n - 1 - i).over(w).alias(f"_x_{c}_{i}") if i < n - 1 else F.col(c).alias(f"_x_{c}_{i}")
          for c in cols for i in range(n)],
    )
    keep = [f"`{c}`" for c in df.columns]
    coeff_sql, valid_sql = [], []
    for c in cols:
        xs = [f"_x_{c}_{i}" for i in range(n)]
        coeff_sql += [f"{e} AS `_d_{c}_{k}`" for k, e in enumerate(wavelet.coefficient_sql(xs))]
        present = " AND ".join(f"`{x}` IS NOT NULL" for x in xs)
        nonzero = " OR ".join(f"`{x}` <> 0" for x in xs)
        valid_sql.append(f"(({present}) AND ({nonzero})) AS `_v_{c}`")
    coeffs = lagged.selectExpr(*keep, *coeff_sql, *valid_sql)
    n_coeff = wavelet.detail_matrix(n).shape[0]
    valid = [f"`_v_{c}`" for c in cols]
    mags = coeffs.selectExpr(
        *keep, *valid,
        *[f"{wavelet.magnitude_sql(f'_d_{c}_{k}')} AS `_m_{c}_{k}`" for c in cols for k in range(n_coeff)],
    )
    totals = mags.selectExpr(
        "*", *[" + ".join(f"`_m_{c}_{k}`" for k in range(n_coeff)) + f" AS `_t_{c}`" for c in cols]
    )
    ent = [
        f"{wavelet.entropy_sql([f'_m_{c}_{k}' for k in range(n_coeff)], f'_t_{c}', f'`_v_{c}`')} AS `{c}_spectral_entropy`"
        for c in cols
    ]
    return totals.selectExpr(*keep, *ent)


def entropy_compute(cols: Sequence[str] = ENTROPY_COLUMNS):
    def compute(df: DataFrame, w: WindowSpec) -> DataFrame:
        return _entropy_stage(df, w, cols)

    return compute


def run_series(
    rows: DataFrame,
    compute,
    fills: Sequence[Fill] = (),
    chunk_ms: int | None = DEFAULT_CHUNK_MS,
    keys: Sequence[str] = SERIES_KEYS,
    order: Sequence[str] = SERIES_ORDER,
    lookback: int = LOOKBACK,
    chunk: str | None = None,
) -> DataFrame:
    """Run a feature ``compute`` over channel series (rows need a time).

    ``lookback`` is the longest look-back of ``compute`` in rows; a smaller
    value makes the chunk-boundary pass smaller. ``chunk`` names a column for
    the part of the log that a row was dealt to.
    """
    return chunked_windows(rows, keys, order, compute, lookback, fills=fills, chunk_ms=chunk_ms, chunk=chunk)


def with_signal_metrics(rows: DataFrame) -> DataFrame:
    """Rows plus the eight row-level signal-quality metrics."""
    return rows.select("*", *signal.signal_metric_columns())


def temporal_compute(cols: Sequence[str] = TEMPORAL_COLUMNS):
    """All rolling, difference and lag sources of ``cols`` in the documented order."""

    def compute(df: DataFrame, w: WindowSpec) -> DataFrame:
        return df.select(
            "*",
            *rolling_mean_columns(w, cols),
            *rolling_std_columns(w, cols),
            *diff_columns(w, cols, by_step=True),
            *lag_source_columns(w, cols),
        )

    return compute


def channel_compute(df: DataFrame, w: WindowSpec) -> DataFrame:
    """The signal-quality metrics and every bounded series feature of the channel feature table."""
    out = with_signal_metrics(df).select("*", *residual_columns(w))
    out = temporal_compute()(out, w)
    return _entropy_stage(out, w, ENTROPY_COLUMNS)
