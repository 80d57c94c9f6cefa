"""Row-level signal-quality metrics of one channel reading.

They describe the shape of the correlation peak (early, late, prompt
correlators), leakage of energy into the quadrature arm, the transmit-receive
time difference and whether the channel is tracking at all. A spoofer that
takes over the tracking loop distorts the peak and the I/Q balance.

``EPS`` is added to each denominator whatever its sign; a zero denominator or
any non-finite result gives NULL instead of an infinity.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spoofscope.functions.parsing import finite

EPS = 1e-9

SIGNAL_METRICS = (
    "delta_metric",
    "ratio_metric",
    "qsqm",
    "pip_pqp_ratio",
    "tow_rx_diff",
    "is_active",
    "pc_reconstructed",
    "pc_residual",
)


def _ratio(num: Column, den: Column) -> Column:
    return finite(F.try_divide(num, den + F.lit(EPS)))


def delta_metric() -> Column:
    """Correlation-peak asymmetry (EC - LC) / (2 PC + EPS)."""
    return _ratio(F.col("EC") - F.col("LC"), F.lit(2.0) * F.col("PC"))


def ratio_metric() -> Column:
    """Peak flatness (EC + LC) / (2 PC + EPS)."""
    return _ratio(F.col("EC") + F.col("LC"), F.lit(2.0) * F.col("PC"))


def qsqm() -> Column:
    """Energy leaking into quadrature, PQP / (PIP + EPS)."""
    return _ratio(F.col("PQP"), F.col("PIP"))


def pip_pqp_ratio() -> Column:
    """The inverse view, PIP / (PQP + EPS); about PIP * 1e9 when PQP is 0."""
    return _ratio(F.col("PIP"), F.col("PQP"))


def tow_rx_diff() -> Column:
    """Transmit time of week minus receive time."""
    return finite(F.col("TOW") - F.col("RX_time"))


def is_active() -> Column:
    """1 while the channel tracks (PC > 0); a missing PC counts as idle."""
    return F.when(F.col("PC") > 0, F.lit(1)).otherwise(F.lit(0)).cast("tinyint")


def pc_reconstructed() -> Column:
    """Magnitude of the prompt I/Q pair, sqrt(PIP^2 + PQP^2)."""
    return finite(F.sqrt(F.col("PIP") * F.col("PIP") + F.col("PQP") * F.col("PQP")))


def pc_residual(reconstructed: Column | None = None) -> Column:
    """Prompt value less the I/Q magnitude."""
    rec = pc_reconstructed() if reconstructed is None else reconstructed
    return finite(F.col("PC") - rec)


def signal_metric_columns() -> list[Column]:
    """The eight metrics, named, in their documented order."""
    return [
        delta_metric().alias("delta_metric"),
        ratio_metric().alias("ratio_metric"),
        qsqm().alias("qsqm"),
        pip_pqp_ratio().alias("pip_pqp_ratio"),
        tow_rx_diff().alias("tow_rx_diff"),
        is_active().alias("is_active"),
        pc_reconstructed().alias("pc_reconstructed"),
        pc_residual().alias("pc_residual"),
    ]
