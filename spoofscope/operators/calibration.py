"""From model confidence to the true chance of an attack.

Class-weighted training pushes probabilities up. A run's held-out scores tell
how often epochs of a given score really were attacked: the calibration curve is
the rising function of the score that fits their labels best by least squares.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Cells of the score axis in which curves are fitted before they are joined, and looked up.
CELLS = 1_000
POOLS = "run_id bigint, first double, last double, attacks double, epochs double"
CURVE = "run_id bigint, low double, high double, at_low double, at_high double"


def pooled(pools: pd.DataFrame) -> pd.DataFrame:
    """Pools of neighbouring scores, merged until the share of attacks rises from each to the next."""
    out: list[list] = []
    for run_id, first, last, attacks, epochs in pools.sort_values("first").itertuples(index=False):
        while out and out[-1][3] * epochs >= attacks * out[-1][4]:
            _, first, _, before, n = out.pop()
            attacks, epochs = attacks + before, epochs + n
        out.append([run_id, first, last, attacks, epochs])
    return pd.DataFrame(out, columns=pools.columns)


def as_curve(pools: pd.DataFrame) -> pd.DataFrame:
    """Straight pieces over the whole line: each pool's share, and the rise between neighbours."""
    pools = pooled(pools)
    share = (pools["attacks"] / pools["epochs"]).to_numpy()
    x = np.concatenate([[-np.inf], pools[["first", "last"]].to_numpy().ravel()[1:-1], [np.inf]])
    y = np.repeat(share, 2)
    pieces = pd.DataFrame({"run_id": pools["run_id"].iloc[0], "low": x[:-1], "high": x[1:], "at_low": y[:-1], "at_high": y[1:]})
    return pieces[pieces["low"] < pieces["high"]]


def _cell(score: Column) -> Column:
    return F.floor(F.least(F.greatest(score, F.lit(0.0)), F.lit(1.0)) * CELLS)


def calibration_curves(fold_scores: DataFrame) -> DataFrame:
    """Per run, its curve in pieces: ``low``, ``high`` and the chance of attack at both ends.

    Pooling can start anywhere, so labels are pooled within small cells of the
    score first. A run's task sees the few pools that are left.
    """
    counted = fold_scores.groupBy("run_id", F.col("prob").alias("first"), F.col("prob").alias("last")).agg(
        F.sum("label").cast("double").alias("attacks"), F.count(F.lit(1)).cast("double").alias("epochs")
    )
    in_cells = counted.groupBy("run_id", _cell(F.col("first"))).applyInPandas(pooled, POOLS)
    return in_cells.groupBy("run_id").applyInPandas(as_curve, CURVE)


def calibrated(scores: DataFrame, curves: DataFrame) -> DataFrame:
    """``scores`` with the ``chance`` of attack that their run's curve gives ``prob``, null for runs without a curve.

    Scores meet only the pieces of their own cell.
    """
    cells = F.explode(F.sequence(_cell(F.col("low")), _cell(F.col("high"))))
    pieces = curves.withColumnRenamed("run_id", "of_run").withColumn("cell", cells)
    p, low, high, at_low, at_high = (F.col(c) for c in ("prob", "low", "high", "at_low", "at_high"))
    fits = (F.col("run_id") == F.col("of_run")) & (_cell(p) == F.col("cell")) & (p >= low) & (p < high)
    rise = F.least(at_low + (p - low) / (high - low) * (at_high - at_low), at_high)
    chance = F.when(at_low == at_high, at_low).otherwise(rise)
    return scores.join(pieces, fits, "left").select(*scores.columns, chance.alias("chance"))
