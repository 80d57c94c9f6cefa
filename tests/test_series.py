import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from spoofscope.functions import wavelet
from spoofscope.operators import cleaning, epochs, series
from spoofscope.operators.ordered import DEFAULT_CHUNK_MS, _dealt, chunked_windows, ordered_positions
from spoofscope.plans import tracking
from spoofscope.schema import SERIES_KEYS, SERIES_ORDER
from helpers import series_values, tracking_rows


def _run(spark, values, make, fills=(), column="CN0", lookback=19, chunk_ms=None):
    rows = cleaning.surviving_rows(series_values(spark, values, column), need_channel=True)

    def compute(df, w):
        return df.select("*", *make(w))

    out = series.run_series(rows, compute, fills=fills, chunk_ms=chunk_ms, lookback=lookback)
    return out.orderBy("time")


@pytest.mark.parametrize("chunk_ms", [None, 2000])
def test_rolling_mean_and_std(spark, chunk_ms):
    out = _run(spark, [1, None, 3], lambda w: [series.rolling_mean("CN0", 5, w).alias("m"), series.rolling_std("CN0", 5, w).alias("s")], chunk_ms=chunk_ms).collect()
    assert [r["m"] for r in out] == [1.0, 1.0, 2.0]
    assert [r["s"] for r in out][:2] == [0.0, 0.0] and math.isclose(out[2]["s"], math.sqrt(2))


@pytest.mark.parametrize("chunk_ms", [None, 1000])
def test_diff(spark, chunk_ms):
    out = _run(spark, [1, None, 3, 7], lambda w: [series.diff("CN0", 1, w).alias("d")], chunk_ms=chunk_ms).collect()
    assert [r["d"] for r in out] == [0.0, 0.0, 0.0, 4.0]


@pytest.mark.parametrize("chunk_ms", [None, 1000, 3000])
def test_lag_backfill_reads_ahead(spark, chunk_ms):
    fills = series.lag_fills(["CN0"], "back")
    out = _run(spark, [1, None, None, 4, None, 6], lambda w: series.lag_source_columns(w, ["CN0"]), fills, chunk_ms=chunk_ms).collect()
    assert [r["CN0_lag1"] for r in out] == [1.0, 1.0, 4.0, 4.0, 4.0, None]


@pytest.mark.parametrize("chunk_ms", [None, 1000])
def test_causal_fill_only_looks_back(spark, chunk_ms):
    fills = series.lag_fills(["CN0"], "forward")
    out = _run(spark, [1, None, None, 4, None, 6], lambda w: series.lag_source_columns(w, ["CN0"]), fills, chunk_ms=chunk_ms).collect()
    assert [r["CN0_lag1"] for r in out] == [None, 1.0, 1.0, 1.0, 4.0, 4.0]


def test_short_series_lag3_is_null(spark):
    fills = series.lag_fills(["CN0"], "back")
    out = _run(spark, [1, 2, 3], lambda w: series.lag_source_columns(w, ["CN0"]), fills).collect()
    assert [r["CN0_lag3"] for r in out] == [None, None, None]


def test_phase_acceleration_and_tcd_deviation(spark):
    rows = tracking_rows(spark, [{"Carrier_phase": str(v), "TCD": t} for v, t in zip([1, 4, 9, 16], ["2", "4", "", "1"])])
    rows = cleaning.surviving_rows(rows, need_channel=True)
    out = series.run_series(rows, lambda df, w: df.select("*", *series.residual_columns(w)), chunk_ms=None).orderBy("time").collect()
    assert [r["carrier_phase_acc"] for r in out] == [0.0, 0.0, 2.0, 2.0]
    assert [r["tcd_deviation"] for r in out][:3] == [0.0, 1.0, None]


def test_consistency_residual_first_row(spark):
    rows = cleaning.surviving_rows(tracking_rows(spark, [{"Carrier_Doppler_hz": "1000"}]), need_channel=True)
    out = series.run_series(rows, lambda df, w: df.select("*", *series.residual_columns(w)), chunk_ms=None).first()
    assert math.isclose(out["doppler_pseudo_residual"], 190.3)


@pytest.mark.parametrize("window,expected", [
    (np.ones(16), 3.906890596), (np.arange(1, 17), 3.091579593), (np.r_[np.zeros(8), np.ones(8)], 2.679182653),
    (np.tile([1, -1], 8), 3.864231247), (np.r_[np.zeros(15), 1], 2.219220801),
])
def test_wavelet_known_values(window, expected):
    assert abs(wavelet.entropy_numpy(window) - expected) < 1e-8


def test_wavelet_in_spark_matches_numpy(spark):
    rng = np.random.default_rng(7)
    vals = list(rng.normal(1000, 50, 40))
    vals[25] = None
    out = _run(spark, vals, lambda w: [], column="PC", chunk_ms=None)
    rows = cleaning.surviving_rows(series_values(spark, vals, "PC"), need_channel=True)
    got = series.run_series(rows, series.entropy_compute(["PC"]), lookback=15, chunk_ms=7000).orderBy("time").collect()
    arr = np.array([np.nan if v is None else v for v in vals])
    for i, r in enumerate(got):
        want = 0.0 if i < 15 else wavelet.entropy_numpy(arr[i - 15:i + 1])
        assert abs(r["PC_spectral_entropy"] - want) < 1e-9, i
    assert out.count() == 40


def test_wavelet_short_and_null_windows_are_zero(spark):
    rows = cleaning.surviving_rows(series_values(spark, [1.0] * 15, "PC"), need_channel=True)
    got = series.run_series(rows, series.entropy_compute(["PC"]), lookback=15, chunk_ms=None).collect()
    assert all(r["PC_spectral_entropy"] == 0.0 for r in got)


def _random_log(spark, seed, n=120):
    """A made-up log with gaps in time, NULL fields, repeated rows and two channels."""
    rnd = random.Random(seed)
    rows, t = [], 0
    for i in range(n):
        t += rnd.choice([1000, 1000, 1000, 5000, 60000])
        for ch in ("ch0", "ch1"):
            rec = {"time": t, "channel": ch}
            for m in ("CN0", "Carrier_Doppler_hz", "Carrier_phase", "PC", "EC", "LC", "PIP", "PQP", "TCD"):
                rec[m] = "" if rnd.random() < 0.15 else repr(round(rnd.uniform(-50, 50), 3))
            rec["Carrier_Doppler_hz"] = repr(round(rnd.uniform(-50, 50), 3))
            rows.append(rec)
            if rnd.random() < 0.05:
                rows.append(dict(rec))
    return tracking_rows(spark, rows)


@pytest.mark.parametrize("seed", [1, 2])
def test_chunked_equals_plain(spark, seed):
    rows = series.with_signal_metrics(cleaning.surviving_rows(_random_log(spark, seed), need_channel=True))
    key = ["log_id", "channel", "time", "ingest_ts", "CN0"]
    for direction in ("back", "forward"):
        fills = series.lag_fills(series.TEMPORAL_COLUMNS, direction, by_step=True)

        def compute(df, w):
            out = df.select("*", *series.residual_columns(w))
            return series._entropy_stage(series.temporal_compute()(out, w), w, series.ENTROPY_COLUMNS)

        plain = series.run_series(rows, compute, fills=fills, chunk_ms=None).toPandas()
        chunked = series.run_series(rows, compute, fills=fills, chunk_ms=4000).toPandas()
        cols = sorted(c for c in plain.columns)
        a = plain[cols].sort_values(key).reset_index(drop=True)
        b = chunked[cols].sort_values(key).reset_index(drop=True)
        assert len(a) == len(b)
        num = [c for c in cols if a[c].dtype.kind == "f"]
        np.testing.assert_allclose(a[num].to_numpy(float), b[num].to_numpy(float), rtol=1e-9, atol=1e-9, equal_nan=True)


def test_ordered_positions_are_exact(spark):
    rows = cleaning.surviving_rows(_random_log(spark, 3, 60), need_channel=True)
    pos = ordered_positions(rows, SERIES_KEYS, SERIES_ORDER, F.floor(F.col("time") / 7000), total="n").toPandas()
    for _, g in pos.groupby(["log_id", "channel"]):
        g = g.sort_values(["time", "ingest_ts"])
        assert list(g["position"]) == list(range(1, len(g) + 1))
        assert (g["n"] == len(g)).all()


def test_epoch_features_have_428_columns(spark):
    rows = cleaning.surviving_rows(_random_log(spark, 4, 30))
    feats = epochs.epoch_features(rows)
    names = epochs.feature_names()
    assert len(names) == 428
    assert feats.columns == ["log_id", "time", *names, "spoofed"]
    row = feats.first()
    assert all(row[n] is not None for n in names)


def _shuffled_columns(plan):
    """Columns of each shuffle in a physical plan."""
    own = [plan.output().size()] if plan.nodeName() == "Exchange" else []
    children = plan.children()
    return own + [n for i in range(children.size()) for n in _shuffled_columns(children.apply(i))]


def test_epochs_are_built_where_their_rows_lie(spark):
    rows = cleaning.surviving_rows(_random_log(spark, 5, 30))
    for made in (epochs.epoch_features(rows), epochs.channel_features(rows)):
        shuffled = _shuffled_columns(made._jdf.queryExecution().executedPlan().initialPlan())
        # Raw columns travel, not the hundreds of features or their running sums.
        assert shuffled and max(shuffled) <= len(rows.columns) + 5


def test_rows_far_apart_share_a_chunk(spark):
    rows = cleaning.surviving_rows(tracking_rows(spark, [{"time": 1_200_000 * i} for i in range(300)]), need_channel=True)
    assert _dealt(rows, SERIES_KEYS, series.LOOKBACK, DEFAULT_CHUNK_MS, "time").count() == 300


@pytest.mark.parametrize("job", [tracking.temporal_features, tracking.channel_features])
def test_rows_are_read_once_for_counting_and_once_for_all_windows(spark, sf_small, job):
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        plan = job(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert plan.count("FileScan") == 2
