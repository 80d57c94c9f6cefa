"""Jobs on small invented tables whose results are worked out by hand."""

import math
from pathlib import Path

import pytest

from helpers import tracking_rows
from spoofscope.plans import evaluation, ingest, tracking
from spoofscope.sources.tables import FOLD_SCORES_SCHEMA


def test_ingest_accepts_or_quarantines_every_row(spark, tmp_path):
    rows = [
        {"CN0": "41.5"}, {"channel": None}, {"time": None}, {"Carrier_Doppler_hz": "nan"}, {"Pseudorange_m": ""},
        {"log_id": "M", "CN0": "?"},
    ]
    tracking_rows(spark, rows).write.parquet(f"{tmp_path}/tracking_log.parquet")
    out = str(tmp_path / "out")
    got = ingest.ingest_tracking_log(spark, str(tmp_path), out).orderBy("log_id").collect()
    assert [(r["log_id"], r["CN0"]) for r in got] == [("L", 41.5), ("M", None)]
    held = spark.read.parquet(f"{out}/quarantine").collect()
    assert sorted(r["reason"] for r in held) == ["bad_doppler", "bad_pseudorange", "missing_channel", "missing_time"]
    assert {r["Carrier_Doppler_hz"] for r in held} == {"1", "nan"}
    assert sorted(map(tuple, spark.read.parquet(f"{out}/report").collect())) == [("L", 1, 4), ("M", 1, 0)]


def _fold_scores(spark, folder, rows):
    names = [f.name for f in FOLD_SCORES_SCHEMA.fields]
    data = [tuple(dict(zip(("run_id", "time", "fold", "label", "prob"), r)).get(n) for n in names) for r in rows]
    spark.createDataFrame(data, FOLD_SCORES_SCHEMA).write.parquet(f"{folder}/fold_scores.parquet")


def test_evaluation_of_four_epochs(spark, tmp_path):
    _fold_scores(spark, tmp_path, [(1, t, 0, y, p) for t, y, p in [(1, 0, 0.1), (2, 0, 0.205), (3, 0, 0.9), (4, 1, 0.8)]])
    out = str(tmp_path / "thresholds")
    row = evaluation.oof_evaluation(spark, str(tmp_path), out).first().asDict()
    # The lowest threshold of best F1 is the first grid point above 0.205.
    assert (row["rows"], row["positives"], row["best_point"]) == (4, 1, 16)
    assert [row[c] for c in ("f1_default", "best_f1", "weighted_f1_default", "weighted_f1_tuned")] == pytest.approx([2 / 3, 2 / 3, 23 / 30, 23 / 30])
    assert [tuple(r) for r in spark.read.schema("run_id long, threshold double").json(out).collect()] == [(1, row["best_threshold"])]
    report = evaluation.classification_report(spark, str(tmp_path)).where("kind = 'default'").collect()
    want = {
        "Authentic (0)": (1, 2 / 3, 0.8, 3), "Spoofed (1)": (0.5, 1, 2 / 3, 1), "accuracy": (None, None, 0.75, 4),
        "macro avg": (0.75, 5 / 6, 11 / 15, 4), "weighted avg": (0.875, 0.75, 23 / 30, 4),
    }
    got = {r["row"]: tuple(r)[3:] for r in report}
    assert got.keys() == want.keys() and all(got[k] == pytest.approx(want[k]) for k in want)


def test_every_channel_row_gets_its_epochs_statistics(spark, tmp_path):
    rows = [{"time": t, "channel": c, "CN0": v, "Carrier_Doppler_hz": d, "PC": p}
            for t, c, v, d, p in [(0, "a", "40", "10", "5"), (0, "b", "44", "30", "0"), (1000, "a", "39", "10", "2")]]
    tracking_rows(spark, rows).write.parquet(f"{tmp_path}/tracking_log.parquet")
    for job in (tracking.cross_channel_features, tracking.channel_features):
        got = job(spark, str(tmp_path)).orderBy("time", "channel").collect()
        assert [(r["time"], r["channel"]) for r in got] == [(0, "a"), (0, "b"), (1000, "a")]
        assert [r["CN0_std"] for r in got[:2]] == pytest.approx([math.sqrt(8)] * 2)
        assert [(r["CN0_mean"], r["Carrier_Doppler_hz_range"], r["PC_sum"]) for r in got] == [(42, 20, 5), (42, 20, 5), (39, 0, 2)]
    # The last job's rows also carry the channel's own series.
    assert got[2]["CN0_rollmean5"] == 39.5 and got[2]["CN0_diff1"] == -1.0 and got[2]["CN0_lag1"] == 40.0


def test_approximate_reports_are_close(spark, tmp_path):
    rows = [{"time": 1000 * (i // 2), "CN0": str(i)} for i in range(201)]
    tracking_rows(spark, rows).write.parquet(f"{tmp_path}/tracking_log.parquet")
    q = tracking.approx_cn0_quantiles(spark, str(tmp_path)).first()
    assert (q["n"], q["p05"], q["p50"], q["p95"]) == (201, *(pytest.approx(v, abs=3) for v in (10, 100, 190)))
    e = tracking.approx_epochs_per_log(spark, str(tmp_path)).first()
    assert e["rows"] == 201 and e["epochs_estimate"] == pytest.approx(101, rel=0.1)
