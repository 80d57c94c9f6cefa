"""Scoring with stored fold trees, attack reports and CSV logs, on tables worked out by hand."""

import math

import pytest
from pyspark.sql import functions as F

from helpers import T0, dt, series_values, tracking_rows
from spoofscope.operators import metrics
from spoofscope.plans import tracking, training
from spoofscope.sources.tables import FOLD_TREES_SCHEMA, MODEL_RUNS_SCHEMA


def _bundle(spark, folder, raw):
    runs = [(1, None, 0.9, [0, 2], 1, 1, 0.1, ["CN0_mean"]), (2, None, None, [1], 1, 1, 0.1, ["CN0_mean"])]
    trees = [(1, f, 0, ["CN0_mean"], [30.0], [0.0, v, -v]) for f, v in ((0, 4.0), (2, -50.0))]
    spark.createDataFrame(runs, MODEL_RUNS_SCHEMA).write.parquet(f"{folder}/model_runs.parquet")
    spark.createDataFrame(trees, FOLD_TREES_SCHEMA).write.parquet(f"{folder}/fold_trees.parquet")
    raw.drop("spoofed").write.parquet(f"{folder}/scoring_log.parquet")


def test_detection_follows_the_chosen_run(spark, tmp_path):
    raw = series_values(spark, [20, 40, 25])
    lost = tracking_rows(spark, [{"time": 9000, "Pseudorange_m": "--"}])
    _bundle(spark, str(tmp_path), raw.unionByName(lost))
    got = training.detect_spoofing(spark, str(tmp_path), out_dir=str(tmp_path / "out")).orderBy("time").collect()
    high, low = 1 / (1 + math.exp(-4)), 1 / (1 + math.exp(4))
    # Fold 2 lies behind a gap and isn't loaded; the epoch lost to cleaning is not spoofed.
    assert [r["Spoofed"] for r in got] == [1, 0, 1, 0]
    assert [r["Confidence"] for r in got] == pytest.approx([high, low, high, 0.0])
    csv = spark.read.text(str(tmp_path / "out/csv")).collect()
    assert csv[0][0] == "time,Spoofed,Confidence" and len(csv) == 5
    reasons = training.explain_alarms(spark, str(tmp_path)).orderBy("time").collect()
    assert [tuple(r) for r in reasons] == [("L", 0, 1, "CN0_mean", 4.0), ("L", 2000, 1, "CN0_mean", 4.0)]
    with pytest.raises(ValueError):
        training.detect_spoofing(spark, str(tmp_path), run_id=2)


def test_verdicts_revised_by_late_rows(spark, tmp_path):
    # The epoch at 1 s looks attacked (weak signal) until a strong row comes an hour late; log M has no late rows.
    start = int(T0.timestamp() * 1000)
    seen = [("L", 0, "40", 0), ("L", 1, "20", 0), ("L", 2, "20", 600 - 2), ("M", 0, "20", 0), ("L", 1, "90", 3600), ("L", 3, "20", 3600)]
    rows = [
        {"log_id": log, "channel": f"ch{later}", "time": start + 1000 * s, "CN0": cn0, "ingest_ts": T0 + dt.timedelta(seconds=s + later)}
        for log, s, cn0, later in seen
    ]
    _bundle(spark, str(tmp_path), tracking_rows(spark, rows))
    got = training.revise_late_verdicts(spark, str(tmp_path)).orderBy("time").collect()
    high, low = 1 / (1 + math.exp(-4)), 1 / (1 + math.exp(4))
    assert [(r.log_id, r.time, r.first_spoofed, r.final_spoofed) for r in got] == [("L", start + 1000, 1, 0), ("L", start + 3000, 0, 1)]
    assert [(r.first_confidence, r.final_confidence) for r in got] == [pytest.approx((high, low)), pytest.approx((0.0, high))]


def test_attacks_caught_and_missed(spark):
    rows = [(1, t, 0, y, p) for t, y, p in zip(range(1, 6), [0, 1, 1, 0, 1], [0.9, 0.5, 0.6, 0.1, 0.2])]
    scores = spark.createDataFrame(rows, "run_id bigint, time bigint, fold int, label int, prob double")
    got = metrics.attack_catch_report(scores, spark.createDataFrame([(1, 0.5)], "run_id bigint, threshold double"))
    assert [tuple(r) for r in got.orderBy("start_time").collect()] == [(1, 2, 3, 2, 1, 3, 1), (1, 5, 5, 1, 0, None, None)]


def test_csv_logs_equal_the_table(spark, tmp_path):
    # Invented junk: a quoted comma, a repeated header line, text in a measure.
    rows = [{"time": 0, "CN0": "40"}, {"time": 0, "channel": "ch1", "CN0": "1,5"}, {"time": 1000, "CN0": "N/A"}, {"time": 2000, "Pseudorange_m": ""},
            {"time": None, "channel": "channel", "CN0": "CN0", "Pseudorange_m": "Pseudorange_m"}]
    raw = tracking_rows(spark, rows)
    path = str(tmp_path / "csv")
    raw.withColumn("AGC", F.col("CN0")).repartition(3).write.option("header", True).csv(path)
    got = tracking.rollup_csv_logs(spark, path).orderBy("time").collect()
    assert [(r["time"], r["CN0_mean"], r["AGC_max"], r["spoofed"]) for r in got] == [(0, 40.0, 40.0, 0), (1000, 0.0, 0.0, 0)]
    raw.write.parquet(str(tmp_path / "tracking_log.parquet"))
    table = tracking.epoch_rollup(spark, str(tmp_path)).orderBy("time").collect()
    assert [[r[c] for c in table[0].asDict()] for r in got] == [list(r) for r in table]
