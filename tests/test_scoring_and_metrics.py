import datetime as dt
import math
from spoofscope.operators import metrics, scoring
from spoofscope.sources.tables import MODEL_RUNS_SCHEMA

T = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)


def _runs(spark, rows):
    return spark.createDataFrame(
        [(rid, T, thr, fs, 3, 5, 0.02, ["a", "b"]) for rid, thr, fs in rows], MODEL_RUNS_SCHEMA
    )


def _scores(spark, probs, run=1, log="L"):
    return spark.createDataFrame([(run, log, i, float(p)) for i, p in enumerate(probs)], "run_id bigint, log_id string, time bigint, prob double")


def test_bundle_resolution(spark):
    runs = _runs(spark, [(1, None, [0, 1, 3]), (2, 0.3, [1, 2, 3, 4]), (3, 0.52, [0, 1, 2, 3, 4])])
    got = {r["run_id"]: r for r in scoring.load_model_bundle(runs).collect()}
    assert got[1]["folds_loaded"] == [0, 1] and got[1]["threshold_used"] == 0.5 and got[1]["usable"]
    assert got[2]["folds_loaded"] == [] and not got[2]["usable"]
    assert got[3]["n_models"] == 5


def test_valley_threshold_cases(spark):
    runs = _runs(spark, [(1, 0.52, [0])])
    v = scoring.valley_threshold(_scores(spark, [0.0, 0.4]), runs).first()
    assert v["rule"] == "valley" and math.isclose(v["effective"], 0.064, rel_tol=1e-12)
    v = scoring.valley_threshold(_scores(spark, [0.01, 0.04]), runs).first()
    assert v["rule"] == "half_max" and math.isclose(v["effective"], 0.02)
    v = scoring.valley_threshold(_scores(spark, [0.1, 0.9]), runs).first()
    assert v["rule"] == "kept" and v["effective"] == 0.52


def test_histogram_counts_and_equal_scores(spark):
    h = scoring.score_histogram(_scores(spark, [0.1, 0.2, 0.2, 0.7])).orderBy("bin").collect()
    assert len(h) == 50 and sum(r["count"] for r in h) == 4 and h[-1]["count"] == 1 and h[-1]["hi"] == 0.7
    h = scoring.score_histogram(_scores(spark, [0.3, 0.3])).orderBy("bin").collect()
    assert math.isclose(h[0]["lo"], -0.2) and math.isclose(h[-1]["hi"], 0.8) and sum(r["count"] for r in h) == 2


def test_threshold_equal_to_prob_is_not_spoofed(spark):
    eff = spark.createDataFrame([(1, "L", 0.5)], "run_id bigint, log_id string, effective double")
    got = scoring.apply_threshold(_scores(spark, [0.5, 0.51]), eff).orderBy("time").collect()
    assert [r["Spoofed"] for r in got] == [0, 1]


def test_timeline_defaults_lost_epochs(spark):
    verdicts = spark.createDataFrame([(1, "L", 10, 0.9, 0.5, 1)], "run_id bigint, log_id string, time bigint, prob double, effective double, Spoofed int")
    raw = spark.createDataFrame([("L", 10), ("L", 20), ("L", None), ("L", None)], "log_id string, time bigint")
    got = {r["time"]: r for r in scoring.complete_timeline(verdicts, raw).collect()}
    assert len(got) == 3
    assert got[10]["scored"] and got[10]["Spoofed"] == 1
    assert not got[20]["scored"] and got[20]["Spoofed"] == 0 and got[20]["Confidence"] == 0.0
    assert got[None]["Spoofed"] == 0


def test_attack_episodes(spark):
    tl = spark.createDataFrame(
        [(1, "L", t, True, s, c) for t, s, c in [(1, 1, 0.9), (2, 1, 0.8), (3, 0, 0.1), (9, 1, 0.7), (10, 1, 0.95), (11, 1, 0.6)]],
        "run_id bigint, log_id string, time bigint, scored boolean, Spoofed int, Confidence double",
    )
    got = sorted((r["start_time"], r["end_time"], r["epochs"], r["max_confidence"]) for r in scoring.attack_episodes(tl, chunk_ms=4).collect())
    assert got == [(1, 2, 2, 0.9), (9, 11, 3, 0.95)]


def test_weighted_f1_example(spark):
    s = spark.createDataFrame([(1, 0, 0, 0.1), (1, 0, 0, 0.2), (1, 0, 0, 0.9), (1, 0, 1, 0.8)], "run_id bigint, fold int, label int, prob double")
    assert math.isclose(metrics.fold_weighted_f1(s).first()["weighted_f1"], 23 / 30)


def test_best_threshold_example(spark):
    s = spark.createDataFrame([(1, 0, 0, 0.205), (1, 1, 1, 0.805)], "run_id bigint, time bigint, label int, prob double")
    best = metrics.best_threshold(metrics.threshold_sweep(s)).first()
    assert best["point"] == 16 and best["f1"] == 1.0
