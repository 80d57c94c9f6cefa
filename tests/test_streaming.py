"""Streams give the batch result for any order of files and across restarts."""

import shutil

import pytest
from pyspark.sql import functions as F

from compare import compare_frames
from helpers import T0, series_values, tracking_rows
from spoofscope.plans import ingest
from spoofscope.sources.tables import FOLD_TREES_SCHEMA, MEMBER_PROBS_SCHEMA, MODEL_RUNS_SCHEMA, read_table
from spoofscope.streaming import jobs

TABLES = {
    "stream_epoch_stats": "tracking_log",
    "stream_ingest_tracking": "tracking_log",
    "stream_channel_rolling": "tracking_log",
    "stream_flag_epochs": "member_probs",
}


@pytest.mark.parametrize("name", sorted(TABLES))
def test_order_of_files_and_restarts_do_not_matter(spark, sf_small, tmp_path, name):
    job, table = getattr(jobs, name), TABLES[name]
    whole = job(spark, sf_small).toPandas()
    assert len(whole) > 0
    shutil.copy(f"{sf_small}/model_runs.parquet", tmp_path / "model_runs.parquet")
    rows = read_table(spark, sf_small, table)
    at = F.unix_millis("ingest_ts") if table == "tracking_log" else F.col("time")
    cuts = rows.select(F.percentile(at, [0.25, 0.5, 0.75])).first()[0]
    part = sum((at > c).cast("int") for c in cuts)
    # The newest quarter comes first; the job stops and starts again after every file.
    for i in (3, 1, 0, 2):
        rows.where(part == i).coalesce(1).write.mode("append").parquet(str(tmp_path / f"{table}.parquet"))
        got = job(spark, str(tmp_path), str(tmp_path / "work"))
    assert not compare_frames(got.toPandas(), whole)


def test_late_rows_never_enter_the_live_store(spark, sf_small):
    late = (F.unix_micros("ingest_ts") / 1000 - F.col("time")) > 600_000
    on_time = jobs.stream_ingest_tracking(spark, sf_small)
    assert on_time.where(late).count() == 0
    everything = ingest.upsert_tracking_store(spark, sf_small)
    assert everything.where(late).count() > 0 and everything.count() >= on_time.count()


def _arriving(rows):
    """Each row arrives with its epoch."""
    return rows.withColumn("ingest_ts", F.timestamp_millis("time"))


def test_channel_features_span_batches(spark, tmp_path):
    work = str(tmp_path / "work")
    values = [30, None, 34, 36, 32, 40]
    raw = _arriving(series_values(spark, values))
    late = tracking_rows(spark, [{"time": 2500, "CN0": "99"}])
    for part in (raw.where("time < 3000").unionByName(late), raw.where("time >= 3000")):
        part.coalesce(1).write.mode("append").parquet(str(tmp_path / "tracking_log.parquet"))
        got = jobs.stream_channel_rolling(spark, str(tmp_path), work)
    final = [tuple(r)[4:] for r in got.orderBy("time").collect()]
    assert [r[0] for r in final] == pytest.approx([30, 30, 32, 100 / 3, 33, 35.5])
    assert [r[4] for r in final] == [None, 30, 30, 34, 36, 32]
    # In arrival order the live features are the final ones.
    live = spark.read.parquet(f"{work}/live").orderBy("time").drop("batch").collect()
    assert [tuple(r)[4:] for r in live] == final


def _store_detector(spark, path):
    """The mean of CN0 over a channel's last five rows must exceed 30 for an alarm."""
    trees = [(1, 0, 0, ["CN0_rollmean5_mean"], [30.0], [0.0, -4.0, 4.0])]
    spark.createDataFrame([(1, T0, 0.5, [0], 1, 1, 0.1, ["CN0_rollmean5_mean"])], MODEL_RUNS_SCHEMA).write.parquet(f"{path}/model_runs.parquet")
    spark.createDataFrame(trees, FOLD_TREES_SCHEMA).write.parquet(f"{path}/fold_trees.parquet")


def test_live_alarms_by_hand(spark, tmp_path):
    _store_detector(spark, tmp_path)
    raw = _arriving(series_values(spark, [20, 20, 35, 35, 55])).drop("spoofed")
    for part in (raw.where("time < 3000"), raw.where("time >= 3000")):
        part.coalesce(1).write.mode("append").parquet(str(tmp_path / "scoring_log.parquet"))
        got = jobs.stream_live_detection(spark, str(tmp_path), work_dir=str(tmp_path / "work"))
    assert [r["time"] for r in got.collect()] == [4000]


def test_late_rows_rescore_an_epoch_from_all_its_channels(spark, tmp_path):
    _store_detector(spark, tmp_path)
    # Two channels at 50 raise alarms in all 40 epochs; a third one at 1 comes late and can't lower a mean to 30.
    rows = [{"channel": c, "time": 1000 * t, "CN0": "50"} for t in range(40) for c in ("a", "b")]
    on_time = _arriving(tracking_rows(spark, rows)).drop("spoofed")
    late = tracking_rows(spark, [{"channel": "c", "time": 2000, "CN0": "1"}]).drop("spoofed")
    late = late.withColumn("ingest_ts", F.timestamp_millis(F.lit(45_000)))
    for part in (on_time, late):
        part.coalesce(1).write.mode("append").parquet(str(tmp_path / "scoring_log.parquet"))
        got = jobs.stream_live_detection(spark, str(tmp_path), work_dir=str(tmp_path / "work"))
    assert sorted(r["time"] for r in got.collect()) == [1000 * t for t in range(40)]
    live = jobs._read_batches(spark, str(tmp_path / "work/scores"), "log_id string, time bigint, prob double")
    assert [(r["time"], r["prob"] > 0.5) for r in live.where("batch = 1").collect()] == [(2000, True)]


def test_streams_without_usable_rows(spark, tmp_path):
    tracking_rows(spark, [{"Pseudorange_m": "--"}]).write.parquet(str(tmp_path / "tracking_log.parquet"))
    assert jobs.stream_epoch_stats(spark, str(tmp_path)).count() == 0
    assert jobs.stream_channel_rolling(spark, str(tmp_path)).count() == 0


def test_each_epoch_is_final_once_when_lateness_has_passed(spark, tmp_path):
    work = str(tmp_path / "work")

    def arrive(*rows):
        rows = tracking_rows(spark, [{"channel": c, "time": t * 1000, "CN0": v} for c, t, v in rows])
        _arriving(rows).coalesce(1).write.mode("append").parquet(str(tmp_path / "tracking_log.parquet"))
        everything = jobs.stream_epoch_stats(spark, str(tmp_path), work).collect()
        final = jobs._read_batches(spark, f"{work}/final", "log_id string, time bigint, CN0_mean double")
        return len(everything), sorted((r["time"], r["CN0_mean"]) for r in final.collect())

    assert arrive(("a", 1, "30"), ("a", 500, "10")) == (2, [])
    # The first epoch gets a second row after a restart, before its 600 s are over.
    assert arrive(("b", 1, "40"), ("a", 590, "20")) == (3, [])
    assert arrive(("a", 700, "50")) == (4, [(1000, 35.0)])
    assert arrive(("a", 1150, "50")) == (5, [(1000, 35.0), (500_000, 10.0)])


def test_verdicts_are_updated_with_every_batch(spark, tmp_path):
    spark.createDataFrame([(1, T0, 0.5, [0, 1], 2, 1, 0.1, ["x"])], MODEL_RUNS_SCHEMA).write.parquet(f"{tmp_path}/model_runs.parquet")
    names = MEMBER_PROBS_SCHEMA.fieldNames()
    work, seen = str(tmp_path / "work"), []
    for fold, prob in ((0, 0.9), (7, 0.9), (1, 0.05)):
        row = {"run_id": 1, "log_id": "log", "time": 5, "fold": fold, "prob": prob}
        part = spark.createDataFrame([tuple(row.get(n) for n in names)], MEMBER_PROBS_SCHEMA)
        part.coalesce(1).write.mode("append").parquet(str(tmp_path / "member_probs.parquet"))
        seen += [(r["n_models"], r["Spoofed"]) for r in jobs.stream_flag_epochs(spark, str(tmp_path), work).collect()]
    assert seen == [(1, 1), (1, 1), (2, 0)]
    written = jobs._read_batches(spark, f"{work}/verdicts", "n_models int")
    assert sorted(r["n_models"] for r in written.collect()) == [1, 2]
