"""The keyed store: one current row per key, however its rows were merged."""

import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from helpers import T0, dt, tracking_rows
from spoofscope.plans import ingest


def _raw(spark):
    # Made-up arrivals on two days: re-sent keys, exact repeats, ties that differ in another field, a rejected row.
    rng = random.Random(1)
    rows = []
    for t in range(40):
        rows.append({"time": 1000 * t, "CN0": "40", "ingest_ts": T0})
        if t % 3 == 0:
            rows.append({"time": 1000 * t, "CN0": "41", "ingest_ts": T0 + dt.timedelta(hours=rng.choice([2, 30]))})
        if t % 5 == 0:
            rows += [{"time": 1000 * t, "CN0": "40", "TCD": str(x), "ingest_ts": T0} for x in (3, 7, 7)]
    return tracking_rows(spark, rows + [{"time": 999_000, "Pseudorange_m": "nan"}])


def _view(df):
    return sorted(df.select("time", "CN0", "TCD", "ingest_ts").collect())


def test_any_split_order_and_repeat_of_merges_gives_the_same_store(spark, tmp_path):
    raw = _raw(spark).withColumn("part", F.pmod(F.xxhash64(*_raw(spark).columns), F.lit(3)))
    parts = []
    for i in range(3):
        folder = str(tmp_path / f"in{i}")
        raw.where(F.col("part") == i).drop("part").write.parquet(f"{folder}/tracking_log.parquet")
        parts.append(folder)
    whole = str(tmp_path / "in")
    raw.drop("part").write.parquet(f"{whole}/tracking_log.parquet")
    want = _view(ingest.upsert_tracking_store(spark, whole, str(tmp_path / "one")))
    assert [r["time"] for r in want] == [1000 * t for t in range(40)]
    assert {r["CN0"] for r in want if r["time"] % 3000 == 0} == {41.0}
    assert {r["TCD"] for r in want if r["time"] in (5000, 10_000)} == {7.0}
    for n, order in enumerate(([0, 1, 2], [2, 0, 1, 0, 2])):
        for i in order:
            got = ingest.upsert_tracking_store(spark, parts[i], str(tmp_path / f"many{n}"))
        assert _view(got) == want
