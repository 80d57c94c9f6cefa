"""Stored epoch features brought up to date by deliveries of receiver rows."""

import datetime as dt

from helpers import T0, tracking_rows
from spoofscope.operators import cleaning, epochs
from spoofscope.plans.training import refresh_training_features


def _sorted(df):
    columns = sorted(epochs.feature_names())[::9] + ["spoofed"]
    return [tuple(r) for r in df.select("log_id", "time", *columns).orderBy("log_id", "time").collect()]


def test_refreshed_table_equals_a_full_build(spark, tmp_path):
    # Made-up logs; a late row of log A lies before rows delivered earlier.
    rows = [{"log_id": log, "time": 1000 * i, "CN0": str(30 + i), "spoofed": i % 2} for log in "AB" for i in range(12)]
    late = [{"log_id": "A", "time": 2500, "CN0": "99", "ingest_ts": T0 + dt.timedelta(hours=3)}]
    new = [{"log_id": "C", "time": 1000 * i} for i in range(3)] + [{"log_id": "B", "time": 9, "Pseudorange_m": "--"}]
    first, second = tracking_rows(spark, rows), tracking_rows(spark, late + new)
    path = str(tmp_path / "features")
    assert {r.refreshed for r in refresh_training_features(path, first).collect()} == {True}
    got = refresh_training_features(path, second)
    want = _sorted(epochs.epoch_features(cleaning.surviving_rows(first.unionByName(second))))
    assert _sorted(got) == want
    assert {(r.log_id, r.refreshed) for r in got.collect()} == {("A", True), ("B", False), ("C", True)}

    again = refresh_training_features(path, second)
    assert _sorted(again) == want and len(list((tmp_path / "features/features").iterdir())) == 2
    assert refresh_training_features(path, second.limit(0)).where("refreshed").count() == 0
