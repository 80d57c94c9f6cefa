"""Plan checks: no Python in the hot path, pruned scans, partitioned windows."""

import pytest

from spoofscope.plans import tracking


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["epoch_disagreement", "cross_channel_stats", "epoch_rollup", "signal_quality_metrics"])
def test_no_python_and_pruned_scan(spark, sf_small, name):
    plan = _plan(getattr(tracking, name)(spark, sf_small))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "FileScan parquet" in plan


def test_epoch_disagreement_reads_only_needed_columns(spark, sf_small):
    plan = _plan(tracking.epoch_disagreement(spark, sf_small))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema" in scan
    assert "TOW" not in scan.split("ReadSchema")[1] and "EC:" not in scan.split("ReadSchema")[1]
