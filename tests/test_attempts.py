"""Nothing that lies in an output folder already is removed or replaced."""

import pytest
from pyspark.errors import AnalysisException

from spoofscope.plans import evaluation
from spoofscope.sources import attempts


def test_attempts_that_were_cut_off_are_passed_over_and_kept(spark, tmp_path):
    path = str(tmp_path / "table")
    spark.range(3).write.parquet(f"{path}/0")  # no marker
    assert attempts.complete_attempt(spark, path) is None
    folder = attempts.write_once(spark.range(5), path)
    again = attempts.write_once(spark.range(7), path)
    assert again == attempts.complete_attempt(spark, path) and again.endswith(folder)
    assert spark.read.parquet(folder).count() == 5 and spark.read.parquet(f"{path}/0").count() == 3


def test_a_folder_in_use_is_refused(spark, sf_small, tmp_path):
    (tmp_path / "mine.txt").write_text("keep")
    with pytest.raises(AnalysisException):
        evaluation.oof_evaluation(spark, sf_small, out_dir=str(tmp_path))
    assert (tmp_path / "mine.txt").read_text() == "keep"
