import math
import re

from pyspark.sql import functions as F

from spoofscope.functions.parsing import parse_number
from spoofscope.operators import cleaning
from spoofscope.functions import signal
from helpers import tracking_rows


def test_parse_number_cases(spark):
    cases = {
        "ch0": None, "": None, "nan": None, "NaN": None, "inf": None, "-inf": None, "Infinity": None,
        "1d": None, "1,5": None, "0x1F": None, "12.5.1": None, "--": None, "N/A": None, "12\n": None,
        "2.5": 2.5, " 12\t": 12.0, "\t-3.5 ": -3.5, ".5": 0.5, "2.1e7": 2.1e7, "1E-3": 0.001, "1e999": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string").select("s", parse_number("s").alias("v"))
    got = {r["s"]: r["v"] for r in df.collect()}
    assert got == cases


def test_padding_is_spaces_and_tabs_only(spark):
    padded = ["\t 7 ", "\n7", "7\r", "\u00a07", "7 7", " \t", None]
    rows = spark.createDataFrame([(s,) for s in padded], "s string").select(parse_number("s").alias("v")).collect()
    assert [r.v for r in rows] == [7.0] + [None] * 6


def test_code_that_parses_a_row_is_small_enough_to_be_compiled(spark, tmp_path):
    tracking_rows(spark, [{}]).write.parquet(str(tmp_path / "log"))
    rows = cleaning.surviving_rows(spark.read.parquet(str(tmp_path / "log")))
    code = spark._jvm.PythonSQLUtils.explainString(rows._jdf.queryExecution(), "codegen")
    # The JVM leaves longer methods to its interpreter.
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) <= 8000


def test_drop_corrupt_keeps_other_gaps(spark):
    raw = tracking_rows(spark, [{"Carrier_Doppler_hz": ""}, {"CN0": ""}, {"time": None}, {}])
    kept = cleaning.drop_corrupt(cleaning.parse_measures(raw)).collect()
    assert len(kept) == 3
    assert sum(r["CN0"] is None for r in kept) == 1


def test_signal_metrics_zero_correlators(spark):
    zeros = {m: "0" for m in ("EC", "LC", "PC", "PIP", "PQP")}
    raw = tracking_rows(spark, [zeros])
    row = cleaning.parse_measures(raw).select(*signal.signal_metric_columns()).first()
    assert row["delta_metric"] == 0 and row["ratio_metric"] == 0 and row["qsqm"] == 0 and row["pip_pqp_ratio"] == 0
    assert row["is_active"] == 0


def test_is_active_null_zero_positive(spark):
    raw = tracking_rows(spark, [{"PC": ""}, {"PC": "0"}, {"PC": "3"}])
    got = [r[0] for r in cleaning.parse_measures(raw).orderBy("time").select(signal.is_active()).collect()]
    assert got == [0, 0, 1]


def test_pc_residual_uses_magnitude(spark):
    raw = tracking_rows(spark, [{"PC": "5", "PIP": "3", "PQP": "4"}])
    row = cleaning.parse_measures(raw).select(*signal.signal_metric_columns()).first()
    assert math.isclose(row["pc_reconstructed"], 5.0) and row["pc_residual"] == 0.0
