"""Declared schemas and readers of the receiver and detector tables.

Tables are Parquet files named ``<name>.parquet`` under a data folder. The
tracking tables are read with a declared schema that keeps every measure as
text: parsing happens explicitly in :mod:`spoofscope.operators.cleaning`, so a
junk value never fails a read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from spoofscope.schema import TEXT_NUMERIC

_TEXT = [T.StructField(c, T.StringType()) for c in TEXT_NUMERIC]

TRACKING_SCHEMA = T.StructType(
    [
        T.StructField("log_id", T.StringType()),
        T.StructField("time", T.LongType()),
        T.StructField("channel", T.StringType()),
        *_TEXT,
        T.StructField("spoofed", T.IntegerType()),
        T.StructField("ingest_ts", T.TimestampType()),
    ]
)

SCORING_SCHEMA = T.StructType([f for f in TRACKING_SCHEMA.fields if f.name != "spoofed"])

MODEL_RUNS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("trained_at", T.TimestampType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("folds_saved", T.ArrayType(T.IntegerType())),
        T.StructField("n_estimators", T.IntegerType()),
        T.StructField("max_depth", T.IntegerType()),
        T.StructField("learning_rate", T.DoubleType()),
        T.StructField("feature_names", T.ArrayType(T.StringType())),
    ]
)

FOLD_SCORES_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("time", T.LongType()),
        T.StructField("fold", T.IntegerType()),
        T.StructField("label", T.IntegerType()),
        T.StructField("prob", T.DoubleType()),
    ]
)

MEMBER_PROBS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("log_id", T.StringType()),
        T.StructField("time", T.LongType()),
        T.StructField("fold", T.IntegerType()),
        T.StructField("prob", T.DoubleType()),
    ]
)

TREE_SPLITS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("fold", T.IntegerType()),
        T.StructField("tree", T.IntegerType()),
        T.StructField("node", T.IntegerType()),
        T.StructField("feature", T.StringType()),
        T.StructField("gain", T.DoubleType()),
        T.StructField("cover", T.DoubleType()),
    ]
)

FOLD_TREES_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("fold", T.IntegerType()),
        T.StructField("tree", T.IntegerType()),
        T.StructField("features", T.ArrayType(T.StringType())),
        T.StructField("splits", T.ArrayType(T.DoubleType())),
        T.StructField("node_values", T.ArrayType(T.DoubleType())),
    ]
)

SCHEMAS = {
    "tracking_log": TRACKING_SCHEMA,
    "scoring_log": SCORING_SCHEMA,
    "model_runs": MODEL_RUNS_SCHEMA,
    "fold_scores": FOLD_SCORES_SCHEMA,
    "member_probs": MEMBER_PROBS_SCHEMA,
    "tree_splits": TREE_SPLITS_SCHEMA,
    "fold_trees": FOLD_TREES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def tracking_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tracking_log")


def scoring_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scoring_log")


def read_csv_logs(spark: SparkSession, path: str) -> DataFrame:
    """Headed CSV logs at ``path`` with every field as text, so that junk never fails a file or shifts a field."""
    return spark.read.option("header", True).csv(path)
