"""Detector bundles: fold models, their feature list and the decision threshold.

Layout under a bundle folder::

    fold=<k>/          Spark ML GBTClassificationModel of fold k
    run/               one-row Parquet table in the ``model_runs`` schema
    oof/               out-of-fold scores of the training epochs
    _COMPLETE          written last; a bundle without it is ignored

Loading follows the scoring rule: folds 0, 1, 2, ... up to the first missing
one; no model at all is an error; no threshold means 0.5.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spoofscope.sources.tables import MODEL_RUNS_SCHEMA

MAX_FOLDS = 5
DEFAULT_THRESHOLD = 0.5
#: Marker file, written last, of a folder that may be used.
COMPLETE = "_COMPLETE"


def file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = file_system(spark, path)
    return bool(fs.exists(p))


def mark_complete(spark: SparkSession, path: str) -> None:
    fs, _ = file_system(spark, path)
    jvm = spark.sparkContext._jvm
    fs.create(jvm.org.apache.hadoop.fs.Path(f"{path}/{COMPLETE}"), True).close()


def write_lines(spark: SparkSession, path: str, lines: list[str]) -> None:
    """A new small text file."""
    fs, p = file_system(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray("".join(f"{line}\n" for line in lines).encode()))
    finally:
        out.close()


def read_lines(spark: SparkSession, path: str) -> list[str]:
    """The lines of a small text file, also of one whose name hides it from Spark's readers."""
    fs, p = file_system(spark, path)
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8").splitlines()
    finally:
        stream.close()


def save_models(models: dict[int, GBTClassificationModel], run: DataFrame, path: str) -> None:
    """Save fold models and the run row; the bundle counts once :func:`mark_complete` has been called."""
    for k, m in sorted(models.items()):
        m.write().save(f"{path}/fold={k}")
    run.write.parquet(f"{path}/run")


def load_bundle(spark: SparkSession, path: str) -> tuple[dict[int, GBTClassificationModel], float, list[str], DataFrame]:
    """Load folds up to the first gap, the threshold (0.5 when none) and the feature list."""
    if not path_exists(spark, f"{path}/{COMPLETE}"):
        raise FileNotFoundError(f"no complete detector bundle at {path}")
    run = spark.read.schema(MODEL_RUNS_SCHEMA).parquet(f"{path}/run")
    row = run.first()
    models: dict[int, GBTClassificationModel] = {}
    for k in range(MAX_FOLDS):
        if not path_exists(spark, f"{path}/fold={k}"):
            break
        models[k] = GBTClassificationModel.load(f"{path}/fold={k}")
    if not models:
        raise ValueError(f"bundle at {path} holds no loadable fold model")
    thr = row["threshold"] if row["threshold"] is not None else DEFAULT_THRESHOLD
    return models, float(thr), list(row["feature_names"]), run


def tree_nodes(spark: SparkSession, path: str) -> DataFrame:
    """Nodes of the saved fold models: fold, tree, and each node's id, prediction, children and split."""
    parts = []
    for k in range(MAX_FOLDS):
        if path_exists(spark, f"{path}/fold={k}/data"):
            parts.append(
                spark.read.parquet(f"{path}/fold={k}/data").select(
                    F.lit(k).alias("fold"), F.col("treeID").cast("int").alias("tree"), "nodeData.id", "nodeData.prediction",
                    F.col("nodeData.leftChild").alias("left"), F.col("nodeData.rightChild").alias("right"),
                    F.col("nodeData.split.featureIndex").alias("feature"), F.get("nodeData.split.leftCategoriesOrThreshold", F.lit(0)).alias("threshold"),
                )
            )
    return reduce(DataFrame.unionByName, parts)


def split_nodes(spark: SparkSession, path: str, run_id: int, feature_names: list[str]) -> DataFrame:
    """Split nodes of the saved fold models as (run_id, fold, tree, node, feature, gain, cover).

    Read from the models' stored node tables; a node is a split when it has children.
    """
    names = F.array(*[F.lit(n) for n in feature_names])
    parts = []
    for k in range(MAX_FOLDS):
        p = f"{path}/fold={k}/data"
        if not path_exists(spark, p):
            continue
        d = spark.read.parquet(p).where(F.col("nodeData.leftChild") >= 0)
        parts.append(
            d.select(
                F.lit(run_id).cast("long").alias("run_id"),
                F.lit(k).cast("int").alias("fold"),
                F.col("treeID").cast("int").alias("tree"),
                F.col("nodeData.id").cast("int").alias("node"),
                F.element_at(names, F.col("nodeData.split.featureIndex") + 1).alias("feature"),
                F.col("nodeData.gain").cast("double").alias("gain"),
                F.col("nodeData.impurityStats")[0].cast("double").alias("cover"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
