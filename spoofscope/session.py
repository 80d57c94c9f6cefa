"""Session helpers: a sensible local session and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(
    cores: int | str = "*",
    shuffle_partitions: int = 8,
    app: str = "spoofscope",
    checkpoint_dir: str | None = None,
) -> SparkSession:
    """A local session for development and tests (the web UI stays off).

    ``checkpoint_dir`` becomes ``spark.checkpoint.dir``, the folder for stores,
    stream checkpoints and materialised stages; on a cluster it is set by the
    cluster and must be shared by all executors.
    """
    builder = SparkSession.builder
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    return (
        builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


_LOCAL_FALLBACK: dict[str, str] = {}


def _work_root(spark: SparkSession) -> str:
    """``spark.checkpoint.dir`` of the session; in local mode only, a fresh folder when it is unset."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if base:
        return base
    if spark.sparkContext.master.startswith("local"):
        app = spark.sparkContext.applicationId
        if app not in _LOCAL_FALLBACK:
            _LOCAL_FALLBACK[app] = tempfile.mkdtemp(prefix="spoofscope-")
        return _LOCAL_FALLBACK[app]
    raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")


def shared_dir(spark: SparkSession, *parts: str, unique: bool = False) -> str:
    """A folder under the cluster's shared ``spark.checkpoint.dir``.

    Stores, stream checkpoints and materialised stages go here, never to a
    machine-local temporary folder, so a lost executor or a restarted job can
    read them back. With ``unique`` a fresh sub-folder is returned per call.
    """
    base = _work_root(spark)
    path = "/".join([base.rstrip("/"), "spoofscope", *parts])
    if unique:
        path = f"{path}/{uuid.uuid4().hex}"
    return path


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Let ``DataFrame.checkpoint`` use the shared folder named by the session."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir(spark, "rdd-checkpoints"))
