"""Training and detection jobs: features, fold models, out-of-fold scores, verdicts.

Trained bundles and feature tables are stored under the shared checkpoint
folder, keyed by a fingerprint of the input table and the model settings. A
later job on the same input finds the complete bundle and loads it instead
of training again; an incomplete one (no ``_COMPLETE`` marker) is ignored.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from spoofscope.operators import cleaning, drift, epochs, feature_store, folds, metrics, model, quality, scoring
from spoofscope.operators.importance import mean_feature_gain, top_features
from spoofscope.operators.trees import ensemble_scores, top_contributions
from spoofscope.session import shared_dir
from spoofscope.sources import attempts, sinks
from spoofscope.sources import bundle as bundles
from spoofscope.sources.tables import MODEL_RUNS_SCHEMA, read_table, scoring_log, table_path, tracking_log

log = logging.getLogger(__name__)


def fingerprint(spark: SparkSession, path: str, *extra: object) -> str:
    """A key of the files below ``path`` (names, sizes, times) and of ``extra``."""
    fs, root = bundles.file_system(spark, path)
    files, found = fs.listFiles(root, True), []
    while files.hasNext():
        f = files.next()
        found.append(f"{f.getPath()}|{f.getLen()}|{f.getModificationTime()}")
    return hashlib.sha1("\n".join([*sorted(found), *map(str, extra)]).encode()).hexdigest()[:16]


def stored_once(spark: SparkSession, path: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The table at ``path``, built if no earlier run completed it."""
    return spark.read.parquet(attempts.complete_attempt(spark, path) or attempts.write_once(build(), path))


def training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored epoch feature table of the labeled log (built once per input)."""
    key = fingerprint(spark, table_path(data_dir, "tracking_log"), "train-features-v1")
    path = shared_dir(spark, "features", key)
    return stored_once(spark, path, lambda: epochs.epoch_features(cleaning.surviving_rows(tracking_log(spark, data_dir))))


def scoring_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored epoch feature table of the unlabeled log; windows start cold, no label."""
    key = fingerprint(spark, table_path(data_dir, "scoring_log"), "score-features-v1")
    path = shared_dir(spark, "features", key)
    raw = scoring_log(spark, data_dir)
    return stored_once(spark, path, lambda: epochs.epoch_features(cleaning.surviving_rows(raw), label=None))


def prepare_training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labeled raw logs -> one stored feature row per epoch with its label (428 features + spoofed)."""
    return training_features(spark, data_dir)


def refresh_training_features(store_dir: str, delivery: DataFrame) -> DataFrame:
    """Bring the feature table at ``store_dir`` up to date with newly received raw rows.

    Only logs that the delivery holds surviving rows of are computed anew.
    Returns the whole table; ``refreshed`` tells these logs from the others.
    """
    spark = delivery.sparkSession
    name = feature_store.refresh_features(store_dir, delivery)
    changed = feature_store.refreshed_logs(spark, store_dir, name).withColumn("refreshed", F.lit(True))
    return feature_store.read_features(spark, store_dir).join(changed, "log_id", "left").na.fill({"refreshed": False})


def prepare_scoring_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unlabeled raw logs -> one stored feature row per epoch, ready for scoring."""
    return scoring_features(spark, data_dir)


@dataclass
class TrainedDetector:
    path: str
    run_id: int
    models: dict[int, GBTClassificationModel]
    threshold: float
    feature_names: list[str]

    def table(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.path}/table")

    def oof(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.path}/oof")

    def fold_report(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.path}/fold_report")


_TRAINED: dict[tuple, TrainedDetector] = {}


def trained_detector(spark: SparkSession, data_dir: str, params: model.BoostParams | None = None) -> TrainedDetector:
    """Train (or load the saved) five-fold detector bundle of the labeled log."""
    return detector_of(spark, table_path(data_dir, "tracking_log"), params, lambda: training_features(spark, data_dir))


def detector_of(
    spark: SparkSession, logs_path: str, params: model.BoostParams | None, features: Callable[[], DataFrame]
) -> TrainedDetector:
    """The detector of the logs at ``logs_path``, trained on the epoch table that ``features`` gives unless it is saved."""
    params = params or model.BoostParams()
    key = fingerprint(spark, logs_path, params)
    memo = (spark.sparkContext.applicationId, key)
    if memo in _TRAINED:
        return _TRAINED[memo]
    root = shared_dir(spark, "bundles", key)
    path = attempts.complete_attempt(spark, root)
    if path is None:
        path = attempts.new_attempt(root)
        _train(features(), params, path, int(key[:15], 16))
    models, thr, names, run = bundles.load_bundle(spark, path)
    out = TrainedDetector(path, int(run.first()["run_id"]), models, thr, names)
    _TRAINED[memo] = out
    return out


#: Feature values in a task of the training table. Boosting runs very many short stages, which small tasks slow down.
VALUES_PER_TASK = 1 << 23
#: Feature values in a task when more tasks would find no free core; a fit keeps four bytes of each.
MOST_VALUES_PER_TASK = 1 << 27


def training_tasks(values: int, cores: int) -> int:
    """Tasks of each fold's fit on a table of ``values`` feature values.

    At every tree level a task shuffles statistics of all features, however few
    rows it has. The fits run together, so half as many tasks as ``cores`` keep
    all of them busy; larger tables then get larger tasks, not more.
    """
    useful = min(values // VALUES_PER_TASK, (cores + 1) // 2)
    return max(1, useful, values // MOST_VALUES_PER_TASK)


def _train(feats: DataFrame, params: model.BoostParams, path: str, run_id: int) -> None:
    spark = feats.sparkSession
    names = [c for c in feats.columns if c not in ("log_id", "time", "spoofed")]
    labels = feats.select("log_id", "time", "spoofed")
    blocks = folds.temporal_blocks(labels.select("log_id", "time"))
    block_folds = folds.stratified_group_folds(blocks, labels)
    table = model.assemble(
        folds.with_folds(feats, blocks, block_folds).withColumn("label", F.col("spoofed").cast("double")),
        names,
        keep=("log_id", "time", "fold", "label"),
    )
    sinks.write_parquet(table, f"{path}/table")
    table = spark.read.parquet(f"{path}/table")
    # Each fit keeps its own compact copy, so the table itself isn't cached.
    table = table.coalesce(training_tasks(table.count() * len(names), spark.sparkContext.defaultParallelism))
    models, weights = model.train_folds(table, params)
    oof = model.oof_scores(table, models)
    sinks.write_parquet(oof, f"{path}/oof")
    oof = spark.read.parquet(f"{path}/oof")
    sinks.write_parquet(model.fold_report(oof, weights), f"{path}/fold_report")
    best = metrics.best_threshold(metrics.threshold_sweep(oof.withColumn("run_id", F.lit(run_id)))).first()
    run = spark.createDataFrame(
        [(run_id, dt.datetime.now(dt.timezone.utc), float(best["threshold"]), list(range(len(models))),
          params.n_estimators, params.max_depth, params.learning_rate, names)],
        MODEL_RUNS_SCHEMA,
    )
    bundles.save_models(models, run, path)
    for name, report in _reports(spark, path, run_id, names).items():
        sinks.write_parquet(report, f"{path}/reports/{name}")
    bundles.mark_complete(spark, path)


def train_fold_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """One class-weighted boosted-tree model per fold, trained on the other folds' epochs."""
    det = trained_detector(spark, data_dir)
    rep = det.fold_report(spark)
    return rep.select(
        "fold", "train_epochs", "valid_epochs", "scale_pos_weight",
        F.lit(det.models[0].getNumTrees).alias("trees"),
        F.concat(F.lit(f"{det.path}/fold="), F.col("fold").cast("string")).alias("model_path"),
    )


def train_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the five-fold detector and report each fold's size, class weight and held-out weighted F1.

    Stored with the bundle: the epoch feature table, all fold models, the
    tuned threshold, the out-of-fold scores, and under ``reports/`` the
    classification at 0.5 and at the tuned threshold and the 20 features of
    highest mean gain.
    """
    return trained_detector(spark, data_dir).fold_report(spark).orderBy("fold")


def _reports(spark: SparkSession, path: str, run_id: int, feature_names: list[str]) -> dict[str, DataFrame]:
    oof = spark.read.parquet(f"{path}/oof").withColumn("run_id", F.lit(run_id))
    best = metrics.best_threshold(metrics.threshold_sweep(oof))
    splits = bundles.split_nodes(spark, path, run_id, feature_names)
    return {
        "classification": metrics.classification_report(metrics.confusion_matrix(oof, best)),
        "top_features": top_features(mean_feature_gain(splits)),
    }


def oof_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every training epoch scored by the one fold model that did not train on it."""
    return trained_detector(spark, data_dir).oof(spark)


def validation_loss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fold and boosting round: the held-out log loss (every epoch weighted 1)."""
    det = trained_detector(spark, data_dir)
    curve = model.validation_loss_curve(det.table(spark), det.models)
    for r in curve.where(F.col("round") % 50 == 0).orderBy("fold", "round").collect():
        log.info("fold %d round %d: held-out log loss %.5f", r["fold"], r["round"], r["logloss"])
    return curve


def fit_from_raw_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """End to end: raw labeled logs -> stored features -> five fold models, evaluation and saved bundle."""
    det = trained_detector(spark, data_dir)
    ev = metrics.oof_evaluation(det.oof(spark).withColumn("run_id", F.lit(det.run_id)))
    return ev.withColumn("bundle_path", F.lit(det.path))


def _chosen_run(runs: DataFrame, run_id: int | None) -> Row:
    """The usable run ``run_id``, by default the one trained last; an error when there is none."""
    usable = runs.join(scoring.load_model_bundle(runs).where("usable"), "run_id")
    if run_id is not None:
        usable = usable.where(F.col("run_id") == run_id)
    row = usable.orderBy(F.desc("trained_at"), F.desc("run_id")).first()
    if row is None:
        raise ValueError(f"no loadable fold model for run {run_id}" if run_id is not None else "no run has a loadable fold model")
    return row


def stored_bundle(spark: SparkSession, data_dir: str, run_id: int | None = None) -> tuple[Row, list[Row]]:
    """A run of ``model_runs`` in ``data_dir`` (:func:`_chosen_run`) and the trees of the fold models it loads."""
    run = _chosen_run(read_table(spark, data_dir, "model_runs"), run_id)
    loaded = (F.col("run_id") == run["run_id"]) & F.col("fold").isin(run["folds_loaded"])
    return run, read_table(spark, data_dir, "fold_trees").where(loaded).collect()


def log_alignment(feats: DataFrame, run: Row) -> list[str]:
    names = list(run["feature_names"])
    rep = model.alignment_report(feats, names)
    log.info("run %s: features missing (set to 0): %s; extra (dropped): %s", run["run_id"], rep["missing"], rep["extra"])
    return names


def align_features(spark: SparkSession, data_dir: str, run_id: int | None = None) -> DataFrame:
    """The scoring feature table lined up with a run's expected features (absent as 0, extras dropped).

    The run is ``run_id`` of ``model_runs``, by default the latest usable one.
    Missing and extra features are logged.
    """
    run = _chosen_run(read_table(spark, data_dir, "model_runs"), run_id)
    feats = scoring_features(spark, data_dir)
    return model.align_features(feats, log_alignment(feats, run)).withColumn("run_id", F.lit(run["run_id"]).cast("long"))


def detect_spoofing(
    spark: SparkSession, data_dir: str, run_id: int | None = None, out_dir: str | None = None, bundle_dir: str | None = None
) -> DataFrame:
    """Score the unlabeled log with a saved bundle: a verdict and confidence for every raw epoch.

    The bundle is run ``run_id`` of ``model_runs``, by default the usable one
    trained last; both it and its trees are tables of ``bundle_dir``, by
    default of ``data_dir``. A run without a loadable fold model is an error. Its fold
    models up to the first gap score the epoch features (absent ones as 0), and
    its threshold, 0.5 when it has none, gives way to the histogram valley when
    no score reaches it. The new folder ``out_dir`` receives ``time,Spoofed,Confidence`` CSV
    files, the score distribution and the verdict summary.
    """
    bundle_dir = bundle_dir or data_dir
    run, trees = stored_bundle(spark, bundle_dir, run_id)
    feats = scoring_features(spark, data_dir)
    log_alignment(feats, run)
    own = read_table(spark, bundle_dir, "model_runs").where(F.col("run_id") == run["run_id"])
    return verdicts(scoring_log(spark, data_dir), ensemble_scores(feats, trees), own, run["run_id"], out_dir)


def explain_alarms(
    spark: SparkSession, data_dir: str, run_id: int | None = None, out_dir: str | None = None, bundle_dir: str | None = None
) -> DataFrame:
    """For every alarm of :func:`detect_spoofing`, the 20 features that raised its score most."""
    _, trees = stored_bundle(spark, bundle_dir or data_dir, run_id)
    alarms = detect_spoofing(spark, data_dir, run_id, out_dir, bundle_dir).where("Spoofed = 1").select("log_id", "time")
    return top_contributions(scoring_features(spark, data_dir).join(alarms, ["log_id", "time"], "left_semi"), trees)


def revise_late_verdicts(spark: SparkSession, data_dir: str, run_id: int | None = None, bundle_dir: str | None = None) -> DataFrame:
    """Epochs whose verdict changes once late rows have arrived: the first verdict and confidence, and the final ones.

    First verdicts rest on the rows that arrived at most 600 s after their
    epoch, final ones on all rows; each have their own features and effective
    thresholds. Only logs with late rows are scored.
    """
    bundle_dir = bundle_dir or data_dir
    run, trees = stored_bundle(spark, bundle_dir, run_id)
    own = read_table(spark, bundle_dir, "model_runs").where(F.col("run_id") == run["run_id"])
    rows = cleaning.surviving_rows(scoring_log(spark, data_dir))
    late = quality.delay_seconds() > quality.ALLOWED_LATENESS_S
    logs = rows.where(late).select("log_id").distinct()

    def hits(features: DataFrame, name: str) -> DataFrame:
        scored = ensemble_scores(features, trees).withColumn("run_id", F.lit(run["run_id"]).cast("long"))
        # Used for the threshold and again for the verdicts.
        scored = sinks.stored(scored, shared_dir(spark, "revisions", name, unique=True))
        judged = scoring.apply_threshold(scored, scoring.valley_threshold(scored, own))
        return judged.select("log_id", "time", F.col("Spoofed").alias(f"{name}_spoofed"), F.col("prob").alias(f"{name}_confidence"))

    first = hits(epochs.epoch_features(rows.where(~late).join(logs, "log_id", "left_semi"), label=None), "first")
    final = hits(scoring_features(spark, data_dir).join(logs, "log_id", "left_semi"), "final")
    both = final.join(first, ["log_id", "time"], "left").na.fill({"first_spoofed": 0, "first_confidence": 0.0})
    return both.where("first_spoofed <> final_spoofed").select(
        "log_id", "time", "first_spoofed", "first_confidence", "final_spoofed", "final_confidence"
    )


def tune_detector(
    spark: SparkSession, data_dir: str, candidates: Sequence[tuple[int, int, float]] | None = None
) -> DataFrame:
    """Which settings (trees, depth, step) suit the labeled log best, judged on held-out epochs.

    ``candidates`` are by default the distinct settings of ``model_runs``. Each
    trains a full detector, which is saved, so the chosen one is ready for use.
    """
    settings = ["n_estimators", "max_depth", "learning_rate"]
    if candidates is None:
        candidates = [tuple(r) for r in read_table(spark, data_dir, "model_runs").select(*settings).distinct().collect()]
    reports = []
    for n, depth, step in sorted(candidates):
        trained = trained_detector(spark, data_dir, model.BoostParams(n_estimators=n, max_depth=depth, learning_rate=step))
        report = metrics.held_out_quality(trained.oof(spark)).first()
        reports.append((n, depth, step, report["weighted_f1"], report["logloss"]))
    best = min(reports, key=lambda r: (-r[3], r[4], *r[:3]))
    return spark.createDataFrame(
        [(*r, r == best) for r in reports],
        "n_estimators int, max_depth int, learning_rate double, weighted_f1 double, logloss double, chosen boolean",
    )


def feature_drift_report(spark: SparkSession, data_dir: str, limit: float = drift.LOG_DRIFT_LIMIT) -> DataFrame:
    """Per scored log and epoch feature, the drift from the training table; logs above ``limit`` are held back."""
    names = epochs.feature_names()
    work = shared_dir(spark, "feature_drift", unique=True)
    return drift.feature_drift(training_features(spark, data_dir), scoring_features(spark, data_dir), names, work, limit)


def detect_with_trained(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """As :func:`detect_spoofing`, with the detector trained from the labeled log beside the scoring log."""
    det = trained_detector(spark, data_dir)
    models, _, names, run = bundles.load_bundle(spark, det.path)
    scored = model.ensemble_probability(model.assemble(scoring_features(spark, data_dir), names, keep=("log_id", "time")), models)
    return verdicts(scoring_log(spark, data_dir), scored, run, det.run_id, out_dir)


def verdicts(raw: DataFrame, scored: DataFrame, run: DataFrame, run_id: int, out_dir: str | None = None) -> DataFrame:
    """Threshold, complete, report and export the scores of one bundle; ``raw`` holds the uncleaned rows of the scored logs."""
    out = out_dir or shared_dir(raw.sparkSession, "detections", unique=True)
    scored = sinks.stored(scored.select(F.lit(run_id).cast("long").alias("run_id"), "log_id", "time", "prob"), f"{out}/scores")
    eff = sinks.stored(scoring.valley_threshold(scored, run), f"{out}/thresholds")
    hits = scoring.apply_threshold(scored, eff)
    # Every raw epoch gets a verdict, also of logs that cleaning lost whole.
    epochs_ = raw.select("log_id", "time").distinct()
    same = epochs_["log_id"].eqNullSafe(hits["log_id"]) & epochs_["time"].eqNullSafe(hits["time"])
    timeline = sinks.stored(
        epochs_.join(hits, same, "left").select(
            F.lit(run_id).cast("long").alias("run_id"),
            epochs_["log_id"],
            epochs_["time"],
            F.col("Spoofed").isNotNull().alias("scored"),
            F.coalesce("Spoofed", F.lit(0)).cast("int").alias("Spoofed"),
            F.coalesce("prob", F.lit(0.0)).alias("Confidence"),
        ),
        f"{out}/timeline",
    )
    sinks.write_parquet(scoring.score_summary(scored), f"{out}/score_summary")
    sinks.write_parquet(scoring.verdict_summary(timeline, eff), f"{out}/verdict_summary")
    sinks.write_verdict_csv(timeline, f"{out}/csv", job_keys=("log_id",))
    return timeline.select("log_id", "time", "Spoofed", "Confidence")
