"""Live jobs on Structured Streaming.

* :func:`stream_ingest_tracking` - accept, quarantine, divert late rows, upsert the keyed store
* :func:`stream_epoch_stats` - per-epoch cross-channel statistics of on-time rows
* :func:`stream_channel_rolling` - causal signal-strength features of every channel
* :func:`stream_flag_epochs` - verdicts from fold-model probabilities with the bundle's fixed threshold
* :func:`stream_live_detection` - alarms from raw receiver rows, scored with a stored bundle
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spoofscope.operators import cleaning, epochs, scoring, series, store
from spoofscope.operators.quality import ALLOWED_LATENESS_S, delay_seconds
from spoofscope.operators.trees import ensemble_scores
from spoofscope.plans.training import stored_bundle
from spoofscope.schema import EPOCH_KEYS, SERIES_KEYS, SERIES_ORDER
from spoofscope.session import shared_dir
from spoofscope.sources import attempts
from spoofscope.sources import bundle as bundles
from spoofscope.sources.tables import MEMBER_PROBS_SCHEMA, SCORING_SCHEMA, TRACKING_SCHEMA, read_table, table_path

#: Rows of each channel that live features look back at, the newest one included.
RECENT_ROWS = series.LOOKBACK + 1
CN0_ORDER = ("time", "ingest_ts", "CN0")
ROLLING_COLUMNS = ("log_id", "channel", "time", "ingest_ts", "CN0_rollmean5", "CN0_rollmean20", "CN0_rollstd5", "CN0_rollstd20", "CN0_lag1")

#: What a row adds to its epoch's statistics.
EPOCH_ROW = "log_id string, time bigint, ingest_ts timestamp, CN0 double, Carrier_Doppler_hz double, PC double"
#: A row of signal strength in its channel's series.
CN0_ROW = "log_id string, channel string, time bigint, ingest_ts timestamp, CN0 double"


def _run(stream: DataFrame, handler, checkpoint: str, output: str = "append") -> None:
    """Process everything available now in micro-batches, then stop."""
    q = (
        stream.writeStream.foreachBatch(handler)
        .outputMode(output)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Add batch ``batch_id`` to the table at ``path``, unless a run before a restart completed it."""
    attempts.write_once(df.withColumn("batch", F.lit(batch_id).cast("long")), f"{path}/batch={batch_id}")


def _write_results(path: str):
    """A handler that adds the results of each micro-batch to the table at ``path``.

    A batch that is replayed is written again, since Spark needs all of it to
    restore its state; readers see one of the equal attempts.
    """

    def handle(results: DataFrame, batch_id: int) -> None:
        folder = attempts.new_attempt(f"{path}/batch={batch_id}")
        results.withColumn("batch", F.lit(batch_id).cast("long")).write.parquet(folder)
        bundles.mark_complete(results.sparkSession, folder)

    return handle


def _read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All batches of the table at ``path``; no rows when no batch had any."""
    schema = f"{schema}, batch bigint"
    written = attempts.complete_attempts(spark, f"{path}/batch=*")
    return spark.read.schema(schema).parquet(*written) if written else spark.createDataFrame([], schema)


def table_stream(spark: SparkSession, data_dir: str, name: str, schema) -> DataFrame:
    """Table ``name`` as a file stream with a declared schema.

    A table stored as a folder of files is streamed file by file; a table
    stored as one file is picked from its folder by name.
    """
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(schema)
    fs, p = bundles.file_system(spark, path)
    if fs.getFileStatus(p).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())


def tracking_stream(spark: SparkSession, data_dir: str, name: str = "tracking_log") -> DataFrame:
    return table_stream(spark, data_dir, name, TRACKING_SCHEMA)


def stream_ingest_tracking(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Continuously ingest tracking rows into the keyed store, diverting late and invalid rows.

    Per micro-batch: rejected rows go to ``quarantine`` with a reason;
    accepted rows more than 600 s after their epoch go to ``late``; on-time
    rows are merged into ``store``. Returns the store's current rows.
    """
    work = work_dir or shared_dir(spark, "stream_ingest", unique=True)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        _write_batch(cleaning.quarantine_rows(batch), f"{work}/quarantine", batch_id)
        accepted = store.accepted_with_text(batch)
        late = delay_seconds() > ALLOWED_LATENESS_S
        _write_batch(accepted.where(late).drop("_cn0_text"), f"{work}/late", batch_id)
        store.merge_into_store(f"{work}/store", accepted.where(~late))
        batch.unpersist()

    _run(tracking_stream(spark, data_dir), handle, f"{work}/checkpoint")
    return store.read_store(spark, f"{work}/store")


def _columns(df: DataFrame, schema: str) -> DataFrame:
    return df.select(*[field.split()[0] for field in schema.split(", ")])


def _on_time(batch: DataFrame) -> DataFrame:
    """Parsed rows that survive cleaning and arrived at most 600 s after their epoch."""
    return cleaning.surviving_rows(batch).where(delay_seconds() <= ALLOWED_LATENESS_S)


class RecentRows:
    """The rows that live features need, as each micro-batch left them below ``path``.

    These are all rows of epochs that on-time rows can still join, and the
    :data:`RECENT_ROWS` rows of every channel before them. Rows that arrived more than a day before the newest one are forgotten. The
    state a batch started from stays, so that a replay finds it again; older
    ones are removed if this run wrote them.
    """

    def __init__(self, path: str, order: Sequence[str] = SERIES_ORDER):
        self.path, self.order = path, order
        self.written: list[str] = []

    def before(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """The rows of a batch (``fresh``) after the recent rows that each channel had before it."""
        spark = rows.sparkSession
        seen = rows.withColumn("fresh", F.lit(True))
        last = attempts.complete_attempt(spark, f"{self.path}/batch={batch_id - 1}")
        if last:
            seen = seen.unionByName(spark.read.schema(rows.schema).parquet(last).withColumn("fresh", F.lit(False)))
        if not attempts.complete_attempt(spark, f"{self.path}/batch={batch_id}"):
            self.written.append(attempts.write_once(self._newest(seen), f"{self.path}/batch={batch_id}"))
        if len(self.written) > 2:
            fs, outdated = bundles.file_system(spark, self.written.pop(0))
            fs.delete(outdated, True)
        return seen

    def _newest(self, seen: DataFrame) -> DataFrame:
        newest = F.timestamp_micros(F.lit(seen.agg(F.unix_micros(F.max("ingest_ts"))).first()[0]).cast("bigint"))
        still_open = F.coalesce(F.col("time") >= F.unix_millis(newest) - F.lit(int(ALLOWED_LATENESS_S * 1000)), F.lit(False))
        age = F.row_number().over(Window.partitionBy(*SERIES_KEYS, "open").orderBy(*[F.desc(c) for c in self.order]))
        current = seen.where(F.col("ingest_ts") >= newest - F.expr("interval 1 day")).withColumn("open", still_open)
        return current.withColumn("age", age).where(F.col("open") | (F.col("age") <= RECENT_ROWS)).drop("age", "open", "fresh")

    def changed_epochs(self, seen: DataFrame) -> DataFrame:
        """Keys of the epochs whose features look back at a fresh row, their own included."""
        w = Window.partitionBy(*SERIES_KEYS).orderBy(*self.order).rowsBetween(-series.LOOKBACK, 0)
        return seen.withColumn("changed", F.max("fresh").over(w)).where("changed").select(*EPOCH_KEYS).distinct()


def channel_rolling(rows: DataFrame) -> DataFrame:
    """``rows`` with rolling means and deviations of CN0 and its lag, filled from the past."""

    def compute(df: DataFrame, w) -> DataFrame:
        return df.select(
            "*", *series.rolling_mean_columns(w, ["CN0"]), *series.rolling_std_columns(w, ["CN0"]),
            *series.lag_source_columns(w, ["CN0"]),
        )

    return series.run_series(rows, compute, fills=series.lag_fills(["CN0"], "forward")[:1], order=CN0_ORDER)


def stream_channel_rolling(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Live signal-strength features of every channel: rolling means and deviations of CN0 and its last value.

    Rows arriving more than 600 s after their epoch are ignored. Each
    micro-batch writes the features of its rows to ``live``, as known from the
    channel's recent rows when they arrived. A row may still arrive between
    older ones, so the rows themselves are kept too, and when the stream has
    caught up, the features over the complete series are returned. These
    depend on neither the order of files nor restarts.
    """
    work = work_dir or shared_dir(spark, "stream_channel_rolling", unique=True)
    recent = RecentRows(f"{work}/recent", order=CN0_ORDER)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = _columns(_on_time(batch).dropna(subset=list(SERIES_KEYS)), CN0_ROW).persist()
        _write_batch(rows, f"{work}/rows", batch_id)
        seen = recent.before(rows, batch_id)
        _write_batch(channel_rolling(seen).where("fresh").select(*ROLLING_COLUMNS), f"{work}/live", batch_id)
        rows.unpersist()

    _run(tracking_stream(spark, data_dir), handle, f"{work}/checkpoint")
    return channel_rolling(_read_batches(spark, f"{work}/rows", CN0_ROW)).select(*ROLLING_COLUMNS)


def stream_live_detection(
    spark: SparkSession, data_dir: str, run_id: int | None = None, work_dir: str | None = None, bundle_dir: str | None = None
) -> DataFrame:
    """Live alarms: receiver rows scored as they arrive with a stored bundle (by default the usable one trained last).

    Features never look at later epochs. Each micro-batch writes to ``scores``
    the scores of the epochs that its rows change, built from all their rows so
    far: every channel keeps its rows of the last 600 s and 20 rows before them.
    Files may also bring rows older than that, so the rows themselves are kept
    too, and when the stream has caught up, the epochs that score above the
    bundle's threshold over the complete series are returned. These depend on
    neither the order of files nor restarts. Rows arriving more than 600 s after
    their epoch are ignored.
    """
    work = work_dir or shared_dir(spark, "stream_live_detection", unique=True)
    run, trees = stored_bundle(spark, bundle_dir or data_dir, run_id)
    recent = RecentRows(f"{work}/recent")

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = _on_time(batch).persist()
        _write_batch(rows, f"{work}/rows", batch_id)
        seen = recent.before(rows, batch_id)
        features = epochs.epoch_features(seen.drop("fresh"), label=None, causal=True)
        changed = features.join(recent.changed_epochs(seen), list(EPOCH_KEYS), "left_semi")
        _write_batch(ensemble_scores(changed, trees), f"{work}/scores", batch_id)
        rows.unpersist()

    _run(table_stream(spark, data_dir, "scoring_log", SCORING_SCHEMA), handle, f"{work}/checkpoint")
    fields = _on_time(spark.createDataFrame([], SCORING_SCHEMA)).schema.fields
    rows = _read_batches(spark, f"{work}/rows", ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in fields))
    scores = ensemble_scores(epochs.epoch_features(rows.drop("batch"), label=None, causal=True), trees)
    alarms = scores.select(*EPOCH_KEYS, F.col("prob").alias("Confidence")).where(F.col("prob") > run["threshold_used"])
    return alarms.withColumn("run_id", F.lit(run["run_id"]).cast("long"))


def stream_epoch_stats(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Live per-epoch statistics of signal strength, Doppler and correlator power.

    Rows arriving more than 600 s after their epoch are ignored, whatever file
    they come in. Each epoch is written to ``final`` once, as soon as newer
    epochs show that no on-time row can still join it; until then Spark's state
    store holds its sums, which a restart takes up again. Old files may also be
    delivered after newer ones, so the on-time rows are kept too, and when the
    stream has caught up, the statistics of all epochs over them are returned.
    """
    work = work_dir or shared_dir(spark, "stream_epoch_stats", unique=True)

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(_columns(_on_time(batch), EPOCH_ROW), f"{work}/rows", batch_id)

    _run(final_epochs(tracking_stream(spark, data_dir)), _write_results(f"{work}/final"), f"{work}/final_checkpoint")
    _run(tracking_stream(spark, data_dir), handle, f"{work}/checkpoint")
    return epoch_stats(_read_batches(spark, f"{work}/rows", EPOCH_ROW))


def final_epochs(stream: DataFrame) -> DataFrame:
    """The statistics of each epoch of a stream of tracking rows, given once when the allowed lateness has passed."""
    rows = _columns(_on_time(stream), EPOCH_ROW).withColumn("epoch", F.timestamp_millis("time"))
    return epoch_stats(rows.withWatermark("epoch", f"{int(ALLOWED_LATENESS_S)} seconds"), "epoch").drop("epoch")


def epoch_stats(rows: DataFrame, *more_keys: str) -> DataFrame:
    """Per (log_id, time) and ``more_keys``: active channels and the spread of signal strength, Doppler and correlator power."""
    return rows.groupBy("log_id", "time", *more_keys).agg(
        F.count_if(F.col("PC") > 0).alias("active_channels"),
        F.stddev_samp("CN0").alias("CN0_std"),
        F.avg("CN0").alias("CN0_mean"),
        F.max("CN0").alias("CN0_max"),
        F.min("CN0").alias("CN0_min"),
        (F.max("CN0") - F.min("CN0")).alias("CN0_range"),
        F.stddev_samp("Carrier_Doppler_hz").alias("Carrier_Doppler_hz_std"),
        F.avg("Carrier_Doppler_hz").alias("Carrier_Doppler_hz_mean"),
        (F.max("Carrier_Doppler_hz") - F.min("Carrier_Doppler_hz")).alias("Carrier_Doppler_hz_range"),
        F.max("PC").alias("PC_max"),
        F.coalesce(F.sum("PC"), F.lit(0.0)).alias("PC_sum"),
    )


def stream_flag_epochs(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Live verdicts from fold-model probabilities as they arrive, with the bundle's fixed threshold.

    Rows of folds the bundle does not load are ignored. Spark's state store
    holds the sums of each epoch; whenever another fold row arrives, the
    micro-batch writes the epoch's new verdict to ``verdicts``. The latest
    verdict of every epoch is returned. The histogram fallback is not applied,
    as it needs the whole log.
    """
    work = work_dir or shared_dir(spark, "stream_flag_epochs", unique=True)
    keys = ["run_id", "log_id", "time"]
    loaded = scoring.loaded_fold_pairs(read_table(spark, data_dir, "model_runs"))
    probs = table_stream(spark, data_dir, "member_probs", MEMBER_PROBS_SCHEMA).join(loaded, ["run_id", "fold"])
    verdicts = probs.groupBy(*keys).agg(
        F.avg("prob").alias("prob"), F.count(F.lit(1)).cast("int").alias("n_models"), F.first("threshold_used").alias("threshold")
    ).withColumn("Spoofed", (F.col("prob") > F.col("threshold")).cast("int"))
    _run(verdicts, _write_results(f"{work}/verdicts"), f"{work}/checkpoint", output="update")
    fields = "run_id bigint, log_id string, time bigint, prob double, n_models int, threshold double, Spoofed int"
    latest = F.max_by(F.struct("prob", "n_models", "threshold", "Spoofed"), "batch").alias("latest")
    return _read_batches(spark, f"{work}/verdicts", fields).groupBy(*keys).agg(latest).select(*keys, "latest.*")
