"""Structured Streaming jobs over the ledger as it is published.

Every job reads the ledger with the file source, keeps its state under a
checkpoint folder and writes to a sink that a restart from the same
checkpoint never duplicates:

* the ledger itself, deduplicated by row_id (rows already in the table are left out);
* new savings alerts, each key once, minus those already sent;
* a daily digest kept as additive per-batch partials, so that late rows
  still count in their own day;
* spending and balance threshold alerts, kept as the latest aggregate per
  budget, so that a rule no longer broken disappears.

``run`` drives a query to the end of the available input
(``availableNow``), which is how these jobs are scheduled in batch windows;
the same queries run continuously with another trigger.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from fiscalis import config
from fiscalis.functions.columns import is_main, is_measure, savings_severity
from fiscalis.functions.joins import without_keys
from fiscalis.operators import alerts as alert_ops
from fiscalis.operators import digests
from fiscalis.operators.selection import deduplicate
from fiscalis.session import new_work_path
from fiscalis.sources import published

ALERT_KEY = ["fiscal_year", "entity_code", "budget_id", "severity"]


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath).isDirectory()


def ledger_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                  schema=None) -> DataFrame:
    """The ledger at ``path`` (a folder of Parquet files, or one file) as a stream.

    The schema is taken from the files themselves. A single file is
    streamed from its folder through a file-name filter, since the file
    source watches folders.
    """
    schema = schema or spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    folder, name = path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(folder)


def run(writer: DataStreamWriter, checkpoint: str, path: str | None = None) -> None:
    """Process everything available, then stop; state and progress stay in ``checkpoint``."""
    configured = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    query = configured.start(path) if path else configured.start()
    query.awaitTermination()


def ingest_stream(stream: DataFrame, key: str = "row_id") -> DataFrame:
    """Rows whose ``key`` has not been seen before; keys never expire."""
    return stream.dropDuplicates([key])


def write_ledger_stream(stream: DataFrame, out_path: str, checkpoint: str,
                        partition_by: Sequence[str] = ("fiscal_year",)) -> None:
    """Append each new row_id once to a Parquet table partitioned by fiscal year.

    The table itself tells which rows were written, so a batch that is repeated after
    a failure adds only what is missing, and rows without copies are never shuffled.
    A table that an earlier version wrote with a file log goes on as it was.
    """
    spark = stream.sparkSession
    if "_spark_metadata" in published.names(spark, out_path):
        writer = ingest_stream(stream).writeStream.format("parquet").outputMode("append").partitionBy(*partition_by)
        return run(writer, checkpoint, out_path)

    def append(batch: DataFrame, batch_id: int) -> None:
        # A row without an id counts as one more id.
        known = F.coalesce(F.col("row_id").cast("string"), F.lit(""))
        rows = deduplicate(batch).withColumn("_id", known)
        if any(name[0] not in "_." for name in published.names(batch.sparkSession, out_path)):
            written = batch.sparkSession.read.schema(batch.schema).parquet(out_path).select(known.alias("_id"))
            rows = without_keys(rows, written, ["_id"])
        rows.drop("_id").write.mode("append").partitionBy(*partition_by).parquet(out_path)

    run(stream.writeStream.foreachBatch(append), checkpoint)


def alert_keys_stream(stream: DataFrame, sent: DataFrame | None = None,
                      thresholds: config.Thresholds = config.Thresholds(),
                      delay: str | None = None) -> DataFrame:
    """Each new savings alert key once, leaving out keys already in ``sent``.

    The anti join against the static table of sent alerts runs per micro
    batch; deduplication keeps every emitted key in state for ever, so a
    repeated or later row with an emitted key emits nothing. With ``delay``
    (for example '30 days') state expires behind a watermark on
    ``published_at``: rows later than that may be dropped and an expired
    key can fire again, in exchange for bounded state.
    """
    rows = stream.where(is_measure(config.SAVINGS) & F.col("per_capita").isNotNull()
                        & F.col("fiscal_year").isNotNull())
    if delay is not None:
        rows = rows.withWatermark("published_at", delay)
    cols = ALERT_KEY + (["published_at"] if delay is not None else [])
    keys = (rows.withColumn("severity", savings_severity("per_capita", thresholds))
            .where(F.col("severity").isNotNull()).select(*cols))
    if sent is not None:
        keys = keys.join(sent.select(*ALERT_KEY).distinct(), ALERT_KEY, "left_anti")
    if delay is not None:
        return keys.dropDuplicatesWithinWatermark(ALERT_KEY).select(*ALERT_KEY)
    return keys.dropDuplicates(ALERT_KEY)


def write_alert_stream(keys: DataFrame, out_path: str, checkpoint: str) -> None:
    run(keys.writeStream.format("parquet").outputMode("append"), checkpoint, out_path)


def _append_partial(out_path: str, aggregate):
    """A foreachBatch sink writing ``aggregate(batch)`` under ``batch_id=<id>``.

    Overwriting the folder of the batch makes a replayed batch idempotent.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        aggregate(batch).write.mode("overwrite").parquet(f"{out_path}/batch_id={batch_id}")
    return sink


def digest_partials_stream(stream: DataFrame, out_path: str, checkpoint: str,
                           thresholds: config.Thresholds = config.Thresholds()) -> None:
    """Write per-batch daily partial digests of new rows (deduplicated by row_id)."""
    rows = ingest_stream(stream).withColumns(digests.digest_columns(thresholds)).withColumn(
        "period_start", F.date_trunc("day", F.col("published_at")))

    def aggregate(batch: DataFrame) -> DataFrame:
        return batch.groupBy("period_start").agg(*digests.digest_aggregates())

    run(rows.writeStream.foreachBatch(_append_partial(out_path, aggregate)), checkpoint)


def read_digest(spark: SparkSession, out_path: str, period: str = "day") -> DataFrame:
    """Final digest from the partials: every row counted in its own period."""
    partials = spark.read.parquet(out_path).drop("batch_id")
    daily = (partials.groupBy("period_start")
             .agg(F.sum("rows_received").alias("rows_received"),
                  F.sum("danger_alerts").alias("danger_alerts"),
                  F.sum("positive_alerts").alias("positive_alerts"),
                  F.sum("savings_total").alias("savings_total"),
                  F.sum("revenue_total").alias("revenue_total")))
    return daily if period == "day" else digests.roll_up(daily, period)


def closed_day_digest_stream(stream: DataFrame, delay: str,
                             thresholds: config.Thresholds = config.Thresholds()) -> DataFrame:
    """Daily digest emitted once per day when the watermark passes it (append mode).

    Rows later than ``delay`` behind the newest event time are dropped from
    this view; the partials of :func:`digest_partials_stream` keep them.
    """
    rows = (stream.withWatermark("published_at", delay)
            .dropDuplicatesWithinWatermark(["row_id"])
            .withColumns(digests.digest_columns(thresholds)))
    agg = rows.groupBy(F.window("published_at", "1 day").alias("w")).agg(
        *digests.digest_aggregates())
    return agg.select(F.col("w.start").alias("period_start"), *[c for c in agg.columns if c != "w"])


BUDGET_KEY = ["fiscal_year", "budget_id"]


def budget_means_stream(stream: DataFrame) -> DataFrame:
    """Running means per head of savings, revenue and financing per main budget and year."""
    main = stream.where(is_main() & F.col("fiscal_year").isNotNull())
    pc = F.col("per_capita")
    return (ingest_stream(main).groupBy(*BUDGET_KEY)
            .agg(F.avg(F.when(is_measure(config.SAVINGS), pc)).alias("s"),
                 F.avg(F.when(is_measure(config.REVENUE), pc)).alias("r"),
                 F.avg(F.when(is_measure(config.FINANCING), pc)).alias("f")))


def write_budget_means(stream: DataFrame, out_path: str, checkpoint: str) -> None:
    """Write every updated budget aggregate of each batch (update mode) under its batch id."""
    means = budget_means_stream(stream)
    writer = means.writeStream.outputMode("update").foreachBatch(
        _append_partial(out_path, lambda b: b))
    run(writer, checkpoint)


def read_threshold_alerts(spark: SparkSession, out_path: str,
                          thresholds: config.Thresholds = config.Thresholds()) -> DataFrame:
    """Current threshold alerts from the latest aggregate of each budget."""
    versions = spark.read.parquet(out_path)
    latest = (versions.groupBy(*BUDGET_KEY)
              .agg(F.max_by(F.struct("s", "r", "f"), "batch_id").alias("v"))
              .select(*BUDGET_KEY, "v.s", "v.r", "v.f"))
    return alert_ops.broken_rules(latest, BUDGET_KEY, thresholds).select(
        *BUDGET_KEY, "rule", "severity", "value")


def stream_paths(spark: SparkSession, name: str) -> tuple[str, str]:
    """A fresh (output, checkpoint) pair under the shared work folder."""
    base = new_work_path(spark, name)
    return f"{base}/out", f"{base}/checkpoint"
