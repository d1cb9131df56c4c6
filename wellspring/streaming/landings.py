"""Streaming monitors and ingestion over landed files.

The landing folder receives Parquet files, each holding whole landed export files
(every record of a landed CSV file sits in exactly one Parquet file) with a
``family`` column. The streams read it with a declared schema. Progress lives in
a checkpoint below the session's checkpoint folder, and every sink is idempotent
per micro-batch, so a restart neither loses nor double-counts a file:

* daily landings: each micro-batch writes its per-(family, day) increments into its
  own ``batch_id`` partition (replacing it on replay); the result sums increments. The
  register can be a stream of its own, so that files without any record count, too.
* late-file alerts: a stateless filter into the exactly-once Parquet file sink.
* ingestion: each micro-batch quarantines rejects into its ``batch_id`` partition
  and merges its winning cells into the series store; newest-wins is idempotent.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspring.functions.measures import utc_day
from wellspring.operators.joins import join_small
from wellspring.plans.audit import rejection_reason
from wellspring.plans.incremental import merge_cells, read_store, store_buckets
from wellspring.plans.ingest import winning_cells
from wellspring.plans.staging import competing_records
from wellspring.session import checkpoint_root
from wellspring.sources.landing import FAMILIES, RECORD_SCHEMA, is_trailer

LANDED_SCHEMA = "family string, " + RECORD_SCHEMA
EXPORT_FILES_SCHEMA = ("file_id bigint, export_id bigint, file_name string, family string, exported_at timestamp, "
                       "landed_at timestamp, header array<string>, size_bytes bigint")
LATE_AFTER_HOURS = 7 * 24


def _digest(text: str) -> str:
    return hashlib.sha1(text.encode()).hexdigest()[:12]


def stream_checkpoint(spark: SparkSession, job: str, source: str) -> str:
    """Checkpoint folder of one streaming job over one source, below the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{job}_{_digest(source)}"


def _file_stream(spark: SparkSession, schema: str, folder: str, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def landed_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed records as a stream of whole files, with the declared landing schema."""
    return _file_stream(spark, LANDED_SCHEMA, landing_dir, max_files_per_trigger)


def register_stream(spark: SparkSession, register_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The register of landed files as a stream: one row per landed file."""
    return _file_stream(spark, EXPORT_FILES_SCHEMA, register_dir, max_files_per_trigger)


def run_to_end(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def daily_landing_increments(batch: DataFrame, files: DataFrame) -> DataFrame:
    """Per (family, UTC day of landing): files and distinct data records in one micro-batch of whole files."""
    per_file = batch.groupBy("family", "file_name").agg(
        F.count_distinct(F.when(~is_trailer(), F.col("record_id"))).alias("data_records"))
    timed = join_small(per_file, files.select("family", "file_name", "landed_at"), ["family", "file_name"])
    return _per_landing_day(timed)


def _per_landing_day(per_file: DataFrame) -> DataFrame:
    day = F.window("landed_at", "1 day").start
    return per_file.groupBy("family", utc_day(day).alias("day")).agg(
        F.count(F.lit(1)).alias("files"), F.sum("data_records").alias("data_records"))


def _write_increments(stream: DataFrame, increments: Callable[[DataFrame], DataFrame], sink: str, checkpoint: str) -> None:
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (increments(batch).withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(sink))

    run_to_end(stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
               .trigger(availableNow=True).start())


def stream_daily_landings(spark: SparkSession, landing_dir: str, files: DataFrame, sink: str,
                          checkpoint: str | None = None, max_files_per_trigger: int | None = None,
                          register_dir: str | None = None) -> DataFrame:
    """Run the landing monitor over every file available now; returns files and data records per family and day.

    Files count when their records arrive. With ``register_dir``, a folder that receives the register of
    files, they count when they are registered, so that files without any record are not missed.
    """
    ckpt = checkpoint or stream_checkpoint(spark, "daily_landings", landing_dir)
    records = landed_stream(spark, landing_dir, max_files_per_trigger)
    _write_increments(records, lambda batch: daily_landing_increments(batch, files), sink, ckpt)
    landed = daily_landings_result(spark, sink)
    if register_dir is None:
        return landed
    register = register_stream(spark, register_dir, max_files_per_trigger).withColumn("data_records", F.lit(0))
    _write_increments(register, _per_landing_day, f"{sink}_registered", f"{ckpt}_registered")
    registered = daily_landings_result(spark, f"{sink}_registered").drop("data_records")
    counts = registered.join(landed.drop("files"), ["family", "day"], "left")
    return counts.fillna(0, ["data_records"])


def daily_landings_result(spark: SparkSession, sink: str) -> DataFrame:
    try:
        inc = spark.read.parquet(sink)
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "UNABLE_TO_INFER_SCHEMA" not in str(exc):
            raise
        return spark.createDataFrame([], "family string, day date, files bigint, data_records bigint")
    return inc.groupBy("family", "day").agg(F.sum("files").cast("bigint").alias("files"),
                                            F.sum("data_records").cast("bigint").alias("data_records"))


def late_files(files: DataFrame, hours: float = LATE_AFTER_HOURS) -> DataFrame:
    """Files landing more than ``hours`` after their export was produced, with the delay in hours."""
    delay = (F.unix_micros("landed_at") - F.unix_micros("exported_at")) / 3.6e9
    return files.select("file_id", "file_name", "family", delay.alias("delay_hours")) \
        .filter(F.col("delay_hours") > hours)


def stream_late_file_alerts(spark: SparkSession, register_dir: str, sink: str, checkpoint: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Alert once per late file from a stream of the file register; returns every alert so far."""
    ckpt = checkpoint or stream_checkpoint(spark, "late_file_alerts", register_dir)
    alerts = late_files(register_stream(spark, register_dir, max_files_per_trigger))
    q = (alerts.writeStream.format("parquet").option("path", sink).option("checkpointLocation", ckpt)
         .outputMode("append").trigger(availableNow=True).start())
    run_to_end(q)
    return spark.read.parquet(sink)


def rejected_records(batch: DataFrame) -> DataFrame:
    """Data records of a micro-batch that cannot enter the series, each once with the first rule of its family that it fails."""
    reason = F.coalesce(*[F.when(F.col("family") == fam, rejection_reason(fam=fam)) for fam in FAMILIES])
    checked = batch.filter(~is_trailer()).select("family", "record_id", "file_name", "line_no", reason.alias("reason"))
    return checked.filter(F.col("reason").isNotNull()).dropDuplicates(["family", "record_id"])


def stream_ingest_exports(spark: SparkSession, landing_dir: str, files: DataFrame, store: str, quarantine: str,
                          checkpoint: str | None = None, max_files_per_trigger: int | None = None,
                          root: str = "") -> DataFrame:
    """Upsert landed files into the series store as they arrive; returns the store.

    Rejected records go to the quarantine folder with their reason; passing records
    compete for cells, and each micro-batch's winners are merged newest-wins. Records of a
    file that is not in the register yet wait beside the store, and are merged by the first
    run that finds the file registered.
    """
    waiting = f"{store}_waiting"
    buckets = store_buckets(files)
    ckpt = checkpoint or stream_checkpoint(spark, "ingest_exports", landing_dir)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        # This step reads the batch in one scan, which fills the cache. A plan with several scans of an empty cache would
        # start them all at once, and executors would read the same landed files again.
        (rejected_records(batch).withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(quarantine))
        (batch.join(files.select("file_name"), "file_name", "left_anti").withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(waiting))
        merge_cells(spark, winning_cells(competing_records(spark, root, raw=batch, files=files)), store, buckets=buckets)
        batch.unpersist()

    q = (landed_stream(spark, landing_dir, max_files_per_trigger).writeStream
         .foreachBatch(write_batch).option("checkpointLocation", ckpt).trigger(availableNow=True).start())
    run_to_end(q)
    held = _waiting_records(spark, waiting)
    if held is not None:
        found = winning_cells(competing_records(spark, root, raw=held, files=files))
        missing = found.join(read_store(spark, store).select("file_name").distinct(), "file_name", "left_anti")
        if not missing.isEmpty():
            merge_cells(spark, found, store, buckets=buckets)
    return read_store(spark, store)


def _waiting_records(spark: SparkSession, folder: str) -> DataFrame | None:
    """Records that arrived before their file was registered; None if there never were any."""
    try:
        return spark.read.parquet(folder)
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "UNABLE_TO_INFER_SCHEMA" not in str(exc):
            raise
        return None
