"""The harvest as a stream: files arrive over time and are processed once each.

Spark's file stream source lists the tree, takes new ``records*.xml.gz``
files oldest first (by modification time) and records in its checkpoint which
files it has processed, so a job stopped and restarted from the same
checkpoint neither loses nor repeats a file.  Files for old days that arrive
late are ordinary new files and update their day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vellum.sources.harvest import RECORD_FILE_GLOB, harvest_day, parse_records, split_records

#: Partitions of the running counts, which hold one entry per harvest day.
STATE_PARTITIONS = 4


def stream_records(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming (source_file, xml) of the record files arriving below ``root``."""
    reader = (
        spark.readStream.format("text")
        .option("lineSep", "</record>")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", RECORD_FILE_GLOB)
        .option("maxFileAge", "36500d")  # by default, files a week older than the newest one are passed over
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    raw = reader.load(root).select(F.col("_metadata.file_path").alias("file_path"), "value")
    return split_records(raw, root)


def start_ingest(
    spark: SparkSession, root: str, output: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Appends parsed articles and quarantined records to ``output`` as files arrive.

    A single Parquet file sink, partitioned by kind and harvest day, holds
    both parts (read them with ``vellum.plans.harvest.read_articles`` and
    ``read_quarantine``); the sink commits each micro-batch exactly once
    through its metadata log.  Runs until the files present have been processed.
    """
    from vellum.plans.harvest import ingest_rows

    rows = ingest_rows(parse_records(stream_records(spark, root, max_files_per_trigger)))
    return (
        rows.writeStream.format("parquet").partitionBy("kind", "harvest_day")
        .option("path", output).option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start()
    )


def start_daily_counts(
    spark: SparkSession, root: str, output: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Keeps running record counts per harvest day as files arrive.

    The counts are streaming state, one entry per day, restored from the
    checkpoint after a restart.  Each micro-batch appends the days whose
    count changed, with the batch id, under ``<output>/batch_id=<id>``; a
    replayed batch rewrites only its own folder.  ``read_daily_counts`` gives
    the latest count of every day.
    """
    counts = (
        stream_records(spark, root, max_files_per_trigger)
        .select(harvest_day(F.col("source_file")).alias("harvest_day"))
        .groupBy("harvest_day")
        .agg(F.count(F.lit(1)).alias("records"))
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output.rstrip('/')}/batch_id={batch_id}")

    # A stream keeps the partitions it starts with, and each one stores its state after every batch, however little it holds.
    setting = "spark.sql.shuffle.partitions"
    usual = spark.conf.get(setting)
    spark.conf.set(setting, min(int(usual), STATE_PARTITIONS))
    try:
        return (
            counts.writeStream.outputMode("update").foreachBatch(publish)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        )
    finally:
        spark.conf.set(setting, usual)


def read_daily_counts(spark: SparkSession, output: str) -> DataFrame:
    """The latest count of every harvest day published by ``start_daily_counts``."""
    from pyspark.sql import Window

    updates = spark.read.parquet(output)
    latest = Window.partitionBy("harvest_day").orderBy(F.col("batch_id").desc())
    return (
        updates.withColumn("r", F.row_number().over(latest))
        .where(F.col("r") == 1)
        .select("harvest_day", "records")
    )
