"""Streaming over posted lines: running per-file counts and continuous scoring.

Posted lines arrive as Parquet files in a source folder, in arrival order
and in chunks; a file's header may arrive in a later chunk than some of its
lines, and files may come days late.  The design:

* Structured Streaming's own deduplication on (upload_id, line_no) keeps the
  seen-line state in the checkpoint, so a retried line counts once across
  micro-batches and restarts.  Its state is keyed per line, so one huge
  upload is spread over all state partitions.
* Each micro-batch is handled in ``foreachBatch`` and written to folders
  named by the batch id with overwrite, so a batch replayed after a failure
  replaces its own output and nothing is lost or repeated.
* A line is validated once its upload's header is known.  Lines that arrive
  before their header are parked, and are classified in the batch that
  brings the header.  Headers are one small row per upload.
* Headers and parked lines are compacted every few batches: such a batch
  writes all that is still needed, and later ones read from there on.
* Seen-line state lies in RocksDB on the executors' disks, not in JVM memory.
* No watermark drops late data: a file arriving days late is counted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from keelson.operators.models import p_one
from keelson.session import path_exists
from keelson.sources import uploads
from keelson.sources.model_store import load_current

LINE_SCHEMA = T.StructType([
    T.StructField("upload_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])


def _read_parts(spark: SparkSession, path: str, schema: str, since: int = 0, before: int | None = None) -> DataFrame:
    """Read a batch-partitioned folder from batch ``since`` on, optionally only batches before ``before``."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    df = spark.read.schema(f"{schema}, batch_id long").parquet(path).where(F.col("batch_id") >= since)
    if before is not None:
        df = df.where(F.col("batch_id") < F.lit(before))
    return df.drop("batch_id")


def _write_part(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one batch's rows under batch_id=<id>, replacing only that batch.

    A micro-batch arrives split into as many partitions as the stream keeps
    state partitions; rows are rebalanced into files of a fair size.
    """
    (df.withColumn("batch_id", F.lit(batch_id).cast("long")).hint("rebalance")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(path))


LINE_COLS = "upload_id bigint, kind string, file_name string, sent_at timestamp, received_at timestamp, " \
            "line_no int, line string"


STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
#: Every so many batches headers and parked lines are written as a whole.
COMPACT_EVERY = 10


class _BatchLines:
    """Per micro-batch: which distinct lines can be classified now."""

    def __init__(self, root: str, compact_every: int = COMPACT_EVERY):
        self.headers = f"{root}/headers"
        self.parked = f"{root}/parked"
        self.compact_every = compact_every

    def ready_lines(self, batch: DataFrame, batch_id: int) -> DataFrame:
        spark = batch.sparkSession
        compacting = batch_id % self.compact_every == 0
        # The last compacting batch before this one; a replayed batch reads the same parts again.
        since = max(0, batch_id - 1) // self.compact_every * self.compact_every
        new = batch.select(*[c.split(" ")[0] for c in LINE_COLS.split(", ")])
        new_headers = new.where(F.col("line_no") == 0)
        known = _read_parts(spark, self.headers, LINE_COLS, since, batch_id).unionByName(new_headers)
        _write_part(known if compacting else new_headers, self.headers, batch_id)
        ids = known.select("upload_id").distinct()
        data = new.where(F.col("line_no") > 0)
        parked = _read_parts(spark, self.parked, LINE_COLS, since, batch_id)
        waiting = (data.unionByName(parked) if compacting else data).join(ids, "upload_id", "left_anti")
        _write_part(waiting, self.parked, batch_id)
        released = parked.join(new_headers.select("upload_id").distinct(), "upload_id", "left_semi")
        ready = data.join(ids, "upload_id", "left_semi").unionByName(released)
        # Headers of the uploads involved travel with the lines, so classify sees them.
        return ready.unionByName(known.join(ready.select("upload_id").distinct(), "upload_id", "left_semi"))


def _line_stream(spark: SparkSession, source: str, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source).dropDuplicates(["upload_id", "line_no"])


def _start(lines: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool) -> StreamingQuery:
    """Start the stream, with its state in RocksDB unless the session names another store."""
    conf = lines.sparkSession.conf
    writer = lines.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    if STATE_STORE_CONF in conf.getAll:
        return writer.start()
    conf.set(STATE_STORE_CONF, ROCKSDB)  # a query keeps the settings it was started with
    try:
        return writer.start()
    finally:
        conf.unset(STATE_STORE_CONF)


def run_upload_counts(spark: SparkSession, source: str, output: str, checkpoint: str,
                      max_files: int | None = None, available_now: bool = True,
                      compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Start (or resume) the running per-file counts; returns the streaming query.

    Output folders under ``output``: ``counts`` (per-batch partial counts),
    ``quarantine`` (rejected lines), plus internal ``headers`` and ``parked``.
    """
    lines = _BatchLines(output, compact_every)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()  # used several times; unpersisted, each use repeats the state step
        ready = lines.ready_lines(batch, batch_id)
        classified = uploads.classify(ready).persist()
        counts = classified.groupBy("upload_id").agg(
            F.count_if(F.col("status") == "valid").alias("good"),
            F.count_if(F.col("status") == "rejected").alias("rejected"))
        # A header adds a zero row, so a file with no data lines is reported too.
        heads = batch.where(F.col("line_no") == 0).select(
            "upload_id", F.lit(0).cast("long").alias("good"), F.lit(0).cast("long").alias("rejected"))
        counts = counts.unionByName(heads)
        _write_part(counts, f"{output}/counts", batch_id)
        _write_part(classified.where(F.col("status") == "rejected")
                    .select("upload_id", "line_no", "reason", "line"), f"{output}/quarantine", batch_id)
        classified.unpersist()
        batch.unpersist()

    return _start(_line_stream(spark, source, max_files), handle, checkpoint, available_now)


def upload_counts(spark: SparkSession, output: str) -> DataFrame:
    """Current per-file counts: the sum of every batch's partial counts."""
    parts = _read_parts(spark, f"{output}/counts", "upload_id bigint, good bigint, rejected bigint")
    return parts.groupBy("upload_id").agg(F.sum("good").alias("good"), F.sum("rejected").alias("rejected"))


def run_upload_scoring(spark: SparkSession, source: str, model_path: str, output: str, checkpoint: str,
                       max_files: int | None = None, available_now: bool = True,
                      compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Start (or resume) continuous scoring of prediction uploads.

    The stored model is loaded at the start of every micro-batch, so a newly
    saved model is picked up between batches.  Scored rows go to
    ``<output>/scored`` and rejected lines to ``<output>/quarantine``.
    """
    lines = _BatchLines(output, compact_every)

    def handle(batch: DataFrame, batch_id: int) -> None:
        model = load_current(batch.sparkSession, model_path)
        batch = batch.persist()
        ready = lines.ready_lines(batch.where(F.col("kind") == "predict"), batch_id)
        classified = uploads.classify(ready).persist()
        good = classified.where(F.col("status") == "valid").select(*uploads.PARSED_COLUMNS)
        scored = model.transform(good).select("upload_id", "line_no", "passenger_id",
                                              (p_one() > 0.5).cast("int").alias("survived"))
        _write_part(scored, f"{output}/scored", batch_id)
        _write_part(classified.where(F.col("status") == "rejected")
                    .select("upload_id", "line_no", "reason", "line"), f"{output}/quarantine", batch_id)
        classified.unpersist()
        batch.unpersist()

    return _start(_line_stream(spark, source, max_files), handle, checkpoint, available_now)


def scored_uploads(spark: SparkSession, output: str) -> DataFrame:
    return _read_parts(spark, f"{output}/scored", "upload_id bigint, line_no int, passenger_id bigint, survived int")
