"""Streaming jobs over posted lines, run to completion on what has arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keelson.plans import uploads as batch_uploads
from keelson.session import fresh_path, is_local_path, local_fs_path
from keelson.sources.tables import read_table, table_path
from keelson.streaming import uploads as stream


def stream_source(spark: SparkSession, path: str) -> str:
    """A file-stream source for ``path``: folders as they are; a single stored
    file becomes a glob matching just that file (stream sources list folders)."""
    import os
    if is_local_path(path):
        single = os.path.isfile(local_fs_path(path))
    else:
        jvm = spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        single = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(hpath).isFile()
    return f"{path[:-1]}[{path[-1]}]" if single else path


def stream_upload_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Running per-file good and rejected counts over the posted lines, streamed."""
    root = fresh_path(spark, "upload-counts-stream")
    q = stream.run_upload_counts(spark, stream_source(spark, table_path(folder, "upload_lines")), f"{root}/out", f"{root}/checkpoint")
    q.awaitTermination()
    return stream.upload_counts(spark, f"{root}/out")


def score_upload_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    """Train the current model from the latest training upload, then score the posted
    prediction files as a stream with a checkpoint."""
    root = fresh_path(spark, "upload-scoring-stream")
    lines = read_table(spark, folder, "upload_lines")
    model = f"{root}/model"
    batch_uploads.train_from_upload(spark, lines, batch_uploads.latest_train_upload(lines), model,
                                    f"{root}/train-quarantine")
    q = stream.run_upload_scoring(spark, stream_source(spark, table_path(folder, "upload_lines")), model, f"{root}/out",
                                  f"{root}/checkpoint")
    q.awaitTermination()
    return stream.scored_uploads(spark, f"{root}/out")
