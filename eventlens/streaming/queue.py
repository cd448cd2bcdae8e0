"""Queued datasets of text lines consumed as micro-batches, with word counts per batch.

A queue is a folder.  ``enqueue`` adds a dataset as one Parquet file, newer
than every file already queued; the stream reads the folder either one
dataset per micro-batch (``maxFilesPerTrigger=1``) or all waiting datasets
together in one micro-batch.  Each micro-batch's word counts go to its own
epoch folder, so the result is keyed by the micro-batch number and a retried
batch rewrites its own counts.

A dataset is one delivery of bounded size (one file, so that a trigger can
take exactly one); large inputs should be queued as many deliveries.
"""

from __future__ import annotations

import os
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.plans.text import tokens
from eventlens.session import local_path
from eventlens.sources.tables import stream_folder
from eventlens.streaming.runner import epoch_sink, read_written, run_available_now

BATCH_COUNTS = T.StructType([T.StructField("word", T.StringType()), T.StructField("count", T.LongType()),
                             T.StructField("epoch", T.LongType())])


def enqueue(lines: DataFrame, queue: str, index: int) -> str:
    """Add ``lines`` to ``queue`` as dataset ``index`` (one file, queued after older indexes)."""
    out = f"{queue.rstrip('/')}/dataset{index:06d}"
    lines.coalesce(1).write.mode("overwrite").parquet(out)
    if "://" not in out or out.startswith("file:"):
        # The file stream takes the oldest files first; order datasets by index.
        stamp = time.time() - 1_000_000 + index
        for name in os.listdir(local_path(out)):
            os.utime(os.path.join(local_path(out), name), (stamp, stamp))
    return out


def _counts(batch: DataFrame) -> dict[str, DataFrame]:
    return {"counts": tokens(batch).groupBy("word").agg(F.count(F.lit(1)).alias("count"))}


def count_queued_batches(spark: SparkSession, queue: str, counts_root: str, checkpoint: str,
                         one_at_a_time: bool = True) -> None:
    """Consume every waiting dataset of ``queue``; word counts per micro-batch."""
    lines = stream_folder(spark, queue, "word_lines", 1 if one_at_a_time else None, recursive=True)
    writer = lines.writeStream.foreachBatch(epoch_sink(_counts, {"counts": counts_root}))
    run_available_now(writer, checkpoint)


def read_batch_counts(spark: SparkSession, counts_root: str) -> DataFrame:
    """``(batch_id, word, count)`` for every micro-batch written so far."""
    written = read_written(spark, counts_root, BATCH_COUNTS)
    if written is None:
        return spark.createDataFrame([], "batch_id bigint, word string, count bigint")
    return written.select(F.col("epoch").alias("batch_id"), "word", "count")
