"""Running Structured Streaming queries to the end of their input.

Jobs here use the ``availableNow`` trigger: the query processes everything
available when it starts, in one or more micro-batches, and stops; a later
run with the same checkpoint resumes where the previous one stopped.  A run
takes as long as its input needs, unless the caller sets a limit.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

DEFAULT_TIMEOUT_S = 900
LAST_SECOND = 7_258_118_400  # year 2200, which every time type still holds


def run_available_now(writer: DataStreamWriter, checkpoint: str,
                      timeout_s: int | None = None) -> StreamingQuery:
    """Start ``writer`` with an availableNow trigger and wait until it ends.

    With ``timeout_s``, a query that runs longer is stopped and raises an error.
    """
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    if timeout_s is None:
        query.awaitTermination()
    elif not query.awaitTermination(timeout_s):
        query.stop()
        raise TimeoutError(f"streaming query did not finish within {timeout_s} s")
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")
    return query


def epoch_folder(root: str, epoch_id: int) -> str:
    return f"{root.rstrip('/')}/epoch={epoch_id}"


def write_epoch(df: DataFrame, root: str, epoch_id: int) -> None:
    """Write one micro-batch's rows to its own epoch folder, replacing a retry's rows.

    A retried micro-batch has the same epoch id and the same input, so the
    overwrite makes the sink exactly-once together with the checkpoint.
    """
    df.write.mode("overwrite").parquet(epoch_folder(root, epoch_id))


def epoch_sink(outputs: Callable[[DataFrame], dict[str, DataFrame]], roots: dict[str, str]):
    """``foreachBatch`` function writing each named output of a batch to its root."""
    def handle(batch: DataFrame, epoch_id: int) -> None:
        for name, df in outputs(batch).items():
            write_epoch(df, roots[name], epoch_id)
    return handle


def read_written(spark: SparkSession, root: str, schema) -> DataFrame | None:
    """Parquet under ``root`` read with ``schema``, or None if nothing was written there.

    Works for any Hadoop file system: a missing folder is an analysis error.
    """
    from pyspark.errors import AnalysisException
    try:
        return spark.read.schema(schema).parquet(root)
    except AnalysisException:
        return None


def read_epochs(spark: SparkSession, root: str, schema) -> DataFrame:
    """All epochs written under ``root`` (empty with ``schema`` if none yet)."""
    written = read_written(spark, root, schema)
    if written is None:
        return spark.createDataFrame([], schema)
    return written.drop("epoch")


def stop_gracefully(query: StreamingQuery, timeout_s: int = DEFAULT_TIMEOUT_S,
                    poll_s: float = 0.2) -> None:
    """Stop ``query`` between micro-batches, never in the middle of one.

    Waits until the running trigger (if any) has committed, then stops.  A
    batch that starts in the instant between the check and the stop is
    interrupted before its commit, so a restart from the checkpoint redoes it
    in full: no row is lost or written twice either way.
    """
    import time
    deadline = time.monotonic() + timeout_s
    while query.isActive and query.status.get("isTriggerActive") and time.monotonic() < deadline:
        time.sleep(poll_s)
    query.stop()


def wait_for_batches(query: StreamingQuery, batches: int, timeout_s: int = DEFAULT_TIMEOUT_S,
                     poll_s: float = 0.2) -> None:
    """Block until ``query`` has completed at least ``batches`` micro-batches."""
    import time
    deadline = time.monotonic() + timeout_s
    while time.monotonic() < deadline:
        error = query.exception()
        if error is not None:
            raise RuntimeError(f"streaming query failed: {error}")
        done = [p for p in query.recentProgress if p.get("numInputRows", 0) > 0]
        if len(done) >= batches or not query.isActive:
            return
        time.sleep(poll_s)
    raise TimeoutError(f"fewer than {batches} micro-batches within {timeout_s} s")


def end_stream(spark: SparkSession, folder: str, columns: str, last: dict) -> None:
    """Let streams with ``end_marks`` in ``folder`` end: their next run also reads the row ``last``.

    A row at ``LAST_SECOND`` moves the watermark there, which closes every
    window and fires every timer that is still open.
    """
    _write_marks(spark, folder, columns, "end", [last])


def end_marks(spark: SparkSession, folder: str, columns: str) -> DataFrame:
    """A stream of ``columns`` that stays empty until ``end_stream``; union it with the rows it shall end."""
    _write_marks(spark, folder, columns, "none", [])
    return spark.readStream.schema(columns).option("recursiveFileLookup", "true").parquet(folder)


def _write_marks(spark: SparkSession, folder: str, columns: str, name: str, rows: list[dict]) -> None:
    spark.createDataFrame(rows, columns).write.mode("ignore").parquet(f"{folder}/{name}")
