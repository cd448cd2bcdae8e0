"""Test input staging: a table replayed as several files, oldest first."""

import os
import time

from pyspark.sql import functions as F

from eventlens.session import local_path


def spool_parts(df, order_col: str, parts: int, folder: str) -> list[str]:
    """Write ``df`` as ``parts`` sub-folders split at quantiles of ``order_col``.

    The cut points are arbitrary instants, so logical batches can straddle two
    parts.  File modification times increase part by part, which fixes the
    order in which a file stream picks them up.
    """
    us = F.unix_micros(order_col)
    cuts = df.select(F.percentile_approx(us, [i / parts for i in range(1, parts)], 100000)).collect()[0][0]
    edges = [None, *cuts, None]
    written = []
    base = time.time() - 10_000
    for i in range(parts):
        part = df
        if edges[i] is not None:
            part = part.where(us >= edges[i])
        if edges[i + 1] is not None:
            part = part.where(us < edges[i + 1])
        out = f"{folder}/part{i:03d}"
        part.coalesce(1).write.mode("overwrite").parquet(out)
        for name in os.listdir(local_path(out)):
            os.utime(os.path.join(local_path(out), name), (base + 10 * i, base + 10 * i))
        written.append(out)
    return written


def ordered_drops(spark, tables_dir: str, name: str, order_col: str, drops: int):
    """Yields a table as a stream again and again, each time with one more drop of rows in ``order_col`` order."""
    from eventlens.session import fresh_dir
    from eventlens.sources.tables import read_table, stream_folder
    table, folder = read_table(spark, tables_dir, name), fresh_dir(spark, "drops")
    cuts = table.approxQuantile(order_col, [i / drops for i in range(1, drops)], 0.0)
    for i, (low, high) in enumerate(zip([None, *cuts], [*cuts, None])):
        part = table if low is None else table.where(F.col(order_col) > low)
        part = part if high is None else part.where(F.col(order_col) <= high)
        part.repartition(3).write.parquet(f"{folder}/drop{i}")
        yield stream_folder(spark, folder, name, recursive=True)
