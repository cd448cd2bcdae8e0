"""Packs tokenized documents into training sequences of a fixed length.

Only lengths decide how documents fit together, and there are at most
``sequence_tokens`` different ones.  So the driver plans on the histogram of
lengths, whose size doesn't depend on the data: it designs a bin, repeats it as
often as the histogram allows, and designs the next.  The documents then look
up their places in that plan, in parallel, by their rank within their length.

A bin is designed by best-two-fit.  It is filled greedily, always with the
longest piece that fits.  Then its shortest piece is replaced by two unpacked
ones if they fill the gap it leaves more tightly.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.llm.text_blocks import BLOCK_BYTES, quoted, sliced, tidy
from eventlens.llm.tokens import encoder, tokenizer_file
from eventlens.session import fresh_dir, ship_package
from eventlens.sources.tables import read_table


def design_bin(counts: np.ndarray, size: int) -> list[int]:
    """Lengths of one bin's pieces by best-two-fit; ``counts[n]`` pieces of length ``n`` are left."""
    left = counts.copy()

    def longest(gap: int) -> int:
        fitting = np.flatnonzero(left[:gap + 1])
        return int(fitting[-1]) if len(fitting) else 0

    pieces, gap = [], size
    while gap and (n := longest(gap)):
        times = min(gap // n, int(left[n]))
        pieces += [n] * times
        left[n] -= times
        gap -= n * times
    if gap and len(pieces) > 1:
        shortest = pieces[-1]
        room = gap + shortest
        best = (shortest,)
        for a in np.flatnonzero(left[:room])[::-1].tolist():
            if 2 * a < sum(best):
                break
            left[a] -= 1
            b = longest(min(a, room - a))
            left[a] += 1
            if b and a + b > sum(best):
                best = (a, b)
        pieces[-1:] = best
    return pieces


def plan_bins(counts: np.ndarray, size: int) -> np.ndarray:
    """Places for all pieces: rows of (length, first rank, repeats, first bin, offset).

    Pieces of ``length`` with ranks from ``first rank`` go to ``repeats`` bins
    in a row, one each; after the last bin the next rank starts again at the
    first, ``length`` further on.
    """
    left, used = counts.astype(np.int64).copy(), np.zeros(len(counts), np.int64)
    rows, first_bin = [], 0
    while left.any():
        lengths, times = np.unique(design_bin(left, size), return_counts=True)
        repeats = int((left[lengths] // times).min())
        offset = 0
        for n, k in zip(lengths.tolist(), times.tolist()):
            rows.append((n, int(used[n]), repeats, first_bin, offset))
            used[n] += k * repeats
            left[n] -= k * repeats
            offset += n * k
        first_bin += repeats
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def token_pieces(docs: DataFrame, doc_id: str, text: str, tokenizer: str, end_token: int,
                 size: int) -> DataFrame:
    """One row per piece, with its task and its rank among that task's pieces of equal length."""
    id_type = docs.schema[doc_id].dataType
    schema = T.StructType([
        T.StructField("doc_id", id_type), T.StructField("piece", T.IntegerType()),
        T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
        T.StructField("ids_crc32", T.LongType()), T.StructField("task", T.IntegerType()),
        T.StructField("nth", T.LongType())])
    end = np.array([end_token], "<u4").tobytes()

    def run(batches):
        encode, task = encoder(tokenizer).encode, TaskContext.get().partitionId()
        seen = [0] * (size + 1)
        for batch in batches:
            for part, texts in sliced(batch, text, BLOCK_BYTES):
                rows = []
                for i, raw in enumerate(texts):
                    ids = encode(raw.decode()) + end
                    total = len(ids) // 4
                    stop = (total - 1) % size + 1
                    start = piece = 0
                    while start < total:
                        n = stop - start
                        rows.append((i, piece, start, n, zlib.crc32(ids[4 * start:4 * stop]), seen[n]))
                        seen[n] += 1
                        start, stop, piece = stop, stop + size, piece + 1
                if rows:
                    owner, piece, start, length, crc, nth = map(list, zip(*rows))
                    yield pa.RecordBatch.from_arrays(
                        [part.column(doc_id).take(pa.array(owner)), pa.array(piece, pa.int32()),
                         pa.array(start), pa.array(length), pa.array(crc, pa.int64()),
                         pa.array([task] * len(rows), pa.int32()), pa.array(nth)], names=schema.names)

    return docs.select(quoted(doc_id), quoted(text)).mapInArrow(run, schema)


def pack_documents(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text",
                   sequence_tokens: int = 2048, end_token: int = 0) -> DataFrame:
    """Where each document's tokens go: one row per piece of a document.

    A document's tokens are the ids of its whole text by the ``tokenizer`` file,
    then ``end_token``.  One longer than ``sequence_tokens`` is cut into pieces
    of that length, of which the first may be shorter.  ``start`` is the piece's
    first token within the document, ``ids_crc32`` the checksum of its ids as
    little-endian unsigned 32-bit integers, ``sequence_id`` and ``offset`` its
    place.  Each sequence is filled from 0 without gaps.

    A null or empty text is packed as its end token alone.  Repeated rows and
    repeated or null ids are packed row by row.
    """
    spark = docs.sparkSession
    ship_package(spark)
    saved = fresh_dir(spark, "token-pieces")
    token_pieces(docs, doc_id, text, tokenizer, end_token, sequence_tokens).write.parquet(saved)
    pieces = spark.read.parquet(saved)
    by_task = pieces.groupBy("task", "length").agg(F.count("*").alias("n"))
    counts = np.zeros(sequence_tokens + 1, np.int64)
    for length, n in by_task.groupBy("length").agg(F.sum("n")).collect():
        counts[length] = n
    plan = spark.sparkContext.broadcast(plan_bins(counts, sequence_tokens))

    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = by_task.select("task", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(before, ["task", "length"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("nth") + F.col("before")).alias("rank"))
    schema = T.StructType([f for f in ranked.schema if f.name != "rank"]
                          + [T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    def place(batches):
        lengths, first, repeats, bins, offsets = plan.value.T
        keys = (lengths << 48) + first
        for batch in batches:
            n, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            row = np.searchsorted(keys, (n << 48) + rank, "right") - 1
            turn, step = np.divmod(rank - first[row], repeats[row])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(bins[row] + step), pa.array(offsets[row] + turn * n)],
                names=schema.names)

    return ranked.mapInArrow(tidy(place), schema)


def packed_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training sequence and offset of every piece of every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))
