"""Removes lines that another document already holds.

Most lines of a collection occur once and never leave their task.  Every task
hashes its lines into two Bloom filters, one for lines seen once and one for
lines seen in two documents.  Merging the filters of all tasks marks a line as
suspected when two tasks saw it.  Only suspected lines are shuffled, as 16-byte
digests with their document id; the smallest id keeps the line.

The filters have a fixed size.  When a collection outgrows it, more lines are
suspected and shuffled, and the result stays the same.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.llm.text_blocks import (IS_SPACE, SPACES, Block, append_columns, free_name, is_continuation,
                                       mix, quoted, sliced, tidy, BLOCK_BYTES)
from eventlens.session import fresh_dir, ship_package
from eventlens.sources.tables import read_table

SEGMENTS = 16
SEGMENT_BITS = 1 << 22
PROBES = 4


def line_keys(block: Block, min_chars: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text index of every line's stripped content with ``min_chars`` or more."""
    starts, ends = block.words(~IS_SPACE)
    line_ends = np.flatnonzero(block.data == 10)
    last = np.searchsorted(starts, line_ends) - 1
    first = np.concatenate([[0], last[:-1] + 1]) if len(last) else last
    full = last >= first
    starts, ends = starts[first[full]], ends[last[full]]
    chars = np.concatenate([[0], np.cumsum(~is_continuation(block.data))])
    long_enough = chars[ends] - chars[starts] >= min_chars
    starts, ends = starts[long_enough], ends[long_enough]
    return starts, ends, block.text_of(starts)


def digest(line: bytes) -> bytes:
    """Identifies a line up to surrounding white space and the case of A-Z."""
    return hashlib.blake2b(line.strip(SPACES).lower(), digest_size=16).digest()


def filter_bits(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The filter segment of each hash and its bit positions there (one column per probe)."""
    segment = (hashes & np.uint64(SEGMENTS - 1)).astype(np.int64)
    step = (hashes >> np.uint64(34)) | np.uint64(1)
    start = hashes >> np.uint64(4)
    probes = start[:, None] + step[:, None] * np.arange(PROBES, dtype=np.uint64)
    return segment, (mix(probes) & np.uint64(SEGMENT_BITS - 1)).astype(np.int64)


def packed(hashes: np.ndarray) -> list[bytes]:
    """One compressed filter segment after the other, with the given hashes set."""
    segment, bits = filter_bits(hashes)
    out = []
    for s in range(SEGMENTS):
        flags = np.zeros(SEGMENT_BITS, bool)
        flags[bits[segment == s].ravel()] = True
        out.append(zstandard.compress(np.packbits(flags).tobytes(), 1))
    return out


def unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), np.uint8)


def suspected(hashes: np.ndarray, twice: np.ndarray) -> np.ndarray:
    """Which hashes the merged filter (one row per segment) holds; it never misses one."""
    segment, bits = filter_bits(hashes)
    return ((twice[segment[:, None], bits >> 3] >> (7 - (bits & 7)).astype(np.uint8)) & 1).all(axis=1)


def repeated_line_filter(docs: DataFrame, text: str, min_chars: int) -> np.ndarray:
    """The filter of lines seen in two or more documents, ``SEGMENTS`` rows of bytes.

    Its size is ``SEGMENTS * SEGMENT_BITS / 8`` bytes (8 MB) for any input.
    """
    def by_task(batches):
        seen, again = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
        for batch in batches:
            for _, texts in sliced(batch, text, BLOCK_BYTES):
                block = Block(texts, lower=True)
                starts, ends, owner = line_keys(block, min_chars)
                hashes = block.hashes(starts, ends)
                salt = mix(np.arange(1, len(texts) + 1, dtype=np.uint64))
                _, once_a_text = np.unique(hashes + salt[owner], return_index=True)
                values, counts = np.unique(hashes[once_a_text], return_counts=True)
                seen.append(values)
                again.append(values[counts > 1])
        values, counts = np.unique(np.concatenate(seen), return_counts=True)
        if len(values):
            again.append(values[counts > 1])
            yield pa.RecordBatch.from_pydict({"segment": pa.array(range(SEGMENTS), pa.int32()),
                                              "once": pa.array(packed(values), pa.binary()),
                                              "twice": pa.array(packed(np.concatenate(again)), pa.binary())})

    def merge(batches):
        once: dict[int, np.ndarray] = {}
        twice: dict[int, np.ndarray] = {}
        for batch in batches:
            for row in batch.to_pylist():
                s, new = row["segment"], unpacked(row["once"])
                old = once.get(s, np.zeros(SEGMENT_BITS // 8, np.uint8))
                twice[s] = twice.get(s, 0) | unpacked(row["twice"]) | (old & new)
                once[s] = old | new
        for s, bits in twice.items():
            yield pa.RecordBatch.from_pydict({"segment": pa.array([s], pa.int32()),
                                              "twice": pa.array([zstandard.compress(bits.tobytes(), 1)], pa.binary())})

    merged = (docs.select(quoted(text)).mapInArrow(tidy(by_task), "segment int, once binary, twice binary")
              .repartition(SEGMENTS, "segment").mapInArrow(tidy(merge), "segment int, twice binary"))
    out = np.zeros((SEGMENTS, SEGMENT_BITS // 8), np.uint8)
    for row in merged.collect():
        out[row["segment"]] = unpacked(row["twice"])
    return out


def suspected_lines(docs: DataFrame, doc_id: str, text: str, min_chars: int) -> DataFrame:
    """``(line, doc)`` for every line digest that two documents may share."""
    spark = docs.sparkSession
    twice = spark.sparkContext.broadcast(repeated_line_filter(docs, text, min_chars))
    schema = T.StructType([T.StructField("line", T.BinaryType()),
                           T.StructField("doc", docs.schema[doc_id].dataType)])

    def run(batches):
        for batch in batches:
            for part, texts in sliced(batch, text, BLOCK_BYTES):
                block = Block(texts, lower=True)
                starts, ends, owner = line_keys(block, min_chars)
                hits = suspected(block.hashes(starts, ends), twice.value)
                data = block.data.tobytes()
                found = {(o, digest(data[a:b])) for o, a, b in
                         zip(owner[hits].tolist(), starts[hits].tolist(), ends[hits].tolist())}
                rows = pa.array([o for o, _ in found], pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array([d for _, d in found], pa.binary()),
                                                  part.column(doc_id).take(rows)], names=["line", "doc"])

    return (docs.where(F.col(quoted(doc_id)).isNotNull()).select(quoted(doc_id), quoted(text))
            .mapInArrow(tidy(run), schema))


def without_lines(texts: list[bytes], drops: list[list[bytes] | None], min_chars: int) -> list:
    """Texts without the lines whose digests are listed; also line counts before and dropped."""
    kept, totals, dropped = [], [], []
    for text, drop in zip(texts, drops):
        total = rest = text.count(b"\n") + 1
        if drop:
            gone = set(drop)
            lines = [line for line in text.split(b"\n")
                     if len(line) < min_chars or digest(line) not in gone]
            text, rest = b"\n".join(lines), len(lines)
        kept.append(text)
        totals.append(total)
        dropped.append(total - rest)
    return [pa.array(kept, pa.binary()), totals, dropped]


def drop_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                        min_chars: int = 10) -> DataFrame:
    """``docs`` with each repeated line left only in the smallest document id that holds it.

    Lines are compared without surrounding ASCII white space and without the
    case of A-Z; those under ``min_chars`` characters always stay.  ``n_lines``
    counts the lines before dropping, ``n_dropped`` those dropped.

    A null or empty text is one empty line and stays (null becomes empty).
    Rows that share an id count as one document.  Rows with a null id keep all
    their lines and are not compared.  A document can lose all its lines; its
    row stays with an empty text.
    """
    spark = docs.sparkSession
    ship_package(spark)
    saved = fresh_dir(spark, "suspected-lines")
    suspected_lines(docs, doc_id, text, min_chars).write.parquet(saved)
    lines = spark.read.parquet(saved)
    keepers = (lines.groupBy("line").agg(F.min("doc").alias("keeper"), F.max("doc").alias("last"))
               .where("keeper < last").select("line", "keeper"))
    dropped_from, digests = free_name(docs, "dropped_from_doc"), free_name(docs, "dropped_line_digests")
    drops = (lines.join(keepers, "line").where("doc > keeper")
             .groupBy(F.col("doc").alias(dropped_from))
             .agg(F.collect_set("line").alias(digests)))
    marked = (docs.join(drops, F.col(quoted(doc_id)) == F.col(dropped_from), "left")
              .drop(dropped_from))
    fields = [T.StructField(text, T.StringType()), T.StructField("n_lines", T.LongType()),
              T.StructField("n_dropped", T.LongType())]
    out = append_columns(marked, text, fields, lambda texts, drop: without_lines(texts, drop, min_chars),
                         inputs=(digests,))
    order = [c for c in docs.columns if c.lower() not in ("n_lines", "n_dropped")]
    return out.select(*map(quoted, order), "n_lines", "n_dropped")


def document_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line counts of every document and the hash of what is left of its text."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
