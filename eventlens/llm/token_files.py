"""Token ids in compressed binary files that serve single documents.

A file holds one zstandard frame per document, then a skippable frame with the
document ids, then a seek table in zstandard's seekable format: compressed
size, decompressed size and XXH64 checksum of each frame.  A reader needs the
two trailing tables to find a document and decompresses only its frame.
Documents without an id come last and have no entry among the ids.  Any
zstandard tool can decompress the whole file.
"""

from __future__ import annotations

import io
import struct
import uuid

import numpy as np
import pyarrow as pa
import pyarrow.fs
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.llm.text_blocks import quoted
from eventlens.llm.tokens import encoder, tokenizer_file
from eventlens.session import fresh_dir, ship_package
from eventlens.sources.tables import read_table

SEEKABLE_MAGIC = 0x8F92EAB1
SKIPPABLE_SEEK_TABLE = 0x184D2A5E
SKIPPABLE_DOC_IDS = 0x184D2A50
HAS_CHECKSUMS = 0x80
FOOTER = struct.Struct("<IBI")
HEADER = struct.Struct("<II")
ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])


def checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


class TokenFileWriter:
    """Writes documents to a binary stream, each as its own frame; ``close`` adds the tables.

    Documents come in ascending id, those without one (None) last.
    """

    def __init__(self, out):
        self.out, self.entries, self.doc_ids = out, [], []
        self.compressor = zstandard.ZstdCompressor(level=3)

    def add(self, doc_id: int | None, ids: bytes) -> None:
        frame = self.compressor.compress(ids)
        self.out.write(frame)
        self.entries.append((len(frame), len(ids), checksum(ids)))
        if doc_id is not None:
            self.doc_ids.append(doc_id)

    def close(self) -> None:
        ids = np.array(self.doc_ids, "<i8").tobytes()
        self.out.write(HEADER.pack(SKIPPABLE_DOC_IDS, len(ids)) + ids)
        table = np.array([*self.entries, (len(ids) + HEADER.size, 0, checksum(b""))], ENTRY).tobytes()
        self.out.write(HEADER.pack(SKIPPABLE_SEEK_TABLE, len(table) + FOOTER.size) + table
                       + FOOTER.pack(len(self.entries) + 1, HAS_CHECKSUMS, SEEKABLE_MAGIC))


class TokenFileReader:
    """Reads single documents of a token file; ``source`` is seekable."""

    def __init__(self, source):
        self.source = source
        end = source.seek(0, io.SEEK_END)
        source.seek(end - FOOTER.size)
        frames, flags, magic = FOOTER.unpack(source.read(FOOTER.size))
        if magic != SEEKABLE_MAGIC or flags != HAS_CHECKSUMS:
            raise ValueError("not a token file: its seek table is missing or damaged")
        source.seek(end - FOOTER.size - frames * ENTRY.itemsize)
        table = np.frombuffer(source.read(frames * ENTRY.itemsize), ENTRY)
        places = np.cumsum(table["packed"], dtype=np.int64) - table["packed"]
        source.seek(int(places[-1]) + HEADER.size)
        self.table, self.places = table[:-1], places[:-1]
        self.doc_ids = np.frombuffer(source.read(int(table["packed"][-1]) - HEADER.size), "<i8")
        self.decompressor = zstandard.ZstdDecompressor()

    def read(self, k: int) -> bytes:
        """The packed ids of the ``k``-th document; a damaged frame raises an error."""
        self.source.seek(int(self.places[k]))
        size, expected = int(self.table["size"][k]), int(self.table["checksum"][k])
        ids = self.decompressor.decompress(self.source.read(int(self.table["packed"][k])), size)
        if checksum(ids) != expected:
            raise ValueError(f"the document in frame {k} fails its checksum")
        return ids

    def find(self, doc_id: int) -> list[bytes]:
        """The packed ids of every document with this id."""
        first, last = np.searchsorted(self.doc_ids, [doc_id, doc_id + 1])
        return [self.read(k) for k in range(first, last)]


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_token: int,
                      doc_id: str = "doc_id", text: str = "text", files: int | None = None) -> DataFrame:
    """Writes the ids of every whole text, in ascending document id, to ``folder``.

    Each document's ids (little-endian, unsigned, 32 bits) end with
    ``end_token``.  Files hold ranges of document ids, about ``files`` of them
    (by default as many as the session has shuffle partitions).  Returns the
    manifest: one row per file with its place in the order, path, documents
    and tokens.  It is saved beside the files and lists only complete ones, so a
    task that runs twice leaves no trace in it.

    A null or empty text is its end token alone.  Rows that share an id are all
    written, ordered by text.  Rows with a null id come after all others; they
    are read back with a null id and can't be looked up.
    """
    spark = docs.sparkSession
    ship_package(spark)
    files = files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    end = np.array([end_token], "<u4").tobytes()

    def write(batches):
        encode, place = encoder(tokenizer).encode, TaskContext.get().partitionId()
        store, root = pyarrow.fs.FileSystem.from_uri(folder)
        path = f"{root}/tokens-{place:06d}-{uuid.uuid4().hex[:8]}.zst"
        writer = None
        tokens = 0
        for batch in batches:
            for key, value in zip(batch.column(0), batch.column(1)):
                if writer is None:
                    store.create_dir(root)
                    out = store.open_output_stream(path, compression=None)
                    writer = TokenFileWriter(out)
                ids = encode(value.as_py() or "") + end
                writer.add(key.as_py(), ids)
                tokens += len(ids) // 4
        if writer:
            writer.close()
            out.close()
            yield pa.RecordBatch.from_pydict({
                "place": pa.array([place], pa.int32()), "name": [path.rsplit("/", 1)[1]],
                "documents": [len(writer.entries)], "tokens": [tokens]})

    ordered = (docs.select(F.col(quoted(doc_id)).cast("long").alias("id"), F.col(quoted(text)).alias("text"))
               .repartitionByRange(files, F.asc_nulls_last("id")).sortWithinPartitions(F.asc_nulls_last("id"), "text"))
    manifest = f"{folder}/manifest.parquet"
    (ordered.mapInArrow(write, "place int, name string, documents long, tokens long")
     .write.parquet(manifest))
    return spark.read.parquet(manifest)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document in the files of ``folder``: id, first token over all files, and packed ids."""
    ship_package(spark)
    manifest = spark.read.parquet(f"{folder}/manifest.parquet")
    earlier = Window.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    placed = manifest.select("place", "name", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("start"))

    def read(batches):
        store, root = pyarrow.fs.FileSystem.from_uri(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with store.open_input_file(f"{root}/{row['name']}") as source:
                    reader, start = TokenFileReader(source), row["start"]
                    for first in range(0, len(reader.table), 256):
                        ids = [reader.read(k) for k in range(first, min(first + 256, len(reader.table)))]
                        keys = reader.doc_ids[first:first + 256].tolist()
                        keys += [None] * (len(ids) - len(keys))
                        sizes = np.array([len(x) // 4 for x in ids])
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(keys, pa.int64()), pa.array(start + np.cumsum(sizes) - sizes), pa.array(ids, pa.binary())],
                            names=["doc_id", "start", "ids"])
                        start += int(sizes.sum())

    files = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return placed.repartitionByRange(files, "place").mapInArrow(read, "doc_id long, start long, ids binary")


def document_tokens_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all documents to token files, then reports each from the files: place, length, checksum."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    folder = fresh_dir(spark, "token-files")
    write_token_files(docs, folder, tokenizer_file("word_bpe_49k.json"), end_token=1)
    return read_token_files(spark, folder).select(
        "doc_id", "start", F.expr("length(ids) div 4").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
