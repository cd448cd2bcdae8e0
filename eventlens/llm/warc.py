"""Web archives in which a repeated page is stored once.

An archive is a series of WARC records, each compressed on its own.  A
``response`` record holds a page; a ``revisit`` record only says which response
had the same payload.  ``deduplicate_archives`` reads the headers of any set of archives,
shuffles these alone by payload digest, joins every revisit and every further copy
to one original, and writes new archives.  Payloads go straight from an old
archive to a new one and are never shuffled.

Tasks write to files of their own and list them in a table that Spark commits,
so a task that runs twice, or is lost halfway, leaves nothing that is read later.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import groupby

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.text_blocks import arrow_schema, quoted
from eventlens.session import fresh_dir, ship_package
from eventlens.sources.tables import read_table

ARCHIVE_BYTES = 256 << 20
CHUNK_BYTES = 1 << 16
HOT_SHARE = 1000
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

ARCHIVES = "folder string, archive string, records long"
HEADERS = ("folder string, archive string, offset long, length long, record_type string, record_id string, "
           "page_id long, url string, date string, payload_digest string, payload_bytes long, refers_to string")


def store_of(folder: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system and path of a folder; ``s3a`` and ``s3n`` addresses are read as ``s3``."""
    scheme, mark, rest = folder.partition("://")
    return pyarrow.fs.FileSystem.from_uri("s3://" + rest if mark and scheme in ("s3a", "s3n") else folder)


def sha1_field(digest: str) -> str:
    return "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode()


def sha1_hex(field: str | None) -> str | None:
    """A digest field as lower-case hex; null for other algorithms."""
    name, _, value = (field or "").partition(":")
    if name.lower() != "sha1":
        return None
    return value.lower() if len(value) == 40 else base64.b32decode(value.upper()).hex()


def record(header: dict, payload: bytes | None, original: dict | None = None) -> bytes:
    """One compressed WARC record; without a payload it is a revisit of ``original``."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {header['payload_bytes']}\r\n\r\n").encode()
    original = original or {}
    fields = {
        "WARC-Type": "response" if payload is not None else "revisit", "WARC-Record-ID": header["record_id"],
        "WARC-Date": header["date"], "WARC-Target-URI": header["url"], "Page-ID": header["page_id"],
        "WARC-Payload-Digest": sha1_field(header["payload_digest"]),
        "WARC-Profile": SAME_PAYLOAD if payload is None else None, "WARC-Refers-To": original.get("record_id"),
        "WARC-Refers-To-Target-URI": original.get("url"), "WARC-Refers-To-Date": original.get("date"),
        "Content-Type": "application/http; msgtype=response", "Content-Length": len(http) + len(payload or b"")}
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    packer = zlib.compressobj(6, wbits=31)
    return b"".join([packer.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + http),
                     packer.compress(payload or b""), packer.compress(b"\r\n\r\n"), packer.flush()])


def records(source) -> Iterator[tuple[int, int, bytes]]:
    """Offset, length and content of every record of an open archive."""
    offset, waiting = 0, source.read(CHUNK_BYTES)
    while waiting:
        unpacker, parts, length = zlib.decompressobj(31), [], 0
        while not unpacker.eof:
            if not waiting:
                raise ValueError(f"the archive ends within the record at {offset}")
            parts.append(unpacker.decompress(waiting))
            length += len(waiting) - len(unpacker.unused_data)
            waiting = unpacker.unused_data or source.read(CHUNK_BYTES)
        yield offset, length, b"".join(parts)
        offset += length


def fields_of(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def parsed(content: bytes) -> tuple[dict, bytes]:
    """Header values (named as in ``HEADERS``) and payload of a record.

    A response's digest and size are those of the payload found; a revisit's come from its header.
    """
    head, _, rest = content.partition(b"\r\n\r\n")
    fields = fields_of(head)
    http, _, payload = rest[:int(fields["content-length"])].partition(b"\r\n\r\n")
    kind, page = fields.get("warc-type"), fields.get("page-id")
    if kind == "response":
        digest, size = hashlib.sha1(payload).hexdigest(), len(payload)
        if sha1_hex(fields.get("warc-payload-digest")) not in (None, digest):
            raise ValueError(f"the payload of {fields['warc-record-id']} doesn't match its digest")
    else:
        digest, size = sha1_hex(fields.get("warc-payload-digest")), fields_of(http).get("content-length")
    return {"record_type": kind, "record_id": fields.get("warc-record-id"), "page_id": page and int(page),
            "url": fields.get("warc-target-uri"), "date": fields.get("warc-date"), "payload_digest": digest,
            "payload_bytes": size and int(size), "refers_to": fields.get("warc-refers-to")}, payload


class ArchiveWriter:
    """Appends records to archives of about ``ARCHIVE_BYTES`` in a folder."""

    def __init__(self, folder: str):
        self.folder, (self.store, self.root) = folder, store_of(folder)
        self.out, self.written = None, []

    def add(self, packed: bytes) -> None:
        if self.out is None or self.out.tell() > ARCHIVE_BYTES:
            self.close()
            name = f"pages-{uuid.uuid4().hex}.warc.gz"
            self.store.create_dir(self.root)
            self.out = self.store.open_output_stream(f"{self.root}/{name}", compression=None)
            self.written.append([self.folder, name, 0])
        self.out.write(packed)
        self.written[-1][2] += 1

    def close(self) -> None:
        if self.out is not None:
            self.out.close()

    def listed(self) -> pa.RecordBatch:
        """The archives written, as rows of ``ARCHIVES``; closes the last one."""
        self.close()
        schema = arrow_schema(ARCHIVES)
        return pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in self.written], schema)


def _listed(archives: DataFrame, folder: str) -> DataFrame:
    archives.write.parquet(f"{folder}/archives.parquet")
    return archives.sparkSession.read.parquet(f"{folder}/archives.parquet")


def write_archives(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url",
                   html: str = "html") -> DataFrame:
    """Writes every page as a response record; returns the archives (rows of ``ARCHIVES``).

    A null page is an empty payload, a null id or URL is left out of the header.
    Control characters in a URL are percent-encoded.  Repeated rows are repeated records.
    """
    ship_package(pages.sparkSession)
    now = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    clean = F.col(quoted(url))
    for code in [*range(32), 127]:
        clean = F.replace(clean, F.lit(chr(code)), F.lit(f"%{code:02X}"))

    def write(batches):
        writer = ArchiveWriter(folder)
        for batch in batches:
            for page, address, payload in zip(*(column.to_pylist() for column in batch.columns)):
                payload = payload or b""
                writer.add(record({
                    "record_id": f"<{uuid.uuid4().urn}>", "date": now, "url": address, "page_id": page,
                    "payload_digest": hashlib.sha1(payload).hexdigest(), "payload_bytes": len(payload)}, payload))
        yield writer.listed()

    source = pages.select(F.col(quoted(page_id)).cast("long").alias("page_id"), clean.alias("url"),
                          F.col(quoted(html)).cast("binary").alias("html"))
    return _listed(source.mapInArrow(write, ARCHIVES), folder)


def read_archives(archives: DataFrame, payload: bool = False) -> DataFrame:
    """The header of every record (see ``HEADERS``), with ``payload`` also its content (null for revisits).

    ``archives`` names archives by ``folder`` and ``archive``.  They may come from any
    writer that compresses each record on its own; records of other types are left out.
    """
    spark = archives.sparkSession
    ship_package(spark)
    columns = HEADERS + ", payload binary" * payload
    schema = arrow_schema(columns)

    def as_batch(rows: list[dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{name: row[name] for name in schema.names} for row in rows], schema)

    def read(batches):
        for batch in batches:
            for row in batch.to_pylist():
                store, root = store_of(row["folder"])
                rows, held = [], 0
                with store.open_input_stream(f"{root}/{row['archive']}", compression=None) as source:
                    for offset, length, content in records(source):
                        header, body = parsed(content)
                        if header["record_type"] in ("response", "revisit"):
                            rows.append({**row, "offset": offset, "length": length, **header,
                                         "payload": body if header["record_type"] == "response" else None})
                            held += len(body)
                        if len(rows) >= 1000 or held > 16 << 20:
                            yield as_batch(rows)
                            rows, held = [], 0
                yield as_batch(rows)

    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return archives.select("folder", "archive").repartition(tasks).mapInArrow(read, columns)


def looked_up(rows: DataFrame, key: str, values: DataFrame) -> DataFrame:
    """``rows`` with ``original``, the value of their ``key`` in ``values`` (unique keys) or null.

    A key that over one in ``HOT_SHARE`` rows has is looked up in a broadcast table.
    It holds fewer than ``HOT_SHARE`` keys for any input.  The rows of such keys are spread over
    all tasks in the join that serves the others.
    """
    counts = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("n"))
    hot = (counts.where(F.col("n") > rows.count() / HOT_SHARE).select(key)
           .join(values, key, "left").withColumnRenamed("original", "hot_original").withColumn("hot", F.lit(True)))
    marked = rows.join(F.broadcast(hot), key, "left")
    elsewhere = F.concat(F.lit("not "), F.col("record_id"))
    spread = marked.withColumn("lookup", F.when(F.col("hot") | F.col(key).isNull(), elsewhere).otherwise(F.col(key)))
    return (spread.join(values.withColumnRenamed(key, "lookup"), "lookup", "left")
            .withColumn("original", F.coalesce("hot_original", "original")).drop("lookup", "hot", "hot_original"))


def deduplicate_archives(archives: DataFrame, folder: str, min_bytes: int = 1000) -> DataFrame:
    """Writes the records of all ``archives`` to ``folder``, each repeated payload only once.

    Of responses with equal payloads of ``min_bytes`` or more, the one with the largest page
    id stays (a null id is smallest; among equal ids any one).  The others become
    revisits of it.  Revisits found in the archives are pointed at the response that now
    holds their payload; one whose payload is in none of the archives is copied as it is.
    """
    spark = archives.sparkSession
    saved = fresh_dir(spark, "archive-headers")
    read_archives(archives).write.parquet(saved)
    headers = spark.read.parquet(saved)
    originals = (headers.where("record_type = 'response' and payload_digest is not null").groupBy("payload_digest")
                 .agg(F.max(F.struct("page_id", "record_id", "url", "date")).alias("original")))
    resolved = looked_up(headers, "payload_digest", originals).withColumn("original", F.when(
        ((F.col("record_type") == "revisit") | (F.col("payload_bytes") >= min_bytes))
        & (F.col("original.record_id") != F.col("record_id")), F.col("original")))

    def rewrite(batches):
        writer = ArchiveWriter(folder)
        rows = (row for batch in batches for row in batch.to_pylist())
        for (place, name), members in groupby(rows, lambda row: (row["folder"], row["archive"])):
            store, root = store_of(place)
            with store.open_input_file(f"{root}/{name}") as source:
                for row in members:
                    if row["original"]:
                        writer.add(record(row, None, row["original"]))
                        continue
                    source.seek(row["offset"])
                    packed = source.read(row["length"])
                    if row["record_type"] == "response":
                        packed = record(row, parsed(zlib.decompress(packed, 31))[1])
                    writer.add(packed)
        yield writer.listed()

    dealt = resolved.repartition("folder", "archive").sortWithinPartitions("folder", "archive", "offset")
    return _listed(dealt.mapInArrow(rewrite, ARCHIVES), folder)


def resolved_records(archives: DataFrame, payload: bool = False) -> DataFrame:
    """All records, revisits with the digest, size (and ``payload``) of the response they refer to.

    ``original_page_id`` is that response's page id, null for responses.
    """
    saved = fresh_dir(archives.sparkSession, "archive-records")
    read_archives(archives, payload).write.parquet(saved)
    rows = archives.sparkSession.read.parquet(saved)
    values = ["payload_digest", "payload_bytes", *["payload"] * payload]
    originals = rows.where("record_type = 'response'").select(
        F.col("record_id").alias("refers_to"), F.struct("page_id", *values).alias("original"))
    return looked_up(rows, "refers_to", originals).select(
        *[c for c in rows.columns if c not in values], F.col("original.page_id").alias("original_page_id"),
        *[F.coalesce(f"original.{c}", c).alias(c) for c in values])


def page_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archives all pages, removes repeated payloads, and reports every record of the new archives."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    first = write_archives(pages, fresh_dir(spark, "page-archives"))
    return resolved_records(deduplicate_archives(first, fresh_dir(spark, "unique-archives"))).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", F.col("original_page_id").alias("refers_to"))
