"""Groups documents with nearly the same text.

A text is the set of its five-word shingles with TF-IDF weights.  Improved
consistent weighted sampling picks shingles so that two texts pick the same one
with a probability equal to their weighted Jaccard similarity.  Bands of samples
form buckets.  Texts that share a bucket are compared by their real similarity,
and chains of similar texts form a class.

Equal texts count as one.  In every bucket each text is compared with one
anchor, and likewise in the finer buckets that two and three bands in a row make;
so a large bucket splits into ever closer neighbours, each with an anchor of its
own.  A few rounds of anchors join most texts of a class.  Where a bucket then
still holds texts of different classes, all its pairs that cross classes are
compared, block by block.  So every two similar texts that share a bucket end in
one class.  Only a bucket of texts that aren't similar costs the square of its
size.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.llm.components import connected_components
from eventlens.llm.contamination import IS_WORD
from eventlens.llm.text_blocks import BLOCK_BYTES, Block, mix, quoted, ranges, sliced, tidy
from eventlens.session import fresh_dir, ship_package
from eventlens.sources.tables import read_table

SHINGLE_WORDS = 5
BANDS, ROWS = 12, 4
ANCHORS = 3
BLOCK_TEXTS = 256
COUNTERS = 1 << 20
SEGMENTS = 16
RARE_SHARE = 0.1
LEAST_WEIGHT = 0.5
LEVELS, STEP = 32, 0.1
DRAWS = 1 << 16


def shingles(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[bytes]]:
    """Distinct shingles of some texts, their counts, each text's first one, and a digest of its words.

    A text with fewer than ``SHINGLE_WORDS`` words, but not none, has one
    shingle.
    """
    block = Block(texts, lower=True)
    starts, ends = block.words(IS_WORD)
    words = block.hashes(starts, ends)
    firsts = np.searchsorted(block.text_of(starts), np.arange(len(texts) + 1))
    sizes = np.diff(firsts)
    counts = np.where(sizes > 0, np.maximum(sizes - SHINGLE_WORDS + 1, 1), 0)
    at, owner = ranges(firsts[:-1], counts), np.repeat(np.arange(len(texts)), counts)
    codes = np.zeros(len(at), np.uint64)
    padded = np.concatenate([words, np.zeros(SHINGLE_WORDS, np.uint64)])
    for k in range(SHINGLE_WORDS):
        inside = at + k < firsts[owner + 1]
        codes = codes * np.uint64(0x9E3779B97F4A7C15) + np.where(inside, padded[at + k], np.uint64(k))
    codes = mix(codes)
    salt = mix(np.arange(1, len(texts) + 1, dtype=np.uint64))
    _, first, times = np.unique(codes + salt[owner], return_index=True, return_counts=True)
    order = np.argsort(first)
    first = first[order]
    packed = words.tobytes()
    digests = [hashlib.blake2b(packed[8 * a:8 * b], digest_size=16).digest()
               for a, b in zip(firsts[:-1].tolist(), firsts[1:].tolist())]
    return codes[first], times[order], np.searchsorted(owner[first], np.arange(len(texts) + 1)), digests


def counter_of(codes: np.ndarray) -> np.ndarray:
    return (codes >> np.uint64(20)).astype(np.int64) & (COUNTERS - 1)


def document_counts(docs: DataFrame, text: str) -> np.ndarray:
    """In how many texts the shingles of each of ``COUNTERS`` hash values occur; 8 MB for any input."""
    def by_task(batches):
        counts = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for _, texts in sliced(batch, text, BLOCK_BYTES):
                counts += np.bincount(counter_of(shingles(texts)[0]), minlength=COUNTERS)
        yield packed(enumerate(counts.reshape(SEGMENTS, -1)))

    def merge(batches):
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for row in batch.to_pylist():
                totals[row["segment"]] = totals.get(row["segment"], 0) + unpacked(row["counts"])
        yield packed(totals.items())

    def packed(segments):
        rows = [(s, zstandard.compress(c.tobytes(), 1)) for s, c in segments]
        return pa.RecordBatch.from_arrays([pa.array([s for s, _ in rows], pa.int32()),
                                           pa.array([c for _, c in rows], pa.binary())], names=["segment", "counts"])

    def unpacked(data):
        return np.frombuffer(zstandard.decompress(data), np.int64)

    out = np.zeros((SEGMENTS, COUNTERS // SEGMENTS), np.int64)
    schema = "segment int, counts binary"
    for row in (docs.select(quoted(text)).mapInArrow(tidy(by_task), schema)
                .repartition(SEGMENTS, "segment").mapInArrow(tidy(merge), schema).collect()):
        out[row["segment"]] = unpacked(row["counts"])
    return out.ravel()


def rarity(counts: np.ndarray, documents: int) -> np.ndarray:
    """The logarithm of the IDF factor of each counter.

    It is 1 up to ``RARE_SHARE`` of the documents and falls to ``LEAST_WEIGHT``, so
    common passages count less and the members of a large group stay similar.
    """
    share = np.maximum(counts / max(documents, 1), RARE_SHARE)
    return np.log(np.maximum(np.log(share) / np.log(RARE_SHARE), LEAST_WEIGHT)).astype(np.float32)


def weight_levels(codes: np.ndarray, times: np.ndarray, rare: np.ndarray) -> np.ndarray:
    """TF-IDF weights as levels: a weight is ``exp(STEP * (level - 7))``."""
    weight = np.log(1 + np.log(times)) + rare[counter_of(codes)]
    return np.clip(np.rint(weight / STEP) + 7, 0, LEVELS - 1).astype(np.int64)


def sampling_table() -> np.ndarray:
    """For each weight level and random draw, the sample's rank and step packed into 64 bits."""
    rng = np.random.default_rng(42)
    r, c, beta = rng.gamma(2, 1, DRAWS), rng.gamma(2, 1, DRAWS), rng.random(DRAWS)
    table = np.zeros((LEVELS, DRAWS), np.uint64)
    for level, samples in enumerate(table):
        t = np.floor(STEP * (level - 7) / r + beta)
        a = (c / np.exp(r * (t - beta + 1))).astype(np.float32)
        samples[:] = a.view(np.uint32).astype(np.uint64) << np.uint64(32) | (t.astype(np.int64) & 15).astype(np.uint64)
    return table.ravel()


def signatures(codes: np.ndarray, levels: np.ndarray, firsts: np.ndarray, table: np.ndarray) -> np.ndarray:
    """``BANDS`` bucket keys for each text that has shingles."""
    filled = firsts[:-1][np.diff(firsts) > 0]
    keys = np.zeros((len(filled), BANDS), np.uint64)
    factors = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)
    base = levels * DRAWS
    for j, factor in enumerate(factors):
        own = codes * factor
        ranked = table[base + (own >> np.uint64(48)).astype(np.int64)] | (own & np.uint64(0xFFFFFFF0))
        picked = np.minimum.reduceat(ranked, filled) & np.uint64(0xFFFFFFFF)
        keys[:, j // ROWS] = mix(keys[:, j // ROWS] + picked + np.uint64(j + 1))
    return keys


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two texts, each as sorted codes with their weights."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = np.minimum(a[1][i], b[1][j]).sum()
    return float(shared / (a[1].sum() + b[1].sum() - shared))


def near_duplicate_classes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                           threshold: float = 0.8) -> DataFrame:
    """``(doc_id, class_id)`` for every row: the smallest id among the texts of its class.

    Words are runs of digits, letters and non-ASCII characters without regard
    to the case of A-Z.  Texts with a similarity of at least ``threshold`` are in
    one class, and so are chains of such texts.  All texts without words (null,
    empty, only signs) are one class.  Rows with a null id join the class of their
    text but never name it.
    """
    spark = docs.sparkSession
    ship_package(spark)
    source = docs.select(F.col(quoted(doc_id)).alias("id"), F.col(quoted(text)).alias("text"))
    rare = spark.sparkContext.broadcast(rarity(document_counts(source, "text"), source.count()))
    texts = _saved(_signed(source, rare), "text-signatures")

    distinct = texts.groupBy("content").agg(F.first("bands").alias("bands"))
    members = _saved(_bucket_members(distinct), "bucket-members")
    holders = (texts.groupBy("content").agg(F.min("row").alias("row"))
               .join(members.select("content").distinct(), "content").select("row"))
    vectors = _saved(_vectors(source, holders, rare), "shingle-vectors")
    links = members.select(F.col("content").alias("a"), F.col("content").alias("b"), F.lit(0).alias("round")).limit(0)
    for number in range(ANCHORS):
        members, pairs = _next_anchors(members, _first_anchors(links))
        links = links.union(_saved(_similar(pairs, vectors, threshold), "similar-texts").withColumn("round", F.lit(number)))
    links = links.select("a", "b")
    classes = connected_components(links, "a", "b")
    found = _saved(_similar_across_classes(_cells(members, classes), distinct, vectors, threshold), "similar-texts")
    if not found.isEmpty():
        classes = connected_components(links.union(found), "a", "b")

    named = (texts.join(classes.withColumnRenamed("node", "content"), "content", "left")
             .withColumn("class", F.coalesce("component", "content")))
    smallest = named.groupBy("class").agg(F.min("id").alias("class_id"))
    return named.join(smallest, "class", "left").select(
        F.col("id").alias(doc_id), "class_id")


def _saved(df: DataFrame, name: str) -> DataFrame:
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _row_key() -> F.Column:
    return F.xxhash64("id", "text")


def _signed(source: DataFrame, rare) -> DataFrame:
    """Each row's id, row key, digest of its words and bucket keys."""
    keyed = source.withColumn("row", _row_key())
    schema = T.StructType([keyed.schema["id"], keyed.schema["row"], T.StructField("content", T.BinaryType()),
                           T.StructField("bands", T.ArrayType(T.LongType()))])

    def run(batches):
        table = sampling_table()
        for batch in batches:
            for part, texts in sliced(batch, "text", BLOCK_BYTES):
                codes, times, firsts, digests = shingles(texts)
                keys = signatures(codes, weight_levels(codes, times, rare.value), firsts, table)
                filled = np.diff(firsts) > 0
                bands = pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], np.cumsum(filled * BANDS)]).astype(np.int32)),
                    pa.array(keys.ravel().view(np.int64)))
                yield pa.RecordBatch.from_arrays([part.column("id"), part.column("row"), pa.array(digests, pa.binary()), bands],
                                                 names=schema.names)

    return keyed.mapInArrow(tidy(run), schema)


def _bucket_members(distinct: DataFrame) -> DataFrame:
    """Rows ``(key, band, content, neighbours)`` of the coarse and fine buckets, for texts that share a bucket.

    ``band`` is the place of a coarse bucket's key in ``bands`` and null for fine buckets.

    ``neighbours`` adds up the sizes of a text's buckets.  In a group of copies it
    is largest for the text that most of them stem from.
    """
    buckets = distinct.select("content", F.explode("bands").alias("key"))
    shared = buckets.groupBy("key").count().where("count > 1")
    central = buckets.join(shared, "key").groupBy("content").agg(F.sum("count").alias("neighbours"))
    keys = F.flatten(F.transform(F.sequence(F.lit(1), F.lit(BANDS)), lambda i: F.transform(
        F.sequence(F.lit(1), F.lit(3)), lambda n: F.struct(F.when(n == 1, i - 1).alias("band"), F.xxhash64(i, n, F.array_join(F.transform(
            F.sequence(F.lit(0), n - 1), lambda k: F.element_at("bands", (i + k - 1) % BANDS + 1).cast("string")), ",")).alias("key")))))
    return distinct.join(central, "content").select("content", "neighbours", F.inline(keys))


def _with_components(members: DataFrame, classes: DataFrame) -> DataFrame:
    return (members.select("content", "neighbours", "band", "key")
            .join(classes.withColumnRenamed("node", "content"), "content", "left")
            .withColumn("component", F.coalesce("component", "content")))


def _first_anchors(links: DataFrame) -> DataFrame:
    """``(node, component)``: texts with the first anchor they are similar to, as a stand-in for their class.

    It may cut a class into parts, which then costs some comparisons but loses none.
    """
    return links.groupBy(F.col("a").alias("node")).agg(F.min(F.struct("round", "b")).alias("first")).select(
        "node", F.col("first.b").alias("component"))


def _next_anchors(members: DataFrame, classes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pairs ``(a, b)`` of texts with their buckets' anchors, and the members left for the next anchors.

    Only buckets with texts of several classes take part, and only texts outside
    the anchor's class are compared with it.
    """
    known = _with_components(members, classes)
    anchors = (known.groupBy("key").agg(F.max(F.struct("neighbours", "content", "component")).alias("anchor"),
                                        F.min("component").alias("low"), F.max("component").alias("high"))
               .where("low < high").select("key", "anchor"))
    left = _saved(known.join(anchors, "key").where("content != anchor.content"), "bucket-members")
    pairs = left.where("component != anchor.component").select(
        F.col("content").alias("a"), F.col("anchor.content").alias("b")).distinct()
    return left, pairs


def _vectors(source: DataFrame, holders: DataFrame, rare) -> DataFrame:
    """Sorted shingle codes and weight levels of the texts to compare."""
    chosen = source.withColumn("row", _row_key()).join(holders, "row").select("text")

    def run(batches):
        for batch in batches:
            for _, texts in sliced(batch, "text", BLOCK_BYTES):
                codes, times, firsts, digests = shingles(texts)
                levels = weight_levels(codes, times, rare.value).astype(np.uint8)
                rows = []
                for a, b in zip(firsts[:-1], firsts[1:]):
                    order = np.argsort(codes[a:b])
                    rows.append((codes[a:b][order].tobytes(), levels[a:b][order].tobytes()))
                yield pa.RecordBatch.from_arrays([pa.array(digests, pa.binary()), pa.array([c for c, _ in rows], pa.binary()),
                                                  pa.array([w for _, w in rows], pa.binary())], names=["content", "codes", "levels"])

    return chosen.mapInArrow(tidy(run), "content binary, codes binary, levels binary").dropDuplicates(["content"])


def _similar(pairs: DataFrame, vectors: DataFrame, threshold: float) -> DataFrame:
    """The pairs whose similarity reaches ``threshold``."""
    def side(name: str) -> DataFrame:
        return vectors.select(F.col("content").alias(name), F.struct("codes", "levels").alias(f"of_{name}"))

    def run(batches):
        weights = np.exp(STEP * (np.arange(LEVELS) - 7))
        read = lambda v: (np.frombuffer(v["codes"], np.uint64), weights[np.frombuffer(v["levels"], np.uint8)])
        for batch in batches:
            for first in range(0, len(batch), 256):
                part = batch.slice(first, 256)
                near = [similarity(read(a), read(b)) >= threshold for a, b in
                        zip(part.column("of_a").to_pylist(), part.column("of_b").to_pylist())]
                yield part.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    return (pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "of_a", "of_b")
            .mapInArrow(tidy(run), "a binary, b binary"))


def _cells(members: DataFrame, classes: DataFrame) -> DataFrame:
    """Rows ``(key, low, high, band, block, content, component)``: which texts to compare with each other.

    A cell ``(key, low, high)`` holds two blocks of a bucket, or one if ``low`` is
    ``high``.  Together a bucket's cells hold all its pairs of texts of different
    classes.  Texts of its largest class have blocks of their own, which don't
    meet each other.
    """
    known = _with_components(members.where("band is not null"), classes)
    buckets = (known.groupBy("key", "component").count().groupBy("key")
               .agg(F.sum("count").alias("size"), F.max(F.struct("count", "component")).alias("main"))
               .where("main.count < size"))
    small = F.col("size") <= BLOCK_TEXTS
    blocks = lambda texts: F.ceil(texts / BLOCK_TEXTS).cast("int")
    spread = lambda count: F.pmod(F.xxhash64("content"), count).cast("int")
    return (known.join(buckets, "key")
            .withColumn("others", F.when(small, 1).otherwise(blocks(F.col("size") - F.col("main.count"))))
            .withColumn("mains", F.when(small, 0).otherwise(blocks(F.col("main.count"))))
            .withColumn("block", F.when(~small & (F.col("component") == F.col("main.component")), F.col("others") + spread(F.col("mains")))
                        .otherwise(spread(F.col("others"))))
            .withColumn("met", F.explode(F.sequence(F.lit(0), F.col("others") - 1 + F.when(
                F.col("block") < F.col("others"), F.col("mains")).otherwise(0))))
            .select("key", F.least("block", "met").alias("low"), F.greatest("block", "met").alias("high"),
                    "band", "block", "content", "component"))


def _similar_across_classes(cells: DataFrame, distinct: DataFrame, vectors: DataFrame, threshold: float) -> DataFrame:
    """Pairs ``(a, b)`` that join all classes with similar texts in a cell.

    A pair that shares several buckets is compared in the first.
    """
    def run(cell: pa.Table) -> pa.Table:
        low, high, band = (cell.column(name)[0].as_py() for name in ("low", "high", "band"))
        content, block = cell.column("content").to_pylist(), cell.column("block").to_numpy()
        _, component = np.unique(np.array([c.hex() for c in cell.column("component").to_pylist()]), return_inverse=True)
        bands = np.array(cell.column("bands").to_pylist())[:, :band]
        codes = [np.frombuffer(c, np.uint64) for c in cell.column("codes").to_pylist()]
        weights = np.exp(STEP * (np.arange(LEVELS) - 7))[np.frombuffer(b"".join(cell.column("levels").to_pylist()), np.uint8)]
        sizes = np.array([len(c) for c in codes])
        firsts = np.cumsum(sizes) - sizes
        different, place = np.unique(np.concatenate(codes), return_inverse=True)
        totals, own = np.add.reduceat(weights, firsts), np.zeros(len(different))
        found = []
        for a in np.flatnonzero(block == low):
            other = component != component[a]
            other &= np.arange(len(block)) > a if low == high else block == high
            other &= np.minimum(totals, totals[a]) >= (threshold - 1e-9) * np.maximum(totals, totals[a])
            others = np.flatnonzero(other)
            others = others[~(bands[others] == bands[a]).any(axis=1)]
            if not len(others):
                continue
            mine = slice(firsts[a], firsts[a] + sizes[a])
            own[place[mine]] = weights[mine]
            at = ranges(firsts[others], sizes[others])
            shared = np.add.reduceat(np.minimum(own[place[at]], weights[at]), np.cumsum(sizes[others]) - sizes[others])
            own[place[mine]] = 0
            near = others[shared / (totals[a] + totals[others] - shared) >= threshold]
            joined, one_each = np.unique(component[near], return_index=True)
            found += [(content[a], content[b]) for b in near[one_each]]
            component[np.isin(component, joined)] = component[a]
        return pa.table({"a": pa.array([a for a, _ in found], pa.binary()), "b": pa.array([b for _, b in found], pa.binary())})

    return (cells.join(distinct, "content").join(vectors, "content")
            .groupBy("key", "low", "high").applyInArrow(run, "a binary, b binary"))


def near_duplicate_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document, named by its smallest document id."""
    return near_duplicate_classes(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
