"""Finds passages of benchmark items in documents.

The search is Wu-Manber's for many patterns at once, over words instead of
characters.  Patterns are all windows of ``window`` words of the items.  A shift
table tells, from the last two words of a position, how far the next possible
match is, so most words are never looked at.  Where the shift is zero, the hash
of those two words selects the candidate patterns, and comparing all their
words confirms an occurrence.

Items are searched in blocks of bounded size, one after the other, so the
tables sent to the executors never grow with the benchmark.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.llm.text_blocks import Block, append_columns, mix, quoted, ranges
from eventlens.session import ship_package
from eventlens.sources.tables import read_table

BLOCK_CHARS = 20_000_000
TABLE_BITS = 20
LANE = 256

IS_WORD = np.zeros(256, bool)
IS_WORD[ord("0"):ord("9") + 1] = IS_WORD[ord("a"):ord("z") + 1] = IS_WORD[0x80:] = True

FIELDS = [T.StructField("n_words", T.LongType()), T.StructField("n_hit", T.LongType()),
          T.StructField("item_ids", T.ArrayType(T.StringType())),
          T.StructField("hit_starts", T.ArrayType(T.IntegerType())),
          T.StructField("hit_ends", T.ArrayType(T.IntegerType()))]


def word_codes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit code for each lower-cased word of the texts, and each text's first word (plus the end)."""
    block = Block(texts, lower=True)
    starts, ends = block.words(IS_WORD)
    firsts = np.searchsorted(block.text_of(starts), np.arange(len(texts) + 1))
    return block.hashes(starts, ends), firsts


class Patterns:
    """Shift table and suffix buckets for distinct patterns of one length.

    ``windows`` has a row of word codes per pattern, ``items`` the numbers of the
    items that hold it.
    """

    def __init__(self, windows: np.ndarray, items: np.ndarray):
        self.length = windows.shape[1]
        self.block = min(2, self.length)
        order = np.lexsort(windows.T)
        windows, items = windows[order], items[order]
        new = np.ones(len(windows), bool)
        new[1:] = (windows[1:] != windows[:-1]).any(axis=1)
        number = np.cumsum(new) - 1
        pairs = np.unique(np.stack([number, items], axis=1), axis=0)
        windows = windows[new]
        suffix = self.codes(windows, self.length - 1)
        by_suffix = np.argsort(suffix, kind="stable")
        self.suffixes, self.windows = suffix[by_suffix], windows[by_suffix]
        first = np.searchsorted(pairs[:, 0], np.arange(len(windows) + 1))
        self.item_first, self.item_count = first[:-1][by_suffix], np.diff(first)[by_suffix]
        self.items = pairs[:, 1]
        self.shifts = np.full(1 << TABLE_BITS, self.length - self.block + 1, np.uint8 if self.length < 256 else np.int64)
        for last in range(self.block - 1, self.length):
            at = self.codes(windows, last) >> np.uint64(64 - TABLE_BITS)
            np.minimum.at(self.shifts, at, self.length - 1 - last)

    def codes(self, windows: np.ndarray, last: int) -> np.ndarray:
        """The hash of the words that end at column ``last``."""
        if self.block == 1:
            return mix(windows[:, last])
        return mix(windows[:, last] + windows[:, last - 1] * np.uint64(3))

    def find(self, words: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start word and pattern of every occurrence that lies within one text."""
        sizes = np.diff(firsts)
        whole = np.flatnonzero(sizes >= self.length)
        lanes = -(-(sizes[whole] - self.length + 1) // LANE)
        text = np.repeat(whole, lanes)
        part = ranges(np.zeros(len(lanes), np.int64), lanes)
        at = firsts[text] + self.length - 1 + part * LANE
        stop = np.minimum(at + LANE, firsts[text + 1])
        ends, patterns = [at[:0]], [at[:0]]
        while len(at):
            codes = (mix(words[at]) if self.block == 1
                     else mix(words[at] + words[at - 1] * np.uint64(3)))
            shift = self.shifts[codes >> np.uint64(64 - TABLE_BITS)]
            hit = np.flatnonzero(shift == 0)
            if len(hit):
                low = np.searchsorted(self.suffixes, codes[hit], "left")
                count = np.searchsorted(self.suffixes, codes[hit], "right") - low
                end, pattern = np.repeat(at[hit], count), ranges(low, count)
                for back in range(self.length):
                    same = words[end - back] == self.windows[pattern, self.length - 1 - back]
                    end, pattern = end[same], pattern[same]
                ends.append(end)
                patterns.append(pattern)
            at = at + np.maximum(shift, 1)
            going = at < stop
            at, stop = at[going], stop[going]
        return np.concatenate(ends) - self.length + 1, np.concatenate(patterns)


def item_patterns(texts: list[bytes], window: int) -> list[Patterns]:
    """The patterns of some items, by length: full windows, and whole items that are shorter."""
    words, firsts = word_codes(texts)
    sizes = np.diff(firsts)
    out = []
    for length in range(1, window + 1):
        chosen = np.flatnonzero(sizes == length if length < window else sizes >= window)
        if len(chosen):
            counts = sizes[chosen] - length + 1
            starts = ranges(firsts[chosen], counts)
            out.append(Patterns(words[starts[:, None] + np.arange(length)], np.repeat(chosen, counts)))
    return out


def search(texts: list[bytes], patterns: list[Patterns], names: list[str],
           earlier: tuple[list, list, list] | None) -> list:
    """The columns of ``FIELDS``; ``earlier`` has item ids and hit spans of items searched before."""
    words, firsts = word_codes(texts)
    n = len(texts)
    edges = np.zeros(len(words) + 1, np.int64)
    owners, items = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for p in patterns:
        start, pattern = p.find(words, firsts)
        np.add.at(edges, start, 1)
        np.add.at(edges, start + p.length, -1)
        count = p.item_count[pattern]
        owners.append(np.repeat(np.searchsorted(firsts, start, "right") - 1, count))
        items.append(p.items[ranges(p.item_first[pattern], count)])
    found: list[list[str]] = [[] for _ in texts]
    pairs = np.unique(np.concatenate(owners) * max(len(names), 1) + np.concatenate(items))
    for pair in pairs.tolist():
        found[pair // len(names)].append(names[pair % len(names)])
    if earlier:
        for i, (ids, starts, ends) in enumerate(zip(*earlier)):
            found[i] += ids
            np.add.at(edges, firsts[i] + np.array(starts, np.int64), 1)
            np.add.at(edges, firsts[i] + np.array(ends, np.int64), -1)
    hit = np.cumsum(edges[:-1]) > 0
    owner = np.repeat(np.arange(n), np.diff(firsts))
    new_text = np.zeros(len(words) + 1, bool)
    new_text[firsts] = True
    before, after = np.append(False, hit), np.append(hit, False)
    begin = np.flatnonzero(after & (~before | new_text))
    end = np.flatnonzero(before & (~after | new_text))
    spans = np.searchsorted(begin, firsts).astype(np.int32)
    as_lists = lambda values: pa.ListArray.from_arrays(pa.array(spans), pa.array(values.astype(np.int32)))
    shift = firsts[owner[begin]] if len(begin) else begin
    return [np.diff(firsts), np.bincount(owner[hit], minlength=n), [sorted({x for x in f if x is not None}) for f in found],
            as_lists(begin - shift), as_lists(end - shift)]


def find_benchmark_passages(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id",
                            item_text: str = "text", window: int = 10, keep: list[str] | None = None,
                            block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``docs`` with the benchmark items whose windows occur in each whole text.

    Words are runs of digits, letters and any non-ASCII characters, with A-Z
    lower-cased.  A window is ``window`` words in a row of an item; an item with
    fewer words, but not none, is one window.  ``n_hit`` counts the text's words
    inside occurrences, ``item_ids`` lists the items as sorted strings, and
    ``hit_starts`` and ``hit_ends`` are word positions.

    A null or empty text has no words and no hits; such items match nothing.
    Items with a null id count as hits but aren't listed.  Items are collected
    in blocks of about ``block_chars`` characters, each searched over all texts.
    ``keep`` names the input columns to return.
    """
    spark = docs.sparkSession
    ship_package(spark)
    items = items.select(F.col(quoted(item_id)).cast("string").alias("id"), F.col(quoted(item_text)).alias("text"))
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = chars // block_chars + 1
    names = [f.name for f in docs.schema.fields if keep is None or f.name in keep]
    found = docs
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text", "id"), F.lit(blocks)) == block).collect()
        sent = spark.sparkContext.broadcast(
            (item_patterns([(r.text or "").encode() for r in rows], window), [r.id for r in rows]))
        found = _search_block(found, text, sent, names, first=block == 0, last=block == blocks - 1)
    return found


def _search_block(docs: DataFrame, text: str, sent, names: list[str], first: bool, last: bool) -> DataFrame:
    def compute(texts, *earlier):
        patterns, ids = sent.value
        return search(texts, patterns, ids, earlier or None)

    added = [f.name for f in FIELDS]
    if not first:
        earlier = [F.col(n).alias(f"earlier_{n}") for n in added[2:]]
        docs = docs.select(*(quoted(c) for c in docs.columns if c not in added), *earlier)
    inputs = () if first else tuple(f"earlier_{n}" for n in added[2:])
    return append_columns(docs, text, FIELDS, compute, names if last else [*names, text], inputs)


def contaminated_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document's text occurs in benchmark items, and in which."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_benchmark_passages(docs, read_table(spark, tables_dir, "benchmark"), keep=["doc_id"])
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
