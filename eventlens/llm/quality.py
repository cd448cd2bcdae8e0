"""Quality rules for texts: length, symbols, repeated lines and repeated passages.

Repetition is found exactly, with a suffix array over the words of each text.
Neighbouring suffixes share a longest common prefix; where it is at least
``min_repeat`` words long, a maximal repeated passage starts at both places.
The union of these passages gives the share of the text that repeats, and the
longest prefix gives the longest repeat.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.llm.text_blocks import (IS_SPACE, Block, append_columns, byte_table,
                                       is_continuation, mix, ranges)
from eventlens.session import ship_package
from eventlens.sources.tables import read_table

SYMBOLS = byte_table(b"#*$%&|<>")

FIELDS = [T.StructField(name, T.LongType()) for name in (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "longest_repeat")]


def sorted_suffixes(keys: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Suffix order of word sequences by prefix doubling.

    ``keys[i]`` is word ``i``; ``ends[i]`` is where its sequence ends.  Returns
    the suffixes in order and, per level ``j``, ranks that are equal exactly
    where the first ``2 ** j`` words are.
    """
    n = len(keys)
    order = np.argsort(keys)
    head = np.ones(n, bool)
    head[1:] = keys[order[1:]] != keys[order[:-1]]
    rank = np.zeros(n + 1, np.int64)
    rank[order] = np.maximum.accumulate(np.where(head, np.arange(n), 0)) + 1
    levels, reach = [rank], 1
    tied = ~head
    tied[:-1] |= ~head[1:]
    open_ = order[tied]
    while len(open_):
        after = np.minimum(open_ + reach, n)
        after = np.where(after < ends[open_], rank[after], 0)
        old = rank[open_]
        by = np.argsort(old * (n + 1) + after, kind="stable")
        open_, old, after = open_[by], old[by], after[by]
        place = np.arange(len(open_))
        group = np.ones(len(open_), bool)
        group[1:] = old[1:] != old[:-1]
        part = group.copy()
        part[1:] |= after[1:] != after[:-1]
        rank = rank.copy()
        rank[open_] = old + (np.maximum.accumulate(np.where(part, place, 0))
                             - np.maximum.accumulate(np.where(group, place, 0)))
        levels.append(rank)
        reach *= 2
        tied = ~part
        tied[:-1] |= ~part[1:]
        open_ = open_[tied]
    order = np.empty(n, np.int64)
    order[rank[:n] - 1] = np.arange(n)
    return order, levels


def common_prefixes(order: np.ndarray, levels: list[np.ndarray], ends: np.ndarray,
                    least: int) -> np.ndarray:
    """Longest common prefix of each suffix with the one before it; 0 where under ``least``."""
    out = np.zeros(len(order), np.int64)
    known = min(len(levels) - 1, least.bit_length() - 1)
    near = np.flatnonzero(levels[known][order[1:]] == levels[known][order[:-1]]) + 1
    a, b = order[near - 1], order[near]
    shared = np.zeros(len(near), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        x, y = a + shared, b + shared
        inside = (x < ends[a]) & (y < ends[b])
        shared += (inside & (levels[level][np.minimum(x, len(order))]
                             == levels[level][np.minimum(y, len(order))])) << level
    out[near] = np.where(shared >= least, shared, 0)
    return out


def repeats(keys: np.ndarray, ends: np.ndarray, least: int) -> np.ndarray:
    """For each word, the length of the longest repeated passage that starts there (or 0)."""
    found = np.zeros(len(keys), np.int64)
    if len(keys):
        order, levels = sorted_suffixes(keys, ends)
        shared = common_prefixes(order, levels, ends, least)
        found[order] = np.maximum(shared, np.append(shared[1:], 0))
    return found


def measure(texts: list[bytes], min_repeat: int) -> list[np.ndarray]:
    """The columns of ``FIELDS`` for a list of texts."""
    block = Block(texts)
    starts, ends = block.words(~IS_SPACE)
    owner = block.text_of(starts)
    n = len(texts)
    salt = mix(np.arange(1, n + 1, dtype=np.uint64))
    last_word = np.searchsorted(owner, np.arange(n), "right")
    passages = repeats(block.hashes(starts, ends) + salt[owner], last_word[owner], min_repeat)

    at = np.flatnonzero(passages)
    cover = np.zeros(len(starts) + 1, np.int64)
    np.add.at(cover, at, 1)
    np.add.at(cover, at + passages[at], -1)
    covered = np.cumsum(cover[:-1]) > 0
    longest = np.zeros(n, np.int64)
    np.maximum.at(longest, owner[at], passages[at])

    line_ends = np.flatnonzero(block.data == 10)
    line_starts = np.concatenate([[0], line_ends[:-1] + 1]) if len(line_ends) else line_ends
    has_word = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[has_word], line_ends[has_word]
    line_owner = block.text_of(line_starts)
    _, first = np.unique(block.hashes(line_starts, line_ends) + salt[line_owner], return_index=True)
    lines = np.bincount(line_owner, minlength=n)

    word_bytes = ~IS_SPACE[block.data] & ~is_continuation(block.data)
    return [np.bincount(owner, minlength=n), block.per_text(word_bytes),
            block.per_text(SYMBOLS[block.data]), lines - np.bincount(line_owner[first], minlength=n),
            np.bincount(owner[covered], minlength=n), longest]


def text_quality(docs: DataFrame, text: str = "text", min_words: int = 10, min_repeat: int = 5,
                 max_repeat_percent: int = 20, max_longest_repeat: int = 50,
                 max_symbol_percent: int = 10, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with measures of each whole text and the verdict ``kept``.

    Words are runs of anything but ASCII white space.  ``n_repeat_words`` counts
    the words inside passages of at least ``min_repeat`` words that occur twice
    or more in the text.  ``base_failed`` marks texts with under ``min_words``
    words or more than ``max_repeat_percent`` repeated words.  ``kept`` also
    needs a longest repeat of at most ``max_longest_repeat`` words and at most
    ``max_symbol_percent`` symbols among the characters of words.

    A null or empty text has no words and fails.  Repeated rows are judged
    alike, each on its own.  ``keep`` names the input columns to return.
    """
    ship_package(docs.sparkSession)
    measured = append_columns(docs.drop("base_failed", "kept"), text, FIELDS,
                              lambda texts: measure(texts, min_repeat), keep)
    failed = ((F.col("n_words") < min_words)
              | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")))
    return (measured.withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed")
                        & (F.col("longest_repeat") <= max_longest_repeat)
                        & (100 * F.col("n_symbols") <= max_symbol_percent * F.col("word_chars"))))


def document_quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return text_quality(docs, keep=["doc_id"]).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "longest_repeat")
