"""Benchmark passages against a plain comparison of all windows."""

import random
import re

import pytest

from eventlens.llm.contamination import find_benchmark_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute(text, items, window=10):
    own, hit, ids = words(text), set(), set()
    for item, item_text in items:
        w = words(item_text)
        n = min(window, len(w))
        for i in range(len(w) - n + 1 if n else 0):
            for j in range(len(own) - n + 1):
                if own[j:j + n] == w[i:i + n]:
                    hit.update(range(j, j + n))
                    ids.add(str(item))
    return len(own), len(hit), sorted(ids)


@pytest.mark.parametrize("block_chars", [10 ** 7, 400])
def test_matches_brute_force(spark, block_chars):
    rng = random.Random(3)
    some = lambda n, k: " ".join(rng.choice(["Ab", "c3", "é", "d", "E.", "f\n"][:k]) for _ in range(n))
    items = [(i, some(n, 6)) for i, n in enumerate([30, 10, 11, 25, 9, 3, 60, 40])]
    items += [(20, None), (21, "..."), (22, "single"), (23, items[0][1]), (10, some(12, 1))]
    texts = [None, "", "...", "a single word", some(700, 2), some(5, 6), items[4][1], "x " + items[0][1].upper() + " y"]
    for _ in range(60):
        cut = rng.choice(items[:8])[1].split(" ")
        start = rng.randint(0, len(cut))
        texts.append(" ".join([some(rng.randint(0, 400), 6), *cut[start:start + rng.randint(5, 40)], some(3, 6)]))
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_hit int")
    table = spark.createDataFrame(items, "item_id long, text string")
    found = find_benchmark_passages(docs, table, block_chars=block_chars)
    assert found.columns[:2] == ["doc_id", "text"] and len(found.columns) == 7
    for r in found.collect():
        assert (r.n_words, r.n_hit, r.item_ids) == brute(texts[r.doc_id], items), r.doc_id
        assert sum(r.hit_ends) - sum(r.hit_starts) == r.n_hit


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert find_benchmark_passages(docs, items, keep=["doc_id"]).first()[:4] == (1, 2, 0, [])
    assert find_benchmark_passages(docs.limit(0), items).count() == 0
