"""Near-duplicate classes against all pairs compared one by one."""

import random

import numpy as np
import pytest

from eventlens.llm.components import connected_components
from eventlens.llm.near_duplicates import (COUNTERS, STEP, counter_of, near_duplicate_classes,
                                            rarity, sampling_table, shingles, signatures, similarity,
                                            weight_levels)


def roots(nodes, links):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in links:
        low, high = sorted((find(a), find(b)))
        parent[high] = low
    return {n: find(n) for n in nodes}


def test_components_match_union_find(spark):
    rng = random.Random(4)
    links = [(i, i + 1) for i in range(100, 160)] + [(7, 7), (300, 290), (290, 300)]
    links += [(rng.randrange(60), rng.randrange(60)) for _ in range(40)] + [(500, 501 + i) for i in range(50)]
    got = connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()
    expected = roots({n for a, b in links if a != b for n in (a, b)}, [x for x in links if x[0] != x[1]])
    assert len(got) == len(expected) and dict(map(tuple, got)) == expected


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    out = []
    for _ in range(60):
        own = [word() for _ in range(rng.randint(60, 300))]
        out.append(" ".join(own))
        for _ in range(rng.choice([0, 0, 1, 2, 12])):
            copy = list(own)
            for _ in range(rng.randint(0, len(own) // 40)):
                copy[rng.randrange(len(copy))] = word()
            out.append(" ".join(copy).upper() if rng.random() < 0.2 else " ".join(copy))
    return out + ["one two", "One, two!", "three", None, "", "...", None]


def test_classes_match_all_pairs(spark, texts):
    rng = random.Random(1)
    ids = rng.sample(range(10_000), len(texts))
    docs = spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string").repartition(6)
    got = {r.doc_id: r.class_id for r in near_duplicate_classes(docs).collect()}
    codes, times, firsts, _ = shingles([(t or "").encode() for t in texts])
    weights = np.exp(STEP * (weight_levels(codes, times, rarity(np.bincount(counter_of(codes), minlength=COUNTERS), len(texts))) - 7))
    vectors = [(np.sort(codes[a:b]), weights[a:b][np.argsort(codes[a:b])]) for a, b in zip(firsts, firsts[1:])]
    links = [(ids[i], ids[j]) for i in range(len(ids)) for j in range(i)
             if not len(vectors[i][0]) + len(vectors[j][0]) or similarity(vectors[i], vectors[j]) >= 0.8]
    expected = roots(ids, links)
    assert all(expected[i] == expected[got[i]] for i in ids)
    assert sum(got[i] == expected[i] for i in ids) >= 0.99 * len(ids)


def test_large_group_of_copies_without_their_original(spark):
    """All pairs that are similar and share a bucket end in one class."""
    rng = np.random.default_rng(3)
    words = rng.integers(0, 1 << 40, 400)
    copies = np.tile(words, (1500, 1))
    for copy in copies:
        copy[rng.choice(400, rng.integers(3, 10), replace=False)] = rng.integers(0, 1 << 40)
    texts = [" ".join(map(str, copy)) for copy in copies.tolist()]
    got = near_duplicate_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(6)).collect()

    codes, times, firsts, _ = shingles([t.encode() for t in texts])
    levels = weight_levels(codes, times, rarity(np.bincount(counter_of(codes), minlength=COUNTERS), len(texts)))
    weights = np.exp(STEP * (levels - 7))
    owner = np.repeat(np.arange(len(texts)), np.diff(firsts))
    _, place, holders = np.unique(codes, return_inverse=True, return_counts=True)
    common = holders[place] > 1
    _, column = np.unique(place[common], return_inverse=True)
    matrix = np.zeros((len(texts), column.max() + 1))
    matrix[owner[common], column] = np.sqrt(weights[common])
    shared, totals = matrix @ matrix.T, np.bincount(owner, weights)
    keys = signatures(codes, levels, firsts, sampling_table())
    met = np.any([band[:, None] == band for band in keys.T], axis=0)
    near = np.argwhere(np.triu(met & (shared / (totals[:, None] + totals - shared) >= 0.8), 1)).tolist()
    expected = roots(range(len(texts)), near)
    assert len(got) == len(texts) and sum(r.class_id != expected[r.doc_id] for r in got) == 0


def test_odd_rows(spark):
    same = "a text with a few more words"
    docs = spark.createDataFrame([(3, same, 1), (3, same, 1), (None, same, 1), (9, same, 2), (5, "", 2), (4, None, 1)],
                                 "doc_id long, text string, class_id int")
    got = sorted((tuple(r) for r in near_duplicate_classes(docs).collect()), key=repr)
    assert got == sorted([(3, 3), (3, 3), (None, 3), (9, 3), (5, 4), (4, 4)], key=repr)
    assert near_duplicate_classes(docs.limit(0)).count() == 0
