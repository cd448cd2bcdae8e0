"""Quality measures against a plain brute-force count."""

import collections
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from eventlens.llm.quality import measure, text_quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute(text):
    words = WORD.findall(text)
    places = collections.defaultdict(list)
    for i in range(len(words) - 4):
        places[tuple(words[i:i + 5])].append(i)
    repeated = {i + k for at in places.values() if len(at) > 1 for i in at for k in range(5)}
    longest = 0
    for i in range(len(words)):
        for j in range(i):
            n = 0
            while i + n < len(words) and words[i + n] == words[j + n]:
                n += 1
            longest = max(longest, n)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated), longest if longest >= 5 else 0)


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text(alphabet="ab é\n\t#|\x1f ", max_size=60), max_size=5))
def test_measures_match_brute_force(texts):
    got = np.array(measure([t.encode() for t in texts], 5)).T.tolist()
    assert [tuple(r) for r in got] == [brute(t) for t in texts]


@pytest.fixture(scope="module")
def rows():
    prose = " ".join(f"w{i}" for i in range(40))
    return [(1, prose, "x"), (2, None, None), (3, "", "x"), (4, "to few words", "x"),
            (5, "a b c d e f " * 20, "x"), (6, prose, "x"), (6, prose, "x"),
            (7, prose + " ### $$$ %%% &&& ***", "x"), (None, prose, "x")]


def test_verdicts(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string")
    got = text_quality(docs).select("doc_id", "base_failed", "kept").collect()
    assert sorted((r[0] or 0, r[1], r[2]) for r in got) == [
        (0, False, True), (1, False, True), (2, True, False), (3, True, False), (4, True, False),
        (5, True, False), (6, False, True), (6, False, True), (7, False, False)]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert text_quality(docs).count() == 0
