"""Rearranged texts against a plain version that slices strings."""

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from eventlens.llm.fill_middle import fill_in_middle, restored

TEXTS = ["", None, "a", "ab", "Zwei Wörter", "line\nbreaks\r\n\x85   stay", "😀 emoji 😀😀 and é",
         "has <P> in it", "ends with <S>", "<M>", "almost <P <S M> <<", "$1 \\ \\1 ${x} %d %s", "x" * 700,
         "long 😀 text " * 20_000, " ", "tail  ", "  lead"]
WORDS = r"\S+\s*+|\s++"


def brute(doc_id, text, split):
    text = text or ""
    units = split(text)
    h = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(h[i:i + 8], 16) for i in range(0, 32, 8))
    n = len(units)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h4 % 100 < 20:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("unit, split", [(".", list), (WORDS, lambda t: re.findall(r"\S+\s*|\s+", t, re.ASCII))])
def test_matches_sliced_strings(spark, unit, split):
    rows = [(i * 17 + k, t, "kept") for i, t in enumerate(TEXTS) for k in range(12)]
    rows += [(None, "no id", "kept"), (3, "same id", None), (3, "same id", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string")
    got = fill_in_middle(docs, unit=unit).withColumn("back", restored(F.col("output"), F.col("form"))).collect()
    expected = [(d, t, r, *brute(d, t, split), t or "") for d, t, r in rows]
    assert sorted(map(tuple, got), key=repr) == sorted(expected, key=repr)
    assert {r.form for r in got} == {"plain", "psm", "spm"}


def test_text_outside_units_and_other_markers(spark):
    docs = spark.createDataFrame([(i, "abc def", i) for i in range(40)], "doc_id long, text string, n int")
    assert {r.form for r in fill_in_middle(docs, unit="[a-z]").collect()} == {"plain"}
    marked = fill_in_middle(docs, percent=100, markers=("$a", "\\b", "^c"))
    texts = marked.select(restored(F.col("output"), F.col("form"), ("$a", "\\b", "^c")).alias("t"), "n").distinct()
    assert [tuple(r) for r in texts.collect()] == [("abc def", 7)]
    assert marked.where("output = text").isEmpty() and fill_in_middle(docs.limit(0)).isEmpty()
    for markers in (("<<", "<", "x"), ("ab", "ba", "x"), ("aa", "b", "c"), ("a", "a", "b"), ("", "a", "b")):
        with pytest.raises(ValueError):
            fill_in_middle(docs, markers=markers)
