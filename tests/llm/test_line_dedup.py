"""Line removal against a plain brute-force version."""

import random

from eventlens.llm.line_dedup import drop_repeated_lines

BLANKS = " \t\n\x0b\x0c\r"


def lowered(line):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(BLANKS))


def brute(rows):
    keeper = {}
    for doc, text in rows:
        if doc is not None:
            for line in (text or "").split("\n"):
                key = lowered(line)
                if len(key) >= 10:
                    keeper[key] = min(doc, keeper.get(key, doc))
    out = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        left = [x for x in lines if doc is None or keeper.get(lowered(x), doc) >= doc]
        out.append((doc, "\n".join(left), len(lines), len(lines) - len(left)))
    return sorted(out, key=repr)


def test_matches_brute_force(spark):
    rng = random.Random(5)
    pool = ["A shared Line of text", " a shared line of text\t", "short", "", "ééééééééé", "Éééééééééé",
            "éééééééééé", "ten chars!", " no-break space stays", "no-break space stays", "x" * 3000]
    rows = [(i // 2 if i % 7 == 0 else i,
             "\n".join(rng.choice(pool + [f"own line {i} {k}" for k in range(9)])
                       for k in range(rng.randint(1, 9)))) for i in range(120)]
    rows += [(500, None), (501, ""), (None, "A shared Line of text"), (502, "A shared Line of text")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = drop_repeated_lines(docs).collect()
    assert sorted(map(tuple, got), key=repr) == brute(rows)


def test_other_columns_pass_through(spark):
    docs = spark.createDataFrame([(1, "the same old line", "a", 7), (2, "the same old line", None, 8)],
                                 "doc_id long, text string, line string, n_lines int")
    got = drop_repeated_lines(docs)
    assert got.columns == ["doc_id", "text", "line", "n_lines", "n_dropped"]
    assert sorted(map(tuple, got.collect())) == [(1, "the same old line", "a", 1, 0), (2, "", None, 1, 1)]


def test_empty_table(spark):
    assert drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_columns_named_like_helpers_stay(spark):
    docs = spark.createDataFrame([(i, "a line that both hold", i + 5, "mine") for i in range(2)],
                                 "doc_id long, text string, dropped_from_doc long, dropped_line_digests string")
    found = sorted(drop_repeated_lines(docs).collect())
    assert [(r.dropped_from_doc, r.dropped_line_digests, r.n_dropped) for r in found] == [(5, "mine", 0), (6, "mine", 1)]
