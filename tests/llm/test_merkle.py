"""Merkle trees and proofs against trees built level by level in plain Python."""

import hashlib
import random
import zlib

import pytest
from pyspark.sql import functions as F

from eventlens.llm import merkle
from eventlens.llm.merkle import document_proofs_job, folded, merkle_proofs, row_digest

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(row):
    parts = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row]
    return sha("".join(parts))


def climb(digests):
    """The root over ``digests``, and per leaf its (left, right) siblings upwards."""
    paths, at, level = [[] for _ in digests], list(range(len(digests))), digests
    while len(level) > 1:
        for leaf, i in enumerate(at):
            first = i // 3 * 3
            paths[leaf].append(("".join(level[first:i]), "".join(level[i + 1:first + 3])))
            at[leaf] = i // 3
        level = [sha("".join(level[i:i + 3])) for i in range(0, len(level), 3)]
    return level[0], paths


def brute(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, leaf_of(row), row))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: climb([leaf for _, _, leaf, _ in sorted(groups[g], key=lambda x: x[:3])]) for g in names}
    root, tops = climb([trees[g][0] for g in names]) if names else (None, [])
    out = []
    for g, top in zip(names, tops):
        for (_, _, leaf, row), path in zip(sorted(groups[g], key=lambda x: x[:3]), trees[g][1]):
            out.append((row, leaf, trees[g][0], root, path + top))
    return out


def documents(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string")


def made_rows(n):
    pick = random.Random(n)
    sources = ["hot"] * 2000 + [None, "", "é", "z", "Z", "\U0001f600", "￿"] + [f"s{i}" for i in range(40)]
    return [(pick.choice([None, *range(n)]), pick.choice(sources), pick.choice([None, "en", "1:a"]),
             pick.choice([None, 0, 12]), pick.choice([None, "", "a\nb", "é\n", "text"])) for _ in range(n)]


@pytest.mark.parametrize("broadcast", [0, merkle.BROADCAST_BYTES])
def test_document_proofs(spark, tmp_path, monkeypatch, broadcast):
    monkeypatch.setattr(merkle, "BROADCAST_BYTES", broadcast)
    rows = made_rows(2500) + made_rows(30) * 2
    documents(spark, rows).repartition(7).write.parquet(f"{tmp_path}/documents.parquet")
    expected = []
    for row, leaf, subroot, root, path in brute(rows):
        reached = leaf
        if row[0] is not None and zlib.crc32(str(row[0]).encode()) % 2 == 0 and row[4] is not None:
            reached = leaf_of((*row[:4], row[4].replace("\n", "")))
        for left, right in path:
            reached = sha(left + reached + right)
        expected.append((row[0], leaf, subroot, root, sha("".join(a + b for a, b in path)), reached, reached == root))
    got = sorted(map(tuple, document_proofs_job(spark, str(tmp_path)).collect()), key=repr)
    assert got == sorted(expected, key=repr)
    assert {r[-1] for r in got} == {True, False}


def test_small_tables_and_clashing_names(spark):
    for n in (0, 1, 2, 3, 4):
        rows = [(i, None if i % 2 else "a", "en", 1, "t") for i in range(n)]
        table = documents(spark, rows).withColumns({"leaf": F.lit(1), "id": F.col("doc_id") + 5, "up": F.lit("x")})
        got = merkle_proofs(table, row_digest(*map(F.col, FIELDS)), "source", "doc_id")
        assert got.columns == [*FIELDS, "id", "up", "leaf", "siblings", "subroot", "root"]
        reached = got.select(*FIELDS, F.lower(F.hex("leaf")), F.lower(F.hex("subroot")), F.lower(F.hex("root")),
                             folded(F.col("leaf"), F.col("siblings")) == F.col("root"), F.col("id") - F.col("doc_id"))
        assert sorted(map(tuple, reached.collect()), key=repr) == sorted(
            ((*row, leaf, subroot, root, True, 5) for row, leaf, subroot, root, _ in brute(rows)), key=repr)
