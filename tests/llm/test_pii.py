"""Personal data against plain regular expressions; all numbers are made up for the test."""

import hashlib
import random
import re

from eventlens.llm.pii import document_personal_data_job, find_personal_data
from eventlens.sources.tables import read_table

BASE = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else 2 * d - 9 * (d > 4)
    return total % 10 == 0


def brute(text):
    out = []
    for rank, (kind, pattern) in enumerate(BASE.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == "card" and 12 <= len(digits) <= 19 and luhn(digits)
                    or kind == "phone" and 9 <= len(digits) <= 15):
                out.append((m.start(), rank, m.end(), kind))
    return [(start, end, kind) for start, _, end, kind in sorted(out)]


def test_base_kinds_match_plain_patterns(spark):
    rng = random.Random(11)
    parts = ["a@b.c", "@", ".", "_x@d-e.f.g", "é𝄞", " ", "-", "+", "1", "25", "300", "(", ")", "4539578763621486",
             "4539 5787 6362 1486", "1.2.3.4", "001.02.3.0004", "+1 (555) 123-4567", "\n", "x", "%"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 30))) for _ in range(1500)]
    texts += [None, "", "1" * 3000, "a" * 3000 + "@", "a@b" + ".c" * 3000, "1.2.3.4 " * 700, "9" * 30 + ".1.1.1"]
    rows = list(enumerate(texts)) + [(0, texts[0]), (None, texts[1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(8)
    for r in find_personal_data(docs).collect():
        found = [tuple(s)[:3] for s in r.personal_data if s.kind in BASE]
        assert found == brute(r.text), r.text


def test_documents_job(spark, small_dir):
    texts = {r.doc_id: r.text for r in read_table(spark, small_dir, "documents").collect()}
    for r in document_personal_data_job(spark, small_dir).collect():
        base = brute(texts[r.doc_id])
        joined = ",".join(f"{kind}:{start}:{end}" for start, end, kind in base)
        assert r.base_sha256 == hashlib.sha256(joined.encode()).hexdigest()
        assert [r[f"n_{k}"] for k in BASE] == [sum(k == b[2] for b in base) for k in BASE]


def test_checked_and_context_kinds(spark):
    texts = ["account GB82WEST12345698765432.", "account GB83WEST12345698765432.", "DE89 3704 0044 0532 0130 00 ok",
             "her ssn is 078-05-1120", "part 078-05-1120"]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, score string")
    found = find_personal_data(docs)
    assert found.columns == ["doc_id", "text", "score", "personal_data"]
    kinds = {r.doc_id: [s.kind for s in r.personal_data if s.kind not in BASE] for r in found.collect()}
    assert kinds == {0: ["iban"], 1: [], 2: ["iban"], 3: ["national_id"], 4: []}
    assert find_personal_data(docs.limit(0)).count() == 0


def test_columns_named_like_helpers_stay(spark):
    docs = spark.createDataFrame([("write to a@b.org", "mine", 5)], "text string, _email string, _ip long")
    row = find_personal_data(docs).first()
    assert (row["_email"], row["_ip"], row.personal_data[0].kind) == ("mine", 5, "email")
