"""Finds personal data in texts with built-in functions only.

Regular expressions propose spans, and checks on the digits confirm them: value
ranges for IP addresses, digit counts for phone numbers, Luhn for payment cards
and mod-97 for bank accounts.  Words shortly before a span raise or lower its
score.  Spans that prove themselves are always kept; of kinds that look like
ordinary numbers, only spans with a telling context are.

The patterns use possessive repetition and look-behinds.  These change no match,
but keep the time linear in the length of the text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.spans import let, matches
from eventlens.llm.text_blocks import free_name, quoted
from eventlens.sources.tables import read_table

EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@"
         r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
IBAN = (r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}+|(?:\x20[A-Z0-9]{4}){2,7}+(?:\x20[A-Z0-9]{1,3}+)?)"
        r"(?![A-Za-z0-9])")
NATIONAL_ID = r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"

THRESHOLD = 0.5
LOWERING = r"(?i)\b(?:example|sample|version|order|invoice|serial)\b"


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(number: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    def added(total: Column, i: Column) -> Column:
        digit = F.substring(number, -i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 1, digit).when(digit > 4, 2 * digit - 9).otherwise(2 * digit)
    return F.aggregate(F.sequence(F.lit(1), F.length(number)), F.lit(0), added) % 10 == 0


def mod97(account: Column) -> Column:
    """Whether an account number (capital letters and digits) passes the mod-97 check."""
    moved = F.concat(F.substring(account, 5, 99), F.substring(account, 1, 4))

    def added(rest: Column, i: Column) -> Column:
        code = F.ascii(F.substring(moved, i, F.lit(1)))
        return F.when(code < 65, (rest * 10 + code - 48) % 97).otherwise((rest * 100 + code - 55) % 97)
    return F.aggregate(F.sequence(F.lit(1), F.length(moved)), F.lit(0), added) == 1


def valid_ip(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda part: F.length(F.ltrim(part, F.lit("0"))) < 4) & F.forall(
        F.split(value, r"\."), lambda part: F.coalesce(part.try_cast("int"), F.lit(999)) <= 255)


def valid_card(value: Column) -> Column:
    return let(digits(value), lambda d: F.when(F.length(d).between(12, 19), luhn(d)).otherwise(False))


#: Kind, pattern, text that a match needs, check, score without context, words that raise it.
KINDS: list[tuple[str, str, str, Callable[[Column], Column], float, str]] = [
    ("email", EMAIL, "@", lambda v: F.lit(True), 0.9, "mail|contact|write"),
    ("ip", IP, ".", valid_ip, 0.6, "ip|address|host|server"),
    ("card", CARD, "", valid_card, 0.7, "card|visa|mastercard|credit|payment"),
    ("phone", PHONE, "+", lambda v: F.length(digits(v)).between(9, 15), 0.7, "phone|call|tel|mobile|fax"),
    ("iban", IBAN, "", lambda v: mod97(F.replace(v, F.lit(" "))), 0.9, "iban|account|bank"),
    ("national_id", NATIONAL_ID, "-", lambda v: F.lit(True), 0.3, "ssn|social|security|national|id"),
]
ALWAYS_KEPT = ("email", "ip", "card", "phone")


def kind_spans(text: Column, kind: str, pattern: str, needs: str, check: Callable[[Column], Column],
               score: float, raising: str) -> Column:
    """Confirmed spans of one kind with their scores, in order."""
    def span(m: Column) -> Column:
        scored = (F.lit(score) + F.when(m["before"].rlike(rf"(?i)\b(?:{raising})\b"), 0.3).otherwise(0.0)
                  - F.when(m["before"].rlike(LOWERING), 0.3).otherwise(0.0))
        return F.struct(m["start"].alias("start"), m["end"].alias("end"), F.lit(kind).alias("kind"),
                        F.round(F.greatest(F.lit(0.0), F.least(F.lit(1.0), scored)), 2).alias("score"))

    found = F.transform(F.filter(matches(text, pattern), lambda m: check(m["value"])), span)
    if kind not in ALWAYS_KEPT:
        found = F.filter(found, lambda s: s["score"] >= THRESHOLD)
    none = F.array().cast("array<struct<start:int,end:int,kind:string,score:double>>")
    return F.when(F.contains(text, F.lit(needs)), found).otherwise(none) if needs else found


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``personal_data``: the spans found in each whole text.

    A span has ``start`` and ``end`` in code points (the end exclusive), ``kind``
    and ``score``; spans are sorted by start, then by kind in the order of
    ``KINDS``.  Spans of different kinds may overlap.  A null or empty text has
    none.  An input column named ``personal_data`` is replaced.
    """
    source = F.coalesce(F.col(quoted(text)), F.lit(""))
    names = {kind: free_name(docs, f"_{kind}") for kind, *_ in KINDS}
    found = docs.withColumns({names[kind]: kind_spans(source, kind, *rest) for kind, *rest in KINDS})
    order = F.create_map(*[F.lit(x) for i, (kind, *_) in enumerate(KINDS) for x in (kind, i)])
    ranked = F.transform(F.concat(*map(F.col, names.values())), lambda s: F.struct(
        s["start"].alias("start"), order[s["kind"]].alias("rank"), s.alias("span")))
    return (found.withColumn("personal_data", F.transform(F.array_sort(ranked), lambda r: r["span"]))
            .drop(*names.values()))


def described(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_personal_data_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many emails, IP addresses, cards and phone numbers each document holds, and where."""
    found = find_personal_data(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    spans = F.col("personal_data")
    count = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
    counts = [count(kind).alias(f"n_{kind}") for kind in ALWAYS_KEPT]
    base = F.filter(spans, lambda s: s["kind"].isin(*ALWAYS_KEPT))
    return found.select("doc_id", *counts, F.sha2(described(base), 256).alias("base_sha256"),
                        described(spans).alias("spans"))
