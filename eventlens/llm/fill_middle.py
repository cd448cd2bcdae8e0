"""Rearranges texts so that a model learns to fill in their middle.

A text is counted in units (code points by default).  Two drawn cut points make
a pattern for that text alone, with one counted group per part, so a single match
captures prefix, middle and suffix.  The parts are then written in another order,
each after its marker.  All of it runs in built-in functions.

Counted groups are possessive: they take exactly their units and never step
back, so a match costs one pass over the text, however long it is.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.text_blocks import quoted
from eventlens.sources.tables import read_table

MARKERS = ("<P>", "<S>", "<M>")
CHARACTER = "."
BLOCK = 256


def draws(key: Column, seed: int, n: int) -> list[Column]:
    """``n`` numbers below 2**32, drawn from the hash of ``seed:key`` (a null key counts as empty)."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(n)]


def count_units(text: Column, unit: str) -> Column:
    """How many units a text has.  Whole blocks are counted first, so few matches are held at once."""
    block = f"(?s)(?:{unit}){{{BLOCK}}}+"
    rest = F.regexp_replace(text, block, "")
    return F.regexp_count(text, F.lit(block)).cast("long") * BLOCK + F.regexp_count(rest, F.lit(f"(?s)(?:{unit})"))


def literal(marker: str) -> str:
    """A marker as part of a replacement."""
    return marker.replace("\\", "\\\\").replace("$", "\\$")


def check_markers(markers: tuple[str, str, str]) -> None:
    """Markers must stay recognizable next to any text without them."""
    for (i, a), (k, b) in itertools.product(enumerate(markers), repeat=2):
        if not a or (i != k and a in b) or any(a.endswith(b[:n]) for n in range(1, min(len(a), len(b)))):
            raise ValueError(f"markers {a!r} and {b!r} can overlap, so a text couldn't be restored")


def restored(output: Column, form: Column, markers: tuple[str, str, str] = MARKERS) -> Column:
    """The original text of a rearranged one."""
    p, s, m = (f"\\Q{marker}\\E" for marker in markers)
    return (F.when(form == "psm", F.regexp_replace(output, f"(?s)\\A{p}(.*?){s}(.*?){m}(.*+)\\z", "$1$3$2"))
            .when(form == "spm", F.regexp_replace(output, f"(?s)\\A{s}(.*?){p}(.*?){m}(.*+)\\z", "$2$3$1"))
            .otherwise(output))


def fill_in_middle(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", seed: int = 1,
                   percent: int = 90, suffix_first_percent: int = 20, unit: str = CHARACTER,
                   markers: tuple[str, str, str] = MARKERS) -> DataFrame:
    """``docs`` with ``n`` (units), ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    About ``percent`` of the texts are rearranged; of these, about
    ``suffix_first_percent`` as suffix, prefix, middle (form ``spm``), the others as
    prefix, suffix, middle (``psm``).  ``markers`` stand before prefix, suffix and
    middle.  Choices and cut points depend only on ``seed`` and the document id,
    so rows that share an id share them, and a null id has its own.

    ``unit`` is a regular expression for what may not be cut, such as
    ``\\S+\\s*+|\\s++`` for words.  ``restored`` gives back the exact text from
    output and form.

    A text stays as it is (``plain``, with null part lengths) if it is empty,
    holds a marker, isn't chosen, or has characters outside any unit.  A null
    text counts as empty.  New columns replace input columns of the same name.
    """
    check_markers(markers)
    p, s, m = markers
    new = ("n", "form", "prefix_chars", "middle_chars", "output")
    kept = [c for c in docs.columns if c.lower() not in new]
    source = docs.select(F.struct(*map(quoted, kept)).alias("row"), F.col(quoted(doc_id)).alias("id"),
                         F.coalesce(F.col(quoted(text)), F.lit("")).alias("text"))
    h1, h2, h3, h4 = draws(F.col("id"), seed, 4)
    counted = source.withColumn("n", count_units(F.col("text"), unit))
    plain = ((F.col("n") == 0) | (h3 % 100 >= percent)
             | F.contains("text", F.lit(p)) | F.contains("text", F.lit(s)) | F.contains("text", F.lit(m)))
    chosen = counted.select(
        "row", "text", "n", F.least(h1 % (F.col("n") + 1), h2 % (F.col("n") + 1)).alias("a"),
        F.greatest(h1 % (F.col("n") + 1), h2 % (F.col("n") + 1)).alias("b"),
        F.when(plain, "plain").when(h4 % 100 < suffix_first_percent, "spm").otherwise("psm").alias("form"))
    pattern = F.format_string(f"(?s)\\A((?:{unit.replace('%', '%%')}){{%d}}+)((?:{unit.replace('%', '%%')}){{%d}}+)"
                              f"((?:{unit.replace('%', '%%')})*+)\\z", F.col("a"), F.col("b") - F.col("a"))
    parts = F.when(F.col("form") == "psm", f"{literal(p)}$1{literal(s)}$3{literal(m)}$2").otherwise(
        f"{literal(s)}$3{literal(p)}$1{literal(m)}$2")
    moved = chosen.withColumn("output", F.when(F.col("form") == "plain", F.col("text")).otherwise(
        F.regexp_replace("text", pattern, parts)))
    prefix_at = F.locate(p, F.col("output")) + len(p)
    middle_at = F.locate(m, F.col("output")) + len(m)
    prefix_end = F.when(F.col("form") == "psm", F.locate(s, F.col("output"))).otherwise(middle_at - len(m))
    done = (F.col("form") != "plain") & (F.col("middle_at") > len(m))
    return (moved.select("row", "n", "form", "output", (prefix_end - prefix_at).alias("prefix"),
                         middle_at.alias("middle_at"), (F.length("output") + 1 - middle_at).alias("middle"))
            .select("row.*", "n", F.when(done, F.col("form")).otherwise("plain").alias("form"),
                    F.when(done, F.col("prefix")).cast("long").alias("prefix_chars"),
                    F.when(done, F.col("middle")).cast("long").alias("middle_chars"), "output"))


def document_fill_in_middle_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every document was cut, with hashes of its new text and of the text restored from it."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return fill_in_middle(docs).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
