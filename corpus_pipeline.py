"""Turns raw documents into packed training sequences, one filter after the other.

Each stage takes ``(spark, docs, tables_dir)``.  All but the last return the
columns of their documents, extra ones unchanged.  A null text counts as empty,
and an empty table gives an empty one.  ``run`` writes every result as Parquet
and reads it again for the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.contamination import find_benchmark_passages
from eventlens.llm.line_dedup import drop_repeated_lines
from eventlens.llm.near_duplicates import near_duplicate_classes
from eventlens.llm.packing import pack_documents
from eventlens.llm.quality import text_quality
from eventlens.llm.text_blocks import quoted
from eventlens.llm.tokens import tokenizer_file
from eventlens.session import fresh_dir
from eventlens.sources.tables import read_table


def with_rest(docs: DataFrame, *used: str) -> DataFrame:
    """The ``used`` columns, and all others together in ``rest``, where no operator replaces them."""
    others = [F.col(quoted(c)) for c in docs.columns if c not in used]
    return docs.select(*used, F.struct(*others).alias("rest"))


def restored(rows: DataFrame, docs: DataFrame, *used: str) -> DataFrame:
    """Rows made from ``with_rest`` with the columns of ``docs`` again."""
    return rows.select(*used, "rest.*").select(*map(quoted, docs.columns))


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return restored(text_quality(with_rest(docs, "text")).where("kept"), docs, "text")


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, each repeated line only in the first that holds it; ``n_chars`` follows."""
    left = restored(drop_repeated_lines(with_rest(docs, "doc_id", "text")), docs, "doc_id", "text")
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate class; repeated rows go too.

    Rows are told apart by id and text, so a reused id costs no other text.  A
    document without an id stays only if its class has none with one.
    """
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("content"))
    keyed = docs.select(row.alias("doc_id"), "text")
    copies = near_duplicate_classes(keyed).where("class_id < doc_id").select(F.col("doc_id").alias("copy")).distinct()
    return docs.join(copies, row == copies["copy"], "left_anti").dropDuplicates(["doc_id", "text"])


def remove_benchmark_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without any passage of a benchmark item."""
    found = find_benchmark_passages(with_rest(docs, "text"), read_table(spark, tables_dir, "benchmark"))
    return restored(found.where("n_hit = 0"), docs, "text")


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The place of every document's tokens in the training sequences."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", keep_good_texts),
    ("line de-duplication", remove_repeated_lines),
    ("near-duplicate removal", keep_one_of_each_class),
    ("benchmark decontamination", remove_benchmark_texts),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of a tables folder; returns the packed pieces."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = fresh_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
