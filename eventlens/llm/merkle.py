"""A Merkle tree over the rows of a table, with a proof for every row.

Each row is hashed to a leaf.  The leaves of a group, in order, form a tree in
which every ``FANOUT`` neighbours are hashed to their parent, up to the group's
root.  The groups' roots, in order, form one more tree, whose root stands for the
whole table.  Whoever knows that root can check a single row with the row's proof:
the digests beside its path.

Proofs grow by pointer jumping.  Every node starts with the siblings below its
parent.  Each round joins the nodes with themselves, which doubles the distance to the
ancestor they point at and appends that ancestor's siblings, until all leaves
point at the root.  So a tree over any number of rows takes a handful of rounds.

A node's id is the number of the first leaf below it, followed by ``LEVEL_BITS``
bits for the node's height above its lowest leaf.
"""

from __future__ import annotations

import hashlib
from functools import reduce
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.llm.text_blocks import arrow_schema, quoted
from eventlens.session import fresh_dir, ship_package
from eventlens.sources.tables import read_table

FANOUT = 3
LEVEL_BITS = 7
LEVEL = (1 << LEVEL_BITS) - 1
BLOCK_LEVELS = 6
SIBLING_BYTES = 120
BROADCAST_BYTES = 32 << 20

NODES = "id long, up long, left binary, right binary, tree long, place long, nodes long, digest binary"


def row_digest(*values: Column) -> Column:
    """The hash of a row's values: ``-`` for null, else byte count, ``:`` and the value as text."""
    texts = [v.cast("string") for v in values]
    return F.unhex(F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                                     for t in texts]), 256))


def folded(digest: Column, siblings: Column) -> Column:
    """The ancestor's digest that a node's digest and its siblings on the way up lead to."""
    return F.unhex(F.aggregate(siblings, F.lower(F.hex(digest)), lambda below, s: F.sha2(F.concat(
        F.lower(F.hex(s["left"])), below, F.lower(F.hex(s["right"]))), 256)))


def _saved(df: DataFrame, name: str) -> DataFrame:
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Adds ``number`` (unique, ascending), ``tree`` (one per group), ``place`` in it and its number of ``nodes``.

    Rows are sorted over all tasks at once, so a group may span many of them.  Only
    row counts per task and group are added up per group.
    """
    ranged = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    rows = (_saved(ranged.withColumn("number", F.monotonically_increasing_id()), "merkle-numbered")
            .withColumn("task", F.shiftright("number", 33)))
    whole = Window.partitionBy(group)
    runs = (rows.groupBy("task", group).agg(F.min("number").alias("first"), F.count("*").alias("n"))
            .select(F.col("task").alias("run_task"), F.col(group).alias("run_group"), "first",
                    F.min("first").over(whole).alias("tree"), F.sum("n").over(whole).alias("nodes"),
                    (F.sum("n").over(whole.orderBy("task")) - F.col("n")).alias("before")))
    same = (F.col("task") == F.col("run_task")) & F.col(group).eqNullSafe(F.col("run_group"))
    return (rows.join(runs, same).withColumn("place", F.col("before") + F.col("number") - F.col("first"))
            .drop("task", "run_task", "run_group", "first", "before"))


def _block_nodes(nodes: list[tuple[int, bytes]], tree: int, place: int, total: int) -> list[tuple]:
    """Rows of ``NODES``: all nodes of a block below its top level, then the top ones without a parent."""
    rows, level = [], 0
    while total > 1 and level < BLOCK_LEVELS:
        parents = []
        for i in range(0, len(nodes), FANOUT):
            run = nodes[i:i + FANOUT]
            digests = [d for _, d in run]
            up = (run[0][0] & ~LEVEL) + max(node & LEVEL for node, _ in run) + 1
            for k, (node, _) in enumerate(run):
                rows.append((node, up, b"".join(digests[:k]), b"".join(digests[k + 1:]), None, None, None, None))
            parents.append((up, hashlib.sha256(b"".join(digests).hex().encode()).digest()))
        nodes, total, level = parents, -(-total // FANOUT), level + 1
    return rows + [(node, None, None, None, tree, place + i, total, d) for i, (node, d) in enumerate(nodes)]


def built_trees(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All nodes below the roots with their parents and siblings, and the roots.

    A task builds ``BLOCK_LEVELS`` levels over blocks of neighbouring nodes.
    """
    block = FANOUT ** BLOCK_LEVELS
    schema = arrow_schema(NODES)

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows), schema.types)), schema=schema)

    def build(batches):
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        made: list[tuple] = []
        for (tree, number), members in groupby(rows, lambda row: (row[2], row[3] // block)):
            nodes = list(members)
            made += _block_nodes([row[:2] for row in nodes], tree, number, nodes[0][4])
            if len(made) >= 10_000:
                yield as_batch(made)
                made = []
        if made:
            yield as_batch(made)

    tops = leaves.select("id", "digest", "tree", "place", "nodes")
    largest = tops.agg(F.max("nodes")).first()[0] or 0
    below = []
    while not below or largest > 1:
        dealt = tops.repartition("tree", F.floor(F.col("place") / block)).sortWithinPartitions("tree", "place")
        made = _saved(dealt.mapInArrow(build, NODES), "merkle-nodes")
        below.append(made.where("up is not null").select("id", "up", F.array(F.struct("left", "right")).alias("siblings")))
        tops = made.where("up is null").select("id", "digest", "tree", "place", "nodes")
        largest = -(-largest // block)
    return reduce(DataFrame.union, below), tops


def joined_paths(nodes: DataFrame, root: int | None) -> DataFrame:
    """The leaves among ``nodes`` (those with a ``leaf``), their ``siblings`` extended up to the root.

    Nodes that point ``distance`` levels up find only higher ones, which get
    fewer with every round.  Once they are few enough they are broadcast.  Before that, no
    node is the goal of many others, except the root, which has no siblings to add.
    """
    level = F.col("id").bitwiseAND(LEVEL)
    above = dict(nodes.groupBy(level.alias("level")).agg(F.count("*")).collect())
    distance = 1
    while distance <= max(above, default=0):
        farther = nodes.where(level >= distance).select(
            F.col("id").alias("up"), F.col("up").alias("next"), F.col("siblings").alias("more"))
        waiting = nodes.where(F.col("leaf").isNotNull() | (level >= 2 * distance))
        size = sum(n for at, n in above.items() if at >= distance) * distance * SIBLING_BYTES
        if size <= BROADCAST_BYTES:
            found = waiting.join(F.broadcast(farther), "up", "left")
        else:
            found = waiting.where(F.col("up") != root).join(farther, "up", "left").unionByName(
                waiting.where(F.col("up") == root), allowMissingColumns=True)
        nodes = _saved(found.withColumns({
            "up": F.coalesce("next", "up"),
            "siblings": F.when(F.col("more").isNull(), F.col("siblings")).otherwise(F.concat("siblings", "more")),
        }).drop("next", "more"), "merkle-paths")
        distance *= 2
    return nodes.where(F.col("leaf").isNotNull())


def merkle_proofs(table: DataFrame, digest: Column, group: str, order: str,
                  keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` (all by default) with ``leaf``, ``siblings``, ``subroot`` and ``root`` for every row.

    ``digest`` hashes a row (see ``row_digest``).  The rows of each ``group`` are
    its leaves in ascending ``order``, and the groups ascend too.  ``siblings``
    holds, from the leaf's level up, the digests to the left and right of its path:
    ``folded(leaf, siblings)`` is the root.

    Nulls come first, as a group of their own or within a group.  Rows with equal
    ``order`` are sorted by their leaf, so the roots depend only on the table's
    content.  A group's only row is its root, and an only group's root is the
    table's.  New columns replace input columns of the same name; an empty table
    gives no rows.
    """
    ship_package(table.sparkSession)
    new = ("leaf", "siblings", "subroot", "root")
    rows = _saved(table.select(F.struct(*[quoted(c) for c in keep or table.columns if c.lower() not in new]).alias("row"),
                               F.col(quoted(group)).alias("group"), F.col(quoted(order)).alias("order"),
                               digest.alias("digest")), "merkle-rows")
    leaves = _saved(numbered(rows, "group", ["order", "digest"])
                    .withColumn("id", F.shiftleft("number", LEVEL_BITS)), "merkle-leaves")
    inner, subroots = built_trees(leaves)
    named = subroots.select("tree", "id", "digest").join(leaves.where("place = 0").select("tree", "group"), "tree")
    upper, roots = built_trees(numbered(named.select("id", "digest", F.lit(0).alias("all"), "group"), "all", ["group"]))
    root, root_digest = roots.select("id", "digest").first() or (None, None)
    height = F.size(F.filter(F.array(*[F.lit(FANOUT ** k) for k in range(39)]), lambda n: n < F.col("nodes")))
    nodes = (leaves.select("id", "row", F.col("digest").alias("leaf"), height.alias("height"))
             .join(inner.union(upper), "id", "full")
             .withColumns({"up": F.coalesce("up", "id"), "siblings": F.coalesce("siblings", F.array())}))
    paths = joined_paths(_saved(nodes, "merkle-paths"), root)
    return paths.select("row.*", "leaf", "siblings",
                        folded(F.col("leaf"), F.slice("siblings", F.lit(1), F.col("height"))).alias("subroot"),
                        F.lit(root_digest).cast("binary").alias("root"))


def document_proofs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Proofs for all documents, checked against copies of which some have lost their line breaks.

    Documents whose id has an even checksum are checked by the hash of such a copy;
    those that had line breaks fail.
    """
    docs = read_table(spark, tables_dir, "documents")
    fields = ["doc_id", "source", "lang", "n_chars"]
    joined_lines = row_digest(*map(F.col, fields), F.replace("text", F.lit("\n"), F.lit("")))
    received = docs.withColumn("received", F.when(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, joined_lines))
    proofs = merkle_proofs(received, row_digest(*map(F.col, [*fields, "text"])), "source", "doc_id",
                           keep=["doc_id", "received"])
    text = lambda digest: F.lower(F.hex(digest))
    reached = folded(F.coalesce("received", "leaf"), F.col("siblings"))
    return proofs.select(
        "doc_id", text("leaf").alias("leaf"), text("subroot").alias("subroot"), text("root").alias("root"),
        F.sha2(F.array_join(F.transform("siblings", lambda s: F.concat(text(s["left"]), text(s["right"]))), ""), 256)
        .alias("proof_sha256"), text(reached).alias("folded_root"), (reached == F.col("root")).alias("verified"))
