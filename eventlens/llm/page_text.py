"""Extracts the main text of web pages.

Gradient-boosted trees score every block element of a page by its text density,
attributes, depth, siblings and ancestors.  Decoding then picks the best set of
elements in which none is chosen without its ancestors, so a menu inside the
article can go, but no paragraph of a dropped sidebar can stay.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.llm.page_layouts import Layout
from eventlens.llm.page_tree import describe, main_text, parse
from eventlens.llm.text_blocks import append_columns
from eventlens.session import ship_package
from eventlens.sources.tables import read_table

Trees = list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, float]]


def labelled_nodes(pages: int, seed: int = 0) -> list[tuple[float, list[float]]]:
    """Features of all block elements of invented pages, and whether each holds main text."""
    out = []
    for k in range(pages):
        layout = Layout(seed + k)
        page, _ = layout.bare_page() if k % 4 == 3 else layout.page()
        nodes = parse(page)
        nodes[0].marked = True
        features = describe(nodes, len(page))
        for node in reversed(nodes):
            if node.marked and node.parent >= 0:
                nodes[node.parent].marked = True
        out += [(float(node.marked), row) for node, row in zip(nodes, features)]
    return out


def train_trees(spark: SparkSession, pages: int = 500, rounds: int = 20, depth: int = 5) -> Trees:
    """Boosted trees over the elements of ``pages`` invented pages, as arrays for the executors.

    A tree has each node's feature, threshold, left child and value, and its
    weight in the sum; the right child follows the left one, and a leaf is its
    own child.
    """
    rows = [(label, Vectors.dense(features)) for label, features in labelled_nodes(pages)]
    frame = spark.createDataFrame(rows, ["label", "features"]).coalesce(2).cache()
    try:
        model = GBTClassifier(maxIter=rounds, maxDepth=depth, stepSize=0.3, seed=1).fit(frame)
    finally:
        frame.unpersist()
    return [(*_as_arrays(tree._java_obj.rootNode()), weight) for tree, weight in zip(model.trees, model.treeWeights)]


def _as_arrays(root) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    rows, queue = [], [root]
    for i, node in enumerate(queue):
        if node.subtreeDepth():
            rows.append((node.split().featureIndex(), node.split().threshold(), len(queue), 0.0))
            queue += [node.leftChild(), node.rightChild()]
        else:
            rows.append((0, np.inf, i, node.prediction()))
    feature, threshold, left, value = zip(*rows)
    return np.array(feature), np.array(threshold), np.array(left), np.array(value)


def log_odds(trees: Trees, features: np.ndarray) -> np.ndarray:
    """The trees' log-odds that each element holds main text."""
    total, rows = np.zeros(len(features)), np.arange(len(features))
    for feature, threshold, left, value, weight in trees:
        at = np.zeros(len(features), np.int64)
        while True:
            after = left[at] + (features[rows, feature[at]] > threshold[at])
            if (after == at).all():
                break
            at = after
        total += weight * value[at]
    return 2 * total


def extract_texts(pages: list[str], trees: Trees) -> list[str]:
    parsed = [parse(page) for page in pages]
    features = [row for nodes, page in zip(parsed, pages) for row in describe(nodes, len(page))]
    odds, out, first = log_odds(trees, np.array(features)).tolist() if features else [], [], 0
    for nodes in parsed:
        out.append(main_text(nodes, odds[first:first + len(nodes)]))
        first += len(nodes)
    return out


def extract_main_text(pages: DataFrame, trees: Trees, html: str = "html", keep: list[str] | None = None) -> DataFrame:
    """``pages`` with ``text``: the main text of each whole page.

    Character references are decoded, white space within a block becomes one
    space, and blocks are joined by newlines in page order.  A null or empty page,
    or one without main text, gives an empty text.  ``keep`` names the input
    columns to return; an input column named ``text`` is replaced.
    """
    ship_package(pages.sparkSession)
    sent = pages.sparkSession.sparkContext.broadcast(trees)
    return append_columns(pages, html, [T.StructField("text", T.StringType())], lambda raw: [
        pa.array(extract_texts([page.decode() for page in raw], sent.value), pa.string())], keep)


def page_main_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return (extract_main_text(pages, train_trees(spark), keep=["page_id", "url"])
            .select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars")))
