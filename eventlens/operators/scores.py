"""The best products for every user, by their likeness to what the user owns.

A user's score for a product adds up many likenesses, and there are as many
scores as users times products.  So scores are never rows: each task takes some
users and some products, adds up the scores in memory and returns only the best.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventlens.session import ship_package

OWNED_AT_ONCE = 2_000_000
ALIKE_AT_ONCE = 2_000_000
CELLS_AT_ONCE = 4_000_000


def column(table: pa.Table, name: str) -> np.ndarray:
    return table.column(name).to_numpy()


def best_of_part(owned: pa.Table, alike: pa.Table, k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """User, product and score of each user's ``k`` best products among those in ``alike``.

    Sums stay exact, as they are whole numbers far below 2**53.
    """
    if not len(owned) or not len(alike):
        return
    by_owned = np.argsort(column(alike, "owned"), kind="stable")
    known, first, count = np.unique(column(alike, "owned")[by_owned], return_index=True, return_counts=True)
    products, place = np.unique(column(alike, "other")[by_owned], return_inverse=True)
    likeness, width = column(alike, "likeness")[by_owned], len(products)

    by_user = np.argsort(column(owned, "user_id"), kind="stable")
    has = column(owned, "product_id")[by_user]
    users, start, user = np.unique(column(owned, "user_id")[by_user], return_index=True, return_inverse=True)
    row = np.minimum(np.searchsorted(known, has), len(known) - 1)
    length = np.where(known[row] == has, count[row], 0)
    slot = np.minimum(np.searchsorted(products, has), width - 1)
    listed = products[slot] == has

    work = np.cumsum(np.add.reduceat(length, start) + width) // CELLS_AT_ONCE
    cuts = [0, *(np.flatnonzero(np.diff(work)) + 1).tolist(), len(users)]
    start = np.append(start, len(has))
    for low, high in zip(cuts, cuts[1:]):
        mine = slice(start[low], start[high])
        n, local = length[mine], user[mine] - low
        entry = np.arange(n.sum()) + np.repeat(first[row[mine]] - (np.cumsum(n) - n), n)
        scores = np.bincount(np.repeat(local * width, n) + place[entry], likeness[entry], (high - low) * width)
        scores = scores.reshape(high - low, width)
        scores[local[listed[mine]], slot[mine][listed[mine]]] = 0
        least = np.partition(scores, -k, axis=1)[:, -k, None] if width > k else 0
        who, what = np.nonzero((scores > 0) & (scores >= least))
        score = scores[who, what]
        order = np.lexsort((what, -score, who))
        order = order[np.arange(len(who)) - np.searchsorted(who, who) < k]
        yield users[low + who[order]], products[what[order]], score[order].astype(np.int64)


def best_products(owned: DataFrame, alike: DataFrame, k: int) -> DataFrame:
    """The ``k`` products with the highest scores above 0 that each user doesn't own, ranked from 1.

    ``owned`` has distinct (user_id, product_id).  ``alike`` has (owned, other,
    likeness) for both directions of a pair, with a whole number as likeness.  A
    score is the sum over all products that the user owns; of equal ones the
    smaller product id comes first.  Both inputs are read more than once.
    """
    ship_package(owned.sparkSession)
    shares = max(1, math.ceil(owned.count() / OWNED_AT_ONCE))
    parts = max(1, math.ceil(alike.count() / ALIKE_AT_ONCE))
    share, part = F.pmod(F.hash("user_id"), F.lit(shares)), F.pmod(F.hash("other"), F.lit(parts))
    to_parts = F.explode(F.sequence(share * parts, share * parts + (parts - 1), F.lit(1)))
    to_shares = F.explode(F.sequence(part, part + (shares - 1) * parts, F.lit(parts)))
    left = owned.select(to_parts.alias("task"), "user_id", "product_id").groupBy("task")
    right = alike.select(to_shares.alias("task"), "owned", "other", "likeness").groupBy("task")

    def run(some_owned: pa.Table, some_alike: pa.Table) -> pa.Table:
        found = list(best_of_part(some_owned, some_alike, k)) or [([], [], [])]
        return pa.table({name: pa.array(np.concatenate(values).astype(np.int64))
                         for name, values in zip(("user_id", "product_id", "score"), zip(*found))})

    best = left.cogroup(right).applyInArrow(run, "user_id long, product_id long, score long")
    order = Window.partitionBy("user_id").orderBy(F.desc("score"), "product_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
