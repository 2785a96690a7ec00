"""Nearest neighbours by inner product, from a vantage-point tree per shard of vectors.

Each vector gets one more component that makes all lengths in its shard equal; the largest inner
product is then the smallest distance, and the triangle inequality holds. A tree node keeps one
vector, the vantage point, and splits the others by their distance from it. A search skips a side
that can't hold anything nearer than the worst result so far. ``factor`` shrinks that reach: at 1
the search is exact, above 1 it skips more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from solarspark.llm.shared import stored

#: Vectors under a node that are compared directly.
LEAF = 512
#: Vectors in a shard and queries in a block, about.
SHARD = 1 << 14
QUERIES = 1 << 11


class Tree:
    """Vantage-point tree over the rows of ``vectors``, which have ids."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        norms = np.einsum("ij,ij->i", vectors, vectors)
        self.top = norms.max(initial=0.0)
        order = np.argsort(ids, kind="stable")
        self.ids, self.plain = ids[order], vectors[order]
        self.points = np.column_stack([self.plain, np.sqrt(np.maximum(self.top - norms[order], 0))])
        self.root = self._build(np.arange(len(ids)))

    def _build(self, rows: np.ndarray):
        if len(rows) <= LEAF:
            return rows
        away = np.linalg.norm(self.points[rows] - self.points[rows[0]], axis=1)
        half = np.argpartition(away, len(rows) // 2)
        near, far = half[: len(rows) // 2], half[len(rows) // 2 :]
        return rows[0], away[near].max(), away[far].min(), self._build(np.sort(rows[near])), self._build(np.sort(rows[far]))

    def search(self, ids: np.ndarray, queries: np.ndarray, k: int, factor: float = 1.0) -> tuple[np.ndarray, np.ndarray]:
        """Ids and inner products of the ``k`` nearest of each query, itself left out; -1 where fewer."""
        self.best = np.full((len(ids), k), -np.inf)
        self.found = np.full((len(ids), k), -1, np.int64)
        self.asked, self.queries, self.factor = ids, queries, factor
        self.lengths = np.einsum("ij,ij->i", queries, queries)
        self.wide = np.column_stack([queries, np.zeros(len(ids))])
        self._visit(self.root, np.arange(len(ids)))
        return self.found, self.best

    def _reach(self, q: np.ndarray) -> np.ndarray:
        """Distance of each query's worst result so far, a little up for rounding."""
        worst = self.best[q, -1]
        return np.where(np.isinf(worst), np.inf, np.sqrt(np.maximum(self.lengths[q] + self.top - 2 * np.where(np.isinf(worst), 0, worst), 0)) + 1e-7) / self.factor

    def _visit(self, node, q: np.ndarray) -> None:
        if not len(q):
            return
        if isinstance(node, np.ndarray):
            if not len(node):
                return
            score = self.queries[q] @ self.plain[node].T
            score[self.asked[q][:, None] == self.ids[node][None, :]] = -np.inf
            both = np.concatenate([self.best[q], score], 1)
            who = np.concatenate([self.found[q], np.broadcast_to(self.ids[node], score.shape)], 1)
            k = self.best.shape[1]
            # Among equal scores at the edge the smallest ids count, so all of them are sorted.
            edge = -np.partition(-both, k - 1, axis=1)[:, k - 1 : k]
            for i, row in enumerate(both):
                at = np.flatnonzero(row >= edge[i])
                at = at[np.lexsort((who[i, at], -row[at]))[:k]]
                self.best[q[i]], self.found[q[i]] = row[at], np.where(np.isinf(row[at]), -1, who[i, at])
            return
        vantage, inner, outer, near, far = node
        away = np.linalg.norm(self.wide[q] - self.points[vantage], axis=1)
        first = away <= (inner + outer) / 2
        for side, mine in ((near, first), (far, ~first)):
            self._visit(side, q[mine])
        self._visit(far, q[first & (outer - away <= self._reach(q))])
        self._visit(near, q[~first & (away - inner <= self._reach(q))])


def _matrix(values: pd.Series) -> np.ndarray:
    return np.stack([np.asarray(v, np.float64) for v in values]) if len(values) else np.zeros((0, 0))


def _search(k: int, factor: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                width = row.width
                tree = Tree(np.frombuffer(row.ids, "<i8"), np.frombuffer(row.vectors, "<f8").reshape(-1, width))
                asked = np.frombuffer(row.q_ids, "<i8")
                found, best = tree.search(asked, np.frombuffer(row.q_vectors, "<f8").reshape(-1, width), k, factor)
                keep = found >= 0
                yield pd.DataFrame({"query_id": np.repeat(asked, keep.sum(1)), "vec_id": found[keep], "score": best[keep]})

    return run


def _block(rows: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({"part": [rows["part"].iloc[0]], "width": [rows["width"].iloc[0]], "ids": [rows["id"].to_numpy("<i8").tobytes()],
                         "vectors": [_matrix(rows["vector"]).astype("<f8").tobytes()]})


def _blocks(rows: DataFrame, size: int) -> DataFrame:
    """Rows gathered in blocks of about ``size``, dealt by hash of the id."""
    n = max(1, -(-rows.count() // size))
    dealt = rows.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(n)).cast("int"))
    return dealt.groupBy("part", "width").applyInPandas(_block, "part int, width int, ids binary, vectors binary")


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, factor: float = 1.0, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """The ``k`` vectors of largest inner product with each query, in double precision.

    Queries are the rows where ``is_query`` holds; every other row is a candidate of a query. Rows
    that are null, zero or hold a null or non-finite component take no part, and vectors meet only
    those of their own width. Returns query_id, rank from 1, vec_id, score, ties to the smaller id.
    """
    part = F.col(embedding).cast("array<double>")
    good = part.isNotNull() & F.forall(part, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(part, lambda x: x != 0)
    rows = vectors.where(good & F.col(vec_id).isNotNull()).select(F.col(vec_id).cast("long").alias("id"), part.alias("vector"), F.size(embedding).alias("width"), is_query.alias("asked"))
    shards = stored(_blocks(rows.select("id", "vector", "width"), SHARD), "shards")
    asked = stored(_blocks(rows.where("asked").select("id", "vector", "width"), QUERIES), "queries")
    asked = asked.select("width", F.col("part").alias("q_part"), F.col("ids").alias("q_ids"), F.col("vectors").alias("q_vectors"))
    # Every block of queries visits every shard, in a task of its own.
    tasks = shards.join(asked, "width").repartition(F.col("part"), F.col("q_part"))
    found = tasks.select("width", "ids", "vectors", "q_ids", "q_vectors").mapInPandas(_search(k, factor), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
