"""Exact top-k search by inner product with the threshold algorithm.

Candidates lie in blocks.  A block keeps one list per dimension, sorted by
that component.  For a query the lists are read from their better end, all to
the same depth; every candidate met is scored in full.  No unseen candidate can
score more than the query applied to the components at the current depth, so
reading stops once that bound falls below the k-th best score.
"""

from __future__ import annotations


import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 8192


class SortedLists:
    """Per-dimension orders of one block of integer vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        order = np.argsort(ids, kind="stable")  # of equal scores the smaller id comes first
        self.ids, self.vectors = ids[order], vectors[order]
        self.largest = float(np.abs(vectors.astype(np.float64)).max(initial=0)) * vectors.shape[1]
        lists = np.argsort(self.vectors.T, axis=1, kind="stable").astype(np.int32)
        #: First the ascending lists and then the descending ones, each with a row for every dimension.
        self.lists = np.stack([lists, lists[:, ::-1]])
        self.values = self.vectors[self.lists, np.arange(self.vectors.shape[1])[:, None]]
        self.kinds = {kind: self.vectors.astype(kind) for kind in (np.float32,) if self.largest < 2**24}

    def _scorer(self, query: np.ndarray) -> np.ndarray:
        """The vectors in the smallest type in which the inner products are exact."""
        bound = self.largest * float(np.abs(query.astype(np.float64)).max(initial=0))
        kind = np.float32 if bound < 2**24 else np.float64 if bound < 2**53 else np.int64
        if kind not in self.kinds:
            self.kinds[kind] = self.vectors.astype(kind)
        return self.kinds[kind]

    def top(self, query: np.ndarray, own_id: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best rows other than those with ``own_id``."""
        rows = len(self.ids)
        vectors = self._scorer(query)
        typed = query.astype(vectors.dtype)
        used = np.flatnonzero(query)
        way = (query[used] > 0).astype(int)
        scores = np.zeros(rows, np.int64)
        seen = np.zeros(rows, bool)
        depth, step = 0, max(k, rows // 32)
        kth = None
        while depth < rows and len(used):
            upto = min(rows, depth + step)
            ahead = self.lists[way, used, depth:upto]
            fresh = np.zeros(rows, bool)
            fresh[ahead.ravel()] = True
            fresh &= ~seen
            new = np.flatnonzero(fresh)
            if 4 * len(new) < rows:
                scores[new] = vectors[new] @ typed
            else:  # one product over all rows is faster than picking most of them
                scores[fresh] = (vectors @ typed)[fresh]
            seen |= fresh
            depth, step = rows if seen.all() else upto, step * 4
            met = scores[seen & (self.ids != own_id)]
            if len(met) >= k:
                kth = np.partition(met, len(met) - k)[len(met) - k]
                if depth < rows:
                    edge = self.values[way, used, depth]
                    if int(edge @ query[used]) < kth:  # an equal score could still have a smaller id
                        break
        if not len(used):
            seen[:] = True
        found = np.flatnonzero(seen & (self.ids != own_id))
        if kth is not None:
            found = found[scores[found] >= kth]
        found = found[np.lexsort((self.ids[found], -scores[found]))][:k]
        return self.ids[found], scores[found]


def quantise(vectors: DataFrame, scale: int, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``floor(scale * x)`` of every component; vectors that are null, or hold null or non-finite components, are left out."""
    usable = ~F.exists(vector_col, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull()).where(usable).select(
        F.col(id_col).cast("bigint").alias("vec_id"),
        F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale)).alias("vector"))


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 20, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The k highest inner products of every query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both frames hold ``vec_id`` and an integer ``vector``.  Candidates are all
    rows of ``vectors`` but those with the query's own id; a repeated query counts once; vectors of another
    length than the query's are no candidates.  Ties go to the smaller id.  Queries and
    candidates meet in blocks of about ``block_rows``, each block pair in a task of its own.
    """
    queries = queries.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    blocks = max(1, -(-vectors.count() // block_rows))
    query_blocks = max(1, -(-queries.count() // block_rows))
    deal = lambda count: F.pmod(F.xxhash64("vec_id", "vector"), F.lit(count)).cast("int")
    left = queries.select("vec_id", "vector", deal(query_blocks).alias("query_block"),
                          F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    right = vectors.select("vec_id", "vector", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("query_block"),
                           deal(blocks).alias("block"))

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        out = []
        for width, own in asked.groupby(asked["vector"].map(len)) if len(asked) else ():
            fitting = held[held["vector"].map(len) == width]
            if not len(fitting):
                continue
            lists = SortedLists(fitting["vec_id"].to_numpy(), np.array(fitting["vector"].tolist(), np.int64).reshape(-1, width))
            for query_id, vector in zip(own["vec_id"], own["vector"], strict=True):
                ids, scores = lists.top(np.asarray(vector, np.int64), query_id, k)
                out.append(pd.DataFrame({"query_id": query_id, "vec_id": ids, "score": scores}))
        return pd.concat(out) if out else pd.DataFrame({c: pd.Series(dtype="int64") for c in ("query_id", "vec_id", "score")})

    found = left.groupBy("query_block", "block").cogroup(right.groupBy("query_block", "block")).applyInPandas(
        search, "query_id bigint, vec_id bigint, score bigint")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
