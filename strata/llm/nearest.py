"""Approximate nearest vectors by counting collisions on single projections.

Every block of vectors keeps one array per random projection, sorted by the
projected value.  A query opens a window around its own value in each array; a
vector collides once for every window it lies in.  Windows widen level by level
(virtual rehashing: the arrays stay as they are), and a vector that collides on
enough projections is verified by its exact cosine.  A query stops at the level
where its k-th best verified vector is closer than the level reaches.

Blocks are independent: each finds its own best ones and the best of these are
kept, so no task ever needs all vectors.

Defined cases: vectors that are null, zero or hold null or non-finite components
take no part, neither as queries nor as candidates; vectors meet only those of
their own length; ties go to the smaller id; an empty table gives no rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.tables import read_table

BLOCK_ROWS, QUERY_ROWS = 8192, 4096
PROJECTIONS, THRESHOLD, SEED = 48, 0.6, 7
REACHES = 0.4 * 1.3 ** np.arange(12)  # of the windows, level by level; the last level takes in everything
ROUNDING = 1e-4  # more than single precision can be off by in a cosine
FOUND = "query_id long, vec_id long, score double"


class Projections:
    """The sorted arrays of one block of vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.norms = np.sqrt((self.vectors * self.vectors).sum(axis=1))
        self.rough = (self.vectors / self.norms[:, None]).astype(np.float32)
        self.lines = np.random.default_rng(SEED).standard_normal((vectors.shape[1], PROJECTIONS))
        values = self.project(self.vectors, self.norms)
        self.order = np.argsort(values, axis=0, kind="stable").T.copy()
        self.sorted = np.take_along_axis(values, self.order.T, 0).T.copy()

    def project(self, vectors: np.ndarray, norms: np.ndarray) -> np.ndarray:
        return (vectors / norms[:, None]) @ self.lines

    def windows(self, queries: np.ndarray) -> np.ndarray:
        """Per query, level and projection, where the window starts and ends in the sorted array."""
        at = self.project(queries, np.sqrt((queries * queries).sum(axis=1)))
        reach = np.append(REACHES, np.inf)
        edges = at[:, None, None, :] + np.stack([-reach, reach], 1)[None, :, :, None]
        return np.stack([
            np.stack([np.searchsorted(s, edges[:, :, 0, i]), np.searchsorted(s, edges[:, :, 1, i], side="right")], -1) for i, s in enumerate(self.sorted)
        ], 2)

    def nearest(self, query_id: int, query: np.ndarray, windows: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and cosines of the k best verified vectors, nearest first."""
        norm = np.sqrt((query * query).sum())
        rough = (query / norm).astype(np.float32)
        hits, done = np.zeros(len(self.ids), np.int64), self.ids == query_id
        found, scores = np.empty(0, np.int64), np.empty(0)
        inner = np.repeat(windows[0, :, :1], 2, 1)
        for reach, outer in zip(np.append(REACHES, np.inf), windows):
            bounds = np.stack([outer[:, 0], inner[:, 0], inner[:, 1], outer[:, 1]], 1).tolist()
            inner = outer
            hits += np.bincount(np.concatenate([part for o, (a, b, c, d) in zip(self.order, bounds) for part in (o[a:b], o[c:d])]), minlength=len(hits))
            new = np.flatnonzero((hits >= THRESHOLD * PROJECTIONS) & ~done)
            done[new] = True
            if len(new) > k:  # in single precision first; only those that may be among the best go on
                close = self.rough[new] @ rough
                new = new[close >= np.partition(close, -k)[-k] - ROUNDING]
            cosine = (self.vectors[new] * query).sum(axis=1) / (self.norms[new] * norm)
            found, scores = np.concatenate([found, self.ids[new]]), np.concatenate([scores, cosine])
            best = np.lexsort((found, -scores))[:k]
            found, scores = found[best], scores[best]
            if done.all() or len(found) == k and np.sqrt(max(0, 2 - 2 * scores[-1])) <= reach:
                break
        return found, scores


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` as doubles, where a direction is defined."""
    return (
        vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
        .where("embedding IS NOT NULL AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf')) AND exists(embedding, x -> x <> 0)")
    )


def search(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest of ``vectors`` found for each of ``queries``, by cosine."""
    blocks = max(1, -(-vectors.count() // BLOCK_ROWS))
    parts = max(1, -(-queries.count() // QUERY_ROWS))
    size = F.size("embedding").alias("size")
    index = usable(vectors).select("*", size, F.expr(f"pmod(xxhash64(vec_id), {blocks})").alias("block"), F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
    asked = usable(queries).select("*", size, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"), F.expr(f"CAST(pmod(xxhash64(vec_id), {parts}) AS INT)").alias("part"))

    def run(rows: pd.DataFrame, questions: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(rows) and len(questions):
            held = Projections(rows["vec_id"].to_numpy(), np.stack(rows["embedding"].to_numpy()).astype(float))
            for at in range(0, len(questions), 256):
                asked = np.stack(questions["embedding"].iloc[at : at + 256].to_numpy()).astype(float)
                for key, vector, windows in zip(questions["vec_id"].iloc[at : at + 256], asked, held.windows(asked)):
                    ids, scores = held.nearest(key, vector, windows, k)
                    out.append(pd.DataFrame({"query_id": key, "vec_id": ids, "score": scores}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    keys = ["block", "part", "size"]
    found = index.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(run, FOUND)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return search(vectors, vectors.where("vec_id % 50 = 0"), 5)
