"""The documents that best match a set of texts, ranked by their common terms.

Scores weigh rare terms more, and repetitions and long documents less:
a term's weight is floor(1000 ln((2N + 2) / (2 df + 1))), its impact in a document
10^9 tf div (1000 tf + 8 m) with m = 25 + 75 n N div L, all in integers.

Each document is folded into a sketch: terms are hashed to coordinates, and each holds
the greatest impact of its terms.  Looking a query's terms up there never gives less
than their real impacts, so a batch of queries gets an upper bound for every document
at once.  Per query, documents are then scored exactly from the highest bound down,
until no bound reaches the last of the best documents so far.  Every task returns its
own best ones, among which are the best of all.

Defined cases: a missing text holds no term; queries without a known term match
nothing; equal scores rank by the smaller ``doc_id``; a repeated document is listed each
time; of repeated ``item_id``s each row is a query of its own; extra columns do not
matter.  Queries are taken in blocks of ``QUERIES_AT_ONCE``, each of which reads the
documents anew, so any number of them can be asked.
"""

from __future__ import annotations

import math
from collections import Counter
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.near_duplicates import WordHashes
from strata.llm.tables import read_table
from strata.llm.word_cache import chunks

BEST, COORDINATES, QUERIES_AT_ONCE = 10, 4096, 2000
TIMES_TF = 1_000_000_000

#: Digits, letters and every byte of a character beyond ASCII stay, A-Z in lower case; the rest divides terms.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
HASHES = WordHashes()


def counted(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The sorted 64-bit hashes of a text's terms, and how often each occurs."""
    terms = text.translate(TERM_BYTES).split()
    return np.unique(np.fromiter(map(HASHES.__getitem__, terms), np.uint64, len(terms)), return_counts=True)


def corpus_figures(docs: DataFrame, wanted: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all terms, and the number of documents that hold each of ``wanted`` (sorted)."""
    shared = docs.sparkSession.sparkContext.broadcast(wanted)  # the terms of one block of queries

    def count(batches):
        terms, held, all_, holding = shared.value, 0, 0, np.zeros(len(shared.value), np.int64)
        for batch in batches:
            for text in batch.column("text"):
                found, times = counted(text.as_py())
                held += len(found) > 0
                all_ += int(times.sum())
                holding[np.isin(terms, found, assume_unique=True)] += 1
        at = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays([pa.array([-2, -1, *at.tolist()], pa.int64()), pa.array([held, all_, *holding[at].tolist()], pa.int64())], ["term", "n"])

    sums = {r["term"]: r["n"] for r in docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()}
    return sums.get(-2, 0), sums.get(-1, 0), np.array([sums.get(i, 0) for i in range(len(wanted))], np.int64)


def impacts(times: np.ndarray, documents: int, all_terms: int) -> np.ndarray:
    """The impact of every term of one document that holds it ``times``."""
    m = 100 - 75 + 75 * int(times.sum()) * documents // all_terms
    return TIMES_TF * times // (1000 * times + 8 * m)


class Sketches:
    """The documents of one batch: their terms' impacts, and the folded maxima."""

    def __init__(self, texts: list[bytes], documents: int, all_terms: int, coordinates: int = COORDINATES):
        self.terms, self.impacts = [], []
        self.folded = np.zeros((coordinates, len(texts)))
        for i, text in enumerate(texts):
            terms, times = counted(text)
            values = impacts(times, documents, all_terms) if len(terms) else times
            order = np.argsort(values, kind="stable")  # of the terms at one coordinate, the greatest is written last
            self.folded[(terms[order] % np.uint64(coordinates)).astype(np.int64), i] = values[order]
            self.terms.append(terms)
            self.impacts.append(values)

    def bounds(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """No document scores higher; sums stay below 2**53 and are exact."""
        return weights.astype(float) @ self.folded[(terms % np.uint64(len(self.folded))).astype(np.int64)]

    def score(self, i: int, terms: np.ndarray, weights: np.ndarray) -> int:
        held = self.terms[i]
        at = np.minimum(np.searchsorted(held, terms), len(held) - 1)
        return int((weights * self.impacts[i][at])[held[at] == terms].sum())


def search_block(docs: DataFrame, items: list[tuple], best: int) -> DataFrame:
    """The best documents of each (item_id, text), before they are ranked."""
    spark = docs.sparkSession
    asked = [Counter(map(HASHES.__getitem__, (text or "").encode().translate(TERM_BYTES).split())) for _, text in items]
    wanted = np.array(sorted(set().union(*asked)), np.uint64)
    documents, all_terms, holding = corpus_figures(docs, wanted)
    weight = {t: math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for t, n in zip(wanted.tolist(), holding.tolist()) if n}
    queries = []
    for terms in asked:
        known = sorted(t for t in terms if weight.get(t))
        queries.append((np.array(known, np.uint64), np.array([weight[t] * terms[t] for t in known], np.int64)))
    shared = spark.sparkContext.broadcast(queries)

    def run(batches):
        found: list[list[tuple]] = [[] for _ in shared.value]  # (score, -doc_id), the best first
        for batch in batches:
            keys, at = batch.column("doc_id").to_pylist(), 0
            for part in chunks(batch.column("text").to_pylist()):
                sketches, ids = Sketches(part, documents, all_terms), keys[at : at + len(part)]
                at += len(part)
                for (terms, weights), top in zip(shared.value, found):
                    if not len(terms):
                        continue
                    bounds = sketches.bounds(terms, weights)
                    least = top[-1][0] if len(top) == best else 1
                    open_ = np.flatnonzero(bounds >= least)
                    for i in open_[np.argsort(-bounds[open_], kind="stable")].tolist():
                        if len(top) == best and bounds[i] < top[-1][0]:
                            break
                        score = sketches.score(i, terms, weights)
                        if score > 0 and (len(top) < best or (score, -ids[i]) > top[-1]):
                            top.append((score, -ids[i]))
                            top.sort(reverse=True)
                            del top[best:]
        rows = [(q, -key, score) for q, top in enumerate(found) for score, key in top]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.int64()) for i in range(3)], ["query", "doc_id", "score"])

    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    top = docs.mapInArrow(run, "query long, doc_id long, score long").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    names = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(items)], "query long, item_id long")
    return top.join(names, "query").select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, queries: DataFrame, best: int = BEST, at_once: int = QUERIES_AT_ONCE) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the ``best`` documents for every row of ``queries``."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))
    rows = queries.select(F.col("item_id").cast("long"), "text").toLocalIterator()
    found = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    while block := [tuple(r) for r in islice(rows, at_once)]:
        found = found.unionByName(search_block(docs, block, best))
    return found


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents of the corpus that come closest to each benchmark item."""
    return search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
