"""Mixing sources to target weights, in blocks of equal numbers of words.

1. Every source has a target: its weight's share of the mixture, but no more than
   ``MOST_REPEATS`` times its own words.  What a source cannot supply is shared among
   the others by weight.
2. The mixture's blocks go to sources one by one, each to the highest quotient of
   target over 2 x blocks + 1 (Sainte-Lague), and a source's blocks to its shards in the
   same way, by their words.  So every shard gets a whole number of blocks.
3. A shard lays its documents in an order drawn from the seed and takes its blocks from
   the start, beginning anew when all are taken.  Only the last document is cut.

The same rows, weights and seed always give the same mixture, however they are
partitioned.  A source of any size is spread over shards of bounded size.

Defined cases: a missing source is one of its own, after all others; documents without
words take no part; repeated rows count each time; extra columns are kept.  One row
per source goes to the driver.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.tables import read_table, stored

BLOCK_WORDS, MOST_REPEATS = 16, 3
SHARD_ROWS, MOST_SHARDS = 2000, 4096
SEED = 7


def sized(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and ``size``, the number of words between ASCII blanks."""

    def count(batches):
        for batch in batches:
            sizes = [len(t.as_py().split()) if t.is_valid else 0 for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("source"), pa.array(sizes, pa.int64())], ["doc_id", "source", "size"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source", F.col("text").cast("binary").alias("text")).mapInArrow(
        count, "doc_id long, source string, size long")


def targets(sizes: list[int], weights: list[int], share: Fraction = Fraction(1), most_repeats: int = MOST_REPEATS) -> list[Fraction]:
    """What each source should supply to a mixture of ``share`` times all words."""
    out: list[Fraction] = [Fraction(0)] * len(sizes)
    left, open_ = share * sum(sizes), list(range(len(sizes)))
    while open_:
        each = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if each * weights[i] > most_repeats * sizes[i]]
        for i in full or open_:
            out[i] = Fraction(most_repeats * sizes[i]) if full else each * weights[i]
            left -= out[i]
        open_ = [i for i in open_ if i not in set(full)] if full else []
    return out


def apportion(shares: np.ndarray, seats: int) -> np.ndarray:
    """``seats`` given one by one to the highest quotient share / (2 x seats held + 1);
    of equal quotients, to the first.

    All but a few are known beforehand: rounding the exact shares down leaves less
    than one seat each, and nobody gets fewer.
    """
    held = np.zeros(len(shares), np.int64)
    if not sum(shares):
        return held
    low, high = 0.0, 2.0 * (seats + len(shares)) / float(sum(shares))
    for _ in range(100):  # the most seats per share at which rounded shares do not exceed the seats
        middle = (low + high) / 2
        if np.floor(shares * middle + 0.5).sum() <= seats:
            low, held = middle, np.floor(shares * middle + 0.5).astype(np.int64)
        else:
            high = middle
    for _ in range(seats - int(held.sum())):
        held[np.argmax(shares / (2 * held + 1))] += 1
    return held


def mix(docs: DataFrame, weigh: Callable[[list[str | None]], list[int]], share: Fraction = Fraction(1),
        most_repeats: int = MOST_REPEATS, block: int = BLOCK_WORDS, seed: int = SEED) -> DataFrame:
    """How many words the mixture takes of every document.

    ``weigh`` gives the weights of the sources, listed by code point and the missing one
    last; ``share`` is the mixture's size relative to the corpus.  Returns ``doc_id``,
    ``source``, ``size``, ``source_size``, ``target`` (the last two of its source) and
    ``taken``, which counts repeats.
    """
    rows = stored(sized(docs), "mixing-sizes")
    found = rows.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).collect()
    found.sort(key=lambda r: (r["source"] is None, r["source"]))
    wanted = targets([r["size"] for r in found], weigh([r["source"] for r in found]), share, most_repeats)
    blocks = apportion(np.array(wanted, float), round(sum(wanted) / block))
    sources = rows.sparkSession.createDataFrame(
        [(i, r["source"], r["size"], float(t), int(b), min(MOST_SHARDS, -(-r["rows"] // SHARD_ROWS)))
         for i, (r, t, b) in enumerate(zip(found, wanted, blocks))],
        "place int, name string, source_size long, target double, source_blocks long, shards long")
    dealt = rows.join(sources, rows["source"].eqNullSafe(sources["name"])).withColumn("shard", F.expr(f"pmod(xxhash64(doc_id, {seed}), shards)"))

    def quotas(shards: pd.DataFrame) -> pd.DataFrame:  # at most MOST_SHARDS rows
        shards = shards.sort_values("shard")
        given = apportion(shards["words"].to_numpy(float), int(shards["source_blocks"].iloc[0]))
        return shards.assign(budget=np.minimum(given * block, most_repeats * shards["words"]))[["place", "shard", "words", "budget"]]

    shards = (dealt.groupBy("place", "shard", "source_blocks").agg(F.sum("size").alias("words"))
              .groupBy("place").applyInPandas(quotas, "place int, shard long, words long, budget long"))
    drawn = Window.partitionBy("place", "shard").orderBy(F.expr(f"xxhash64(doc_id, {seed + 1})"), "doc_id", "size")
    return (
        dealt.join(shards, ["place", "shard"])
        .withColumn("start", F.sum("size").over(drawn.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
        .withColumn("rounds", F.expr("budget DIV greatest(words, 1)"))
        .withColumn("taken", F.expr("rounds * size + greatest(0, least(size, budget - rounds * words - start))"))
        .select("doc_id", "source", "size", "source_size", "target", "taken")
    )


def mixed_texts(docs: DataFrame, mixture: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of everything the mixture takes: a document's text as often as
    it is taken whole, then its first words.  ``doc_id`` must be unique."""

    def repeat(batches):
        for batch in batches:
            for key, text, size, taken in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "size", "taken"))):
                parts = [text] * (taken // size)
                if taken % size:
                    parts.append(b" ".join(text.split(maxsplit=taken % size)[: taken % size]))
                yield pa.RecordBatch.from_arrays([pa.array([key] * len(parts), pa.int64()), pa.array([p.decode() for p in parts])], ["doc_id", "text"])

    taken = mixture.where("taken > 0").select("doc_id", "size", "taken")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return texts.join(taken, "doc_id").mapInArrow(repeat, "doc_id long, text string")


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus mixed anew at its own size, with the sources' weights 1, 2 and 3 in turn."""
    mixture = mix(read_table(spark, tables_dir, "documents"), lambda sources: [i % 3 + 1 for i in range(len(sources))])
    return mixture.select("doc_id", "size", "source_size", "target", "taken")
