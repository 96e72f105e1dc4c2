"""How the sources of each language differ in their words.

Every source of a language is compared with each other source of it, and with the
language as a whole, over all terms that at least ``LEAST_DOCUMENTS`` of the
language's documents hold.

1. The first pass over the texts counts the documents of every term exactly; rare
   terms go.
2. The kept terms get numbers by minimal perfect hashes, built in shards on the
   cluster.  They are broadcast, at most ``KEYS_AT_ONCE`` terms at a time; a larger
   vocabulary takes further passes.
3. In the second pass, each task counts terms in dense arrays, one slot per term and
   source, and sends on only what it has counted.
4. Blocks of slots with the counts of all sources give the differences.

A share p is counted in billionths, 1 + floor(10^9 (count + 1) / (total + terms)); the
difference of p from q is floor((p - q)^2 / q).  Everything is integer arithmetic.

Defined cases: a missing text, language or source is the empty one; a language
without kept terms differs nowhere, and its pairs are all 0; equal values rank by the
item's bytes; repeated rows count each time; extra columns do not matter.  One row per
language and source goes to the driver.
"""

from __future__ import annotations

import pickle
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.perfect_hash import PerfectHash, hashes
from strata.llm.tables import read_table, stored
from strata.llm.word_cache import chunks

LEAST_DOCUMENTS, TOP_TERMS = 3, 200
KEYS_A_SHARD, KEYS_AT_ONCE = 100_000, 2_000_000
TERMS_HELD, SLOTS_HELD, BLOCK = 400_000, 32_000_000, 4096
BILLION = 1_000_000_000

#: Letters and every byte of a character beyond ASCII stay, A-Z in lower case; the rest divides terms.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def labelled(docs: DataFrame) -> DataFrame:
    return docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source")],
                       F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))


def kept_terms(docs: DataFrame, least: int = LEAST_DOCUMENTS) -> DataFrame:
    """``lang`` and ``term`` (its bytes) of all terms in at least ``least`` documents of the language."""

    def count(batches):
        held: dict[str, Counter] = defaultdict(Counter)

        def rows():
            for lang, counts in held.items():
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(counts), pa.string()), pa.array(list(counts), pa.binary()), pa.array(counts.values(), pa.int64())], ["lang", "term", "n"])
            held.clear()

        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
                held[lang].update(set(text.as_py().translate(TERM_BYTES).split()))
                if sum(map(len, held.values())) > TERMS_HELD:
                    yield from rows()
        yield from rows()

    counts = docs.select("lang", "text").mapInArrow(count, "lang string, term binary, n long")
    return counts.groupBy("lang", "term").agg(F.sum("n").alias("n")).where(F.col("n") >= least).select("lang", "term")


def hash_shards(terms: DataFrame, shards: dict[str, int]) -> DataFrame:
    """A perfect hash for each shard of a language's terms, built where the shard lies."""

    def build(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"lang": [key[0]], "shard": [key[1]], "keys": [len(rows)], "hash": [pickle.dumps(PerfectHash(rows["term"].tolist()))]})

    numbers = terms.sparkSession.createDataFrame(list(shards.items()), "lang string, shards long")
    dealt = terms.join(numbers, "lang").withColumn("shard", F.expr("pmod(xxhash64(term), shards)"))
    return dealt.groupBy("lang", "shard").applyInPandas(build, "lang string, shard long, keys long, hash binary")


class Slots:
    """The perfect hashes of one pass: slot numbers of a language's terms, and back."""

    def __init__(self, rows: list, shards: dict[str, int]):
        self.shards, self.hashes, self.first, self.size = shards, {}, {}, defaultdict(int)
        for row in sorted(rows, key=lambda r: (r["lang"], r["shard"])):
            at = row["lang"], row["shard"]
            self.hashes[at], self.first[at] = pickle.loads(row["hash"]), self.size[row["lang"]]
            self.size[row["lang"]] += row["keys"]

    def of(self, lang: str, words: list[bytes]) -> np.ndarray:
        values, found = hashes(words), np.full(len(words), -1, np.int64)
        shard = values.view(np.int64) % self.shards[lang]  # as Spark's pmod
        for n in np.unique(shard).tolist():
            if (lang, n) in self.hashes:
                at = np.flatnonzero(shard == n)
                numbers = self.hashes[lang, n].numbers([words[i] for i in at.tolist()], values[at])
                found[at] = np.where(numbers < 0, -1, numbers + self.first[lang, n])
        return found

    def terms(self, lang: str, first: int, last: int) -> list[bytes]:
        """The terms of the slots from ``first`` to before ``last``."""
        out = []
        for at in sorted(k for k in self.first if k[0] == lang):
            start = self.first[at]
            if start < last and start + len(self.hashes[at]) > first:
                out += self.hashes[at].keys[max(0, first - start) : last - start].to_pylist()
        return out


def count_slots(docs: DataFrame, slots) -> DataFrame:
    """``lang``, ``source``, ``slot`` and ``n`` of all terms that the broadcast ``slots`` number."""

    def count(batches):
        known, held = slots.value, {}

        def rows():
            for (lang, source), counts in held.items():
                at = np.flatnonzero(counts)
                for i in range(0, len(at), 100_000):
                    part = at[i : i + 100_000]
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(part)), pa.array([source] * len(part)), pa.array(part.astype(np.int32)), pa.array(counts[part].astype(np.int64))], ["lang", "source", "slot", "n"])
            held.clear()

        for batch in batches:
            labels, at = list(zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist())), 0
            for part in chunks(batch.column("text").to_pylist()):
                counted: dict[tuple, Counter] = defaultdict(Counter)
                for label, text in zip(labels[at : at + len(part)], part):
                    counted[label].update(text.translate(TERM_BYTES).split())
                at += len(part)
                for lang in {label[0] for label in counted if known.size[label[0]]}:
                    groups = [(label, c) for label, c in counted.items() if label[0] == lang]
                    found = known.of(lang, [w for _, c in groups for w in c])
                    first = 0
                    for label, c in groups:
                        number, n = found[first : first + len(c)], np.fromiter(c.values(), np.int32, len(c))
                        first += len(c)
                        if label not in held:
                            if sum(map(len, held.values())) + known.size[lang] > SLOTS_HELD:
                                yield from rows()
                            held[label] = np.zeros(known.size[lang], np.int32)
                        held[label][number[number >= 0]] += n[number >= 0]
        yield from rows()

    return docs.mapInArrow(count, "lang string, source string, slot int, n long").groupBy("lang", "source", "slot").agg(F.sum("n").alias("n"))


def billionths(count: np.ndarray, total: int) -> np.ndarray:
    """1 + floor(10^9 count / total), in steps that 64 bits can hold."""
    whole, rest = np.divmod(count, total)
    for _ in range(3):
        more, rest = np.divmod(rest * 1000, total)
        whole = whole * 1000 + more
    return whole + 1


def difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // q


def compare_blocks(counts: DataFrame, slots, totals: dict[str, dict[str, int]], kept: dict[str, int], top: int) -> DataFrame:
    """Sums of differences per pair of sources, and each source's ``top`` terms, of every block of slots."""

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        lang, first = key[0], key[1] * BLOCK
        sources, names = totals[lang], list(totals[lang])
        terms = slots.value.terms(lang, first, first + BLOCK)
        held = np.zeros((len(names), len(terms)), np.int64)
        place = {s: i for i, s in enumerate(names)}
        held[rows["source"].map(place).to_numpy(), rows["slot"].to_numpy() - first] = rows["n"].to_numpy()
        share = np.stack([billionths(h + 1, sources[s] + kept[lang]) for s, h in zip(names, held)])
        whole = billionths(held.sum(axis=0) + 1, sum(sources.values()) + kept[lang])
        out = []
        for i, source in enumerate(names):
            sums = difference(share[i], share).sum(axis=1)
            out += [(lang, source, "pair", other, int(v)) for other, v in zip(names, sums) if other != source]
            above = np.flatnonzero((held[i] > 0) & (share[i] > whole))
            value = difference(share[i][above], whole[above])
            best = sorted(zip((-value).tolist(), (terms[j] for j in above)))[:top]
            out += [(lang, source, "term", term.decode(), -v) for v, term in best]
        return pd.DataFrame(out, columns=["lang", "source", "part", "item", "value"])

    blocks = counts.withColumn("block", F.expr(f"slot DIV {BLOCK}"))
    return blocks.groupBy("lang", "block").applyInPandas(compare, "lang string, source string, part string, item string, value long")


def audit(docs: DataFrame, least: int = LEAST_DOCUMENTS, top: int = TOP_TERMS, keys_at_once: int = KEYS_AT_ONCE) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.

    Part 'pair' holds the source's difference from each other source of its language,
    part 'term' the ``top`` terms that it uses more than the language as a whole.
    """
    spark, docs = docs.sparkSession, labelled(docs)
    terms = stored(kept_terms(docs, least), "audit-terms")
    kept = {r["lang"]: r["count"] for r in terms.groupBy("lang").count().collect()}
    shards = {lang: -(-n // KEYS_A_SHARD) for lang, n in kept.items()}
    groups = stored(docs.select("lang", "source").distinct(), "audit-groups")
    totals: dict[str, dict[str, int]] = defaultdict(dict)
    for row in groups.orderBy("lang", "source").collect():
        totals[row["lang"]][row["source"]] = 0
        kept.setdefault(row["lang"], 0)

    hashed, passes = stored(hash_shards(terms, shards), "audit-hashes"), [[]]
    for row in hashed.select("lang", "shard", "keys").orderBy("lang", "shard").collect():
        if passes[-1] and sum(r["keys"] for r in passes[-1]) + row["keys"] > keys_at_once:
            passes.append([])
        passes[-1].append(row)
    counted = []
    for some in filter(None, passes):
        wanted = spark.createDataFrame([(r["lang"], r["shard"]) for r in some], "lang string, shard long")
        slots = spark.sparkContext.broadcast(Slots(hashed.join(wanted, ["lang", "shard"]).collect(), shards))  # at most keys_at_once terms
        counts = stored(count_slots(docs, slots), "audit-counts")
        for row in counts.groupBy("lang", "source").agg(F.sum("n").alias("n")).collect():
            totals[row["lang"]][row["source"]] += row["n"]
        counted.append((counts, slots))

    pairs = groups.join(groups.withColumnRenamed("source", "item"), "lang").where("source <> item")
    found = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", F.lit(0).cast("long").alias("value"))
    for counts, slots in counted:
        found = found.unionByName(compare_blocks(counts, slots, dict(totals), kept, top))
    summed = found.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return summed.withColumn("rank", F.row_number().over(order)).where((F.col("part") == "pair") | (F.col("rank") <= top))


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the sources of the corpus differ, per language."""
    return audit(read_table(spark, tables_dir, "documents"))
