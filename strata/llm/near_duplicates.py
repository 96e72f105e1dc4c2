"""Near-duplicate documents by an inverted join over signature coordinates.

A document is the set of its five-word shingles.  Each of the signature's
coordinates condenses a few MinHash values, so two documents agree on it with
the probability J**ROWS of their similarity J.  Every document is posted under
each pair of coordinate and value; documents that meet under at least
``LEAST_COLLISIONS`` of them are compared on their full sets.  Agreement on that
many coordinates needs one among all but ``LEAST_COLLISIONS - 1`` of them, so the
last coordinates are only counted for documents that met before.

A group of copies of any size stays linear: equal sets are one node from the
start; then every posting list links its members to one member, chosen anew for
each list, instead of to each other; and after these links are confirmed and
joined into components, only documents of different components still meet.  Each
brings which of ``64 * PARITY_WORDS`` classes of shingles it holds an odd number of:
two sets differ in at least as many shingles as these parities differ in bits, so
near misses within a family of similar texts never become pairs.

Defined cases: documents without words have an empty set and link with nothing;
a text of fewer words than a shingle is one shingle; repeated document ids are
one document of each distinct text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.components import components
from strata.llm.remembered import remembered
from strata.llm.tables import read_table, stored, texts
from strata.session import ensure_checkpoint_dir

WORDS, LEAST_PERCENT = 5, 75
COORDINATES, ROWS, LEAST_COLLISIONS = 40, 3, 4
MIX = np.uint64(0x9E3779B97F4A7C15)
MULTIPLIERS = np.random.default_rng(11).integers(1, 2**63, COORDINATES * ROWS, np.uint64) * np.uint64(2) + np.uint64(1)
PARITY_WORDS = 16
KNOWN_WORDS = 250_000
MOST_BROADCAST = 4_000_000  # ids of 8 bytes


class WordHashes(dict):
    """64-bit hashes of words, worked out once per word; starts again when full."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def shingles(text: str, words: int = WORDS) -> np.ndarray:
    """The sorted distinct hashes of the text's shingles."""
    split = text.encode().lower().split()  # of bytes: only A-Z is lowered, only ASCII blanks divide
    if not split:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(remembered(WordHashes).__getitem__, split), np.uint64, len(split))
    width = min(words, len(split))
    count = len(split) - width + 1
    out = np.full(count, width, np.uint64)
    for i in range(width):
        out = (out ^ (out >> np.uint64(29))) * MIX + hashes[i : i + count]
    out = (out ^ (out >> np.uint64(32))) * MIX
    return np.unique(out ^ (out >> np.uint64(29)))


def signature(shingled: np.ndarray) -> np.ndarray:
    """One 64-bit value per coordinate, each from the minima of ROWS hash functions."""
    least = np.array([(shingled * m).min() for m in MULTIPLIERS], np.uint64).reshape(COORDINATES, ROWS)
    out = np.zeros(COORDINATES, np.uint64)
    for i in range(ROWS):
        out = (out ^ (out >> np.uint64(31))) * MIX + (least[:, i] >> np.uint64(7))
    return out


def parity(shingled: np.ndarray) -> np.ndarray:
    """One bit per class of shingles: whether the set holds an odd number of them."""
    held = np.bincount((shingled % np.uint64(64 * PARITY_WORDS)).astype(np.int64), minlength=64 * PARITY_WORDS)
    return np.packbits(held.astype(np.uint8) & 1).view(np.int64)


def sketch(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, a 128-bit ``set_id`` of the whole set, its ``signature`` and ``parity``."""

    def run(batches):
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                found = shingles(text.as_py())
                rows.append((len(found), xxhash.xxh3_128_digest(found.tobytes()), signature(found).view(np.int64) if len(found) else None, parity(found)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64()))))],
                ["doc_id", "n_shingles", "set_id", "signature", "parity"])

    return texts(docs).mapInArrow(run, "doc_id long, n_shingles long, set_id binary, signature array<long>, parity array<long>")


def texts_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of the documents in ``ids`` (doc_id), found without moving the
    other texts while the ids are few enough to broadcast."""
    ids = stored(ids.distinct(), "wanted-documents")
    return texts(docs).join(F.broadcast(ids) if ids.count() <= MOST_BROADCAST else ids, "doc_id", "left_semi")


def confirm(pairs: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets share at least ``percent`` of their union."""
    pairs = stored(pairs, "document-pairs")
    held = texts_of(docs, pairs.selectExpr("explode(array(a, b)) AS doc_id"))

    def run(batches):
        last, first = None, None
        for batch in batches:
            kept = []
            for a, left, right in zip(batch.column("a").to_pylist(), batch.column("text_a"), batch.column("text_b")):
                if a != last:
                    last, first = a, shingles(left.as_py())
                other = shingles(right.as_py())
                shared = len(np.intersect1d(first, other, assume_unique=True))
                kept.append(100 * shared >= percent * (len(first) + len(other) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    return (
        pairs.join(held.selectExpr("doc_id AS b", "text AS text_b"), "b").join(held.selectExpr("doc_id AS a", "text AS text_a"), "a")
        .select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long")
    )


def candidates(posted: DataFrame) -> DataFrame:
    """Pairs of each document with the member that speaks for a posting list, where they meet often enough."""
    spokesman = posted.groupBy("coordinate", "value").agg(
        F.min(F.struct(F.xxhash64("doc_id", "coordinate"), "doc_id")).getField("doc_id").alias("a"), F.count("*").alias("n")).where("n > 1").drop("n")
    return posted.join(spokesman, ["coordinate", "value"]).where("a <> doc_id").selectExpr("least(a, doc_id) AS a", "greatest(a, doc_id) AS b").distinct()


def shared_abroad(docs: DataFrame, members: DataFrame) -> DataFrame:
    """``doc_id``, its set's ``size``, and how many of its shingles some document of
    another component holds too, all among ``members`` (doc_id, component)."""

    def run(batches):
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                part = batch.slice(i, 500)
                found = [shingles(t.as_py()) for t in part.column("text")]
                of = np.repeat(np.arange(len(found)), [len(f) for f in found])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(of)), part.column("component").take(pa.array(of)), pa.array(np.concatenate(found).view(np.int64))],
                    ["doc_id", "component", "shingle"])

    held = stored(texts_of(docs, members.select("doc_id")).join(members, "doc_id").mapInArrow(run, "doc_id long, component long, shingle long"), "open-shingles")
    abroad = held.groupBy("shingle").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y").select("shingle", F.lit(1).alias("abroad"))
    return held.join(abroad, "shingle", "left").groupBy("doc_id").agg(F.count("*").alias("size"), F.count("abroad").alias("shared"))


def link(docs: DataFrame, percent: int = LEAST_PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document."""
    ensure_checkpoint_dir(docs.sparkSession)
    sketched = sketch(docs).checkpoint()
    # equal sets are one node, named after their smallest id
    nodes = sketched.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("node"), F.first(F.struct("signature", "parity")).alias("told"))
    nodes = nodes.groupBy("node").agg(F.first("told").alias("told")).select("node", "told.*")
    posted = nodes.select(F.col("node").alias("doc_id"), F.posexplode("signature").alias("coordinate", "value"))
    near = confirm(candidates(posted), docs, percent).checkpoint()
    classes = components(near)

    # documents of different components that still share lists
    labelled = posted.join(classes.withColumnRenamed("id", "doc_id"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    mixed = labelled.groupBy("coordinate", "value").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y").select("coordinate", "value")
    open_lists = labelled.join(mixed, ["coordinate", "value"])
    often = open_lists.groupBy("doc_id", "component").count().where(F.col("count") >= LEAST_COLLISIONS).select("doc_id", "component")
    able = shared_abroad(docs, stored(often, "open-documents")).where(100 * F.col("shared") >= percent * F.col("size"))
    words = [f"w{i}" for i in range(PARITY_WORDS)]
    able = able.join(nodes.select(F.col("node").alias("doc_id"), *(F.col("parity")[i].alias(w) for i, w in enumerate(words))), "doc_id")
    open_lists = stored(open_lists.join(able, "doc_id"), "open-lists")
    other = open_lists.selectExpr("coordinate", "value", "doc_id AS b", "component AS component_b", "size AS size_b", "shared AS shared_b", *(f"{w} AS {w}_b" for w in words))
    differing = " + ".join(f"bit_count({w} ^ {w}_b)" for w in words)
    met = (
        open_lists.withColumnRenamed("doc_id", "a").join(other, ["coordinate", "value"])
        .where("a < b AND component <> component_b")
        .where(f"{100 + percent} * least(shared, shared_b) >= {percent} * (size + size_b)")  # what they can share at most
        .where(f"{100 + percent} * ({differing}) <= {100 - percent} * (size + size_b)")  # what they differ in at least
        .groupBy("a", "b").count().where(F.col("count") >= LEAST_COLLISIONS).select("a", "b")
    )
    rest = confirm(met.join(near, ["a", "b"], "left_anti"), docs, percent).checkpoint()
    if not rest.isEmpty():
        classes = components(near.unionByName(rest))
    sets = sketched.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("node"))
    return (
        sketched.select("doc_id", "n_shingles", "set_id").join(sets, "set_id", "left")
        .join(classes.withColumnRenamed("id", "node"), "node", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "node", "doc_id").alias("component_id"))
    )


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of every document, and whether it is the one to keep."""
    return link(read_table(spark, tables_dir, "documents")).withColumn("kept", F.expr("doc_id = component_id"))
