"""Repeated lines across documents, equal or within a few edits of each other.

Two lines within ``edits`` edits share at least one of ``edits + 1`` segments of
the shorter one, at nearly the same place.  Every distinct line is therefore
posted under its own segments, and looked up under those of its parts that could
be a segment of an equally long or slightly shorter line.  Lines that meet are
verified by an edit distance that keeps one machine word per number of edits,
for a band around the diagonal.  Lines that are near none of the earliest they meet
are compared with all others inside the join, so only near ones become pairs.  Edits
are counted in UTF-8 bytes.

Of equal or nearly equal lines, the first by document id and line number stays.
A document of which more than ``MOST_SHARE`` is repeated lines, most of them from
one and the same earlier document, is a copy of that document rather than a holder
of boilerplate; it keeps its lines, for whole copies are better judged as documents.

Lines shorter than ``LEAST_BYTES`` are compared for equality only, and go if they
occur in several documents: a short line repeated within one text, such as a
refrain, belongs to it.

Defined cases: short lines of white space only separate paragraphs and stay; null
and empty texts have no line to remove; a document id that occurs twice counts as
one document.
"""

from __future__ import annotations

from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.rolling import PartHashes, mixed
from strata.llm.tables import read_table, stored, texts
from strata.llm.word_cache import chunks

EDITS, LEAST_BYTES, MOST_SHARE = 3, 40, 0.5
MOST_BROADCAST = 2_000_000  # places of lines, of 20 bytes


class Lines:
    """The lines of at least ``least`` bytes in a list of texts."""

    def __init__(self, batch: list[str], least: int):
        raw = "\n".join(batch).encode()
        self.data = np.frombuffer(raw, np.uint8)
        ends = np.append(np.flatnonzero(self.data == 10), len(raw))
        starts = np.append(0, ends[:-1] + 1)
        per_text = np.array([t.count("\n") + 1 for t in batch])
        text = np.repeat(np.arange(len(batch)), per_text)
        number = np.arange(len(starts)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
        long = ends - starts >= least
        self.start, self.size, self.text, self.number = starts[long], (ends - starts)[long], text[long], number[long]
        self.hashes = PartHashes(self.data)
        self.line = self.hashes.of(self.start, self.size)

    def blank(self) -> np.ndarray:
        """Per line, whether it holds only white space and control characters."""
        ink = np.append(0, np.cumsum(self.data > 32))
        return ink[self.start + self.size] == ink[self.start]

    def pair_parity(self) -> np.ndarray:
        """Per line, which of 64 classes of adjacent bytes occur an odd number of times.
        One edit changes at most four of them."""
        if not len(self.start):
            return np.empty(0, np.uint64)
        pairs = self.data[:-1].astype(np.uint64) * np.uint64(257) + self.data[1:]
        bits = np.append(np.uint64(1) << (mixed(pairs) >> np.uint64(58)), np.uint64(0))
        bits[self.start + self.size - 1] = 0
        bounds = np.stack([self.start, self.start + self.size - 1], 1).ravel()
        return np.bitwise_xor.reduceat(bits, bounds)[::2]

    def byte_parity(self) -> np.ndarray:
        """Per line, which of 64 classes of bytes occur an odd number of times.
        One edit changes at most two of them."""
        if not len(self.start):
            return np.empty(0, np.uint64)
        bits = np.append(np.uint64(1) << (self.data & 63).astype(np.uint64), np.uint64(0))
        return np.bitwise_xor.reduceat(bits, np.stack([self.start, self.start + self.size], 1).ravel())[::2]


def segments(size: np.ndarray, count: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Start and length of each of ``count`` segments of lines of these sizes."""
    short, longer = size // count, size % count
    out, start = [], np.zeros_like(size)
    for i in range(count):
        length = short + (i >= count - longer)
        out.append((start, length))
        start = start + length
    return out


def span(size: np.ndarray) -> np.ndarray:
    """How much of a line is cut into segments.  Lines of similar size share a span,
    so a line is looked up under one or two spans instead of every shorter size."""
    return np.where(size < 32, size, size - size % 16)


def postings(lines: Lines, edits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row of the line, key, own) of every posting; ``own``: under the line's own segments.

    Some segment i is free of edits and has exactly i edits before it, hence at most
    ``edits - i`` after it; this bounds how far it can be shifted in the longer line.
    """
    rows, keys, own = [], [], []
    for shorter in range(edits + 1):
        cut = span(lines.size - shorter)
        new = (cut != span(lines.size - shorter + 1)) | (shorter == 0)
        for i, (start, length) in enumerate(segments(cut, edits + 1)):
            for shift in range(-min(i, edits - i), i + 1):
                at = start + shift
                fits = np.flatnonzero(new & (at >= 0) & (at + length <= lines.size) & (length > 0))
                part = lines.hashes.of(lines.start[fits] + at[fits], length[fits])
                rows.append(fits)
                keys.append(mixed(part + (cut[fits] * (edits + 1) + i).astype(np.uint64) * np.uint64(0x2545F4914F6CDD1D)))
                own.append(np.full(len(fits), shorter == 0 and shift == 0))
    return np.concatenate(rows), np.concatenate(keys), np.concatenate(own)


@lru_cache(maxsize=1024)
def occurrences(line: bytes) -> dict[int, int]:
    """Per byte value, a number with one bit for each place where the line holds it."""
    held: dict[int, int] = {}
    for i, byte in enumerate(line):
        held[byte] = held.get(byte, 0) | 1 << i
    return held


def equal_start(a: bytes, b: bytes) -> int:
    """How many bytes a and b have in common before they first differ."""
    n = min(len(a), len(b))
    return n - ((int.from_bytes(a[:n]) ^ int.from_bytes(b[:n])).bit_length() + 7) // 8


def within(a: bytes, b: bytes, edits: int) -> bool:
    """Whether ``edits`` edits turn a into b.

    Bit t of the d-th word says that b[:j] becomes a[:j + t - edits] with d edits.
    An equal start needs no edits, so the words begin behind it.
    """
    if abs(len(a) - len(b)) > edits:
        return False
    band = (1 << (2 * edits + 1)) - 1

    def deleted(words: list[int]) -> list[int]:
        for d in range(1, edits + 1):
            words[d] |= words[d - 1] << 1 & band
        return words

    state, held, start = deleted([1 << edits] + [0] * edits), occurrences(a), equal_start(a, b)
    for j, byte in enumerate(b[start:], start):
        same = held.get(byte, 0) << edits >> j & band
        state = deleted([state[0] & same] + [state[d] & same | state[d - 1] | state[d - 1] >> 1 for d in range(1, edits + 1)])
        if not any(state):
            return False
    return any(words >> (len(a) - len(b) + edits) & 1 for words in state)


def per_chunk(docs: DataFrame, make, schema: str) -> DataFrame:
    """Runs ``make(ids, texts)``, which returns columns, on documents a few megabytes at a time."""
    def run(batches):
        for batch in batches:
            keys, at = batch.column("doc_id").to_numpy(), 0
            for part in chunks(batch.column("text").to_pylist(), 1_000_000):
                columns = make(keys[at : at + len(part)], part)
                yield pa.RecordBatch.from_pydict({k: pa.array(v) for k, v in columns.items()})
                at += len(part)

    return texts(docs).mapInArrow(run, schema)


def spelled(docs: DataFrame, lines: DataFrame, firsts: DataFrame) -> DataFrame:
    """``line`` and ``bytes`` of the lines in ``lines`` (line), found without moving the
    texts while the lines are few enough to broadcast."""
    places = stored(lines.distinct().join(firsts, "line").select("line", "first.doc_id", "first.number"), "line-places")
    held = texts(docs).join(F.broadcast(places) if places.count() <= MOST_BROADCAST else places, "doc_id")
    return stored(held.selectExpr("line", r"CAST(get(split(text, '\n'), number) AS BINARY) AS bytes"), "line-texts").dropDuplicates(["line"])


def close_pairs(docs: DataFrame, pairs: DataFrame, firsts: DataFrame, edits: int) -> DataFrame:
    """The pairs (a, b) of lines that are within ``edits`` edits of each other."""
    words = spelled(docs, pairs.selectExpr("explode(array(a, b)) AS line"), firsts)

    def verify(batches):
        for batch in batches:
            close = [within(a, b, edits) for a, b in zip(batch.column("bytes_a").to_pylist(), batch.column("bytes_b").to_pylist())]
            yield batch.select(["a", "b"]).filter(pa.array(close, pa.bool_()))

    full = pairs.join(words.selectExpr("line AS a", "bytes AS bytes_a"), "a").join(words.selectExpr("line AS b", "bytes AS bytes_b"), "b")
    return full.select("a", "b", "bytes_a", "bytes_b").mapInArrow(verify, "a long, b long")


def near_lines(docs: DataFrame, firsts: DataFrame, edits: int, least: int) -> DataFrame:
    """Pairs (a, b) in which line b is within ``edits`` edits of the earlier line a: at least
    one for every line that has such an earlier one.

    A line only needs one.  Each is compared with the earliest line it meets under a key;
    only lines that are near none of these are compared with all earlier ones, so a
    family of similar lines costs its size and not the square of it.
    """

    def post(keys: np.ndarray, part: list[str]) -> dict:
        lines = Lines(part, least)
        rows, key, own = postings(lines, edits)
        once = np.zeros(len(lines.line), bool)
        once[np.unique(lines.line, return_index=True)[1]] = True
        rows, key, own = rows[once[rows]], key[once[rows]], own[once[rows]]
        return {"key": key.view(np.int64), "own": own, "line": lines.line[rows].view(np.int64)}

    posted = per_chunk(docs, post, "key long, own boolean, line long").repartition("key").distinct()  # dealt once, for the join as well
    # the count needs distinct postings, so that Spark deals them once for this and for the join
    shared = posted.groupBy("key").agg(F.bool_or("own").alias("owned"), F.min("line").alias("x"), F.max("line").alias("y"), F.count("*").alias("n"))
    shared = shared.where("n > 1 AND owned AND x < y").select("key")
    met = stored(posted.join(shared, "key"), "line-lists")
    told = ["first", "size", "parity", "letters"]
    met = stored(met.join(firsts.select("line", *told), "line"), "placed-lists")

    alike = f"first_a < first AND abs(size - size_a) <= {edits} AND bit_count(parity ^ parity_a) <= {4 * edits} AND bit_count(letters ^ letters_a) <= {2 * edits}"
    row = F.struct(F.col("first").alias("first_a"), F.col("line").alias("a"), *(F.col(c).alias(f"{c}_a") for c in told[1:]))
    heads = met.groupBy("key").agg(F.min(row).alias("any"), F.min(F.when(F.col("own"), row)).alias("owner"))
    # under one of the two lines' own segments: any line may meet an owner, an owner any line
    headed = met.join(heads, "key").selectExpr("line AS b", *told, "inline(array(IF(own, any, owner)))")
    first_pairs = stored(headed.where(alike).select("a", "b").distinct(), "line-pairs")
    found = stored(close_pairs(docs, first_pairs, firsts, edits), "near-lines")

    open_ = met.join(found.selectExpr("b AS line").distinct(), "line", "left_anti")
    earlier = met.selectExpr("key AS key_a", "own AS own_a", "line AS a", *(f"{c} AS {c}_a" for c in told))
    meet = f"key = key_a AND (own OR own_a) AND {alike}"
    asking = stored(open_.join(earlier, F.expr(meet), "left_semi"), "asking-lines")
    if asking.isEmpty():
        return found
    offered = stored(earlier.join(asking, F.expr(meet), "left_semi"), "offered-lines")
    words = spelled(docs, asking.select("line").unionByName(offered.selectExpr("a AS line")), firsts).selectExpr("line", "decode(bytes, 'ISO-8859-1') AS spelt")  # a character per byte
    more = asking.join(words, "line").join(
        offered.join(words.selectExpr("line AS a", "spelt AS spelt_a"), "a"), F.expr(f"{meet} AND levenshtein(spelt, spelt_a, {edits}) >= 0"))
    return found.unionByName(more.selectExpr("a", "line AS b").distinct())


def repeated_lines(docs: DataFrame, edits: int = EDITS, least: int = LEAST_BYTES) -> DataFrame:
    """``doc_id``, ``number`` (from 0) and ``size`` of every line that repeats an earlier one,
    and ``source``, the document where it, or else a nearly equal line, came earlier."""

    def place(keys: np.ndarray, part: list[str], parities: bool = False) -> dict:
        lines = Lines(part, 1)
        told = (lines.size >= least) | ~lines.blank()
        columns = {"line": lines.line[told].view(np.int64), "doc_id": keys[lines.text[told]], "number": lines.number[told].astype(np.int32), "size": lines.size[told]}
        return columns | ({"letters": lines.byte_parity()[told].view(np.int64), "parity": lines.pair_parity()[told].view(np.int64)} if parities else {})

    schema = "line long, doc_id long, number int, size long"
    places, told = per_chunk(docs, place, schema), per_chunk(docs, partial(place, parities=True), f"{schema}, letters long, parity long")
    met = told.groupBy("line").agg(F.min(F.struct("doc_id", "number")).alias("first"), F.max("doc_id").alias("last_doc"), *(F.max(c).alias(c) for c in ("size", "letters", "parity")), F.count("*").alias("n"))
    firsts = stored(met.selectExpr("line", "first", "size", "letters", "parity", f"n > 1 AND (size >= {least} OR last_doc > first.doc_id) AS again"), "first-lines")
    near = near_lines(docs, firsts, edits, least)
    late = near.join(firsts.selectExpr("line AS a", "first.doc_id AS near_doc"), "a").groupBy(F.col("b").alias("line")).agg(F.min("near_doc").alias("near_doc"))
    judged = firsts.join(late, "line", "left").where("again OR near_doc IS NOT NULL").select("line", "first", "near_doc")
    repeated = places.join(judged, "line").where("near_doc IS NOT NULL OR first < struct(doc_id, number)")
    return repeated.selectExpr("doc_id", "number", "size", "IF(first.doc_id < doc_id, first.doc_id, near_doc) AS source")


def mark(docs: DataFrame, most_share: float = MOST_SHARE, **rule) -> DataFrame:
    """Per document with repeated lines: their numbers, and whether they are to go."""
    by_source = repeated_lines(docs, **rule).groupBy("doc_id", "source").agg(F.collect_set("number").alias("numbers"), F.sum("size").alias("bytes"))
    lines = by_source.groupBy("doc_id").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("numbers")))).alias("repeated"), F.sum("bytes").alias("repeated_bytes"),
        F.max(F.expr("IF(source < doc_id, bytes, 0)")).alias("copied_bytes"),
    )
    sizes = texts(docs).select("doc_id", F.octet_length("text").alias("n_bytes"), F.size(F.split("text", "\n")).alias("n_lines"))
    return (
        sizes.join(lines, "doc_id", "left")
        .withColumn("repeated", F.coalesce("repeated", F.array().cast("array<int>"))).withColumn("repeated_bytes", F.coalesce("repeated_bytes", F.lit(0)))
        .withColumn("is_copy", (F.col("repeated_bytes") > most_share * F.col("n_bytes")) & (2 * F.coalesce("copied_bytes", F.lit(0)) > F.col("repeated_bytes"))).drop("copied_bytes")
    )


def drop_repeated(docs: DataFrame, **rule) -> DataFrame:
    """``docs`` without their repeated lines; other columns stay as they are."""
    going = stored(mark(docs, **rule).where("NOT is_copy AND size(repeated) > 0").selectExpr("doc_id AS __of_doc", "repeated AS __repeated").dropDuplicates(["__of_doc"]), "repeated-lines")
    kept = F.expr(r"array_join(filter(split(text, '\n'), (l, i) -> NOT array_contains(__repeated, i)), '\n')")
    joined = docs.join(going, F.col("doc_id") == F.col("__of_doc"), "left")
    return joined.withColumn("text", F.when(F.col("__repeated").isNull(), F.col("text")).otherwise(kept)).select(docs.columns)


def line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The repeated lines of every document."""
    return mark(read_table(spark, tables_dir, "documents"))
