"""Long passages that occur more than once in the corpus, to the byte.

A byte goes when a string of ``LENGTH`` bytes that covers it starts at a second
place anywhere.  Comparing all such strings would multiply the corpus, so they
are told apart in three steps, none of which can lose a repeat:

1. Within every ``LENGTH`` bytes, the part of half that length with the least
   hash is the anchor.  Equal strings have equal anchors at equal distances, so
   strings whose anchor occurs once are unique.
2. Neighbouring strings with one anchor form a run.  Where the text under a whole
   run occurs again around the same anchor, all its strings are repeats.  This
   settles copies of any number with one row per task and text.
3. What is left are the edges of repeated passages.  One run of each text around
   a shared anchor is taken apart, and its strings are counted one by one.

Defined cases: a null text is the empty one; texts shorter than ``LENGTH`` lose
nothing; repeated rows count as repeats of each other.  Different texts need different
document ids.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.rolling import PartHashes, mixed
from strata.llm.tables import read_table, stored, texts

LENGTH = 200


def least_places(values: np.ndarray, width: int) -> np.ndarray:
    """The place of the first least value in every ``width`` neighbouring ones."""
    count = len(values) - width + 1
    low_bits = np.uint64((1 << 32) - 1)
    # the hash's upper half with the place below it, so that minima carry their places
    keyed = (values & ~low_bits) | np.arange(len(values), dtype=np.uint64)
    blocks = -(-len(values) // width)
    padded = np.full(blocks * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = keyed
    padded = padded.reshape(blocks, width)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return (np.minimum(behind[:count], ahead[width - 1 : width - 1 + count]) & low_bits).astype(np.int64)


def runs(data: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """Anchor hash, hash of the text under the run, first start and number of starts of every run."""
    if len(data) < length:
        return {"anchor": np.empty(0, np.int64), "around": np.empty(0, np.int64), "start": np.empty(0, np.int64), "starts": np.empty(0, np.int64)}
    part = length // 2
    hashes = PartHashes(data)
    grams = hashes.of(np.arange(len(data) - part + 1), part)
    place = least_places(grams, length - part + 1)
    first = np.append(0, np.flatnonzero(np.diff(place)) + 1)
    starts = np.diff(np.append(first, len(place)))
    anchor = place[first]
    around = mixed(hashes.of(first, starts + length - 1) + ((anchor - first) * 4096 + starts).astype(np.uint64) * np.uint64(0x2545F4914F6CDD1D))
    return {"anchor": grams[anchor].view(np.int64), "around": around.view(np.int64), "start": first, "starts": starts}


def all_runs(docs: DataFrame, length: int) -> DataFrame:
    def run(batches):
        for batch in batches:
            found = [runs(np.frombuffer(t.as_py().encode(), np.uint8), length) for t in batch.column("text")]
            for i in range(0, len(found), 500):
                some = found[i : i + 500]
                keys = np.repeat(batch.column("doc_id").to_numpy()[i : i + 500], [len(f["start"]) for f in some])
                yield pa.RecordBatch.from_pydict({"doc_id": pa.array(keys)} | {k: pa.array(np.concatenate([f[k] for f in some])) for k in ("anchor", "around")} | {k: pa.array(np.concatenate([f[k] for f in some]).astype(np.int32)) for k in ("start", "starts")})

    return texts(docs).mapInArrow(run, "doc_id long, anchor long, around long, start int, starts int")


def repeated_starts(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id``, ``start`` and ``starts``: places in a row at which repeated strings start."""
    found = all_runs(docs, length)
    kinds = found.groupBy("anchor", "around").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "start")).alias("first"))
    # anchors that occur once are dropped while their rows are still small
    shared = kinds.groupBy("anchor").agg(F.sum("n").alias("places"), F.count("*").alias("kinds")).where("places > 1")
    judged = stored(kinds.join(shared, "anchor").selectExpr("anchor", "around", "n > 1 AS whole", "IF(kinds > 1, first, NULL) AS first"), "passage-anchors")
    runs_ = stored(found.join(judged, ["anchor", "around"]).selectExpr("doc_id", "start", "starts", "whole", "coalesce(first = struct(doc_id, start), false) AS apart"), "passage-runs")

    def take_apart(batches):
        for batch in batches:
            for key, text, places in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), batch.column("places").to_pylist()):
                start = np.concatenate([np.arange(p["start"], p["start"] + p["starts"]) for p in places])
                hashes = PartHashes(np.frombuffer(text.encode(), np.uint8)).of(start, length)
                yield pa.RecordBatch.from_pydict({"doc_id": pa.array(np.full(len(start), key)), "start": pa.array(start.astype(np.int32)), "string": pa.array(hashes.view(np.int64))})

    edges = runs_.where("apart").groupBy("doc_id").agg(F.collect_list(F.struct("start", "starts")).alias("places"))
    strings = texts(docs).join(edges, "doc_id").select("doc_id", "text", "places").mapInArrow(take_apart, "doc_id long, start int, string long")
    again = strings.groupBy("string").agg(F.count("*").alias("n")).where("n > 1").select("string")
    return runs_.where("whole").select("doc_id", "start", "starts").unionByName(
        strings.join(again, "string").select("doc_id", "start", F.lit(1).alias("starts")))


def cut(data: bytes, start: pa.ListScalar, count: pa.ListScalar, length: int, characters: bool = False) -> tuple[bytes, int, int]:
    """What is left of a text, the number of bytes removed, and of how many spans.

    With ``characters``, one of which a part is removed is left out as a whole.
    """
    if not start.is_valid:
        return data, 0, 0
    first, many = start.values.to_numpy(), count.values.to_numpy()
    change = np.zeros(len(data) + 1, np.int64)
    np.add.at(change, first, 1)
    np.add.at(change, first + many - 1 + length, -1)
    gone = np.cumsum(change[:-1]) > 0
    spans = int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1]))
    count, held = int(gone.sum()), np.frombuffer(data, np.uint8)
    if characters and count:
        begins = (held & 0xC0) != 0x80
        gone = np.logical_or.reduceat(gone, np.flatnonzero(begins))[np.cumsum(begins) - 1]
    return held[~gone].tobytes(), count, spans


def remove(docs: DataFrame, length: int = LENGTH, characters: bool = False) -> DataFrame:
    """Adds ``left`` (the remaining bytes, concatenated), ``n_bytes``, ``n_removed`` and ``n_spans`` to ``docs``.

    With ``characters``, ``left`` holds whole characters only.
    """
    starts = stored(repeated_starts(docs, length).groupBy("doc_id").agg(
        F.collect_list("start").alias("start"), F.collect_list("starts").alias("starts")), "passage-starts")
    whole = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"), F.struct("*").alias("document"))

    def run(batches):
        kinds = (pa.binary(), pa.int64(), pa.int64(), pa.int64())
        for batch in batches:
            for i in range(0, batch.num_rows, 1000):
                rows = batch.slice(i, 1000)
                texts_ = [t.as_py().encode() for t in rows.column("text")]
                found = [cut(t, s, c, length, characters) for t, s, c in zip(texts_, rows.column("start"), rows.column("starts"))]
                columns = zip(*((left, len(t), *counts) for t, (left, *counts) in zip(texts_, found)))
                yield pa.RecordBatch.from_arrays([rows.column("document"), *(pa.array(c, t) for c, t in zip(columns, kinds))], ["document", "left", "n_bytes", "n_removed", "n_spans"])

    kind = whole.schema["document"].dataType.simpleString()
    return whole.join(starts, "doc_id", "left").select("document", "text", "start", "starts").mapInArrow(
        run, f"document {kind}, left binary, n_bytes long, n_removed long, n_spans long").select("document.*", "left", "n_bytes", "n_removed", "n_spans")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document loses, with a digest of what it keeps."""
    return remove(read_table(spark, tables_dir, "documents")).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("left", 256).alias("kept_sha256"))
