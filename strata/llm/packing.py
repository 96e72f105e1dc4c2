"""Packing documents into training sequences of one length with little padding.

Documents longer than a sequence are cut into full sequences and one remainder;
no other document is cut.  Placing the remainders is a cutting-stock problem
over their length histogram, which has a bounded number of classes however many
documents there are.  Column generation solves its linear relaxation: the
simplex method prices lengths, a knapsack program finds the pattern of lengths
worth most at these prices, and that pattern enters as a new column until none
pays.  Patterns are used as often as their rounded-down share says; what is left
over, a few items per class, is packed first-fit.  Every remainder then finds
its sequence from its rank within its length class, which Spark works out
without ever gathering a class in one task.

Defined cases: a null text is the empty one and holds just the closing id; an
empty table gives an empty result; rows with the same document id are packed one
by one.
"""

from __future__ import annotations

import json
import os
import re
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.remembered import remembered
from strata.llm.tables import read_table, texts
from strata.llm.word_cache import WordCache, chunks
from strata.session import ensure_checkpoint_dir

CAPACITY = 2048
END_ID = 1
#: Remainders of one length class that are ranked together in one task.
RANKED_TOGETHER = 1000
#: Words that a worker remembers the ids of.
KNOWN_WORDS = 300_000
#: Letters that stay one character in small and composed form, then signs other than the apostrophe.
LETTERS_THEN_SIGNS = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)").fullmatch
PIECE_SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


class TextTokens:
    """Token ids by a tokenizer file that ignores case and form of white space, whose pieces
    are runs of letters or of signs, and whose last token of a piece is marked as such.

    Nearly all new words are letters with at most some signs behind them.  Their letters
    are one piece already, so only the file's byte pairs are merged, for many at once.
    """

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer)
        parts = json.loads(tokenizer)
        to_bytes = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}
        parts |= {"normalizer": None, "added_tokens": [], "pre_tokenizer": {"type": "Sequence", "pretokenizers": [{"type": "WhitespaceSplit"}, to_bytes]}}
        self.merger = Tokenizer.from_str(json.dumps(parts))
        vocabulary, suffix = self.tokenizer.get_vocab(), parts["model"]["end_of_word_suffix"]
        self.closes = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closes[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        self.stems: WordCache = WordCache(self.by_merger, KNOWN_WORDS)
        self.others: WordCache = WordCache(self.by_tokenizer)
        self.words: WordCache = WordCache(self.by_stem, KNOWN_WORDS)

    def by_tokenizer(self, words: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    def by_merger(self, stems: list[str]) -> list[bytes]:
        """The ids of words of small letters."""
        if not stems:
            return []
        found = self.merger.encode_batch_fast([" ".join(stems[i : i + 100]) for i in range(0, len(stems), 100)], add_special_tokens=False)
        ids = np.concatenate([np.array(e.ids, "<u4") for e in found])
        ends = (4 * np.flatnonzero(self.closes[ids]) + 4).tolist()
        raw = ids.tobytes()
        return [raw[i:j] for i, j in zip([0, *ends], ends)] if len(ends) == len(stems) else self.by_tokenizer(stems)

    def by_stem(self, words: list[str]) -> list[bytes]:
        split = [(m[1].lower(), m[2]) if (m := LETTERS_THEN_SIGNS(w)) else ("", w) for w in words]
        self.stems.learn([[stem for stem, _ in split if stem]])
        self.others.learn([[rest for _, rest in split]])
        stems, others = self.stems.known, self.others.known
        return [stems[stem] + others[rest] if stem else others[rest] for stem, rest in split]

    def encode(self, batch: list[str]) -> list[bytes]:
        words = [t.replace("\n", " ").split(" ") for t in batch]
        self.words.learn(words)
        return [self.words.join(w) for w in words]


def cut(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Every document's token ids in pieces of at most ``capacity``, with their checksums."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)  # one tokenizer file

    def run(batches):
        tokens, end = remembered(TextTokens, shared.value), int(end_id).to_bytes(4, "little")
        for batch in batches:
            keys, at, rows = batch.column("doc_id").to_pylist(), 0, []
            for part in chunks(batch.column("text").to_pylist()):
                for key, ids in zip(keys[at : at + len(part)], tokens.encode(part)):
                    ids += end
                    rows += [(key, i // 4, len(p) // 4, zlib.crc32(p), len(ids) // 4) for i in range(0, len(ids), 4 * capacity) for p in [ids[i : i + 4 * capacity]]]
                at += len(part)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)] if rows else [pa.array([], pa.int64())] * 5, ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return texts(docs).mapInArrow(run, PIECE_SCHEMA)


def size_class(length, bits: int = 8):
    """Lengths rounded up to so many significant bits: by less than one part in 128."""
    step = F.pow(F.lit(2), F.greatest(F.length(F.bin(length)) - bits, F.lit(0)))
    return (F.ceil(length / step) * step).cast("int")


def best_patterns(sizes: np.ndarray, prices: np.ndarray, capacity: int, most: int) -> tuple[np.ndarray, float]:
    """Distinct patterns of the highest total price by the knapsack program, and the best price."""
    value, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    order = np.argsort(sizes, kind="stable")
    small, worth = sizes[order], prices[order]
    fits = np.searchsorted(small, np.arange(capacity + 1), side="right")
    for room in range(1, capacity + 1):
        value[room], last[room] = value[room - 1], -1
        if fits[room]:
            total = worth[: fits[room]] + value[room - small[: fits[room]]]
            i = int(np.argmax(total))
            if total[i] > value[room]:
                value[room], last[room] = total[i], order[i]
    with_item = prices + value[capacity - sizes]
    found = []
    for first in np.argsort(-with_item, kind="stable")[: 4 * most]:
        if len(found) == most:
            break
        pattern, room = np.zeros(len(sizes)), capacity - sizes[first]
        pattern[first] = 1
        while room > 0:
            if last[room] < 0:
                room -= 1
            else:
                pattern[last[room]] += 1
                room -= sizes[last[room]]
        if not any((pattern == p).all() for p in found):
            found.append(pattern)
    return np.array(found), float(value[capacity])


def first_fit(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Patterns of the largest sizes that fit, and how often each is used, until all demand is met."""
    left, out = demand.copy(), []
    while left.any():
        pattern, room = np.zeros(len(sizes), np.int64), capacity
        for i in np.flatnonzero(left)[::-1]:
            if sizes[i] <= room:
                pattern[i] = min(left[i], room // sizes[i])
                room -= pattern[i] * sizes[i]
        held = pattern > 0
        copies = int((left[held] // pattern[held]).min())
        left -= pattern * copies
        out.append((pattern, copies))
    return out


def solve(sizes: np.ndarray, demand: np.ndarray, capacity: int, gap: float = 0.001, most_rounds: int = 60) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (columns) and how often each is used in a near-optimal fractional packing.

    Stops when the number of sequences is within ``gap`` of the bound that prices
    prove.  Patterns are priced between the current prices and those of the best
    bound so far, at first the sizes themselves, which keeps prices from swinging.
    """
    n = len(sizes)
    most_pivots = 8 * n
    demand = demand + np.linspace(1e-4, 2e-4, n)  # no ties, in which the simplex method could circle
    basis, cost = np.diag((capacity // sizes).astype(float)), np.ones(n)
    inverse = np.diag(1 / np.diag(basis))
    used = inverse @ demand
    centre, bound, pivots = sizes / capacity, demand @ sizes / capacity, 0

    def enter(column: np.ndarray, price: float) -> bool:
        nonlocal inverse, used, pivots
        change = inverse @ column
        able = change > 1e-9
        if not able.any():
            return False
        ratio = np.full(n, np.inf)
        ratio[able] = np.maximum(used[able], 0) / change[able]
        out = int(np.argmin(ratio))
        basis[:, out], cost[out] = column, price
        row = inverse[out] / change[out]
        inverse -= np.outer(change, row)
        inverse[out] = row
        used = used - ratio[out] * change
        used[out] = ratio[out]
        pivots += 1
        return True

    pool = np.array([p for p, _ in first_fit(sizes, np.floor(demand).astype(np.int64), capacity)], float)
    for _ in range(most_rounds):
        while pivots < most_pivots:  # known patterns first
            worth = pool @ (cost @ inverse)
            if worth.max() <= 1 + 1e-7 or not enter(pool[int(np.argmax(worth))], 1.0):
                break
        for i in np.argsort(cost @ inverse)[:20]:  # supplying more than is asked for costs nothing
            if (cost @ inverse)[i] < -1e-9:
                enter(-np.eye(n)[i], 0.0)
        prices = cost @ inverse
        if prices @ demand <= bound * (1 + gap) or pivots >= most_pivots:
            break
        for near in (0.8, 0.0):
            tried = np.maximum(near * centre + (1 - near) * prices, 0)
            entering, best = best_patterns(sizes, tried, capacity, 24)
            if best > 0 and tried @ demand / best > bound:
                centre, bound = tried / best, tried @ demand / best
            entering = [p for p in entering if prices @ p > 1 + 1e-7]
            if entering:
                break
        if not entering:
            break
        for pattern in entering:
            if cost @ inverse @ pattern > 1 + 1e-9:
                enter(pattern, 1.0)
    return basis, np.maximum(used, 0)


def plan(histogram: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int]]:
    """(size, first rank, per sequence, copies, first sequence): the remainders of a size
    with ranks from ``first rank`` on fill ``copies`` sequences in turn, so many in each."""
    sizes = np.array(sorted(histogram), np.int64)
    if not len(sizes):
        return []
    left = np.array([histogram[s] for s in sizes.tolist()], np.int64)
    basis, used = solve(sizes, left.astype(float), capacity)
    ranked, out, sequence = np.zeros(len(sizes), np.int64), [], 0

    def place(pattern: np.ndarray, copies: int) -> None:
        nonlocal sequence
        for i in np.flatnonzero(pattern):
            out.append((int(sizes[i]), int(ranked[i]), int(pattern[i]), copies, sequence))
            ranked[i] += pattern[i] * copies
            left[i] -= pattern[i] * copies
        sequence += copies

    for k in np.argsort(-used, kind="stable"):
        pattern = np.rint(basis[:, k]).astype(np.int64)
        held = pattern > 0
        if held.any() and (pattern >= 0).all() and (copies := min(int(used[k] + 1e-6), int((left[held] // pattern[held]).min()))) > 0:
            place(pattern, copies)
    for pattern, copies in first_fit(sizes, left, capacity):  # a few per class
        place(pattern, copies)
    return out


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces; reads ``pieces`` more than once."""
    spark = pieces.sparkSession
    full = pieces.where(F.col("length") == capacity)
    rest = pieces.where(F.col("length") < capacity).withColumn("size", F.least(size_class(F.col("length")), F.lit(capacity)))
    histogram = {r["size"]: r["count"] for r in rest.groupBy("size").count().collect()}  # one row per length class
    planned = plan(histogram, capacity)
    slots = spark.createDataFrame(planned, "size int, first_rank long, per_sequence long, copies long, first_sequence long")
    groups = spark.createDataFrame([(s, -(-n // RANKED_TOGETHER)) for s, n in histogram.items()], "size int, groups long")

    # rank within a class = rank within a small group of it + rows in the groups before
    dealt = rest.join(F.broadcast(groups), "size").withColumn("part", F.expr("pmod(xxhash64(doc_id, start), groups)")).drop("groups")
    before = (
        dealt.groupBy("size", "part").count()
        .withColumn("before", F.sum("count").over(Window.partitionBy("size").orderBy("part")) - F.col("count")).drop("count")
    )
    ranked = (
        dealt.withColumn("place", F.row_number().over(Window.partitionBy("size", "part").orderBy("doc_id", "start", "ids_crc32")) - 1)
        .join(before, ["size", "part"]).withColumn("rank", F.col("before") + F.col("place"))
    )
    within = F.expr("rank >= first_rank AND rank < first_rank + per_sequence * copies")
    placed = (
        ranked.join(F.broadcast(slots.withColumnRenamed("size", "slot_size")), (F.col("size") == F.col("slot_size")) & within)
        .withColumn("sequence_id", F.expr("first_sequence + (rank - first_rank) DIV per_sequence"))
        .withColumn("offset", F.coalesce(F.sum("length").over(
            Window.partitionBy("sequence_id").orderBy(F.desc("size"), "rank").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    )
    # documents' full sequences are numbered after those of the remainders, by partition
    shared = max([first + copies for *_, copies, first in planned], default=0)
    alone = full.withColumn("sequence_id", F.monotonically_increasing_id() + shared).withColumn("offset", F.lit(0).cast("long"))
    columns = [*pieces.columns, "sequence_id", "offset"]
    return placed.select(columns).unionByName(alone.select(columns))


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenises once, keeps the pieces (no ids) in checkpoint storage, and packs them."""
    ensure_checkpoint_dir(docs.sparkSession)
    return pack(cut(docs, tokenizer, capacity).checkpoint(), capacity)


def read_tokenizer(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The text of a tokenizer file; ``folder`` defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def sequence_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies."""
    return pack_documents(read_table(spark, tables_dir, "documents"), read_tokenizer())
