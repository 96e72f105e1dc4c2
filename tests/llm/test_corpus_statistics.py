"""Mixing, lexical search and the source audit against brute force, on small invented
documents with odd rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import lexical_search, mixing, source_audit
from strata.llm.perfect_hash import PerfectHash, hashes
from tests.conftest import spark

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, lang string, source string, size int, rank string"


def invented() -> list[tuple]:
    """Made-up documents: one source holds most rows, and some texts, ids and labels are odd."""
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdEÉñ9", k=rng.randint(1, 6))) for _ in range(400)]
    rows = [(i, " ".join(rng.choices(words, weights=range(400, 0, -1), k=rng.randint(1, 120))), rng.choice(["en", "fr"]),
             rng.choice(["big"] * 8 + ["a", "b", "Z", "é"])) for i in range(300)]
    rows += [(300, None, "en", "a"), (301, "", None, None), (302, " \t\n ", "xx", "lonely"), (303, "word " * 40_000, "en", None),
             (304, "-- ;; 12 34", "fr", "b"), (305, rows[0][1], "en", "a"), (306, rows[0][1], "en", "a"), (306, rows[0][1], "en", "a")]
    return [(*r, 1, "clash") for r in rows]


@pytest.fixture(scope="module")
def rows():
    return invented()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def test_perfect_hash_numbers_every_key_and_nothing_else():
    rng = random.Random(1)
    keys = list({bytes(rng.choices(range(97, 123), k=rng.randint(1, 7))) for _ in range(20_000)})
    table = PerfectHash(keys)
    numbers = table.numbers(keys, hashes(keys))
    assert sorted(numbers.tolist()) == list(range(len(keys)))
    assert [table.keys[n].as_py() for n in numbers[:50].tolist()] == keys[:50]
    others = [k + b"A" for k in keys[:1000]] + [b""]
    assert (table.numbers(others, hashes(others)) == -1).all()
    empty = PerfectHash([])
    assert len(empty) == 0 and empty.numbers([b"x"], hashes([b"x"])).tolist() == [-1]


def test_equal_hashes_are_told_apart(monkeypatch):
    monkeypatch.setattr("strata.llm.perfect_hash.hashes", lambda words: np.full(len(words), 5, np.uint64))
    table = PerfectHash([b"a", b"b", b"c"])
    assert sorted(table.numbers([b"c", b"a", b"b"], np.full(3, 5, np.uint64)).tolist()) == [0, 1, 2]
    assert table.numbers([b"d"], np.full(1, 5, np.uint64)).tolist() == [-1]


def test_spark_deals_terms_as_the_workers_do(spark):
    words = [b"a", "né".encode(), b"x" * 100, b"four", b"12345678", b""]
    assert [r[0] for r in spark.createDataFrame([(bytearray(w),) for w in words], "w binary").select(F.xxhash64("w")).collect()] == hashes(words).view(np.int64).tolist()


def audited(rows: list[tuple], least: int, top: int) -> list[tuple]:
    held, by_lang = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        terms = re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        held[lang or "", source or ""].update(terms)
        by_lang[lang or ""].update(set(terms))
    out = []
    for lang, documents in by_lang.items():
        kept = [t for t, n in documents.items() if n >= least]
        groups = {s: c for (l, s), c in held.items() if l == lang}
        share = lambda c: {t: 1 + 10**9 * (c[t] + 1) // (sum(c[k] for k in kept) + len(kept)) for t in kept}
        shares, whole = {s: share(c) for s, c in groups.items()}, share(sum(groups.values(), Counter()))
        f = lambda p, q: (p - q) ** 2 // q
        for s, p in shares.items():
            pairs = [(-sum(f(p[t], q[t]) for t in kept), o.encode()) for o, q in shares.items() if o != s]
            terms = [(-f(p[t], whole[t]), t.encode()) for t in kept if groups[s][t] and p[t] > whole[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out += [(lang, s, part, item.decode(), -v, rank) for rank, (v, item) in enumerate(found, 1)]
    return sorted(out)


@pytest.mark.parametrize("keys_at_once,shard", [(2_000_000, 100_000), (150, 40)])
def test_source_audit(docs, rows, monkeypatch, keys_at_once, shard):
    """Also with a vocabulary that takes several passes, and little room for slots."""
    monkeypatch.setattr(source_audit, "KEYS_A_SHARD", shard)
    monkeypatch.setattr(source_audit, "BLOCK", 64)
    found = source_audit.audit(docs, 3, 20, keys_at_once)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(tuple(r) for r in found.collect()) == audited(rows, 3, 20)


def searched(rows: list[tuple], text: str | None, best: int) -> list[tuple]:
    terms = lambda t: re.findall("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
    counts = [(r[0], Counter(terms(r[1]))) for r in rows]
    documents, all_ = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    found = []
    for key, c in counts:
        score, m = 0, 25 + 75 * sum(c.values()) * documents // all_
        for t in terms(text):
            if c[t]:
                n = sum(t in other for _, other in counts)
                score += math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
        found += [(-score, key)] if score else []
    return [(rank, key, -s) for rank, (s, key) in enumerate(sorted(found)[:best], 1)]


def test_lexical_search(spark, docs, rows):
    items = [(1, rows[0][1]), (2, "WORD word word"), (3, None), (4, "nowhere-to-be-found"), (5, f"{rows[5][1][:40]} 12"), (6, rows[9][1])]
    found = lexical_search.search(docs, spark.createDataFrame(items, "item_id long, text string"), 7, at_once=4)
    assert sorted(tuple(r) for r in found.collect()) == sorted((i, *hit) for i, text in items for hit in searched(rows, text, 7))


def test_bounds_never_fall_below_scores():
    rng = random.Random(3)
    texts = [" ".join(str(rng.randrange(3000)) for _ in range(rng.randrange(900))).encode() for _ in range(40)]
    sketches = lexical_search.Sketches(texts, 40, 18_000, coordinates=128)
    terms, _ = lexical_search.counted(b" ".join(str(i).encode() for i in range(0, 3000, 40)))
    weights = np.arange(1, len(terms) + 1)
    bounds = sketches.bounds(terms, weights)
    scores = [sketches.score(i, terms, weights) if len(sketches.terms[i]) else 0 for i in range(40)]
    assert (bounds >= scores).all() and max(scores) > 0


def test_seats_go_to_the_highest_quotients():
    rng = random.Random(8)
    for _ in range(200):
        shares = [rng.choice([0, 1, 1, 5, rng.randrange(1, 4000)]) for _ in range(rng.randrange(1, 30))]
        seats, held = rng.randrange(0, 300), [0] * len(shares)
        for _ in range(seats if any(shares) else 0):
            held[max(range(len(shares)), key=lambda i: (Fraction(shares[i], 2 * held[i] + 1), -i))] += 1
        assert mixing.apportion(np.array(shares), seats).tolist() == held


def test_targets_stop_at_three_times_a_source():
    assert mixing.targets([10, 1000, 990], [3, 1, 1]) == [30, 985, 985]
    assert mixing.targets([0, 5], [1, 2]) == [0, 5] and mixing.targets([], []) == [] and mixing.targets([0], [1]) == [0]


def test_mixture(docs, rows, monkeypatch):
    monkeypatch.setattr(mixing, "SHARD_ROWS", 20)
    weigh = lambda sources: [i % 3 + 1 for i in range(len(sources))]
    found = mixing.mix(docs, weigh).collect()
    order = sorted({r[3] for r in rows}, key=lambda s: (s is None, s))
    words = Counter()
    for r in rows:
        words[r[3]] += len((r[1] or "").encode().split())
    wanted = dict(zip(order, mixing.targets([words[s] for s in order], weigh(order))))
    taken = Counter()
    for r in found:
        taken[r.source] += r.taken
        assert r.source_size == words[r.source] and r.target == float(wanted[r.source]) and 0 <= r.taken <= 3 * r.size
    assert len(found) == len(rows) and all(abs(taken[s] - wanted[s]) <= mixing.BLOCK_WORDS for s in order)
    again = mixing.mix(docs.repartition(2), weigh)
    assert sorted(map(str, again.collect())) == sorted(map(str, found))
    once = docs.where("doc_id <> 306")
    mixture = mixing.mix(once, weigh)
    texts = {r.doc_id: r.words for r in mixing.mixed_texts(once, mixture).groupBy("doc_id").agg(
        F.sum(F.expr("size(filter(split(text, '[ \\t\\n]+'), w -> w <> ''))")).alias("words")).collect()}
    assert texts == {r.doc_id: r.taken for r in mixture.where("taken > 0").collect()}


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert mixing.mix(none, lambda s: [1] * len(s)).isEmpty()
    assert source_audit.audit(none).isEmpty()
    assert lexical_search.search(none, items).isEmpty() and lexical_search.search(none, items.limit(0)).isEmpty()
