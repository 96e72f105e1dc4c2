"""Text operators against brute force, on small invented documents with odd rows."""

from __future__ import annotations

import os
import random
import re
import weakref
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from strata.llm import bpe, licenses, line_dedup, near_duplicates, packing, quality_rules, repeated_passages, toxicity
from strata.llm.components import components
from strata.llm.remembered import remembered
from strata.llm.word_cache import WordCache
from tests.conftest import spark

WORD = re.compile("[^\x20\x09-\x0D]+")


def invented(seed: int = 3) -> list[tuple]:
    """Made-up documents: copies, near copies, shared passages, and odd ones."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeéñ", k=rng.randint(1, 7))) for _ in range(300)]
    text = lambda n: "\n".join(" ".join(rng.choices(words, k=14)) + "." for _ in range(n))
    passage, out = text(4), []
    for i in range(60):
        body = text(rng.randint(1, 9))
        if i % 5 == 0 and out:
            body = rng.choice(out)
        if i % 7 == 0 and out:
            split = rng.choice(out).split(" ")
            split[rng.randrange(len(split))] = "changed"
            body = " ".join(split)
        if i % 6 == 0:
            body += "\n" + passage
        out.append(body)
    odd = [None, "", "   \n ", "one", "One", "a b c d", "日本語 текст <|endoftext|> x", "tab\tnew\r\nline  two   spaces ", "w " * 30_000]
    return [(i, t, "clash", i) for i, t in enumerate(out + odd)]


@pytest.fixture(scope="module")
def rows():
    return invented()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, words string, size int").repartition(4)


def found(df, *columns):
    return {r[0]: tuple(r[1:]) for r in df.select("doc_id", *columns).collect()}


def test_quality_counts(spark, docs, rows):
    labels = spark.createDataFrame([(i, 1, 0) for i in range(0, 60, 2)], "doc_id long, quality int, toxic int")
    got = found(quality_rules.judge(docs, labels, buckets=500), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    for key, text, *_ in rows:
        words = WORD.findall(text or "")
        seen, marked = Counter(zip(words, words[1:], words[2:])), set()
        for i in range(len(words) - 2):
            if seen[tuple(words[i : i + 3])] > 1:
                marked |= {i, i + 1, i + 2}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        assert got[key] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(marked))
    kept = quality_rules.keep_good(docs, labels, buckets=500)
    assert kept.columns == docs.columns and kept.count() > 0


def test_near_duplicates(docs, rows):
    sets = {}
    for key, text, *_ in rows:
        words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        sets[key] = {tuple(words)} if 0 < len(words) < 5 else set(zip(*(words[i:] for i in range(5))))
    root = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
        if all(root[root[k]] == root[k] for k in root):
            break
    assert found(near_duplicates.link(docs), "n_shingles", "component_id") == {k: (len(s), root[k]) for k, s in sets.items()}


def counted(monkeypatch, module, name: str, at: int) -> list[int]:
    """How many pairs each call of a function of ``module`` gets as its argument ``at``."""
    counts, real = [], getattr(module, name)
    monkeypatch.setattr(module, name, lambda *given: counts.append(given[at].count()) or real(*given))
    return counts


def test_near_misses_of_one_family_are_not_compared_in_full(spark, monkeypatch):
    rng = random.Random(4)
    base = [f"word{i}" for i in range(300)]
    texts = []
    for i in range(100):  # made up: any two share about two thirds of their shingles
        changed = list(base)
        for at in (42 * part + rng.randrange(5, 37) for part in range(7)):
            changed[at] = f"other{i}x{at}"
        texts.append(" ".join(changed))
    texts.append(texts[-1] + " end")
    counts = counted(monkeypatch, near_duplicates, "confirm", 0)
    got = found(near_duplicates.link(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")), "component_id")
    assert got == {i: (min(i, 99),) for i in range(101)}
    assert counts[1] < len(texts)


def test_parities_differ_in_no_more_bits_than_sets_in_shingles():
    rng = np.random.default_rng(1)
    for size in (1, 50, 3000):
        a = np.unique(rng.integers(0, 2**63, size, np.uint64))
        b = np.union1d(a[size // 3 :], rng.integers(0, 2**63, size // 4, np.uint64))
        assert sum(int(x).bit_count() for x in (near_duplicates.parity(a) ^ near_duplicates.parity(b)).view(np.uint64)) <= len(np.setxor1d(a, b))


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7)], "a long, b long")
    assert {tuple(r) for r in components(links).collect()} == {(i, 0) for i in range(61)} | {(100, 100), (101, 100)}


def test_repeated_passages(docs, rows):
    data = {k: (t or "").encode() for k, t, *_ in rows}
    seen = Counter(b[i : i + 200] for b in data.values() for i in range(len(b) - 199))
    got = found(repeated_passages.remove(docs), "n_removed", "n_spans", "left")
    for key, b in data.items():
        gone = np.zeros(len(b) + 1, bool)
        for i in range(len(b) - 199):
            if seen[b[i : i + 200]] > 1:
                gone[i : i + 200] = True
        spans = int((gone[:-1] & ~np.append(False, gone[:-2])).sum()) if len(b) else 0
        assert (got[key][0], got[key][1], bytes(got[key][2])) == (int(gone.sum()), spans, bytes(x for x, g in zip(b, gone) if not g))


def test_edit_distance_bound():
    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return row[-1]

    rng = random.Random(1)
    for _ in range(3000):
        a, b = (bytes(rng.choices(b"ab", k=rng.randint(0, 7))) for _ in range(2))
        for edits in range(4):
            assert line_dedup.within(a, b, edits) == (distance(a, b) <= edits)


def test_an_edit_changes_few_parities():
    line = "the same words on every page, in the same order"
    changed = [line[:i] + new + line[i + cut :] for i in range(len(line)) for new, cut in (("", 1), ("Q", 0), ("Q", 1))]
    lines = line_dedup.Lines([line, *changed], 1)
    for parity, most in ((lines.byte_parity(), 2), (lines.pair_parity(), 4)):
        assert max(int(p ^ parity[0]).bit_count() for p in parity) <= most


@pytest.mark.parametrize("edits", [1, 2, 3])
def test_near_lines_share_a_posting(edits):
    rng = random.Random(edits)
    for _ in range(1500):
        a = "".join(rng.choices("abcd", k=rng.randint(20, 100)))
        b = list(a)
        for _ in range(edits):
            at = rng.randrange(len(b))
            b[at : at + rng.randint(0, 1)] = rng.choice(["", "x", "y"])
        short, long = sorted([a, "".join(b)], key=len)
        _, keys, own = line_dedup.postings(line_dedup.Lines([short], 1), edits)
        assert set(keys[own]) & set(line_dedup.postings(line_dedup.Lines([long], 1), edits)[1])


@pytest.mark.parametrize("edits", [1, 2])
def test_repeated_lines(spark, edits):
    base = "The quick brown fox jumps over the lazy dog"
    lines = [base, base.replace("quick", "quack"), base.replace("lazy", "hazy")[:-1], "short", base, "Another line that is long enough to count here"]
    docs = spark.createDataFrame([(i, f"short\n{x}") for i, x in enumerate(lines)] + [(90, None)], "doc_id long, text string")
    got = {(r.doc_id, r.number) for r in line_dedup.repeated_lines(docs, edits, 20).collect()}
    short = {(i, 0) for i in range(1, 6)} | {(3, 1)}
    assert got == short | {(1, 1), (4, 1)} | ({(2, 1)} if edits == 2 else set())


def test_unlike_lines_of_one_family_make_no_pairs(spark, monkeypatch):
    words = "several words of this rather long line stand in another place every time it is written down here".split()
    lines = []
    for i in range(len(words)):  # made up: one word moved, which keeps all letters and most pairs of letters
        for to in range(0, len(words), 3):
            moved = words[:i] + words[i + 1 :]
            lines.append(" ".join([*moved[:to], words[i], *moved[to:]]))
    lines = list(dict.fromkeys(lines))
    lines += [x.replace("rather", "rathér") for x in lines[-5:]]
    counts = counted(monkeypatch, line_dedup, "close_pairs", 1)
    got = {r.doc_id for r in line_dedup.repeated_lines(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")).collect()}
    raw = [x.encode() for x in lines]
    assert got == {j for j in range(len(raw)) if any(line_dedup.within(raw[i], raw[j], line_dedup.EDITS) for i in range(j))}
    assert sum(counts) < 12 * len(lines), counts


def test_lines_with_a_changed_word_date_or_accent_repeat(spark):
    base = "Posted on 12 May 2019 by the editors of the evening paper"
    lines = [base, base.replace("by", "to"), base.replace("12", "30"), base.replace("editors", "éditors"), base.replace("12 May", "3 June")]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    assert {r.doc_id for r in line_dedup.repeated_lines(docs).collect()} == {1, 2, 3}


def test_only_copies_of_one_document_keep_their_lines(spark):
    line = lambda i: f"Line {i} " + chr(97 + i) * 50
    texts = [[0, 1, 2], [3, 4, 5], [6, 7, 8], [0, 3, 6, 9], [0, 1, 2, 10], [11, 11, 11]]
    docs = spark.createDataFrame([(i, "\n".join(map(line, t))) for i, t in enumerate(texts)], "doc_id long, text string")
    assert {r.doc_id for r in line_dedup.mark(docs).where("is_copy").collect()} == {4}
    got = {r.doc_id: r.text for r in line_dedup.drop_repeated(docs).collect()}
    assert (got[3], got[4], got[5]) == (line(9), "\n".join(map(line, texts[4])), line(11))


def test_short_lines_go_if_several_documents_hold_them(spark):
    docs = spark.createDataFrame([(1, "Refrain\n\nAll rights reserved.\nRefrain"), (2, "All rights reserved.\n\n \nOwn"), (3, " \nOwn words")], "doc_id long, text string")
    assert [tuple(r) for r in line_dedup.repeated_lines(docs).select("doc_id", "number").collect()] == [(2, 0)]


def test_byte_bpe_equals_the_library(docs, rows):
    vocabulary = bpe.read_vocabulary()
    theirs = Tokenizer.from_str(vocabulary)
    got = found(bpe.decode_documents(bpe.encode_documents(docs, vocabulary), vocabulary), "ids", "text")
    for key, text, *_ in rows:
        ids = theirs.encode(text or "", add_special_tokens=False).ids
        assert bytes(got[key][0]) == np.array(ids, "<u4").tobytes()
        assert got[key][1] == theirs.decode(ids, skip_special_tokens=False)


def test_byte_bpe_on_every_character_and_a_very_long_word():
    vocabulary = bpe.read_vocabulary()
    mine, theirs = bpe.ByteBpe(vocabulary, bpe.newer_characters()), Tokenizer.from_str(vocabulary)
    every = [chr(c) for c in (*range(0xD800), *range(0xE000, 0x110000))]
    rng = random.Random(2)
    cases = [f"{''.join(every[i : i + 997])} a{every[i]}1{every[i]}!{every[i]}" for i in range(0, len(every), 997)]
    cases += ["".join(rng.choices("abcdeghilnorst", k=200_000)), "=" * 5000, "ab" * 700]
    for text, ids in zip(cases, mine.encode(cases)):
        assert ids == np.array(theirs.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def test_packing(docs, rows):
    theirs = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces = packing.pack_documents(docs, packing.read_tokenizer()).collect()
    for key, text, *_ in rows:
        ids, at = np.array([*theirs.encode(text or "", add_special_tokens=False).ids, packing.END_ID], "<u4"), 0
        for p in sorted((p for p in pieces if p.doc_id == key), key=lambda p: p.start):
            assert (p.start, p.doc_tokens, p.ids_crc32) == (at, len(ids), zlib.crc32(ids[at : at + p.length].tobytes()))
            at += p.length
        assert at == len(ids)
    filled = Counter()
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == filled[p.sequence_id]
        filled[p.sequence_id] += p.length
    assert max(filled.values()) <= packing.CAPACITY
    assert len(filled) <= sum(filled.values()) / packing.CAPACITY * 1.05 + 1


def test_tokens_of_plain_words_are_merged_together():
    tokens = packing.TextTokens(packing.read_tokenizer())
    pairs = [("Ab", ""), ("", "s"), ("é", "."), ("don'", ",")]
    cases = [f"{chr(c)}{b} {a}{chr(c)} {a}{chr(c)}{b}\n\n{chr(c)}" for c in range(0x800) for a, b in pairs]
    for ids, theirs in zip(tokens.encode(cases), tokens.tokenizer.encode_batch_fast(cases, add_special_tokens=False)):
        assert ids == np.array(theirs.ids, "<u4").tobytes()
    tokens = packing.TextTokens(packing.read_tokenizer())
    assert tokens.encode(["Several plain words, NONE of them seen before."])[0]
    assert set(tokens.others.known) == {"", ",", "."}  # no whole word went through the full tokenizer


def test_a_full_word_cache_keeps_the_words_in_use():
    asked = []
    cache = WordCache(lambda words: asked.extend(words) or [w.encode() for w in words], most=3)
    for words in (["a", "b"], ["a", "c"], ["a", "d"], ["a", "b"]):
        cache.learn([words])
        assert cache.join(words) == "".join(words).encode()
    assert asked.count("a") == 1 and len(cache.known) <= 3


def test_workers_remember_one_step_at_a_time():
    hashes = weakref.ref(remembered(near_duplicates.WordHashes))
    assert remembered(near_duplicates.WordHashes) is hashes()
    line_dedup.Lines(["another step's text"], 1)
    assert hashes() is None
    near_duplicates.shingles("and back again")
    assert remembered(near_duplicates.WordHashes).keys() == {b"and", b"back", b"again"}


def test_toxic_sentence_is_found():
    rng = random.Random(5)  # made-up sentences; one word stands for an insult
    calm = lambda: " ".join(rng.choices(["day", "tree", "walk", "rain", "book"], k=6))
    cases = [(f"{calm()}. {calm()}. {calm() + ' blockhead' if i % 4 == 0 else calm()}. {calm()}.", int(i % 4 == 0), 1.0) for i in range(400)]
    model = toxicity.fit(cases[:300])
    assert all((model.score(t)[0] >= 0.5) == bool(y) for t, y, _ in cases[300:])
    assert all(model.score(t)[1] == 2 for t, y, _ in cases[300:] if y)
    assert 0 <= model.score("")[0] < 0.5


def test_licenses(docs, spark):
    scanner = licenses.LicenseScanner()
    assert [f[:2] for f in scanner.scan("Intro\nReleased under the MIT license\nMore")] == [("MIT", 1)]
    assert [f[0] for f in scanner.scan(licenses.GRANT.replace(", ", ",\n"))] == ["MIT"]
    assert scanner.scan("") == [] and scanner.scan("license") == []
    assert licenses.scan_documents(docs).count() == 0


@pytest.mark.parametrize("name, notice", [
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("LGPL-3.0", "This library is licensed under the GNU Lesser General Public License, version 3."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published "
                "by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("MIT", "The parser was written over a long winter and is released under the MIT License, as are its tests and its documentation."),
    ("BSD-2-Clause", licenses.BSD_START + licenses.BSD_END),
    *[(name, dict(licenses.catalogue())[name]) for name in ("Apache-2.0", "GPL-3.0", "LGPL-2.1", "MPL-2.0")],
])
def test_notices_and_texts_within_other_words(name, notice):
    assert [f[0] for f in licenses.LicenseScanner().scan(f"Some words before it. {notice} And a few words after it.")] == [name]


@pytest.mark.parametrize("operator", [
    near_duplicates.link, repeated_passages.remove, line_dedup.mark, licenses.scan_documents,
    lambda d: packing.pack_documents(d, packing.read_tokenizer()), lambda d: bpe.encode_documents(d, bpe.read_vocabulary()),
])
def test_empty_table(docs, operator):
    assert operator(docs.limit(0)).count() == 0
