"""Byte-level BPE in both directions, from a vocabulary file.

A piece of text is encoded by merging, again and again, its leftmost adjacent
pair of the lowest rank.  A segment tree over the piece's adjacent pairs holds
``rank * width + position`` in its leaves and the minimum of its children above
them, so the root names the next merge; a merge then changes three leaves and
the nodes over them.  The trees of many distinct pieces are the rows of one
array and advance together.  Decoding looks the bytes of every id up.

Defined cases: a null text is the empty one, which has no ids and decodes to an
empty text.  Special tokens written in a text become their ids and decode to
themselves.  Texts of any length are encoded whole.
"""

from __future__ import annotations

import functools
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Regex, pre_tokenizers

from strata.llm.tables import read_table, texts
from strata.llm.word_cache import WordCache, chunks

#: How byte-level vocabularies split text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
PIECES = regex.compile(SPLIT)
LONG_PIECE = 512
BLANK_AFTER_SPACE = regex.compile(r" \s")
NONE = np.iinfo(np.int64).max


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files: printable Latin-1
    characters stand for themselves, other bytes for U+0100 onwards in order."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


@functools.lru_cache(maxsize=1)
def newer_characters() -> str:
    """Ranges of the letters and digits, as a pattern writes them, that are too new for the
    tokenizers library: it knows fewer than the ``regex`` package and splits them off as symbols."""
    every = "".join(map(chr, (*range(0xD800), *range(0xE000, 0x110000))))
    kept = pre_tokenizers.Split(Regex(r"[\p{L}\p{N}]+"), "removed").pre_tokenize_str(every)
    found = (m for part, _ in kept for m in regex.findall(r"[\p{L}\p{N}]+", part))
    return "".join(f"\\U{ord(run[0]):08X}-\\U{ord(run[-1]):08X}" for whole in found for run in unbroken(whole))


def unbroken(characters: str) -> list[str]:
    """Cuts ascending characters where code points are left out."""
    cuts = [i for i in range(1, len(characters)) if ord(characters[i]) != ord(characters[i - 1]) + 1]
    return [characters[a:b] for a, b in zip([0, *cuts], [*cuts, len(characters)])]


class ByteBpe:
    """A vocabulary with its merges, and a bounded cache of encoded words."""

    def __init__(self, vocabulary: str, newer: str):
        """``vocabulary``: the JSON text of a tokenizer file; ``newer``: see :func:`newer_characters`."""
        self.newer = regex.compile(f"[{newer}]") if newer else None
        exact = SPLIT.replace(r"[^\s\p{L}\p{N}]", rf"[^\s[[\p{{L}}\p{{N}}]--[{newer}]]]")
        exact = exact.replace(r" ?\p{L}+", rf" ?[\p{{L}}--[{newer}]]+").replace(r" ?\p{N}+", rf" ?[\p{{N}}--[{newer}]]+")
        self.exact_pieces = regex.compile(exact, regex.V1) if newer else PIECES
        spec = json.loads(vocabulary)
        vocab, letters = spec["model"]["vocab"], byte_letters()
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.size = 1 + max([*vocab.values(), *self.special.values()])
        self.token_bytes = [b""] * self.size
        for token, i in vocab.items():
            self.token_bytes[i] = bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode()
        for token, i in self.special.items():
            self.token_bytes[i] = token.encode()
        self.of_byte = np.zeros(256, np.int64)
        for letter, b in letters.items():
            self.of_byte[b] = vocab.get(letter, 0)
        pairs = np.array([vocab[a] * self.size + vocab[b] for a, b in merges], np.int64)
        order = np.argsort(pairs, kind="stable")
        self.pairs, self.ranks = pairs[order], order.astype(np.int64)
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int64)
        self.pieces: WordCache = WordCache(self.merge_pieces)
        self.spaced: WordCache = WordCache(lambda words: self.by_piece([" " + w for w in words]))

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of ids, NONE where they never merge."""
        pair = left * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where((left >= 0) & (right >= 0) & (self.pairs[at] == pair), self.ranks[at], NONE)

    def merge_pieces(self, pieces: list[str]) -> list[bytes]:
        """The ids of each piece, as little-endian unsigned 32-bit integers."""
        raw = [p.encode() for p in pieces]
        lengths = np.array([len(r) for r in raw], np.int64)
        out = [self.merge_long(r) if len(r) > LONG_PIECE else b"" for r in raw]
        widths = 1 << np.ceil(np.log2(np.maximum(lengths, 2))).astype(np.int64)
        for width in np.unique(widths[lengths <= LONG_PIECE]):
            mine = np.flatnonzero((widths == width) & (lengths <= LONG_PIECE))
            step = max(1, 4_000_000 // int(width))
            for part in (mine[i : i + step] for i in range(0, len(mine), step)):
                for i, ids in zip(part, self.merge_rows([raw[i] for i in part], lengths[part], int(width))):
                    out[i] = ids
        return out

    def merge_rows(self, raw: list[bytes], lengths: np.ndarray, width: int) -> Iterator[bytes]:
        n, place = len(raw), np.arange(width)
        ids = np.full((n, width + 1), -1, np.int64)  # the last column stands for "no neighbour"
        filled = place < lengths[:, None]
        ids[:, :width][filled] = self.of_byte[np.frombuffer(b"".join(raw), np.uint8)]
        after = np.where(place + 1 < lengths[:, None], place + 1, width)
        before = np.where((place > 0) & filled, place - 1, width)
        tree = np.full((n, 2 * width), NONE, np.int64)
        ranks = self.rank(ids[:, :width], np.take_along_axis(ids, after, 1))
        tree[:, width:] = np.where(ranks == NONE, NONE, ranks * width + place)
        for node in range(width - 1, 0, -1):
            tree[:, node] = np.minimum(tree[:, 2 * node], tree[:, 2 * node + 1])
        rows = np.flatnonzero(tree[:, 1] != NONE)
        while len(rows):
            rank, at = np.divmod(tree[rows, 1], width)
            gone = after[rows, at]
            ids[rows, at] = self.merged[rank]
            ids[rows, gone] = -1
            then = after[rows, gone]
            after[rows, at] = then
            linked = then < width
            before[rows[linked], then[linked]] = at[linked]
            first = before[rows, at]
            self.set_leaf(tree, rows, gone, np.full(len(rows), NONE), width)
            self.set_leaf(tree, rows, at, self.rank(ids[rows, at], ids[rows, then]), width)
            led = first < width
            self.set_leaf(tree, rows[led], first[led], self.rank(ids[rows[led], first[led]], ids[rows[led], at[led]]), width)
            rows = rows[tree[rows, 1] != NONE]
        kept = ids[:, :width] >= 0
        flat, ends = ids[:, :width][kept].astype("<u4").tobytes(), 4 * np.cumsum(kept.sum(1))
        return (flat[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist()))

    @functools.cached_property
    def merges(self) -> dict[int, tuple[int, int]]:
        """Rank and merged id of every pair that merges."""
        return {p: (r, m) for p, r, m in zip(self.pairs.tolist(), self.ranks.tolist(), self.merged[self.ranks].tolist())}

    def merge_long(self, raw: bytes) -> bytes:
        """The same for a single long piece, whose tree is a plain list: one merge at a
        time gains nothing from arrays."""
        n = len(raw)
        width, none = 1 << (n - 1).bit_length(), (NONE, -1)
        ids = self.of_byte[np.frombuffer(raw, np.uint8)].tolist()
        after, before = [*range(1, n), -1], [-1, *range(n - 1)]

        def key(i: int) -> int:
            if i < 0 or after[i] < 0:
                return NONE
            rank = self.merges.get(ids[i] * self.size + ids[after[i]], none)[0]
            return NONE if rank == NONE else rank * width + i

        tree = [NONE] * width + [key(i) for i in range(n)] + [NONE] * (width - n)
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])

        def put(i: int, value: int) -> None:
            node = i + width
            tree[node] = value
            while node > 1:
                node >>= 1
                least = min(tree[2 * node], tree[2 * node + 1])
                if tree[node] == least:
                    break
                tree[node] = least

        while tree[1] != NONE:
            at = tree[1] % width
            gone = after[at]
            ids[at] = self.merges[ids[at] * self.size + ids[gone]][1]
            after[at] = after[gone]
            if after[at] >= 0:
                before[after[at]] = at
            ids[gone] = -1
            put(gone, NONE)
            put(at, key(at))
            if before[at] >= 0:
                put(before[at], key(before[at]))
        return np.array([i for i in ids if i >= 0], "<u4").tobytes()

    @staticmethod
    def set_leaf(tree: np.ndarray, rows: np.ndarray, at: np.ndarray, rank: np.ndarray, width: int) -> None:
        node = at + width
        tree[rows, node] = np.where(rank == NONE, NONE, rank * width + at)
        while width > 1:
            node, width = node >> 1, width >> 1
            tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])

    def by_piece(self, parts: list[str]) -> list[bytes]:
        """Encodes texts through the cache of pieces."""
        split = [(PIECES if p.isascii() or not self.newer or not self.newer.search(p) else self.exact_pieces).findall(p) for p in parts]
        self.pieces.learn(split)
        return [self.pieces.join(s) for s in split]

    def encode(self, batch: list[str]) -> list[bytes]:
        """The ids of each text, as little-endian unsigned 32-bit integers.

        A single space always starts a piece, so texts fall into words there; texts
        with a blank after a space are split into pieces as a whole.
        """
        parts, holders = [], []
        for i, text in enumerate(batch):
            found = self.split_special.split(text) if self.split_special else [text]
            parts += found
            holders += [i] * len(found)
        whole = [k for k, p in enumerate(parts) if p not in self.special and BLANK_AFTER_SPACE.search(p)]
        encoded = dict(zip(whole, self.by_piece([parts[k] for k in whole])))
        rest = [k for k, p in enumerate(parts) if k not in encoded and p not in self.special]
        words = [parts[k].split(" ") for k in rest]
        firsts = self.by_piece([w[0] for w in words])
        tails = [w[1:] for w in words]
        self.spaced.learn(tails)
        encoded.update((k, first + self.spaced.join(tail)) for k, first, tail in zip(rest, firsts, tails))
        out: list[list[bytes]] = [[] for _ in batch]
        for k, i in enumerate(holders):
            out[i].append(encoded[k] if k in encoded else self.special[parts[k]].to_bytes(4, "little"))
        return [b"".join(o) for o in out]

    def decode(self, ids: bytes) -> str:
        found = b"".join(map(self.token_bytes.__getitem__, np.frombuffer(ids, "<u4").tolist()))
        return found.decode("utf-8", errors="replace")


@functools.lru_cache(maxsize=2)
def loaded(vocabulary: str, newer: str = "") -> ByteBpe:
    return ByteBpe(vocabulary, newer)


def read_vocabulary(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The text of a tokenizer file; ``folder`` defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id`` and ``ids`` (little-endian unsigned 32-bit integers) of every text."""
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, newer_characters()))  # one tokenizer file

    def run(batches):
        bpe = loaded(*shared.value)
        for batch in batches:
            keys, at = batch.column("doc_id"), 0
            for part in chunks(batch.column("text").to_pylist()):
                yield pa.RecordBatch.from_arrays([keys.slice(at, len(part)), pa.array(bpe.encode(part), pa.binary())], ["doc_id", "ids"])
                at += len(part)

    return texts(docs).mapInArrow(run, "doc_id long, ids binary")


def decode_documents(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id``, ``ids`` and the ``text`` that the ids stand for."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches):
        bpe = loaded(shared.value)
        for batch in batches:
            for i in range(0, batch.num_rows, 1000):
                rows = batch.slice(i, 1000)
                text = [bpe.decode(x) for x in rows.column("ids").to_pylist()]
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), rows.column("ids"), pa.array(text, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids binary, text string")


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's ids and of the text decoded from them."""
    vocabulary = read_vocabulary()
    decoded = decode_documents(encode_documents(read_table(spark, tables_dir, "documents"), vocabulary), vocabulary)
    return decoded.selectExpr(
        "doc_id", "CAST(octet_length(ids) DIV 4 AS BIGINT) AS n_tokens",
        "sha2(ids, 256) AS ids_sha256", "sha2(CAST(text AS BINARY), 256) AS decoded_sha256",
    )
