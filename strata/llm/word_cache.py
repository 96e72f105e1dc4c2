"""Encoding texts word by word, each distinct word once per Python worker.

Word frequencies are so uneven that nearly every word of a text has been seen
before.  The cache maps a word to its encoded bytes; a text is then a join over
its words.  It holds at most ``most`` words besides those of the latest texts, and
keeps only the latter when it is full, so common words stay.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import chain

CHUNK_CHARS = 4_000_000


class WordCache:
    def __init__(self, encode_words: Callable[[list[str]], Iterable[bytes]], most: int = 150_000):
        self.encode_words, self.most = encode_words, most
        self.known: dict[str, bytes] = {}

    def learn(self, texts: list[list[str]]) -> None:
        """Encodes the words of these texts that are not in the cache."""
        words = set(chain.from_iterable(texts))
        new = words.difference(self.known)
        if len(self.known) + len(new) > self.most:
            self.known = {word: self.known[word] for word in words.difference(new)}
        listed = list(new)
        self.known.update(zip(listed, self.encode_words(listed)))

    def join(self, words: list[str]) -> bytes:
        return b"".join(map(self.known.__getitem__, words))


def chunks(texts: list[str], chars: int = CHUNK_CHARS) -> Iterator[list[str]]:
    """Consecutive texts in lists of about ``chars`` characters; a text stays whole."""
    held, size = [], 0
    for text in texts:
        held.append(text)
        size += len(text)
        if size >= chars:
            yield held
            held, size = [], 0
    if held:
        yield held
