"""Word shingles as 64-bit hashes, computed for many texts at once with numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import xxhash

_MIX_A = np.uint64(0xBF58476D1CE4E5B9)
_MIX_B = np.uint64(0x94D049BB133111EB)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """SplitMix64 finalizer: spreads every input bit over the 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * _MIX_A
    x = (x ^ (x >> np.uint64(27))) * _MIX_B
    return x ^ (x >> np.uint64(31))


class WordHashes(dict):
    """64-bit hash per word, remembered while the worker lives (up to ``limit`` words)."""

    def __init__(self, limit: int = 400_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: str | bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word if isinstance(word, bytes) else word.encode("utf-8", "surrogatepass"))
        return value

    def of(self, words: list[str]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def text_slices(texts: list, max_chars: int = 4_000_000) -> Iterator[slice]:
    """Ranges of consecutive texts of about ``max_chars`` in all, so that a batch of
    long texts is worked off in bounded memory; one text is never cut."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= max_chars:
            yield slice(start, i + 1)
            start, size = i + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))


def gram_sets(texts: list, words: WordHashes, n: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``n``-word shingles of each text: (hashes sorted within a text, offsets).

    Words are lower-cased and separated by white space.  A text of fewer than
    ``n`` words has one shingle, all of its words; NULL and blank texts have none.
    """
    split = [(t or "").lower().split() for t in texts]
    lengths = np.array([len(s) for s in split], np.int64)
    flat = words.of([w for s in split for w in s])
    starts = np.concatenate([[0], np.cumsum(lengths)])
    counts = np.where(lengths > 0, np.maximum(lengths - n + 1, 1), 0)
    owner = np.repeat(np.arange(len(texts)), counts)
    first = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + starts[owner]
    last = starts[owner + 1]
    grams = np.zeros(len(first), np.uint64)
    padded = np.concatenate([flat, np.zeros(n, np.uint64)])
    for k in range(n):
        word = np.where(first + k < last, padded[first + k], np.uint64(0))
        grams = mix(grams * _STEP + word + _STEP)
    order = np.lexsort((grams, owner))
    grams, owner = grams[order], owner[order]
    fresh = np.ones(len(grams), bool)
    fresh[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
    grams, owner = grams[fresh], owner[fresh]
    return grams, np.searchsorted(owner, np.arange(len(texts) + 1))
