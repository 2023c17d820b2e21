"""Texts as arrays of word hashes, for operators that compare runs of words with numpy."""

from __future__ import annotations

import re

import numpy as np

REMEMBERED_WORDS = 400_000
LONGEST_REMEMBERED = 64
# Thai, Lao, Burmese, Khmer, Japanese and Chinese characters, which no spaces part into words
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff]")
EDGE = " \t\n.,;:!?\"'`()[]{}<>*_#|~/\\-–—…“”‘’«»¿¡、。，；：！？（）《》「」"


class WordHashes(dict):
    """64-bit hashes of a text's words, without case and outer punctuation. Words that are
    nothing but punctuation are left out. In scripts without spaces each character is a word.
    Remembers the hashes of words it has met, long ones excepted."""

    def __missing__(self, word: str) -> int:
        from xxhash import xxh64_intdigest

        if len(self) > REMEMBERED_WORDS:
            self.clear()
        bare = word.strip(EDGE)
        found = xxh64_intdigest(bare.encode()) | 1 if bare else 0
        if len(word) <= LONGEST_REMEMBERED:
            self[word] = found
        return found

    def __call__(self, text: str) -> np.ndarray:
        if not text.isascii() and UNSPACED.search(text):
            text = UNSPACED.sub(r" \g<0> ", text)
        words = text.lower().split()
        hashes = np.fromiter(map(self.__getitem__, words), np.uint64, len(words))
        return hashes[hashes != 0]


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` consecutive words."""
    n = max(0, len(words) - size + 1)
    mixed = np.zeros(n, np.uint64)
    for i in range(size):
        mixed = (mixed ^ words[i : i + n]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    return mixed
