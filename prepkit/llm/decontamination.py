"""Finding passages of benchmark items in documents, edited copies included.

Items and documents are compared word by word, without case and outer punctuation. An item of n
words is found where some passage is within n / 5 word edits of it.

* Windows of an item's size are laid over a document wherever such a passage can start. Cut an
  item into one block more than the edits allowed, and one block must stand unchanged in the
  passage; so only places that hold a whole block of an item need a window, and none is missed.
* A random walk turns each window into a string in which few edits make few differing places:
  at every step it copies the current word and, by a random function of that word and the
  step, moves on or stays. A few sampled places of the string form a key. Many walks, each
  with places of its own, give equal keys to a near window and its item at least once with
  high probability.
* Windows that share a key with an item are verified by their exact edit distance.

Items travel to the tasks in blocks of at most ``ITEMS_AT_ONCE``, so a larger benchmark takes
more passes over the documents instead of more memory.

Defined results: null and empty texts contain nothing; items under ``LEAST_WORDS`` words or
``LEAST_CHARACTERS`` characters are too short to tell a leak from chance and are skipped, as are null ones;
items of three or four words are found where they stand unchanged; a repeated document or item
is found each time; without items or documents nothing is found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepkit.llm.words import WordHashes, run_hashes
from prepkit.sources.tables import read_table

ITEMS_AT_ONCE = 20_000
LEAST_WORDS = 3
LEAST_CHARACTERS = 10
EDITS_PER_WORD = 0.2
WALKS = 32
PLACES = 3
WALKED_WORDS = 200
LONG_ITEM = 80  # from here on two places form a key, since each one differs more often
SHIFTS = 5


def walk_keys(windows: np.ndarray, lengths: np.ndarray, walks: int = WALKS, places: int = PLACES) -> np.ndarray:
    """(window, walk) keys of windows given as rows of word hashes, padded with zeros."""
    rng = np.random.default_rng(20)
    n, width = windows.shape
    padded = np.concatenate([windows, np.zeros((n, 1), np.uint64)], axis=1)
    keys, rows = np.empty((n, walks), np.uint64), np.arange(n)
    sampled, factors = rng.random((walks, places)), rng.integers(1, 1 << 63, (walks, 3 * 512), np.uint64) | np.uint64(1)
    for walk in range(walks):
        at = np.zeros(n, np.int64)
        # most walks end near step 2n, and the longer they are, the further edits drive them apart
        wanted = (sampled[walk][:, None] * 2 * np.minimum(lengths, WALKED_WORDS)).astype(np.int64)
        key = lengths.astype(np.uint64) + np.uint64(walk << 32)
        for step in range(int(wanted.max(initial=-1)) + 1):
            word = padded[rows, at]
            for i, place in enumerate(wanted):
                hit = (place == step) & ((i < 2) | (lengths < LONG_ITEM))
                if hit.any():
                    key = np.where(hit, (key ^ word) * np.uint64(0x9E3779B97F4A7C15) + (key >> np.uint64(29)), key)
            at = np.minimum(at + (word * factors[walk, step % factors.shape[1]] >> np.uint64(63)).astype(np.int64), lengths)
        keys[:, walk] = key
    return keys


def closest_passage(item: np.ndarray, words: np.ndarray) -> tuple[int, int]:
    """(edits, end): the fewest word edits that turn ``item`` into some passage of ``words``, and
    where that passage ends. Columns of the edit table are kept as bits of two integers."""
    n = len(item)
    full, top, where = (1 << n) - 1, 1 << n - 1, {}
    for i, word in enumerate(item.tolist()):
        where[word] = where.get(word, 0) | 1 << i
    more, less, edits, best = full, 0, n, (n, 0)
    for end, word in enumerate(words.tolist(), 1):
        same = where.get(word, 0)
        level = ((same & more) + more ^ more | same | less) & full
        up, down = less | ~(level | more) & full, more & level
        edits += bool(up & top) - bool(down & top)
        up, down = up << 1 & full, down << 1 & full
        more, less = down | ~(level | up) & full, up & level
        best = min(best, (edits, end))
    return best


class BenchmarkIndex:
    """Blocks and keys of a bounded set of items."""

    def __init__(self, items: list[tuple[object, str]]):
        hashes = WordHashes()
        found = [(i, w) for i, text in items if text and len(text.strip()) >= LEAST_CHARACTERS and len(w := hashes(text)) >= LEAST_WORDS]
        self.ids, self.words = [i for i, _ in found], [w for _, w in found]
        self.lengths = np.array([len(w) for w in self.words], np.int64)
        self.edits = (self.lengths * EDITS_PER_WORD).astype(np.int64)
        blocks: dict[int, list[tuple[int, int, int]]] = {}
        for k, w in enumerate(self.words):
            size = len(w) // (int(self.edits[k]) + 1)
            for b in range(int(self.edits[k]) + 1):
                blocks.setdefault(size, []).append((int(run_hashes(w[b * size : (b + 1) * size], size)[0]), k, b * size))
        self.blocks = {size: self._sorted(rows) for size, rows in blocks.items()}
        if self.words:
            keys = walk_keys(self.padded([(w, 0, len(w)) for w in self.words]), self.lengths)
            order = np.argsort(keys, axis=None, kind="stable")
            self.keys, self.owners = keys.ravel()[order], order // WALKS

    @staticmethod
    def _sorted(rows):
        """Hashes in order, their owners, and which low parts of a hash occur at all."""
        rows.sort()
        hashes, seen = np.array([r[0] for r in rows], np.uint64), np.zeros(1 << 20, bool)
        seen[hashes & np.uint64(len(seen) - 1)] = True
        return hashes, np.array([r[1:] for r in rows], np.int64), seen

    @staticmethod
    def padded(parts: list[tuple[np.ndarray, int, int]]) -> np.ndarray:
        out = np.zeros((len(parts), max(n for _, _, n in parts)), np.uint64)
        for row, (words, start, n) in zip(out, parts):
            part = words[start : start + n]
            row[: len(part)] = part
        return out

    def windows(self, words: np.ndarray) -> np.ndarray:
        """Distinct (start, length) of the item-sized windows to look at."""
        found = []
        for size, (hashes, owners, seen) in self.blocks.items():
            runs = run_hashes(words, size)
            at = np.nonzero(seen[runs & np.uint64(len(seen) - 1)])[0]
            at = at[hashes[np.minimum(np.searchsorted(hashes, runs[at]), len(hashes) - 1)] == runs[at]]
            if not len(at):
                continue
            first = np.searchsorted(hashes, runs[at])
            n = np.searchsorted(hashes, runs[at], "right") - first
            row = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
            item, offset = owners[row].T
            start = np.repeat(at, n) - offset
            for shift in np.linspace(-1, 1, SHIFTS):
                moved = start + np.rint(shift * self.edits[item]).astype(np.int64)
                found.append(np.stack([np.clip(moved, 0, max(0, len(words) - 1)), self.lengths[item]], axis=1))
        return np.unique(np.concatenate(found), axis=0) if found else np.zeros((0, 2), np.int64)

    def search(self, texts: list[np.ndarray]) -> Iterator[tuple[int, int, int, int]]:
        """(text, item, edits, first word) of every item found in each text, at its best place."""
        looked = [(t, int(s), int(n)) for t, words in enumerate(texts) if self.words for s, n in self.windows(words)]
        best: dict[tuple[int, int], tuple[int, int]] = {}
        for first in range(0, len(looked), 4096):
            part = looked[first : first + 4096]
            keys = walk_keys(self.padded([(texts[t], s, n) for t, s, n in part]), np.array([n for _, _, n in part]))
            low, high = (np.searchsorted(self.keys, keys, side) for side in ("left", "right"))
            pairs = {(w, int(i)) for w, walk in zip(*np.nonzero(high > low))
                     for i in self.owners[low[w, walk] : high[w, walk]]}
            for w, item in sorted(pairs):
                t, start, n = part[w]
                if best.get((t, item), (1, 0))[0] == 0:
                    continue
                slack = int(self.edits[item])
                begin = max(0, start - slack)
                edits, end = closest_passage(self.words[item], texts[t][begin : start + n + slack])
                if edits <= slack:
                    best[t, item] = min(best.get((t, item), (n, 0)), (edits, max(0, begin + end - n)))
        return ((t, item, *found) for (t, item), found in sorted(best.items()))


def benchmark_blocks(items: DataFrame, id_col: str = "item_id", text_col: str = "text") -> Iterator[BenchmarkIndex]:
    block = []
    for row in items.select(id_col, text_col).toLocalIterator():
        block.append((row[0], row[1]))
        if len(block) == ITEMS_AT_ONCE:
            yield BenchmarkIndex(block)
            block = []
    yield BenchmarkIndex(block)


def find_benchmark_passages(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """(document, item, item_words, edits, similarity, first_word) of each item in each document."""
    rows = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    item_type = items.schema[item_id_col].dataType
    schema = f"doc {rows.schema['doc'].dataType.simpleString()}, item {item_type.simpleString()}, " \
             "item_words long, edits long, first_word long"
    found = None
    for index in benchmark_blocks(items, item_id_col, item_text_col):
        part = rows.mapInArrow(_searcher(rows.sparkSession.sparkContext.broadcast(index), item_type), schema)
        found = part if found is None else found.unionByName(part)
    return found.select(F.col("doc").alias(id_col), F.col("item").alias(item_id_col), "item_words", "edits",
                        (1 - F.col("edits") / F.col("item_words")).alias("similarity"), "first_word")


def _searcher(shared, item_type):
    def run(batches):
        from pyspark.sql.pandas.types import to_arrow_type

        index, hashes = shared.value, WordHashes()
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                rows = batch.slice(first, 256)
                hits = list(index.search([hashes(t or "") for t in rows.column(1).to_pylist()]))
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0).take(pa.array([h[0] for h in hits], pa.int64())),
                     pa.array([index.ids[h[1]] for h in hits], to_arrow_type(item_type)),
                     *(pa.array(column, pa.int64()) for column in
                       ([int(index.lengths[h[1]]) for h in hits], [h[2] for h in hits], [h[3] for h in hits]))],
                    ["doc", "item", "item_words", "edits", "first_word"])
    return run


def drop_contaminated(docs: DataFrame, items: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    for index in benchmark_blocks(items):
        docs = docs.filter(~_holds_item(docs.sparkSession.sparkContext.broadcast(index))(F.col(text_col)))
    return docs


def _holds_item(shared):
    @F.pandas_udf("boolean")
    def holds(texts):
        import pandas as pd

        hashes, found = WordHashes(), np.zeros(len(texts), bool)
        for first in range(0, len(texts), 256):
            for t, *_ in shared.value.search([hashes(x or "") for x in texts.iloc[first : first + 256]]):
                found[first + t] = True
        return pd.Series(found)
    return holds


def document_benchmark_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every benchmark item found in every document, to keep evaluation data out of training."""
    return find_benchmark_passages(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
