"""Finding license texts and notices in documents.

Documents and templates are compared as word bigrams, without case and outer punctuation. The
Dice coefficient of two texts is twice the number of bigrams they share, repeats counted, over
the number both have. A passage of a document matches a template at ``MIN_SIMILARITY`` or more.

A text of m bigrams reaches similarity s with a template of n bigrams only if m lies between
n * s / (2 - s) and n * (2 - s) / s, and if they share at least the first of these numbers. So
templates that share less with a whole document are left out first. Of the others, every passage
of every such length is scored, and shortened or extended licenses are found inside longer texts.

Texts of different licenses resemble each other. Each template therefore proposes its most
similar passage, and the proposal that shares the most bigrams is kept. The text before it and
the text after it are then searched in the same way, until nothing matches.

Defined results: null and empty texts match nothing; a document gives one row for each license it
holds, with the most similar of its passages; repeated rows are reported each on its own; an empty
table gives an empty table.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepkit.llm.license_texts import TEMPLATES
from prepkit.llm.words import WordHashes, run_hashes
from prepkit.sources.tables import read_table

MIN_SIMILARITY = 0.8
CELLS_AT_ONCE = 1 << 20


def dice(a: np.ndarray, b: np.ndarray) -> float:
    """Similarity of two arrays of bigram hashes, repeats included."""
    shared = sum((Counter(a.tolist()) & Counter(b.tolist())).values())
    return 2 * shared / (len(a) + len(b)) if len(a) + len(b) else 0.0


def read_templates(folder: str) -> list[tuple[str, str]]:
    """(license, text) of every file in a folder of license texts, named after its file."""
    return [(path.stem if path.suffix == ".txt" else path.name, path.read_text(errors="replace"))
            for path in sorted(Path(folder).iterdir()) if path.is_file()]


class LicenseMatcher:
    def __init__(self, templates: list[tuple[str, str]]):
        self.hashes = WordHashes()
        found = [(name, run_hashes(self.hashes(text), 2)) for name, text in templates]
        self.names, bigrams = zip(*[(name, b) for name, b in found if len(b)])
        self.sizes = np.array([len(b) for b in bigrams])
        self.needed = self.sizes * MIN_SIMILARITY / (2 - MIN_SIMILARITY) - 1e-9
        # every bigram with the templates that hold it and how often they do
        owners = np.repeat(np.arange(len(bigrams)), self.sizes)
        held, times = np.unique(np.stack([np.concatenate(bigrams), owners.astype(np.uint64)]), axis=1, return_counts=True)
        self.owners, self.times = held[1].astype(np.int64), times
        self.known, self.first = np.unique(held[0], return_index=True)
        self.first = np.append(self.first, len(times))

    def __call__(self, text: str) -> Iterator[tuple[str, float, int, int]]:
        """(license, similarity, first word, words) of the best passage for each license."""
        bigrams = run_hashes(self.hashes(text), 2)
        at = np.minimum(np.searchsorted(self.known, bigrams), len(self.known) - 1)
        places = np.nonzero(self.known[at] == bigrams)[0]
        if len(places) < self.needed.min():
            return
        used, counts = np.unique(at[places], return_counts=True)
        n = self.first[used + 1] - self.first[used]
        rows = np.repeat(self.first[used] - np.cumsum(n) + n, n) + np.arange(n.sum())
        shared = np.bincount(self.owners[rows], np.minimum(self.times[rows], np.repeat(counts, n)), len(self.names))
        likely = {t: self._earlier(t, at, places, len(bigrams)) for t in np.nonzero(shared >= self.needed)[0].tolist()}
        best: dict[str, tuple[float, int, int]] = {}
        parts = [(0, len(bigrams))] if likely else []
        while parts:
            low, high = parts.pop()
            found = [(*passage, t) for t, earlier in likely.items() if (passage := self._closest(t, earlier, low, high))]
            if found:
                _, similarity, start, width, t = max(found, key=lambda f: (f[0], f[1], -f[2], -f[4]))
                match = (similarity, -start, width + 1)
                best[self.names[t]] = max(best.get(self.names[t], match), match)
                parts += [(low, start), (start + width, high)]
        yield from ((name, similarity, -start, words) for name, (similarity, start, words) in sorted(best.items()))

    def _earlier(self, template: int, at: np.ndarray, places: np.ndarray, n: int) -> np.ndarray:
        """For each bigram of a text, the last place where a passage may not start if the bigram is to
        count as shared: as many occurrences back as the template has of it. ``n`` where it has none."""
        mine = self.owners == template
        times = np.zeros(len(self.known), np.int64)
        times[np.searchsorted(self.first, np.nonzero(mine)[0], "right") - 1] = self.times[mine]
        places = places[times[at[places]] > 0]
        order = places[np.argsort(at[places], kind="stable")]
        back = np.arange(len(order)) - times[at[order]]
        earlier = np.full(n, n)
        earlier[order] = np.where((back >= 0) & (at[order[back]] == at[order]), order[back], -1)
        return earlier

    def _closest(self, template: int, earlier: np.ndarray, low: int, high: int) -> tuple[int, float, int, int] | None:
        """(shared, similarity, start, width) of the passage between two places that is most similar to
        the template, if it is similar enough."""
        n, needed = int(self.sizes[template]), self.needed[template]
        width = min(int(n * (2 - MIN_SIMILARITY) / MIN_SIMILARITY + 1e-9), high - low)
        if width < needed:
            return None
        part = np.append(earlier[low:high], np.full(width, len(earlier)))
        sums = np.append(0, np.cumsum(part < len(earlier)))
        # the most similar passage starts with a bigram of the template
        starts = np.nonzero((part[: high - low] < len(earlier)) & (sums[width : width + high - low] - sums[: high - low] >= needed))[0]
        best, widths = None, np.arange(1, width + 1)
        for some in np.array_split(starts, len(starts) * width // CELLS_AT_ONCE + 1) if len(starts) else []:
            shared = np.cumsum(part[some[:, None] + widths - 1] < some[:, None] + low, axis=1)
            similarity = 2 * shared / (n + widths)
            row, column = divmod(int(similarity.argmax()), width)
            if similarity[row, column] >= MIN_SIMILARITY and (best is None or similarity[row, column] > best[1]):
                best = int(shared[row, column]), float(similarity[row, column]), low + int(some[row]), column + 1
        return best


def find_licenses(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """(id, license, similarity, first_word, n_words) for each license in each document."""
    def run(batches):
        match = LicenseMatcher(templates)
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                rows = batch.slice(first, 256)
                found = [(i, *m) for i, text in enumerate(rows.column(1).to_pylist()) for m in match(text or "")]
                row, *columns = zip(*found) if found else [()] * 5
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0).take(pa.array(row, pa.int64())),
                     *(pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.float64(), pa.int64(), pa.int64())))],
                    ["id", "license", "similarity", "first_word", "n_words"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, license string, similarity double, first_word long, n_words long") \
        .withColumnRenamed("id", id_col)


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """The licenses that documents state or contain, to decide what may be trained on."""
    return find_licenses(read_table(spark, base_dir, "documents"))
