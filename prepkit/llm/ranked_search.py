"""The best documents for each of many queries, ranked by their words.

A term counts the more, the rarer it is among the documents; and its repeats in one document count less
and less, the sooner the shorter that document is. All scores are whole numbers, so equal documents tie.
The length of a document enters through one small whole number, its normaliser m.

* Documents are ordered by m and dealt out in ranges, so that each task holds few strata, which are
  runs of documents with equal m. A stratum of any size may span several tasks.
* Within a stratum, a term adds the same to the score of all documents that hold it equally often.
  This amount is computed once, and the postings of a term are grouped by it.
* The most that a stratum's documents can reach for a query is the sum of the highest amounts of its
  terms. Each query visits the strata of a block by this bound and stops where its best documents so far
  are out of reach.

Queries travel to the tasks in blocks of bounded size, and more queries take more passes. Of each
document only the terms that queries of the block hold are kept.

Defined results: null texts have no terms and are neither counted nor found; each row of queries is
answered on its own, repeated ones too; equal scores are ordered by id, and repeated documents each
take a rank; without documents or queries the result is empty; other columns are not read.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prepkit.session import save_table
from prepkit.sources.tables import read_table

QUERY_BYTES = 8 << 20
BLOCK_DOCUMENTS = 1 << 16
# Digits, lower-case letters and all bytes of other scripts form terms; the rest separates them.
TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(TERM_BYTES).split()


def query_blocks(queries: DataFrame, id_col: str, text_col: str, limit: int = QUERY_BYTES) -> Iterator[list]:
    """[(id, terms with their counts), ...] of at most about ``limit`` bytes each, read one by one."""
    block, size = [], 0
    for query, text in queries.select(id_col, text_col).toLocalIterator():
        block.append((query, Counter(terms(text))))
        size += len(text or "")
        if size >= limit:
            yield block
            block, size = [], 0
    if block:
        yield block


def term_counts(docs: DataFrame, vocabulary: dict[bytes, int], id_col: str, text_col: str) -> DataFrame:
    """(doc, n, terms, counts): how many terms each document has, and how often each one of
    ``vocabulary``. Documents without any term are left out."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches):
        number = shared.value.get
        for batch in batches:
            for first in range(0, batch.num_rows, 512):
                rows, found = batch.slice(first, 512), []
                for i, text in enumerate(rows.column(1)):
                    words = terms(text.as_py())
                    if words:
                        known = np.fromiter(map(number, words, repeat(-1)), np.int32, len(words))
                        found.append((i, len(words), *np.unique(known[known >= 0], return_counts=True)))
                if found:
                    at, n, ids, counts = zip(*found)
                    offsets = pa.array(np.cumsum([0, *map(len, ids)]), pa.int32())
                    yield pa.RecordBatch.from_arrays(
                        [rows.column(0).take(pa.array(at)), pa.array(n, pa.int64()),
                         pa.ListArray.from_arrays(offsets, np.concatenate(ids)),
                         pa.ListArray.from_arrays(offsets, np.concatenate(counts).astype(np.int32))],
                        ["doc", "n", "terms", "counts"])

    return docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text")) \
        .mapInArrow(run, "doc long, n long, terms array<int>, counts array<int>")


class Stratum:
    """Documents of equal normaliser, with the postings of each term grouped by its count."""

    def __init__(self, m: int, docs: np.ndarray, lengths: np.ndarray, terms: np.ndarray, counts: np.ndarray,
                 weights: np.ndarray):
        owner = np.repeat(np.arange(len(docs)), lengths)
        order = np.lexsort((counts, terms))
        terms, counts, self.owner, self.docs = terms[order], counts[order].astype(np.int64), owner[order], docs
        starts = np.nonzero(np.diff(terms, prepend=-1) | np.diff(counts, prepend=-1))[0]
        amounts = weights[terms[starts]] * (1_000_000_000 * counts[starts] // (1000 * counts[starts] + 12 * m))
        self.amounts = np.repeat(amounts, np.diff(np.append(starts, len(terms)))).astype(np.float64)
        self.terms, self.first = np.unique(terms.astype(np.int64), return_index=True)
        self.last = np.append(self.first[1:], len(terms))
        self.highest = self.amounts[self.last - 1]  # amounts grow with the count

    def scores(self, query: np.ndarray, repeats: np.ndarray) -> np.ndarray:
        """Score of every document; sums stay far below 2^53, so doubles hold them exactly."""
        at = np.searchsorted(self.terms, query)
        held = np.nonzero((at < len(self.terms)) & (self.terms[np.minimum(at, len(self.terms) - 1)] == query))[0]
        ranges = [slice(self.first[i], self.last[i]) for i in at[held]]
        owner = np.concatenate([self.owner[r] for r in ranges])
        return np.bincount(owner, np.concatenate([self.amounts[r] * n for r, n in zip(ranges, repeats[held])]),
                           len(self.docs))


class BestDocuments:
    """The k best documents of each query among the strata searched so far."""

    def __init__(self, queries: list[tuple[np.ndarray, np.ndarray]], k: int):
        self.queries, self.k = queries, k
        self.best = [(np.zeros(0), np.zeros(0, np.int64)) for _ in queries]

    def search(self, strata: list[Stratum]) -> None:
        if not strata:
            return
        width = 1 + max(int(s.terms[-1]) for s in strata)
        held = np.concatenate([i * width + s.terms for i, s in enumerate(strata)])
        highest = np.concatenate([s.highest for s in strata])
        for q, (query, repeats) in enumerate(self.queries):
            known = query < width
            wanted = np.arange(len(strata))[:, None] * width + query[known]
            at = np.minimum(np.searchsorted(held, wanted), len(held) - 1)
            bounds = np.where(held[at] == wanted, highest[at], 0) @ repeats[known]
            for s in np.argsort(-bounds, kind="stable"):
                scores, docs = self.best[q]
                least = scores[-1] if len(scores) == self.k else 1
                if bounds[s] < least or bounds[s] <= 0:
                    break
                reached = strata[s].scores(query, repeats)
                close = np.nonzero(reached >= least)[0]
                scores, docs = np.append(scores, reached[close]), np.append(docs, strata[s].docs[close])
                order = np.lexsort((docs, -scores))[: self.k]
                self.best[q] = scores[order], docs[order]


def rank_blocks(batches, queries, weights: np.ndarray, k: int, block: int):
    """(query, doc, score) of the best documents among rows (m, doc, terms, counts) in order of m."""
    best, held = BestDocuments(queries, k), []

    def search(batch):
        m, docs = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        lengths = batch.column(2).value_lengths().to_numpy()
        terms, counts = (batch.column(i).flatten().to_numpy() for i in (2, 3))
        cuts = np.append(np.nonzero(np.diff(m, prepend=-1))[0], len(m))
        ends = np.concatenate([[0], np.cumsum(lengths)])
        best.search([Stratum(int(m[a]), docs[a:b], lengths[a:b], terms[ends[a] : ends[b]], counts[ends[a] : ends[b]],
                             weights) for a, b in zip(cuts[:-1], cuts[1:]) if ends[b] > ends[a]])

    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= block:
            search(pa.concat_batches(held))
            held = []
    if held:
        search(pa.concat_batches(held))
    for q, (scores, docs) in enumerate(best.best):
        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(docs), q), pa.int64()), pa.array(docs),
                                          pa.array(scores.astype(np.int64))], ["query", "doc", "score"])


def search_block(docs: DataFrame, block: list, id_col: str, text_col: str, k: int) -> DataFrame:
    """(query, doc, score, rank), where ``query`` is a place in ``block``."""
    vocabulary = {term: i for i, term in enumerate(sorted({t for _, query in block for t in query}))}
    counted = save_table(term_counts(docs, vocabulary, id_col, text_col), "term-counts")
    n_docs, n_terms = counted.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(len(vocabulary), np.int64)
    for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
    queries = [(np.array([vocabulary[t] for t in query], np.int64), np.array(list(query.values()), np.int64))
               for _, query in block]
    shared = docs.sparkSession.sparkContext.broadcast((queries, weights))
    normaliser = F.expr(f"75 + (25L * n * {n_docs}L) div {max(n_terms, 1)}L")
    found = counted.select(normaliser.alias("m"), "doc", "terms", "counts") \
        .repartitionByRange("m", "doc").sortWithinPartitions("m") \
        .mapInArrow(lambda batches: rank_blocks(batches, *shared.value, k, BLOCK_DOCUMENTS), "query long, doc long, score long")
    best = Window.partitionBy("query").orderBy(F.col("score").desc(), "doc")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)


def ranked_search(docs: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "doc_id", text_col: str = "text",
                  query_id_col: str = "item_id", query_text_col: str = "text") -> DataFrame:
    """(query id, rank, id, score) of the ``k`` best documents of each query, the best first. Ids of
    documents are whole numbers."""
    spark, kind = docs.sparkSession, queries.schema[query_id_col].dataType.simpleString()
    results = []
    for block in query_blocks(queries, query_id_col, query_text_col):
        names = spark.createDataFrame([(i, query) for i, (query, _) in enumerate(block)], f"query long, name {kind}")
        results.append(search_block(docs, block, id_col, text_col, k).join(names, "query")
                       .select(F.col("name").alias(query_id_col), "rank", F.col("doc").alias(id_col), "score"))
    nothing = spark.createDataFrame([], f"{query_id_col} {kind}, rank int, {id_col} long, score long")
    return reduce(DataFrame.unionByName, results) if results else nothing


def benchmark_rankings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents closest to each benchmark item by their words, to see what a model may have
    learned about it from the corpus."""
    return ranked_search(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
