"""Near-duplicate texts by SimHash fingerprints that differ in at most two bits.

Each text becomes a 64-bit fingerprint of its word shingles. Equal fingerprints are grouped
first, so copies cost nothing later. A fingerprint has three segments. If two fingerprints
differ in at most two bits, one segment is equal in both, and the segment after it differs in
at most two bits. That next segment is read as a word of the perfect binary Golay code: a word
and its neighbour at two bits or less always lie within four bits of a common codeword, and a
word has at most six codewords so near. The equal segment with each of those codeword numbers
makes the keys of a fingerprint, and fingerprints that share a key are compared bit by bit.

A key that very many different fingerprints share is not compared pair by pair. Its
fingerprints are listed under themselves and their 64 one-bit changes instead: two of them
meet in such a list exactly if they differ in at most two bits, and a list links its members
to the smallest one.

Defined results: texts without words, null and empty ones included, have fingerprint 0 and are
linked like any others; repeated rows share a group; an empty table gives an empty table.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepkit.llm.components import connected_components
from prepkit.session import save_table
from prepkit.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 2
CROWDED = 64
HASH_SEED = 42
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and width
GOLAY_POLYNOMIAL = 0b101011100011
GOLAY_BITS, GOLAY_DATA_BITS, GOLAY_RADIUS = 23, 12, 4


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Bit i is set if it is set in more than half the shingles' hashes. A-Z are lower-cased and
    words are separated by ASCII white space; a shorter text is one shingle."""
    from xxhash import xxh64_intdigest

    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = min(shingle_words, len(words)) - 1
    spans = zip(starts[: len(words) - last].tolist(), ends[last:].tolist())
    hashes = np.fromiter((xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in spans), np.uint64, len(words) - last)
    ones = np.zeros(64, np.int64)
    for part in np.array_split(hashes, len(hashes) // 8192 + 1):
        ones += np.unpackbits(part.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little") \
            .sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little", signed=True)


def add_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(id, fingerprint as a signed long) of every row."""
    def run(batches):
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                rows = batch.slice(first, 256)
                found = [fingerprint((t or "").encode(), shingle_words) for t in rows.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(found, pa.int64())], ["id", "bits"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, bits long")


def _remainder(words: np.ndarray) -> np.ndarray:
    """Syndromes: remainders of 23-bit words after division by the code's polynomial."""
    words = words.copy()
    for bit in range(GOLAY_BITS - 1, GOLAY_BITS - GOLAY_DATA_BITS - 1, -1):
        words ^= np.where(words >> bit & 1, GOLAY_POLYNOMIAL << bit - (GOLAY_BITS - GOLAY_DATA_BITS), 0)
    return words


def near_codewords() -> np.ndarray:
    """For each syndrome, the error patterns of at most four bits that lead to a codeword, -1
    where there are fewer than six."""
    patterns = np.array([sum(1 << b for b in bits) for n in range(GOLAY_RADIUS + 1)
                         for bits in combinations(range(GOLAY_BITS), n)], np.int64)
    syndromes = _remainder(patterns)
    order = np.argsort(syndromes, kind="stable")
    table = np.full((1 << GOLAY_BITS - GOLAY_DATA_BITS, 6), -1, np.int64)
    syndromes = syndromes[order]
    table[syndromes, np.arange(len(order)) - np.searchsorted(syndromes, syndromes)] = patterns[order]
    return table


def segment_keys(bits: np.ndarray, errors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, key) for every key of the fingerprints: one equal segment with the number of a
    codeword near the next segment."""
    rows, keys = [], []
    parts = [bits.view(np.uint64).astype(np.uint64) >> np.uint64(s) & np.uint64((1 << w) - 1) for s, w in SEGMENTS]
    parts = [p.astype(np.int64) for p in parts]
    for i, equal in enumerate(parts):
        word = parts[(i + 1) % len(parts)]
        near = errors[_remainder(word)]
        row, which = np.nonzero(near >= 0)
        codeword = (word[row] ^ near[row, which]) >> GOLAY_BITS - GOLAY_DATA_BITS
        rows.append(row)
        keys.append((i << 34) | equal[row] << GOLAY_DATA_BITS | codeword)
    return np.concatenate(rows), np.concatenate(keys)


def fingerprint_links(distinct: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """(a, b): links that connect all fingerprints in column ``bits`` differing in at most two bits.

    Every linked pair is connected, directly or through others of its group.
    """
    errors = near_codewords()

    def run(batches):
        for batch in batches:
            bits = batch.column(0).to_numpy(zero_copy_only=False)
            row, key = segment_keys(bits, errors)
            yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(bits[row])], ["key", "bits"])

    keyed = distinct.select("bits").mapInArrow(run, "key long, bits long")
    shared = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    keyed = save_table(keyed.join(shared, "key"), "fingerprint-keys")
    few = keyed.filter(F.col("n") <= crowded)
    pairs = few.select("key", F.col("bits").alias("a")).join(few.select("key", F.col("bits").alias("b")), "key") \
        .filter((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS)).select("a", "b")
    many = keyed.filter(F.col("n") > crowded).select("bits").distinct()
    changes = F.array(F.lit(0).cast("long"), *[F.lit(1 << b if b < 63 else -(1 << 63)) for b in range(64)])
    listed = many.select("bits", F.explode(changes).alias("change")) \
        .select("bits", F.col("bits").bitwiseXOR(F.col("change")).alias("near"))
    smallest = listed.groupBy("near").agg(F.min("bits").alias("a"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    return pairs.unionByName(listed.join(smallest, "near").filter("a < bits").select("a", F.col("bits").alias("b")))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(id, fingerprint as 16 hex digits, component_id) of every row; the component is the
    smallest id that can be reached over fingerprints differing in at most two bits."""
    marked = save_table(add_fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    distinct = marked.groupBy("bits").agg(F.min("id").alias("first"))
    groups = connected_components(fingerprint_links(distinct), "a", "b")
    known = distinct.join(groups, F.col("bits") == F.col("node"), "left") \
        .select("bits", "first", F.coalesce("component", "bits").alias("component"))
    smallest = known.groupBy("component").agg(F.min("first").alias("component_id"))
    members = known.join(smallest, "component").select("bits", "component_id")
    return marked.join(members, "bits") \
        .select(F.col("id").alias(id_col), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with only the smallest id of each near-duplicate group, and only one row of it.
    Rows without an id cannot be told apart and stay."""
    ids = near_duplicate_groups(docs.select(id_col, text_col), id_col, text_col) \
        .groupBy(id_col).agg(F.min("component_id").alias("_component"), F.count(F.lit(1)).alias("_rows"))
    stays = F.col(id_col) == F.col("_component")
    ids = save_table(ids.filter(~stays | (F.col("_rows") > 1)).select(id_col, stays.alias("_stays")), "left-out")
    return docs.join(ids, id_col, "left_anti").select(*docs.columns) \
        .unionByName(docs.join(ids.filter("_stays"), id_col, "left_semi").dropDuplicates([id_col]).select(*docs.columns))


def document_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-duplicate group of every document, so that one of each group can be kept."""
    return near_duplicate_groups(read_table(spark, base_dir, "documents"))
