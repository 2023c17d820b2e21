"""Packing documents into training sequences of one fixed length with little padding.

Every document is encoded once. It is cut into pieces that fill a sequence alone and one
remainder; a remainder over half a sequence is halved near its middle, at a place drawn from
the document's id, so that thousands of equal documents still leave pieces of many lengths.

How the shorter pieces share sequences is decided on their lengths alone. There are fewer
lengths than tokens in a sequence, so this table of counts stays small however many documents
there are. A minimum-bin-slack search fills one sequence at a time: it takes the longest piece
left, then a bitset of reachable sums over the other lengths finds the multiset that comes
closest to the capacity, and the counts are read back from the bitset's layers. The multiset is
repeated as often as the counts allow. Pieces are then numbered within their length and take
the places planned for these numbers.

Defined results: a null or empty text is one piece holding the end token; repeated rows are
packed each on its own; an empty table gives no pieces; other columns are ignored.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from array import array
from collections import Counter
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepkit.llm.numbering import number_within
from prepkit.llm.token_counts import slices_at_spaces
from prepkit.session import save_table
from prepkit.sources.tables import read_table

ID_BYTES = 4
# How byte-level vocabularies split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_SPACE = re.compile(r"\s\s{999}")


def byte_alphabet() -> dict[str, int]:
    """The byte that each character stands for in a byte-level vocabulary: visible Latin-1
    characters for themselves, the characters from U+0100 on for the other bytes in order."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class TokenIds:
    """Token ids of texts as little-endian 32-bit numbers, for byte-level BPE vocabularies whose
    ids follow the order of their merges.

    ``tiktoken`` gives the same ids as ``tokenizers`` in a third of the time. It knows no special
    tokens here and cannot take very long runs of white space, so slices with either go to
    ``tokenizers``.
    """

    def __init__(self, vocabulary: str):
        import tiktoken
        from tokenizers import Tokenizer

        stated = json.loads(vocabulary)
        splitter = stated["pre_tokenizer"] or {}
        if splitter.get("type") != "ByteLevel" or splitter.get("add_prefix_space") or stated["normalizer"]:
            raise ValueError("packing needs a byte-level vocabulary without normalizer and prefix space")
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [t["content"] for t in stated["added_tokens"]]
        byte_of = byte_alphabet()
        ranks = {bytes(map(byte_of.__getitem__, token)): i for token, i in stated["model"]["vocab"].items()
                 if token not in self.special}
        self.encoding = tiktoken.Encoding("packing", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def __call__(self, text: bytes) -> bytes:
        return b"".join(self._slice(part.decode()) for part in slices_at_spaces(text))

    def _slice(self, text: str) -> bytes:
        if any(token in text for token in self.special) or LONG_SPACE.search(text):
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        return array("I", self.encoding.encode_ordinary(text)).tobytes()


@lru_cache(maxsize=1)
def token_ids(vocabulary: str) -> TokenIds:
    """One encoder for all tasks of a worker process."""
    return TokenIds(vocabulary)


def cut_points(n_tokens: int, capacity: int, draw: int) -> list[int]:
    """Where a document of ``n_tokens`` is cut: after each full sequence, and within a last part
    of over half a sequence at a place that ``draw`` picks from its middle half."""
    cuts = list(range(0, n_tokens, capacity))
    rest = n_tokens - cuts[-1]
    if capacity // 2 < rest < capacity:
        cuts.append(cuts[-1] + rest // 4 + draw % (rest // 2))
    return [*cuts, n_tokens]


def encode_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int, id_col: str = "doc_id",
                  text_col: str = "text", with_ids: bool = True) -> DataFrame:
    """(doc_id, start, length, ids_crc32, doc_tokens, ids): the pieces of every document, with
    ``end_id`` after its last token."""
    with open(tokenizer_path, encoding="utf-8") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(f.read())

    def pieces(batches):
        encode = token_ids(vocabulary.value)
        end = array("I", [end_id]).tobytes()
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                out = [[], [], [], [], [], []]
                for doc, text in zip(*(c.to_pylist() for c in batch.slice(first, 256).columns)):
                    ids = encode((text or "").encode()) + end
                    n = len(ids) // ID_BYTES
                    cuts = cut_points(n, capacity, zlib.crc32(str(doc).encode()))
                    for a, b in zip(cuts, cuts[1:]):
                        part = ids[a * ID_BYTES : b * ID_BYTES]
                        for column, value in zip(out, (doc, a, b - a, zlib.crc32(part), n, part if with_ids else None)):
                            column.append(value)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(out[0], batch.schema[0].type), *(pa.array(c, pa.int64()) for c in out[1:5]),
                     pa.array(out[5], pa.binary())], ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    found = rows.mapInArrow(pieces, f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long, ids binary")
    return found if with_ids else found.drop("ids")


def closest_fill(counts: Counter, lengths: list[int], room: int) -> Counter:
    """The multiset of available ``lengths`` (longest first) with the largest sum up to ``room``.

    Bit s of ``sums`` says that sum s can be reached. Each layer adds a bundle of 1, 2, 4...
    pieces of one length; going back through the layers tells which bundles made the best sum.
    """
    sums, layers, within = 1, [], (1 << room + 1) - 1
    for length in lengths:
        left, bundle = min(counts[length], room // length), 1
        while left > 0:
            take = min(bundle, left)
            layers.append((sums, length, take))
            sums |= sums << length * take & within
            left, bundle = left - take, bundle * 2
        if sums >> room & 1:
            break
    best, chosen = sums.bit_length() - 1, Counter()
    for before, length, take in reversed(layers):
        if not before >> best & 1:
            chosen[length] += take
            best -= length * take
    return chosen


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Places for all pieces: (length, first number, end number, pieces in each sequence, first
    sequence, offset of the first piece there)."""
    counts, used, places, sequence = Counter(counts), Counter(), [], 0
    while counts:
        longest = max(counts)
        counts[longest] -= 1
        chosen = closest_fill(counts, [n for n in sorted(counts, reverse=True) if n <= capacity - longest],
                              capacity - longest)
        counts[longest] += 1
        chosen[longest] += 1
        repeats, offset = min(counts[n] // k for n, k in chosen.items()), 0
        for n, k in sorted(chosen.items(), reverse=True):
            places.append((n, used[n], used[n] + k * repeats, k, sequence, offset))
            used[n] += k * repeats
            counts[n] -= k * repeats
            offset += n * k
            if not counts[n]:
                del counts[n]
        sequence += repeats
    return places


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` (a saved table from ``encode_pieces``) with sequence_id and offset.

    The plan has at most a few places for each possible length, whatever the number of pieces,
    so it is safe to broadcast.
    """
    spark = pieces.sparkSession
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    plan = spark.createDataFrame(plan_sequences(counts, capacity),
                                 "_length long, _from long, _to long, _each long, _sequence long, _offset long")
    numbered = number_within(pieces.withColumn("_key", F.xxhash64("doc_id", "start")), "length", "_key", "_number")
    place = F.col("_number") - F.col("_from")
    return numbered.join(F.broadcast(plan), (F.col("length") == F.col("_length")) & (F.col("_number") >= F.col("_from"))
                         & (F.col("_number") < F.col("_to"))) \
        .withColumn("sequence_id", F.col("_sequence") + F.floor(place / F.col("_each"))) \
        .withColumn("offset", F.col("_offset") + place % F.col("_each") * F.col("length")) \
        .select(*pieces.columns, "sequence_id", "offset")


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 1,
                   id_col: str = "doc_id", text_col: str = "text", with_ids: bool = True) -> DataFrame:
    """Pieces of all documents with their sequence and their offset in it. ``with_ids`` adds the
    token ids as little-endian 32-bit numbers."""
    pieces = save_table(encode_pieces(docs, tokenizer_path, capacity, end_id, id_col, text_col, with_ids), "pieces")
    return pack_pieces(pieces, capacity)


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into training sequences of 2048 tokens."""
    return pack_documents(read_table(spark, base_dir, "documents"),
                          os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), with_ids=False)
