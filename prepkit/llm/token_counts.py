"""Token counts of whole texts: lengths only, without moving token ids between processes.

Texts arrive in Arrow batches and are encoded in smaller batches of about equal bytes. A text
is split at ASCII white space, where the tokenizer never joins two sides into one token, so a
text of any length is encoded in small pieces and its count is the sum over the pieces. Pieces
repeat heavily in natural text, so each task remembers the counts of those it has met.

Defined results: a null or empty text has no bytes and no tokens; repeated rows are counted
each on its own; an empty table gives an empty table; other columns of the input are ignored,
whatever their names.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepkit.sources.tables import read_table

BATCH_BYTES = 1 << 20
REMEMBERED_PIECES = 800_000
# Visible ASCII characters that neither open nor close a special token such as <|endoftext|>.
PLAIN = frozenset(range(33, 127)) - frozenset(b"<>|")


def byte_batches(texts: Iterable[bytes], batch_bytes: int = BATCH_BYTES) -> Iterator[list[bytes]]:
    """Consecutive texts in lists of about ``batch_bytes``; a longer text is a list of its own."""
    batch, size = [], 0
    for text in texts:
        if batch and size + len(text) > batch_bytes:
            yield batch
            batch, size = [], 0
        batch.append(text)
        size += len(text)
    if batch:
        yield batch


def slices_at_spaces(text: bytes, size: int = BATCH_BYTES) -> Iterator[bytes]:
    """``text`` in slices of about ``size`` bytes, each but the first starting at a single space
    between plain ASCII characters, so that no token crosses from one slice to the next."""
    start = 0
    while len(text) - start > size:
        cut = start + size
        while True:
            cut = text.find(b" ", cut)
            if cut < 0 or text[cut - 1] in PLAIN and text[cut + 1 : cut + 2] and text[cut + 1] in PLAIN:
                break
            cut += 1
        if cut < 0:
            break
        yield text[start:cut]
        start = cut
    yield text[start:]


class PieceLengths:
    """Counts tokens with ``encode_batch``, remembering the counts of white-space-free pieces."""

    def __init__(self, encode_batch: Callable[[list[str]], list], remembered: int = REMEMBERED_PIECES):
        self.encode_batch = encode_batch
        self.remembered = remembered
        self.known: dict[bytes, int] = {}

    def __call__(self, texts: list[bytes]) -> list[int]:
        totals = []
        for batch in byte_batches(texts):
            counts = [0] * len(batch)
            for i, text in enumerate(batch):
                for part in slices_at_spaces(text):
                    counts[i] += self._count(part.split())
            totals += counts
        return totals

    def _count(self, pieces: list[bytes]) -> int:
        known = self.known
        new = [p for p in set(pieces) if p not in known]
        if new:
            if len(known) > self.remembered:
                known.clear()
                new = list(set(pieces))
            known.update(zip(new, map(len, self.encode_batch([p.decode() for p in new]))))
        return sum(map(known.__getitem__, pieces))


@lru_cache(maxsize=1)
def piece_lengths(vocabulary: str) -> PieceLengths:
    """One counter for all tasks of a worker process, so that each starts with the pieces that
    earlier ones have met."""
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return PieceLengths(lambda texts: tokenizer.encode_batch_fast(texts, add_special_tokens=False))


def count_tokens(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                 max_tokens: int = 2048) -> DataFrame:
    """(id, n_bytes, n_tokens, over_limit) of each row of ``docs``.

    ``tokenizer_path`` names the JSON file of a tokenizer that drops white space. The driver
    reads it and sends its text along, so executors need no copy of the file. Begin, end and
    padding tokens are not added.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(f.read())

    def lengths(batches):
        count = piece_lengths(vocabulary.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                rows = batch.slice(start, 256)
                texts = [(t or "").encode() for t in rows.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array(map(len, texts), pa.int64()), pa.array(count(texts), pa.int64())],
                    ["id", "n_bytes", "n_tokens"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(lengths, f"id {kind}, n_bytes long, n_tokens long") \
        .select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > max_tokens).alias("over_limit"))


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts of every document under the lower-casing word vocabulary, for budgeting
    training runs and finding documents longer than one context."""
    return count_tokens(read_table(spark, base_dir, "documents"),
                        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
