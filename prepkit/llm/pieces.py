"""Encoding texts into SentencePiece ids, each with the bytes of the text it came from.

A model first normalises a text: at every place the longest entry of its character map is replaced,
spaces become visible marks and may be squeezed, and a mark may be put in front. Here this is done
with a record of where every normalised byte came from. The model's own library then cuts the
normalised text into pieces, and each piece is projected back onto the original bytes:

* an unchanged byte belongs to itself, also where a character is spelled out in single bytes;
* what the character map wrote belongs to all the bytes it replaced;
* the mark in front and the end id belong to no byte, so their span is empty.

Texts are cut into words before the space marks, and the ids of words met before are remembered. This is
done only if no piece of the vocabulary crosses such a place, so the ids stay the same.

Defined results: null counts as empty, and an empty text has no id but the end id; repeated rows get
equal answers; an empty table gives an empty table; other columns of the input are not read.
"""

from __future__ import annotations

import os
import re
import struct
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepkit.sources.tables import read_table

MARK = "▁"
WORD = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")
REMEMBERED_CHARACTERS, LONG_WORD = 12_000_000, 100
BATCH_BYTES = 1 << 20


def character_map(compiled: bytes) -> dict[str, str]:
    """The entries of a compiled character map.

    The map is a double-array trie over the UTF-8 bytes of the entries, behind its own size, and
    in front of the replacements, which end in a zero byte each. A unit of the trie holds a label
    in its low byte, the distance to its children from bit 10 on (times 256 if bit 9 is set), and
    in bit 8 whether an entry ends there.
    """
    if not compiled:
        return {}
    (size,) = struct.unpack_from("<I", compiled)
    units, replacements = np.frombuffer(compiled, "<u4", size // 4, 4), compiled[4 + size :]
    labels = units & np.uint32(0x800000FF)
    below = (units >> np.uint32(10)).astype(np.int64) << np.where(units & np.uint32(1 << 9), 8, 0)
    found, open_nodes = {}, [(0, b"")]
    while open_nodes:
        node, key = open_nodes.pop()
        base = node ^ int(below[node])
        if key and units[node] >> np.uint32(8) & np.uint32(1):
            start = int(units[base]) & 0x7FFFFFFF
            found[key.decode()] = replacements[start : replacements.index(b"\0", start)].decode()
        children = base ^ np.arange(1, 256)
        fits = children < len(units)
        for child in children[fits][labels[children[fits]] == np.arange(1, 256)[fits]].tolist():
            open_nodes.append((child, key + bytes([base ^ child])))
    return found


class Normaliser:
    """Normalises texts as a model demands and remembers the source of every byte."""

    def __init__(self, spec, kept: list[str] = ()):
        """``spec`` is the model's normaliser part; ``kept`` are symbols that stay as they are."""
        self.spec = spec
        self.entries = character_map(spec.precompiled_charsmap)
        self.kept = sorted(kept, key=len, reverse=True)
        self.longest = max(map(len, self.entries), default=0)
        starts = {key[0] for key in [*self.entries, *self.kept]}
        self.starts = re.compile("[" + "".join(map(re.escape, sorted(starts))) + "]") if starts else None

    def _replacements(self, text: str):
        """(start, end, new text) of every place that changes, longest entries first."""
        done = 0
        for match in self.starts.finditer(text) if self.starts else ():
            at = match.start()
            if at < done:
                continue
            symbol = next((s for s in self.kept if text.startswith(s, at)), None)
            if symbol:
                done = at + len(symbol)
                continue
            for end in range(min(len(text), at + self.longest), at, -1):
                new = self.entries.get(text[at:end])
                if new is not None:
                    yield at, end, new
                    done = end
                    break

    def __call__(self, text: str) -> tuple[bytes, np.ndarray, np.ndarray]:
        """(normalised bytes, first source byte of each, end of the source of each)."""
        parts, first, last, at, offset = [], [], [], 0, 0
        for start, end, new in [*self._replacements(text), (len(text), len(text), "")]:
            same, old, new = text[at:start].encode(), len(text[start:end].encode()), new.encode()
            parts += [same, new]
            first += [np.arange(offset, offset + len(same), dtype=np.int32), np.full(len(new), offset + len(same), np.int32)]
            last += [first[-2] + 1, first[-1] + old]
            offset, at = offset + len(same) + old, end
        data, first, last = np.frombuffer(b"".join(parts), np.uint8), np.concatenate(first), np.concatenate(last)
        space = data == 32
        if self.spec.remove_extra_whitespaces:
            keep = ~(space & np.concatenate([[True], space[:-1]])) if len(space) else space
            inner = np.nonzero(~space)[0]
            keep[inner[-1] + 1 if len(inner) else 0 :] = False
            data, first, last, space = data[keep], first[keep], last[keep], space[keep]
        if not len(data):
            return b"", first, last
        text = data.tobytes()
        if self.spec.escape_whitespaces:
            wide = np.where(space, 3, 1)
            text, first, last = text.replace(b" ", MARK.encode()), np.repeat(first, wide), np.repeat(last, wide)
        if self.spec.add_dummy_prefix:
            mark = MARK.encode() if self.spec.escape_whitespaces else b" "
            text, origin = mark + text, np.full(len(mark), first[0], np.int32)
            first, last = np.concatenate([origin, first]), np.concatenate([origin, last])
        return text, first, last


class PieceCodec:
    """Encodes and decodes with one model."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor
        from sentencepiece import sentencepiece_model_pb2 as format

        proto = format.ModelProto.FromString(model)
        if proto.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError("models that mark the end of words are not supported")
        kinds = format.ModelProto.SentencePiece
        self.normalise = Normaliser(format.NormalizerSpec.FromString(proto.normalizer_spec.SerializeToString()),
                                    [p.piece for p in proto.pieces if p.type == kinds.USER_DEFINED])
        self.lengths = np.array([1 if p.type == kinds.BYTE else len(p.piece.encode()) for p in proto.pieces])
        self.cuttable = not any(MARK in p.piece.lstrip(MARK) for p in proto.pieces)
        self.known: dict[str, dict[str, bytes]] = {"": {}, MARK: {}}
        self.remembered = 0
        self.whole = SentencePieceProcessor(model_proto=model)
        spec = proto.normalizer_spec
        spec.precompiled_charsmap = b""
        spec.add_dummy_prefix = spec.remove_extra_whitespaces = spec.escape_whitespaces = False
        self.plain = SentencePieceProcessor(model_proto=proto.SerializeToString())

    def _ids(self, text: str) -> np.ndarray:
        """Ids of a normalised text."""
        if not self.cuttable:
            return np.array(self.plain.encode(text, num_threads=1), np.int32)
        # Usually each word has one mark in front, which need not be kept with it.
        mark = MARK if text.startswith(MARK) and 2 * MARK not in text else ""
        words, known = text[1:].split(MARK) if mark else WORD.findall(text), self.known[mark]
        new = list(set(words).difference(known))
        if new:
            if self.remembered > REMEMBERED_CHARACTERS:
                self.known[""].clear()
                self.known[MARK].clear()
                self.remembered, new = 0, list(set(words))
            found = self.plain.encode([mark + word for word in new], num_threads=1)
            known.update(zip(new, (array("i", ids).tobytes() for ids in found)))
            self.remembered += sum(map(len, new))
        ids = np.frombuffer(b"".join(map(known.__getitem__, words)), np.int32)
        for word in new:
            if len(word) > LONG_WORD:
                self.remembered -= len(word)
                del known[word]
        return ids

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(ids, first byte of each, end of each) of a text, the end id last."""
        data, first, last = self.normalise(text)
        normal = data.decode()
        ids = self._ids(normal)
        lengths, unknown = self.lengths[ids], ids == self.plain.unk_id()
        if unknown.any():  # an unknown piece is as long as what it stands for
            ids = np.array(self.plain.encode(normal, num_threads=1), np.int32)
            surfaces = self.plain.encode(normal, out_type=str, num_threads=1)
            lengths = np.where(ids == self.plain.unk_id(), [len(s.encode()) for s in surfaces], self.lengths[ids])
        ends, size = np.cumsum(lengths), len(text.encode())
        return (np.append(ids, np.int32(self.whole.eos_id())), np.append(first[ends - lengths], size),
                np.append(last[ends - 1], size))

    def decode(self, ids: np.ndarray) -> str:
        return self.whole.decode(ids.tolist())


@lru_cache(maxsize=1)
def piece_codec(model: bytes) -> PieceCodec:
    """One codec for all tasks of a worker process."""
    return PieceCodec(model)


def encode_texts(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, ids, starts, ends, decoded) of each row: piece ids with the end id last, the span of
    UTF-8 bytes behind each id, and the text that the ids decode to.

    The driver reads the model file and sends its content along, so executors need no copy.
    """
    with open(model_path, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches):
        codec = piece_codec(model.value)
        for batch in batches:
            rows, held = [], 0
            for i in range(batch.num_rows):
                text = batch.column(1)[i].as_py() or ""
                ids, starts, ends = codec.encode(text)
                rows.append((ids, starts.astype(np.int32), ends.astype(np.int32), codec.decode(ids)))
                held += len(text)
                if held >= BATCH_BYTES or i == batch.num_rows - 1:
                    offsets = pa.array(np.cumsum([0, *(len(r[0]) for r in rows)]), pa.int32())
                    lists = [pa.ListArray.from_arrays(offsets, np.concatenate(c)) for c in list(zip(*rows))[:3]]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(i + 1 - len(rows), len(rows)), *lists, pa.array([r[3] for r in rows])],
                        ["id", "ids", "starts", "ends", "decoded"])
                    rows, held = [], 0

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, ids array<int>, starts array<int>, ends array<int>, decoded string") \
        .withColumnRenamed("id", id_col)


def document_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Length and checksums of every document's ids and of the text they decode to, so that a
    tokenized corpus can be compared with another one without shipping it."""
    found = encode_texts(read_table(spark, base_dir, "documents"),
                         os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
