"""Token counts and packed sequences against the tokenizer applied to each whole text."""

import os
import zlib
from array import array
from collections import Counter, defaultdict

import pytest

from prepkit.llm.packing import TokenIds, closest_fill, pack_documents, plan_sequences
from prepkit.llm.token_counts import count_tokens, slices_at_spaces

# Made-up texts: special tokens, all kinds of white space, marks that combine, no spaces at all.
TEXTS = [None, "", " ", "a", "Hello, world's  end.\n\n  x\t y ", "<|endoftext|> a  <|endoftext|>b", "é ́x   y  z",
         "x" * 5000, "don't  stop \x1c now\x85 ", "日本語 テキスト 123 4567", "one two three. " * 3000, " lead", "trail  "]


@pytest.mark.parametrize("limit", [2048, 3])
def test_counts_equal_the_whole_text(docs, tokenizer_dir, limit):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    whole = Tokenizer.from_file(path)
    for r in count_tokens(docs(TEXTS), path, max_tokens=limit).collect():
        text = TEXTS[r["doc_id"] - 1] or ""
        n = len(whole.encode(text, add_special_tokens=False).ids)
        assert (r["n_bytes"], r["n_tokens"], r["over_limit"]) == (len(text.encode()), n, n > limit)


@pytest.fixture(scope="module")
def byte_vocabulary(tokenizer_dir):
    with open(os.path.join(tokenizer_dir, "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def test_fast_ids_equal_those_of_the_tokenizer(byte_vocabulary):
    from tokenizers import Tokenizer

    whole, fast = Tokenizer.from_str(byte_vocabulary), TokenIds(byte_vocabulary)
    kinds = ["".join(f"a{chr(c)}b 1{chr(c)}2 {chr(c)} " for c in range(i, i + 64)) for i in range(0, 0xD800, 64)]
    long = [" " * 200_000 + "x", "\n \t" * 70_000, "a" * 300_000, "word " * 300_000 + "<|endoftext|>"]
    for text in [t or "" for t in TEXTS] + kinds + long:
        assert fast(text.encode()) == array("I", whole.encode(text, add_special_tokens=False).ids).tobytes()


def test_other_kinds_of_vocabulary_are_refused(tokenizer_dir):
    with open(os.path.join(tokenizer_dir, "word_bpe_49k.json"), encoding="utf-8") as f, \
            pytest.raises(ValueError, match="byte-level"):
        TokenIds(f.read())


def test_slices_put_together_are_the_text():
    text = ("some words here  and <b> there " * 50).encode()
    assert b"".join(slices_at_spaces(text, 40)) == text and len(list(slices_at_spaces(text, 40))) > 20


def test_packing_places_every_id_once(docs, tokenizer_dir):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    whole, texts = Tokenizer.from_file(path), TEXTS + ["copy of this text " * 20] * 40
    rows = pack_documents(docs(texts), path, capacity=64).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r["doc_id"]].append(r)
        by_sequence[r["sequence_id"]].append((r["offset"], r["length"]))
        assert r["ids_crc32"] == zlib.crc32(r["ids"])
    for doc, text in enumerate(texts, 1):
        ids = b"".join(r["ids"] for r in sorted(by_doc[doc], key=lambda r: r["start"]))
        assert ids == array("I", [*whole.encode(text or "", add_special_tokens=False).ids, 1]).tobytes()
    for pieces in by_sequence.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 64
    assert sum(r["length"] for r in rows) > 0.97 * 64 * len(by_sequence)
    assert pack_documents(docs([]), path).count() == 0


def test_fill_is_the_best_sum():
    from itertools import product

    counts = Counter({7: 2, 5: 1, 3: 4})
    for room in range(30):
        best = max(s for a, b, c in product(range(3), range(2), range(5)) if (s := 7 * a + 5 * b + 3 * c) <= room)
        chosen = closest_fill(counts, [7, 5, 3], room)
        assert sum(n * k for n, k in chosen.items()) == best and all(k <= counts[n] for n, k in chosen.items())
    places = plan_sequences({10: 1000, 6: 999, 4: 1001}, 10)
    assert Counter({n: sum(p[2] - p[1] for p in places if p[0] == n) for n in (10, 6, 4)}) == {10: 1000, 6: 999, 4: 1001}
