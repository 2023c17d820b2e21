"""SentencePiece encoding against the library itself, and spans against the original texts."""

import os

import numpy as np
import pytest

from prepkit.llm.pieces import Normaliser, PieceCodec, character_map, encode_texts

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
TEXTS = ["", " ", "  two  spaces ", "Grüße, 東京! ▁ mark", "tab\tand\nline", "🙂 emoji‍🙂", "<s> </s> <unk> <0x41>",
         "ﬁne ½ ①②  Å Å ｶﾞ", "x" * 5000, "a b " * 3000, "\u0000 zero", "한국어 텍스트"]


@pytest.fixture(scope="module")
def model():
    with open(MODEL, "rb") as f:
        return f.read()


def test_ids_and_decoded_texts_equal_the_library(model):
    from sentencepiece import SentencePieceProcessor

    codec, library = PieceCodec(model), SentencePieceProcessor(model_proto=model)
    for text in TEXTS:
        ids = codec.encode(text)[0]
        assert ids.tolist() == library.encode(text, add_eos=True)
        assert codec.decode(ids) == library.decode(ids.tolist())


def test_spans_cover_each_text_without_gaps(model):
    codec = PieceCodec(model)
    for text in TEXTS:
        _, starts, ends = codec.encode(text)
        assert ends[-1] == len(text.encode()) and starts[0] == 0
        assert (starts[1:] == ends[:-1]).all()


def test_forgotten_words_do_not_change_ids(model, monkeypatch):
    codec, texts = PieceCodec(model), [" Grüße an  alle: 12 Äpfel," * n + "x" * 200 for n in (1, 2, 3)]
    whole = [codec.encode(text) for text in texts]
    monkeypatch.setattr("prepkit.llm.pieces.REMEMBERED_CHARACTERS", 10)
    assert all((a == b).all() for text, known in zip(texts, whole) for a, b in zip(known, codec.encode(text)))
    assert codec.encode(texts[0])[0].tolist() == codec.whole.encode(texts[0], add_eos=True)


@pytest.mark.parametrize("rules", ["nmt_nfkc", "nmt_nfkc_cf"])
@pytest.mark.parametrize("squeeze", [True, False])
def test_normalised_texts_equal_the_library(rules, squeeze):
    from sentencepiece import SentencePieceNormalizer
    from sentencepiece import sentencepiece_model_pb2 as format

    library = SentencePieceNormalizer(rule_name=rules, add_dummy_prefix=True, escape_whitespaces=True,
                                      remove_extra_whitespaces=squeeze)
    spec = format.ModelProto.FromString(library.serialized_model_proto()).normalizer_spec
    normalise = Normaliser(spec)
    assert len(character_map(spec.precompiled_charsmap)) > 1000
    for text in TEXTS:
        normal, first, last = normalise(text)
        assert normal.decode() == library.normalize(text)
        assert len(first) == len(last) == len(normal) and (first <= last).all()
        assert (np.diff(first) >= 0).all()


def test_rows_keep_their_ids_and_odd_rows_have_results(spark, model):
    rows = [(1, None, 5), (2, "", 5), (3, "same", 5), (3, "same", 5), (4, "long text " * 50_000, 5)]
    out = encode_texts(spark.createDataFrame(rows, "doc_id long, text string, ids int"), MODEL).collect()
    assert sorted((r.doc_id, len(r.ids)) for r in out)[:4] == [(1, 1), (2, 1), (3, 2), (3, 2)]
    assert {r.doc_id: r.decoded for r in out} == {1: "", 2: "", 3: "same", 4: "long text " * 50_000}
    assert encode_texts(spark.createDataFrame([], "doc_id long, text string"), MODEL).count() == 0
