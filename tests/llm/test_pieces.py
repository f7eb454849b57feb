"""SentencePiece ids and texts against the library itself."""

from __future__ import annotations

import os

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from hearth.llm import pieces

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
ODD = ["", " ", "   a  b ", "▁ ▁▁x", "a\0b", "<s> </s> <0x0A>", "tab\tand\r\nfeeds\n\n", "🎉 é ​",
       "unspacedwords" * 400, "=" * 3000, "漢字かな" * 50, None]


def test_ids_and_texts_are_the_library_s(spark, corpus, nothing, texts):
    library = SentencePieceProcessor(model_file=VOCABULARY)
    odd = spark.createDataFrame([(1000 + i, t) for i, t in enumerate(ODD)], "doc_id long, text string")
    encoded = pieces.encode_pieces(corpus.select("doc_id", "text").union(odd), VOCABULARY)
    found = [(r.doc_id, list(r.ids), r.decoded) for r in pieces.decode_pieces(encoded, VOCABULARY).collect()]
    want = []
    for i, t in [*texts, *((1000 + i, t) for i, t in enumerate(ODD))]:
        ids = library.encode(t or "", add_eos=True)
        want.append((i, ids, library.decode(ids)))
    key = lambda row: (row[0] is None, row[0] or 0, row[1])
    assert sorted(found, key=key) == sorted(want, key=key)
    assert pieces.encode_pieces(nothing, VOCABULARY).isEmpty()


def test_agendas_side_by_side_merge_like_single_ones():
    encoder = pieces.PieceEncoder(VOCABULARY)
    words = ["▁thesethree", "aaaaaaaaaaaa", "▁▁▁▁▁▁▁", "----====----", "ééañ", "漢x", "a" * 100, "b"]
    codes = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
    part, ids = encoder.merged_together(codes, np.repeat(np.arange(len(words)), [len(w) for w in words]))
    assert [tuple(ids[part == k].tolist()) for k in range(len(words))] == [encoder.merged(w) for w in words]


def test_texts_longer_than_a_stretch(monkeypatch):
    monkeypatch.setattr(pieces, "STRETCH", 7)
    encoder = pieces.PieceEncoder(VOCABULARY)
    texts = ["some  words, and\n\nmore   of them; unbrokenrunsofletters stay whole ", "", "x"]
    assert [i.tolist() for i in encoder.encode(texts)] == [encoder.library.encode(t, add_eos=True) for t in texts]


@pytest.mark.parametrize("remembered", [1 << 22, 3])
def test_words_of_earlier_texts_are_merged_once(monkeypatch, remembered):
    monkeypatch.setattr(pieces, "REMEMBERED", remembered)
    encoder, merged = pieces.PieceEncoder(VOCABULARY), []
    together = encoder.merged_together
    monkeypatch.setattr(encoder, "merged_together", lambda codes, of: merged.append(of[-1] + 1) or together(codes, of))
    texts = ["some words of a text", "a text of other words", "some other text"]
    assert [encoder.encode([t])[0].tolist() for t in texts] == [encoder.library.encode(t, add_eos=True) for t in texts]
    assert merged == ([5, 1] if remembered > 3 else [5, 5, 3])


def test_ids_unlike_the_library_s_stop_the_job():
    encoder = pieces.PieceEncoder(VOCABULARY)
    encoder.pairs = encoder.pairs[:, :1]
    with pytest.raises(ValueError):
        encoder.encode(["the other"])


def test_decoding_keeps_other_columns(spark):
    rows = spark.createDataFrame([("k", None, 5), ("l", [2], 6)], "key string, ids array<int>, decoded int")
    assert [tuple(r) for r in pieces.decode_pieces(rows, VOCABULARY).collect()] == [("k", None, ""), ("l", [2], "")]
