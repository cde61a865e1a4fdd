"""Piece ids against the library's own encoding of whole texts."""
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hiresight.llm.pieces import decode_pieces, default_model, encode_pieces, encoder

# made up for the test
TEXTS = ["", None, " ", "  two  spaces ", "a\n\n b\t", "line\r\nend", "▁ and ▁▁x", "<s> </s> <0x0A> <unk>", "ﬁ ① Å é",
         "日本語 🙂 text", "\x00null", "a" * 5000, "=" * 97, " " * 100, "word " * 3000, "unbroken" * 4000, "same", "same",
         "Été, déjà! ça-va (où?) «naïve» l'été. Straße; x2, 3é."]


@pytest.mark.parametrize("text", [t for t in TEXTS if t])
def test_ids_are_those_of_the_library(text):
    known = encoder(default_model())
    assert np.frombuffer(known.encode(text), np.int32).tolist() == known.library.encode(text)


@settings(max_examples=300, deadline=None)
@given(st.one_of(st.text(max_size=60), st.text("ab ▁\n=-", max_size=80), st.text("thein ", max_size=80)))
def test_ids_of_any_text_are_those_of_the_library(text):
    known = encoder(default_model())
    assert np.frombuffer(known.encode(text), np.int32).tolist() == known.library.encode(text)


def test_words_are_remembered_without_the_marks_after_them():
    known = encoder(default_model())
    assert known.parts.findall("▁déjà,▁été.\n▁x2,") == ["▁déjà", ",", "▁été", ".", "\n", "▁x2,"]


def test_null_and_empty_ids_stand_for_no_text(spark, documents):
    ids = encoder(default_model()).library.encode("some text")
    # sliced, so that lists start anywhere in a batch
    rows = [(i, [None, [], ids][i % 3]) for i in range(250)]
    decoded = decode_pieces(spark.createDataFrame(rows, "doc_id long, ids array<int>").coalesce(1)).collect()
    assert [r.decoded for r in decoded] == ["some text" if r.doc_id % 3 == 2 else "" for r in decoded]
    assert len(decoded) == 250


def test_documents_are_encoded_and_decoded_whole(spark, documents):
    library = encoder(default_model()).library
    docs = documents([(i if i % 5 else None, t) for i, t in enumerate(TEXTS)])
    rows = decode_pieces(encode_pieces(docs.withColumnRenamed("n_chars", "ids"))).collect()
    assert len(rows) == len(TEXTS) and "lang" in rows[0]
    for row in rows:
        assert row["ids"] == library.encode(row["text"] or "", add_eos=True)
        assert row["decoded"] == library.decode(row["ids"])


def test_no_documents(documents):
    assert decode_pieces(encode_pieces(documents([]))).count() == 0
