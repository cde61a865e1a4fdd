"""Token ids, packing and token files against plain whole-text encoding."""
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from hiresight.llm import tokens
from hiresight.llm.packing import pack_documents, pack_lengths
from hiresight.llm.token_files import open_folder, read_token_files, write_token_files
from hiresight.llm.tokens import ColumnEncoder, WordEncoder, default_tokenizer, encoder, make_room
from hiresight.session import work_dir

# made up for the test
TEXTS = ["", None, "  \n ", "It's 1999, isn't it?", "Straße ÉCOLE école  x", "a<|endoftext|>b <|end", "\x01 tab\x0bfeed\x1f",
         "word " * 5000, "same text", "same text", "日本語 text 🙂", "\"q\" \"\" '' ...!?"]


def plain_ids(text: str | None) -> list[int]:
    tokenizer = Tokenizer.from_file(default_tokenizer())
    return tokenizer.encode(text or "", add_special_tokens=False).ids + [1]


def crc(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize("text", TEXTS)
def test_word_ids_are_the_ids_of_the_whole_text(text):
    ids = np.frombuffer(encoder(default_tokenizer()).encode((text or "").encode()), "<u4").tolist()
    assert ids == plain_ids(text)[:-1]


def test_new_words_of_a_text_are_split_together(monkeypatch):
    encode, calls = WordEncoder(default_tokenizer()), []

    class Split:
        def findall(self, text, pattern=encode.split):
            calls.append(text)
            return pattern.findall(text)

    monkeypatch.setattr(encode, "split", Split())
    # made up for the test
    texts = ["Don't stop, it's 12 o'clock!", "it's \u201cquoted\u201d and new: \u0130x \u00e9t\u00e9 a<|endoftext|>b",
             "\u201conly\u201d", "Don't stop,"]
    for text in texts:
        assert np.frombuffer(encode.encode(text.encode()), "<u4").tolist() == plain_ids(text)[:-1]
    assert len(calls) == 2


def test_ids_stay_right_when_a_full_memory_makes_room(monkeypatch):
    monkeypatch.setattr(make_room, "__defaults__", (12,))
    encode = WordEncoder(default_tokenizer())
    for i in range(40):
        text = f"again word{i} {i}, again! some{i % 7}thing \u65e5{i}"
        assert np.frombuffer(encode.encode(text.encode()), "<u4").tolist() == plain_ids(text)[:-1]


def test_columns_are_encoded_like_single_texts_whatever_is_remembered(monkeypatch):
    # made up for the test
    texts = [*TEXTS, "\u201conly\u201d", *[f"again word{i} {i}, again! some{i % 7}thing \u65e5{i}" for i in range(40)]]
    column = pa.array([None if t is None else t.encode() for t in texts], pa.binary())
    for remembered, together in [(800_000, 1 << 24), (12, 60), (12, 1)]:
        monkeypatch.setattr(tokens, "REMEMBERED_IN_COLUMNS", remembered)
        monkeypatch.setattr(tokens, "LOOKED_UP_TOGETHER", together)
        encode = ColumnEncoder(default_tokenizer()).encode
        found = [ids.as_py() for part in (column[:5], column[5:5], column[5:]) for group in encode(part) for ids in group]
        assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [plain_ids(t)[:-1] for t in texts]


def test_a_column_looks_up_each_distinct_word_once():
    columns, asked = ColumnEncoder(default_tokenizer()), []
    find = columns.words.find
    columns.words.find = lambda words: asked.extend(words) or find(words)
    column = pa.array([f"the same words and {i % 3}".encode() for i in range(1000)])
    for _ in range(2):
        assert sum(len(ids) for ids in columns.encode(column)) == 1000
    assert sorted(asked) == ["0", "1", "2", "and", "same", "the", "words"]


def test_patterns_use_every_length_and_pad_little():
    draw = random.Random(5)
    histogram = {}
    for _ in range(20_000):
        length = min(2048, 1 + int(draw.expovariate(1 / 500)))
        histogram[length] = histogram.get(length, 0) + 1
    used = dict.fromkeys(histogram, 0)
    patterns = pack_lengths(histogram, 2048)
    for pattern, count in patterns:
        assert sum(pattern) <= 2048 and count > 0
        for length in pattern:
            used[length] += count
    assert used == histogram
    total = sum(k * n for k, n in histogram.items())
    assert sum(n for _, n in patterns) * 2048 < 1.01 * total


def test_pieces_cover_documents_and_fill_sequences_without_gaps(documents):
    rows = list(enumerate(TEXTS))
    found = pack_documents(documents(rows)).collect()
    sequences = {}
    for doc, text in rows:
        ids = plain_ids(text)
        pieces = sorted((r for r in found if r.doc_id == doc), key=lambda r: r.start)
        assert [r.start for r in pieces] == [sum(p.length for p in pieces[:i]) for i in range(len(pieces))]
        assert sum(r.length for r in pieces) == len(ids) == pieces[0].doc_tokens
        assert all(r.ids_crc32 == crc(ids[r.start:r.start + r.length]) for r in pieces)
    for r in found:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert sorted(sequences) == list(range(len(sequences)))
    for places in sequences.values():
        places.sort()
        assert all(o == sum(n for _, n in places[:i]) for i, (o, _) in enumerate(places))
        assert sum(n for _, n in places) <= 2048


def test_no_documents_no_pieces(documents):
    assert pack_documents(documents([])).count() == 0


def test_token_files_give_back_every_document(spark, documents):
    rows = [(7 * i - 20, t) for i, t in enumerate(TEXTS)] + [(None, "no id")]
    folder = work_dir(spark, "test-tokens")
    files = write_token_files(documents(rows), folder, size=64)
    found = read_token_files(files, folder).orderBy("start").collect()
    start = 0
    for (doc, text), r in zip([rows[-1], *rows[:-1]], found, strict=True):
        ids = plain_ids(text)
        assert (r.doc_id, r.start, r.n_tokens, r.ids_crc32) == (doc, start, len(ids), crc(ids))
        start += len(ids)


def test_sequences_can_be_read_without_copying(spark, documents):
    folder = work_dir(spark, "test-tokens")
    files = write_token_files(documents([(1, "word " * 300)]), folder, size=64)
    _, top = open_folder(folder)
    mapped = pa.memory_map(f"{top}/{files.first().file}")
    before = pa.total_allocated_bytes()
    table = pa.ipc.open_stream(mapped).read_all()
    third = table.column("ids").chunk(0)[2].values.to_numpy()
    assert pa.total_allocated_bytes() == before
    assert third.tolist() == plain_ids("word " * 300)[128:192]
    assert table.column("mask").chunk(0)[4].values.to_pylist() == [True] * 45 + [False] * 19


def test_no_documents_no_files(spark, documents):
    folder = work_dir(spark, "test-tokens")
    assert read_token_files(write_token_files(documents([]), folder), folder).count() == 0
