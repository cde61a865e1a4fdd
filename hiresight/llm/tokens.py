"""Token ids of whole texts, at the speed of a word lookup.

Tokenizers of this kind never merge across white space, so the ids of a text are
the ids of its words, one after the other. Words repeat, so each Python worker
keeps the ids of the words it has met. The new words of a text are split together,
and the tokenizers library is asked only for pieces that are new as well. Columns
of texts are encoded in groups, where each distinct word is looked up once. The
result equals encoding the whole text.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer, pre_tokenizers

#: Words (and pieces of words) whose ids a worker remembers before it makes room.
REMEMBERED = 160_000
#: Words, and pieces of words, that a column encoder remembers in Arrow arrays before it makes room.
REMEMBERED_IN_COLUMNS = 300_000
#: Bytes of text, about, whose words are looked up together; a longer text is a group of its own.
LOOKED_UP_TOGETHER = 4 << 20
#: New pieces that the tokenizers library gets in one text.
TOKENIZED_TOGETHER = 1000
#: Characters below this one are lower-cased alike by Python and the library.
PLAIN_BELOW = "\u0130"
#: Stands between the ids of words that are encoded together; no id has a highest byte of 255.
BETWEEN = b"\xff" * 4


def default_tokenizer() -> str:
    """The word-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def make_room(known: dict, most: int = REMEMBERED) -> None:
    """Keep the first third of a dictionary that is full: frequent words are met early."""
    if len(known) >= most:
        while 3 * len(known) > most:
            known.popitem()


class WordEncoder:
    """Encodes texts with a tokenizer file whose splits respect white space.

    ``encode`` takes UTF-8 text and gives its ids as little-endian unsigned
    32-bit integers; an empty text gives no ids.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        spec = json.loads(self.tokenizer.to_str())
        self.added = [t["content"] for t in spec["added_tokens"]]
        self.split = self._split_pattern(spec)
        level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.as_bytes = {i: level.pre_tokenize_str(chr(i))[0][0] for i in range(0x21, ord(PLAIN_BELOW))}
        self.id_bytes = [i.to_bytes(4, "little") for i in range(self.tokenizer.get_vocab_size())]
        self.model = self.tokenizer.model
        self.words: dict[bytes, bytes] = {}
        # the first entry always stays, see make_room
        self.pieces: dict[str, bytes] = {" ": BETWEEN}

    @staticmethod
    def _split_pattern(spec: dict) -> regex.Pattern | None:
        """Finds spaces and what the file's own pattern finds, if plain Latin text needs only lower case before it."""
        steps = [n["type"] for n in (spec["normalizer"] or {}).get("normalizers", [])]
        splits = (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
        if steps != ["NFC", "Replace", "Lowercase"] or [s["type"] for s in splits] != ["Split", "ByteLevel"]:
            return None
        if not splits[0]["invert"] or splits[0]["behavior"] != "Removed" or splits[1]["add_prefix_space"]:
            return None
        return regex.compile(f" |(?:{splits[0]['pattern']['Regex']})")

    def is_plain(self, text: str) -> bool:
        return bool(self.split and max(text, default=" ") < PLAIN_BELOW and text.isprintable()
                    and not any(a in text for a in self.added))

    def _plain(self, text: str) -> list[bytes]:
        """The ids of each word of a plain text with one space between words."""
        found, known = self.split.findall(text.lower()), self.pieces
        ids = [known.get(p) for p in found]
        if None in ids:
            make_room(known)
            for piece in set(found).difference(known):
                letters = piece if piece.isascii() else piece.translate(self.as_bytes)
                known[piece] = b"".join([self.id_bytes[t.id] for t in self.model.tokenize(letters)])
            ids = [known[p] for p in found]
        return b"".join(ids).split(BETWEEN)

    def _new(self, words: set[bytes]) -> dict[bytes, bytes]:
        """The ids of words that are not known yet."""
        ids, text = {}, b" ".join(words).decode()
        if not self.is_plain(text):
            for word in words:
                if not self.is_plain(alone := word.decode()):
                    found = self.tokenizer.encode(alone, add_special_tokens=False).ids
                    ids[word] = b"".join([self.id_bytes[i] for i in found])
            words = words - ids.keys()
            text = b" ".join(words).decode()
        return ids | dict(zip(words, self._plain(text), strict=True)) if words else ids

    def encode(self, text: bytes) -> bytes:
        words, known = text.split(), self.words
        ids = [known.get(w) for w in words]
        if None in ids:
            new = self._new({w for w, i in zip(words, ids, strict=True) if i is None})
            ids = [new[w] if i is None else i for w, i in zip(words, ids, strict=True)]
            make_room(known)
            known.update(new)
        return b"".join(ids)


def _ends(ids: pa.Array) -> np.ndarray:
    """Where each value of a large binary array begins in its data, and where the last one ends."""
    return np.frombuffer(ids.buffers()[1], np.int64, len(ids) + 1, 8 * ids.offset) if len(ids) else np.zeros(1, np.int64)


def _binary(ends: np.ndarray, data: pa.Buffer | None) -> pa.Array:
    """The large binary array whose values lie between ``ends`` in ``data``."""
    return pa.Array.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(ends), data or pa.py_buffer(b"")])


class _Memory:
    """Remembers the ids of distinct words in two Arrow arrays, which take far less room than a dictionary."""

    def __init__(self, find: Callable[[list[str]], pa.Array]):
        self.find = find
        self.words, self.ids = pa.array([], pa.large_string()), pa.array([], pa.large_binary())

    def look_up(self, words: pa.Array) -> pa.Array:
        """The ids of distinct words; ``find`` gives those of new ones."""
        places = pc.fill_null(pc.index_in(words, value_set=self.words), -1).to_numpy().copy()
        new = places < 0
        if new.any():
            added = words.filter(pa.array(new))
            places[new] = np.arange(len(added)) + len(self.words)
            self.words = pa.concat_arrays([self.words, added])
            self.ids = pa.concat_arrays([self.ids, self.find(added.to_pylist())])
        ids = self.ids.take(pa.array(places))
        if len(self.words) > REMEMBERED_IN_COLUMNS:
            # frequent words are among those just looked up
            self.words, self.ids = words, ids
        return ids


class ColumnEncoder:
    """Encodes columns of texts as ``WordEncoder`` encodes each text."""

    def __init__(self, path: str):
        self.alone = encoder(path)
        self.model = Tokenizer(self.alone.model)
        self.model.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        self.words, self.pieces = _Memory(self._split), _Memory(self._tokenized)

    def _tokenized(self, pieces: list[str]) -> pa.Array:
        """The ids of new pieces; a space, which ends a word, has none."""
        ids, counts = [], []
        for i in range(0, len(pieces), TOKENIZED_TOGETHER):
            some = pieces[i:i + TOKENIZED_TOGETHER]
            found = self.model.encode(some, is_pretokenized=True, add_special_tokens=False)
            ids.append(np.array(found.ids, "<u4"))
            counts.append(np.bincount(np.array(found.word_ids, np.int64), minlength=len(some)))
        return _binary(np.cumsum([0, *np.concatenate(counts) * 4]), pa.py_buffer(np.concatenate(ids)))

    def _split_plain(self, text: str) -> pa.Array:
        """The ids of each word of a plain text with one space between words."""
        found = pa.array(self.alone.split.findall(text.lower()), pa.large_string()).dictionary_encode()
        ids = self.pieces.look_up(found.dictionary).take(found.indices)
        spaces = np.flatnonzero(found.indices.to_numpy() == pc.index(found.dictionary, " ").as_py())
        ends = _ends(ids)
        return _binary(np.concatenate([[0], ends[spaces], ends[-1:]]), ids.buffers()[2])

    def _split(self, words: list[str]) -> pa.Array:
        """The ids of new words."""
        if self.alone.is_plain(text := " ".join(words)):
            return self._split_plain(text)
        plain = np.array([self.alone.is_plain(w) for w in words])
        ids = pa.array([self.alone.encode(words[i].encode()) for i in np.flatnonzero(~plain)], pa.large_binary())
        if plain.any():
            ids = pa.concat_arrays([self._split_plain(" ".join([words[i] for i in np.flatnonzero(plain)])), ids])
        return ids.take(pa.array(np.argsort(np.argsort(~plain, kind="stable"))))

    def encode(self, texts: pa.Array) -> Iterator[pa.Array]:
        """The ids of each text of a binary column, in one array for each group of texts.

        A null text has no ids.
        """
        before = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(), dtype=np.int64) // LOOKED_UP_TOGETHER
        for start, end in pairwise([0, *np.flatnonzero(np.diff(before)) + 1, len(texts)]):
            split = pc.ascii_split_whitespace(texts[start:end].cast(pa.large_string()))
            words = split.values.dictionary_encode()
            ids = self.words.look_up(words.dictionary).take(words.indices)
            yield _binary(_ends(ids)[split.offsets.to_numpy()], ids.buffers()[2])


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """This worker's encoder for a tokenizer file."""
    return WordEncoder(path)


@lru_cache(maxsize=2)
def column_encoder(path: str) -> ColumnEncoder:
    """This worker's encoder of columns for a tokenizer file."""
    return ColumnEncoder(path)
