"""Piece ids of whole texts for BPE models of the sentencepiece library, and back.

Encoding fills a table over the prefixes of a text. The encoding of a prefix is
an initial part of the encoding of any longer one that is cut there, so each prefix
has one last piece: of the pieces that end there, the one that may follow the last
piece of the prefix before it. Two pieces may follow each other if no merge across their
border would have come before those that made them. An automaton finds the pieces that end at each place, and
the ids are read off the table backwards. The time is linear in the text, however
long it is without a space.

Merges never cross from a word to the spaces after it, so texts are cut there, and each
Python worker remembers the ids of the parts that it has met.
"""

from __future__ import annotations

import os
import re
import string
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from hiresight.llm.tokens import make_room

#: Parts of texts, and pairs of pieces, that a worker remembers before it makes room.
REMEMBERED = 400_000
#: Rows whose texts are converted together.
ROWS = 100
SPACE = "▁"
#: Letters of Latin words, as in a regular expression.
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"


def default_model() -> str:
    """The BPE model file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def as_bytes(ids: list[int]) -> bytes:
    """Ids as 32-bit integers."""
    return np.array(ids, np.int32).tobytes()


class KnownParts(dict):
    """The ids of parts of texts, worked out where one is met for the first time."""

    def __init__(self, ids_of_part: Callable[[str], bytes]):
        self.ids_of_part = ids_of_part

    def __missing__(self, part: str) -> bytes:
        ids = self[part] = self.ids_of_part(part)
        return ids


class PieceEncoder:
    """Encodes texts as the sentencepiece library does with a BPE model file, without sampling."""

    def __init__(self, model: str):
        self.library = library = SentencePieceProcessor(model_file=model)
        ids = [i for i in range(library.get_piece_size())
               if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i))]
        self.id_of = {library.id_to_piece(i): as_bytes([i]) for i in ids}
        self.score_of = {library.id_to_piece(i): library.get_score(i) for i in ids}
        self.automaton = ahocorasick.Automaton()
        self.halves: dict[str, tuple[str, str]] = {}
        for piece in self.id_of:
            halves = self.merge(piece, 2)
            if len(halves) <= 2:
                self.automaton.add_word(piece, piece)
                self.halves[piece] = (halves[0], halves[-1])
        self.automaton.make_automaton()
        # where no piece reaches from a word into the spaces after it, texts can be cut there,
        # and around control characters (such as line feeds) that are in no piece
        crossing = any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self.id_of)
        used = set("".join(self.id_of))
        alone = "".join(re.escape(chr(i)) for i in range(32) if chr(i) not in used)
        # as well as between a letter and a mark that follows a letter in no piece
        after = set(re.findall(f"(?=[{LETTERS}](.))", "\0".join(self.id_of)))
        marks = "".join(re.escape(c) for c in string.punctuation if c not in after)
        self.parts = re.compile("(?s).+" if crossing or not alone or not marks else
                                f"{SPACE}*+[{LETTERS}]++(?![^{SPACE}{alone}{marks}])|"
                                f"{SPACE}*+[^{SPACE}{alone}]++|{SPACE}++|[{alone}]")
        self.known = KnownParts(self.ids_of_part)
        self.pairs: dict[tuple[str, str], bool] = {}

    def merge(self, text: str, left: int) -> list[str]:
        """A short text merged into no fewer than ``left`` pieces: the best pair, the leftmost of equals, comes first."""
        parts, score = list(text), self.score_of
        while len(parts) > left:
            joined = [(-score[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in score]
            if not joined:
                break
            _, i = min(joined)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def may_follow(self, pair: tuple[str, str]) -> bool:
        """Whether a text can have these two pieces in a row.

        The merges that made them are undone, the latest first. What then stands on both
        sides of the border must not be a piece that would have been merged before.
        """
        make_room(self.pairs, REMEMBERED)
        (left, right), score, fits = pair, self.score_of, "".join(pair) not in self.score_of
        while fits and (len(left) > 1 or len(right) > 1):
            if len(right) == 1 or (len(left) > 1 and score[left] < score[right]):
                undone, left = score[left], self.halves[left][1]
                fits = score.get(left + right, undone) <= undone
            else:
                undone, right = score[right], self.halves[right][0]
                fits = left + right not in score or score[left + right] < undone
        self.pairs[pair] = fits
        return fits

    def last_pieces(self, text: str) -> list[str]:
        """The last piece of each prefix of a text; a character in no piece is one of its own."""
        last, done, pairs = list(text), -1, self.pairs
        for end, piece in self.automaton.iter(text):
            if end == done:
                continue
            before = end - len(piece)
            if before >= 0:
                pair = (last[before], piece)
                fits = pairs.get(pair)
                if not (self.may_follow(pair) if fits is None else fits):
                    continue
            last[end], done = piece, end
        return last

    def ids_of_part(self, text: str) -> bytes:
        last, end, ids = self.last_pieces(text), len(text), []
        while end:
            piece = last[end - 1]
            end -= len(piece)
            ids.append(self.id_of.get(piece) or self.id_outside(piece))
        return b"".join(reversed(ids))

    def id_outside(self, character: str) -> bytes:
        """The ids of a character that the model lacks: those of its bytes, or the unknown one."""
        spelled = [self.library.piece_to_id(f"<0x{byte:02X}>") for byte in character.encode()]
        unknown = self.library.unk_id()
        return as_bytes([unknown] if unknown in spelled else spelled)

    def encode(self, text: str) -> bytes:
        """The ids of a text, without a begin or end id, as 32-bit integers."""
        known = self.known
        make_room(known, REMEMBERED)
        return b"".join([known[part] for part in self.parts.findall(self.library.normalize(text))])


@lru_cache(maxsize=2)
def encoder(model: str) -> PieceEncoder:
    """This worker's encoder for a model file."""
    return PieceEncoder(model)


@lru_cache(maxsize=2)
def decoder(model: str) -> SentencePieceProcessor:
    """This worker's library object for a model file."""
    return SentencePieceProcessor(model_file=model)


def _lists(column: pa.ListArray) -> Iterator[list[int]]:
    """The lists of a column, empty for null; much faster than converting them number by number."""
    values, places = column.values.to_numpy(zero_copy_only=False), column.offsets.to_pylist()
    for start, end, given in zip(places, places[1:], column.is_valid().to_pylist()):
        yield values[start:end].tolist() if given else []


def _with_column(df: DataFrame, source: str, name: str, kind: T.DataType,
                 convert: Callable[[pa.Array], pa.Array]) -> DataFrame:
    """``df`` with column ``name``, made from the values of ``source`` a few rows at a time."""
    at = df.columns.index(source)
    kept = [i for i, c in enumerate(df.columns) if c != name]
    names = [df.columns[i] for i in kept] + [name]

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                rows = batch.slice(start, ROWS)
                made = convert(rows.column(at))
                yield pa.RecordBatch.from_arrays([*[rows.column(i) for i in kept], made], names)

    schema = T.StructType([*[df.schema.fields[i] for i in kept], T.StructField(name, kind)])
    return df.mapInArrow(add, schema)


def encode_pieces(docs: DataFrame, model: str | None = None, end: bool = True) -> DataFrame:
    """``docs`` with the piece ids of their ``text`` in column ``ids`` (array of int).

    The ids are those of the sentencepiece library for the whole text, and with ``end``
    the model's end id follows. A null text counts as empty and has no other id. Rows
    are handled one by one: null and repeated ids, ties, extra columns and texts of any
    length change nothing; an ``ids`` column of the input is replaced. ``model`` is a
    BPE model file that every executor sees.
    """
    path = model or default_model()

    def ids(texts: pa.Array) -> pa.Array:
        known = encoder(path)
        last = as_bytes([known.library.eos_id()] * end)
        encoded = [known.encode(text or "") + last for text in texts.to_pylist()]
        places = np.cumsum([0, *[len(e) // 4 for e in encoded]]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(places), pa.array(np.frombuffer(b"".join(encoded), np.int32)))

    return _with_column(docs, "text", "ids", T.ArrayType(T.IntegerType()), ids)


def decode_pieces(encoded: DataFrame, model: str | None = None) -> DataFrame:
    """``encoded`` with the text that its ``ids`` stand for in column ``decoded``.

    Begin and end ids stand for nothing; null ids give an empty text. A ``decoded``
    column of the input is replaced.
    """
    path = model or default_model()

    def texts(encoded_texts: pa.ListArray) -> pa.Array:
        library = decoder(path)
        return pa.array([library.decode(ids) if ids else "" for ids in _lists(encoded_texts)], pa.string())

    return _with_column(encoded, "ids", "decoded", T.StringType(), texts)
