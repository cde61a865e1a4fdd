"""Periodic runs against a search of every period at every place."""
import hashlib
import random

import pytest

from hiresight.llm.periodic_runs import periodic_runs


def brute(words: list[str]) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            length = at - start + period
            if at > start and length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            at += at == start
    return sorted((start, length, period) for (start, length), period in found.items())


def collapsed(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def made_up_texts(draw: random.Random) -> list[str]:
    """Random words, most with a part that repeats."""
    texts = []
    for _ in range(400):
        size = draw.choice([draw.randint(0, 30), draw.randint(0, 300)])
        words = [str(draw.randrange(draw.choice([1, 2, 3, 50]))) for _ in range(size)]
        if size and draw.random() < 0.8:
            start = draw.randrange(size)
            period = 1 + (size - start) // draw.randint(3, 12)
            words = [w if i < start else words[start + (i - start) % period] for i, w in enumerate(words)]
        texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize("width", [4, 4096])
def test_runs_equal_those_of_a_full_search(documents, width):
    texts = [None, "", " \n ", "la " * 5, "la " * 6, "a\nb\ta b  a b a b", *made_up_texts(random.Random(width))]
    rows = periodic_runs(documents([(i, t) for i, t in enumerate(texts)]), width).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
    for row in rows:
        words = (texts[row["doc_id"]] or "").split()
        runs = brute(words)
        left = collapsed(words, runs)
        assert [tuple(r) for r in row["runs"]] == runs
        assert row["n_words"] == len(words) and row["collapsed_text"] == (left if runs else None)
        assert row["collapsed_sha256"] == hashlib.sha256(left.encode()).hexdigest()


def test_long_texts_repeated_and_missing_ids(documents):
    """A period of 30,000 words, and rows that share an id but not their text."""
    block = [f"w{i}" for i in range(30_000)]
    rows = periodic_runs(documents([(1, " ".join(["start"] + block * 5)), (1, "no run"), (1, "x " * 9), (1, "x " * 9),
                                    (None, "y " * 7)])).collect()
    found = sorted((str(r["doc_id"]), [tuple(run) for run in r["runs"]]) for r in rows)
    assert found == sorted([("1", [(1, 150_000, 30_000)]), ("1", []), ("1", [(0, 9, 1)]), ("1", [(0, 9, 1)]),
                            ("None", [(0, 7, 1)])])


def test_no_documents(documents):
    assert periodic_runs(documents([])).count() == 0
