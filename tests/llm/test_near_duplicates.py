"""Near-duplicate groups against a comparison of all pairs."""
import random
from itertools import combinations

import numpy as np
import pytest

from hiresight.llm import near_duplicates
from hiresight.llm.near_duplicates import _prefixes, _telling, near_duplicate_groups
from hiresight.llm.storage import bits_for, keep_likely


def shingles(text: str | None, n: int) -> set:
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def plain_groups(rows: list, n: int, percent: int) -> dict:
    sets = {d: shingles(t, n) for d, t in rows}
    group = {d: d for d in sets}
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = {d: new if g == old else g for d, g in group.items()}
    return {d: (len(sets[d]), group[d]) for d in sets}


def made_up_texts(seed: int) -> list:
    """Families of copies with a few changed words, chains, a common line, and odd texts."""
    draw = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    rows = [None, "", "  \n", "One", "one", "a b c", "A  b\tc", "é É"]
    for _ in range(12):
        text = draw.choices(vocabulary, k=draw.choice([12, 40, 90, 200]))
        for _ in range(draw.choice([1, 2, 5, 12])):
            rows.append(" ".join(text) + draw.choice(["", "\nthe same last line of many texts"]))
            if draw.random() < 0.7:
                text = list(text)
                text[draw.randrange(len(text))] = draw.choice(vocabulary)
    draw.shuffle(rows)
    return [(3 * i + 1, t) for i, t in enumerate(rows)]


@pytest.mark.parametrize(("seed", "n", "percent"), [(1, 4, 85), (2, 5, 80)])
def test_groups_equal_those_of_all_pairs(documents, seed, n, percent):
    rows = made_up_texts(seed)
    found = {r.doc_id: (r.n_shingles, r.component_id)
             for r in near_duplicate_groups(documents(rows).repartition(3), n, percent).collect()}
    assert found == plain_groups(rows, n, percent)


def test_no_documents_no_groups(documents):
    assert near_duplicate_groups(documents([])).count() == 0


def test_common_phrases_do_not_pair_unlike_texts(documents):
    # made-up texts: a third of each are phrases that others have too; the last two are near copies
    draw = random.Random(3)
    phrases = [" ".join(draw.choices("abcdefghij", k=12)) for _ in range(30)]
    texts = [" ".join(f"{draw.choice(phrases)} " + " ".join(f"w{i}x{j}x{k}" for k in range(24)) for j in range(12))
             for i in range(60)]
    rows = list(enumerate([*texts, texts[-1] + " end"]))
    prefixes = _prefixes(documents(rows), 4, 85, np.zeros(0, np.uint64))
    assert {r.doc_id for r in _telling(prefixes, 85).collect()} == {59, 60}


def test_the_bitmap_grows_with_the_documents_in_pairs(spark):
    ids, wanted = spark.range(4_000_000), spark.range(0, 4_000_000, 4)
    likely = keep_likely(ids, "id", wanted, bits_for(1_000_000))
    assert likely.where("id % 4 = 0").count() == 1_000_000
    assert likely.count() < 1_400_000


def test_pairs_are_looked_up_in_a_bitmap_of_their_size(documents, monkeypatch):
    asked = []
    monkeypatch.setattr(near_duplicates, "bits_for", lambda values: asked.append(values) or bits_for(values))
    # made up for the test: two copies but for one word, and two texts like no other
    long = " ".join(f"w{i}" for i in range(60))
    rows = [(1, long), (2, long + " end"), (3, "another text of its own"), (4, "and one more that is alone")]
    assert {r.component_id for r in near_duplicate_groups(documents(rows)).collect()} == {1, 3, 4}
    assert asked[:2] == [2, 2]
