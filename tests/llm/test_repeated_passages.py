"""Removal of repeated passages against a plain search for every window."""
import hashlib
import random

import pytest

from hiresight.llm.repeated_passages import _passages, remove_repeated_passages


def plain_removal(rows: list, size: int) -> dict:
    first, result = {}, {}
    for doc, text in sorted(rows):
        words = (text or "").encode().split()
        for i in range(len(words) - size + 1):
            first.setdefault(tuple(words[i:i + size]), doc)
    for doc, text in rows:
        words = (text or "").encode().split()
        covered = {i + k for i in range(len(words) - size + 1) if first[tuple(words[i:i + size])] < doc
                   for k in range(size)}
        kept = b" ".join(w for i, w in enumerate(words) if i not in covered)
        result[doc] = (len(words), len(covered), hashlib.sha256(kept).hexdigest())
    return result


def made_up_texts(seed: int) -> list:
    """Texts that share passages, parts of passages, whole texts and runs of one word."""
    draw = random.Random(seed)

    def word() -> str:
        return f"w{draw.randrange(300)}"

    passages = [[word() for _ in range(draw.choice([20, 49, 50, 51, 80, 200]))] for _ in range(8)]
    texts = [None, "", "\t", "short text", "it " * 60, "x " + "it " * 130]
    for _ in range(50):
        words = []
        for _ in range(draw.randrange(1, 4)):
            passage = draw.choice(passages)
            cut = draw.randrange(max(1, len(passage) - 40))
            words += [word() for _ in range(draw.randrange(30))] + passage[cut:cut + draw.choice([50, 60, 500])]
        texts.append(draw.choice([" ", "  ", "\n"]).join(words))
    texts += texts[-5:]
    draw.shuffle(texts)
    return [(5 * i - 20, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize(("seed", "size"), [(1, 50), (2, 50), (3, 11)])
def test_removal_equals_a_search_for_every_window(documents, seed, size):
    rows = made_up_texts(seed)
    found = remove_repeated_passages(documents(rows).repartition(3), size).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in found} == plain_removal(rows, size)


def test_no_documents_nothing_removed(documents):
    assert remove_repeated_passages(documents([])).count() == 0


def test_a_long_passage_is_held_once(spark):
    # made-up text of 3,000 words, all of it repeated elsewhere
    text = " ".join(f"w{i}" for i in range(3000)).encode()
    texts = spark.createDataFrame([(1, text, list(range(2951)))], "doc_id long, text binary, places array<int>")
    found = _passages(texts, 50).collect()
    assert [(r.first_doc, r.start, bytes(r.passage)) for r in found] == [(1, 0, text)]
    assert len(found[0].anchors) > 100
