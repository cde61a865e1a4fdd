"""Stages of the corpus pipeline on small tables."""
import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline


@pytest.mark.parametrize(("every", "crawl_kept"), [(20, 30), (2, 129)])
def test_only_the_surplus_of_the_crawl_goes(spark, documents, every, crawl_kept):
    docs = documents([(i, "one two three four") for i in range(600)]).selectExpr(
        "doc_id", "text", "lang", f"if(doc_id % {every} = 0, 'src0', 'src1') as source", "n_chars")
    left = {r.source: r["count"] for r in corpus_pipeline.mix_to_weights(spark, docs, "").groupBy("source").count().collect()}
    assert left["src1"] == 600 - 600 // every
    assert abs(left["src0"] - crawl_kept) <= 1


def test_repeated_and_missing_ids(spark, documents):
    passage = " ".join(f"w{i}" for i in range(60))
    own = {k: " ".join(f"{k}{i}" for i in range(60)) for k in "abcd"}
    rows = [(1, f"{passage} {own['a']}"), *[(2, f"{own['b']} {passage}")] * 3, (None, own["c"]), (None, own["d"])]
    for stage, second in ((corpus_pipeline.keep_one_of_each_group, rows[1][1]),
                          (corpus_pipeline.drop_repeated_passages, own["b"])):
        left = [(r.doc_id, r.text) for r in stage(spark, documents(rows), "").collect()]
        assert sorted(left, key=str) == sorted([rows[0], (2, second), *rows[-2:]], key=str)
