"""Source mixing: budgets of the tree, and the documents that fill them."""
import pytest

from hiresight.llm.mixing import budget_keeping, leaf_budgets, mix_sources, share_out


def test_shortages_go_to_siblings_by_weight():
    assert share_out(100, {"a": 2, "b": 1, "c": 1}, {"a": 10, "b": 80, "c": 80}) == {"a": 10, "b": 45, "c": 45}
    assert share_out(500, {"a": 1, "b": 1}, {"a": 10, "b": 20}) == {"a": 10, "b": 20}
    assert share_out(30, {"a": 1, "b": 0}, {"a": 10, "b": 20}) == {"a": 10, "b": 0}


def test_siblings_take_a_shortage_before_other_branches():
    tokens = {("x", "en", "s"): 10, ("x", "en", "t"): 90, ("y", "en", "s"): 1000}
    weights = {("x",): 1, ("y",): 1, ("x", "en", "s"): 1, ("x", "en", "t"): 1}
    assert leaf_budgets(tokens, weights, 120, 1) == {("x", "en", "s"): 10, ("x", "en", "t"): 50, ("y", "en", "s"): 60}
    assert leaf_budgets(tokens, weights, 400, 1) == {("x", "en", "s"): 10, ("x", "en", "t"): 90, ("y", "en", "s"): 300}


@pytest.mark.parametrize(("crawl", "general", "budget"), [(5, 95, 100), (30, 70, 100), (65, 35, 50), (10, 0, 10)])
def test_a_kept_domain_sets_the_budget(crawl, general, budget):
    tokens = {("crawl", "en", "s"): crawl, ("general", "en", "t"): general}
    assert budget_keeping(tokens, {("crawl",): 0.3, ("general",): 0.7}, "general") == pytest.approx(budget)


@pytest.fixture
def corpus(spark, documents):
    rows = [(i, "word " * (1 + i % 7), "en" if i % 3 else None, "web" if i % 2 else "books", 0) for i in range(600)]
    return spark.createDataFrame([*rows, (600, None, "en", None, 0)],
                                 "doc_id long, text string, lang string, source string, epoch int")


def test_leaves_meet_their_budgets(corpus):
    weights = {("crawl",): 0.25, ("general",): 0.75}
    found = mix_sources(corpus, {"web": "crawl"}, weights, budget_share=0.5, epochs=1).collect()
    assert len({r.doc_id for r in found}) == len(found)
    total = sum(len((r.text or "").split()) + 1 for r in corpus.collect())
    taken = {"crawl": 0, "general": 0}
    for r in found:
        taken[r.domain] += len((r.text or "").split()) + 1
    assert taken["crawl"] == pytest.approx(0.125 * total, abs=16)
    assert taken["general"] == pytest.approx(0.375 * total, abs=24)


def test_more_than_all_documents_start_another_epoch(corpus):
    found = mix_sources(corpus, {"web": "crawl"}, {("crawl",): 1, ("general",): 0}, budget_share=0.75, epochs=2)
    epochs = {r.epoch: r["count"] for r in found.groupBy("epoch").count().collect()}
    assert epochs[0] == 300 and 100 < epochs[1] < 200
    assert found.select("doc_id", "epoch").distinct().count() == sum(epochs.values())


def test_everything_is_taken_when_the_budget_covers_it(corpus):
    assert mix_sources(corpus, {}, {}, budget_share=1.0, epochs=1).count() == 601


def test_no_documents_no_mix(corpus):
    assert mix_sources(corpus.limit(0), {"web": "crawl"}, {}).count() == 0
