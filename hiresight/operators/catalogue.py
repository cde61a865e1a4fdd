"""Tags from catalogues of many thousands of terms.

A lexicon of some dozens of terms becomes one substring test for each (see
``functions.skills``). Here all terms form one automaton, built once by each task, which
finds every term in a text in one pass, however many there are. Terms match as
they do there: anywhere in the text, in lower case, with their spaces.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hiresight.functions.dims import collect_bounded
from hiresight.functions.skills import fold_case, fold_case_py
from hiresight.session import ship_package

#: Terms that a catalogue may have; each task holds all of them.
MAX_TERMS = 1_000_000


def build_automaton(terms: list[tuple[str, int]]) -> tuple:
    """An automaton over folded terms that gives their labels, and the labels that every text has."""
    import ahocorasick
    labels: dict[str, set[int]] = {}
    for term, label in terms:
        labels.setdefault(term, set()).add(label)
    everywhere = labels.pop("", set())
    automaton = ahocorasick.Automaton()
    for term, found in labels.items():
        automaton.add_word(term, tuple(found))
    automaton.make_automaton()
    return automaton, everywhere


def with_labels(rows: DataFrame, text: str, catalogue: DataFrame, name: str) -> DataFrame:
    """``rows`` with the labels of all terms that occur in column ``text``, which is dropped.

    ``catalogue`` has a term and its label; several terms may share a label, which is listed
    once, in the order of the catalogue's sorted labels. Rows keep their other columns; a null
    text has no labels.
    """
    spark = rows.sparkSession
    ship_package(spark)
    pairs = [tuple(r) for r in collect_bounded(catalogue, MAX_TERMS)]
    labels = sorted({label for _, label in pairs})
    number = {label: i for i, label in enumerate(labels)}
    shared = spark.sparkContext.broadcast((labels, [(fold_case_py(term), number[label]) for term, label in pairs]))
    kept = [c for c in rows.columns if c != text]

    def tag(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, terms = shared.value
        automaton, everywhere = build_automaton(terms)
        for batch in batches:
            found = []
            for value in batch.column(len(kept)).to_pylist():
                hits = set() if value is None else set(everywhere)
                if value and len(automaton):
                    for _, some in automaton.iter(value):
                        hits.update(some)
                found.append([names[i] for i in sorted(hits)])
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found, pa.list_(pa.string()))], [*kept, name])

    schema = rows.select(*kept).schema.add(name, T.ArrayType(T.StringType()))
    return rows.select(*kept, fold_case(F.col(text)).alias(text)).mapInArrow(tag, schema)


def label_demand(tagged: DataFrame, labels: str, by: str) -> DataFrame:
    """How many rows of each ``by`` value have each label, and their share of its rows."""
    totals = tagged.groupBy(by).agg(F.count(F.lit(1)).alias("total"))
    counts = (tagged.select(by, F.explode(labels).alias("skill")).groupBy(by, "skill")
              .agg(F.count(F.lit(1)).alias("n")))
    return counts.join(totals, by).select(by, "skill", "n", (F.col("n") / F.col("total")).alias("share"))
