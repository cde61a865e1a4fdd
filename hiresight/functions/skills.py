"""Skill tagging by plain substring tests against a lexicon.

A term matches when its lower-cased text, spaces kept, occurs anywhere in the
lower-cased description: 'SQL' matches 'NoSQL', 'Excel' matches 'excellent',
and a padded term such as ' R ' needs the spaces around it. Matches are listed
in lexicon order, each once, written as stored.

The lexicon is configuration (tens of terms), so each family becomes one array
of ``when(contains(...))`` expressions evaluated in a single projection: no
join, no shuffle, no Python. The description is lower-cased once per row in
its own projection and the term literals are lower-cased once on the driver.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hiresight.functions.dims import collect_bounded

#: Characters whose Java lower-case form is context-dependent or longer than one
#: character, mapped to their one-character Unicode lower case first.
_SPECIAL_LOWER_FROM = "İΣ"
_SPECIAL_LOWER_TO = "iσ"

#: The family whose terms apply to positions that are not configured.
DEFAULT_FAMILY = "eng"


def _empty():
    return F.array().cast("array<string>")


def fold_case(text: Column) -> Column:
    """Per-character Unicode lower case of a text column."""
    return F.lower(F.translate(text, _SPECIAL_LOWER_FROM, _SPECIAL_LOWER_TO))


def fold_case_py(text: str) -> str:
    """The same per-character lower case as ``fold_case``, for driver-side literals."""
    return text.translate(str.maketrans(_SPECIAL_LOWER_FROM, _SPECIAL_LOWER_TO)).lower()


@dataclass
class Lexicon:
    """Technical terms per family and the soft-skill terms, in lexicon order."""

    technical: dict[str, list[str]] = field(default_factory=dict)
    soft: list[str] = field(default_factory=list)

    @classmethod
    def from_table(cls, skill_terms: DataFrame) -> "Lexicon":
        rows = collect_bounded(skill_terms.select("kind", "family", "term", "term_ord"))
        seen: dict[tuple, str] = {}
        for r in rows:
            key = (r["kind"], r["family"], r["term_ord"])
            seen.setdefault(key, r["term"])
        technical: dict[str, list[tuple[int, str]]] = {}
        soft: list[tuple[int, str]] = []
        for (kind, family, ordinal), term in seen.items():
            if kind == "technical":
                technical.setdefault(family, []).append((ordinal, term))
            elif kind == "soft":
                soft.append((ordinal, term))
        return cls({f: [t for _, t in sorted(v)] for f, v in technical.items()},
                   [t for _, t in sorted(soft)])


def match_terms(lowered: Column, terms: list[str]) -> Column:
    """Terms whose folded text occurs in ``lowered``, in list order, each once."""
    if not terms:
        return _empty()
    tests = [F.when(lowered.contains(F.lit(fold_case_py(t))), F.lit(t)) for t in terms]
    return F.array_distinct(F.array_compact(F.array(*tests)))


def technical_tags(lowered: Column, family: Column, lexicon: Lexicon) -> Column:
    """Technical terms of the row's family, found in the folded description; never null."""
    family = F.coalesce(family, F.lit(DEFAULT_FAMILY))
    found = F.when(F.lit(False), _empty())
    for fam, terms in lexicon.technical.items():
        found = found.when(family == F.lit(fam), match_terms(lowered, terms))
    return F.coalesce(found, _empty())


def soft_tags(lowered: Column, lexicon: Lexicon) -> Column:
    """Soft-skill terms found in the folded description."""
    return match_terms(lowered, lexicon.soft)


def with_fresh_tags(df: DataFrame, search_terms: DataFrame, lexicon: Lexicon,
                    description: str = "job_description", position: str = "position",
                    technical: str | None = "technical_skills",
                    soft: str | None = "soft_skills") -> DataFrame:
    """Add (or replace) the technical and soft tag columns computed from the text.

    The position's family comes from ``search_terms`` through a literal map; a
    position not listed there gets the terms of ``DEFAULT_FAMILY``.
    """
    from hiresight.functions.dims import literal_map

    fam_rows = collect_bounded(search_terms.select("position", "family"))
    family_of = literal_map([(r["position"], r["family"]) for r in fam_rows])
    lowered = "__folded_text"
    out = df.withColumn(lowered, fold_case(F.col(description)))
    if technical:
        out = out.withColumn(technical, technical_tags(
            F.col(lowered), F.element_at(family_of, F.col(position)), lexicon))
    if soft:
        out = out.withColumn(soft, soft_tags(F.col(lowered), lexicon))
    return out.drop(lowered)
