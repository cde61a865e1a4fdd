"""Line-first cleaning of documents with rules, as column expressions.

Every line is judged by itself: lines of navigation, lines that are mostly
symbols or shouted, and boilerplate notices fail. Failed lines are removed, and a
document that loses too much of its text with them is rejected, as is one that is
too short or repeats itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hiresight.llm.text_columns import SPACES, WORD, given, words

#: Fewest words in a kept document.
LEAST_WORDS = 10
#: Most words in repeated windows, in percent.
MOST_REPEATED = 20
#: Least share of the characters in words that must be left after cleaning.
LEAST_LEFT = 0.5
WINDOW = 5

SYMBOLS = "#*$%&|<>"
#: Marks of page furniture: a separator between menu entries, or a word that ends in several
#: symbols or in several exclamation or question marks. A bullet or heading mark before a
#: line, a closing quotation mark and emphasis (**so**) are none.
MARKS = r"(?=[|»›•·→#*$%&<>^~=_+!?])(?:" + "|".join([
    r"\|(?<=\S\s{0,3}.)(?=\s*\S)", r"[»›•·→](?<=\S\s{1,3}.)(?=\s+\S)(?<!«[^»]{0,200}»)",
    r"[#*$%&<>^~=_+](?<=[\p{L}\p{N}][.,;:!?]{0,2}.)[#*$%&<>^~=_+]+(?=\s|$)(?<!(?<!\S)(?:\*\*|__|~~)[^*_~]{1,80}[*_~]{2})",
    r"[!?]{2,}(?=\s|$)"]) + ")"
#: A line fails with several marks, at least one for every so many characters.
CHARS_PER_MARK = 25
SEVERAL = 2
#: Longest line that counts as a notice when phrases below are most of it.
NOTICE_CHARS = 200
#: Phrases of page furniture, in lower case.
BOILERPLATE = [
    "accept all cookies", "this (?:web)?site uses cookies",
    "we use cookies(?: to (?:analy[sz]e|deliver|enhance|ensure|give|improve|offer|personali[sz]e|provide) [^.!?]*)?",
    "by (?:continuing|using) [^.!?]{1,80} you (?:accept|agree|consent)[^.!?]*", "cookie policy", "privacy policy",
    "terms of use", "terms of service", "(?:please )?enable javascript(?: in your browser| to [^.!?]*)?",
    "sign up for our newsletter", "subscribe to our newsletter", "share this article(?: (?:on|with) [^.!?]*)?",
    "^click here to [^.!?]*", "click here to", "skip to content", "back to top",
]


def line_fails(line: Column) -> Column:
    """Whether a line is page furniture rather than prose.

    *Punctuation and navigation*: it holds several ``MARKS``, too many for its length.
    *Boilerplate*: it is short, and more than half of it are phrases of ``BOILERPLATE``.
    """
    marked = given(F.regexp_count(line, F.lit(MARKS)), lambda n: (n >= SEVERAL) & (CHARS_PER_MARK * n >= F.char_length(line)))
    phrases = "|".join(BOILERPLATE)
    rest = F.char_length(F.regexp_replace(F.lower(line), phrases, ""))
    return (F.char_length(line) > 0) & (marked | (
        (F.char_length(line) <= NOTICE_CHARS) & (2 * rest < F.char_length(line))))


def repeated_words(tokens: Column, window: int = WINDOW) -> Column:
    """Words covered by windows of ``window`` words that occur at least twice in ``tokens``."""
    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda s, k: F.when(k == 0, window).otherwise(
            F.least(F.lit(window), s - F.get(starts, k - 1))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def twice(placed: Column) -> Column:
        same = F.filter(placed, lambda p, k: (p["h"] == F.get(placed, k - 1)["h"]).eqNullSafe(True)
                        | (p["h"] == F.get(placed, k + 1)["h"]).eqNullSafe(True))
        return given(F.array_sort(F.transform(same, lambda p: p["i"])), covered)

    def repeats(hashes: Column) -> Column:
        placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(given(placed, twice))

    def windows(w: Column) -> Column:
        return F.transform(F.slice(w, 1, F.size(w) - (window - 1)), lambda word, i: F.xxhash64(
            word, *[F.get(w, i + k) for k in range(1, window)]))

    return F.when(F.size(tokens) <= window, 0).otherwise(given(windows(tokens), repeats))


def apply_quality_rules(docs: DataFrame) -> DataFrame:
    """``docs`` with the measures, the cleaned text and the verdict of the rules.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words`` (all of the whole text), ``clean_text`` (without the failed
    lines), ``base_failed`` and ``kept``; columns of these names are replaced. Null
    and empty texts have no words and are rejected; every row is judged by itself,
    so repeated rows get equal verdicts.
    """
    text = F.coalesce(F.col("text"), F.lit(""))

    def chars(lines: Column) -> Column:
        return F.char_length(F.regexp_replace(F.array_join(lines, ""), SPACES, ""))

    def by_words(w: Column) -> Column:
        return F.struct(F.size(w).alias("n_words"), F.char_length(F.array_join(w, "")).alias("word_chars"),
                        repeated_words(w).alias("n_repeat_words"))

    def by_lines(lines: Column) -> Column:
        worded = F.filter(lines, lambda x: x.rlike(WORD))
        return F.struct(given(worded, lambda x: F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines"),
                        F.filter(lines, line_fails).alias("failed"))

    measured = docs.withColumns({
        "_words": given(words(text), by_words),
        "_lines": given(F.split(text, "\n"), by_lines),
        "n_symbols": (F.char_length(text) - F.char_length(F.translate(text, SYMBOLS, ""))).cast("long")})
    n_words, repeated = F.col("_words.n_words"), F.col("_words.n_repeat_words")
    clean = F.when(F.size("_lines.failed") == 0, text).otherwise(
        F.array_join(F.filter(F.split(text, "\n"), lambda x: ~line_fails(x)), "\n"))
    left = F.col("_words.word_chars") - F.when(F.size("_lines.failed") == 0, 0).otherwise(chars(F.col("_lines.failed")))
    too_bad = (n_words < LEAST_WORDS) | (100 * repeated > MOST_REPEATED * n_words)
    return measured.withColumns({
        "n_words": n_words.cast("long"),
        "word_chars": F.col("_words.word_chars").cast("long"),
        "n_repeat_words": repeated.cast("long"),
        "n_dup_lines": F.col("_lines.n_dup_lines").cast("long"),
        "clean_text": clean,
        "base_failed": too_bad,
        "kept": ~too_bad & (left >= LEAST_LEFT * F.col("_words.word_chars")),
    }).drop("_words", "_lines")
