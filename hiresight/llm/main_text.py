"""The main text of web pages.

A page is cut into blocks of text. A first pass judges every block by its length and
by the density of stop words and links. Blocks that these leave open take, in a second
pass, the label of the nearest decided blocks. Markup that names its own purpose is
one input: menus, adverts and the like are no main text, and in an article it takes
more to drop a block.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
a an and are as at be been but by for from had has have he her his i in is it its not of on or she
that the their they this to was were which who will with you
als am auch auf aus bei das dem den der des die ein eine einen einer er es für hat im ist mit nach nicht
noch oder sich sie sind über um und von war wie wird zu zum zur
au aux avec ce cette dans de des du elle en est et il je la le les leur mais ne nous ou par pas plus
pour que qui sa se ses son sont sur un une vous
al como con del el ella en era es esta este ha la las lo los más me no o para pero por que se ser sin
sobre su sus también un una y ya
""".split())

#: Elements whose content is never text of the page.
DROPPED = ("script", "style", "noscript", "template", "title", "textarea", "select", "button", "svg",
           "iframe", "object", "canvas", "math", "option")
#: Elements that begin and end a block.
BLOCKS = frozenset("""
address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section
summary table tbody td tfoot th thead tr ul
""".split())
#: Blocks that end with the next block, whether or not they are closed.
LEAVES = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd td th hr caption figcaption legend summary".split())
ARTICLE = frozenset({"article", "main"})
FURNITURE = frozenset({"nav", "footer", "aside", "form", "menu", "dialog"})
#: Words in a class, id or role that mark page furniture.
FURNITURE_WORDS = frozenset("""
ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments
complementary consent contentinfo cookie cookies disclaimer disqus footer gdpr login masthead menu modal
nav navbar navigation newsletter notice notification overlay pagination paywall popup promo promoted promotion
related replies respond search share sharing sidebar signup social sponsor sponsored subscribe subscription
toolbar widget widgets
""".split())

#: Names that also stand on wrappers of a whole page, as does a form.
WRAPPER_WORDS = frozenset("login menu nav navbar navigation respond search sidebar signup toolbar widget widgets".split())
#: Furniture for certain, in a count of the wrappers around a block.
SURE = 1000

SHORT, LONG = 70, 200
STOP_LOW, STOP_HIGH = 0.2, 0.3
#: Most of a block's text that may be links, elsewhere and in an article.
LINKED, LINKED_IN_ARTICLE = 0.4, 0.8

_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)/?>|<[!?/][^>]*>", re.S)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
#: Names that tell how a page is laid out, not what an element is for.
_LAYOUT = re.compile(r"(?<![\w-])(?:no|has|with|without|hide|show)[-_][\w-]+|[\w-]+[-_](?:enabled|disabled|open|closed|on|off)(?![\w-])")
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|aria-hidden\s*=\s*[\"']?true|display\s*:\s*none", re.I)
_END = {tag: re.compile(rf"</{tag}\b[^>]*>", re.I) for tag in DROPPED}


@dataclass
class Block:
    """A run of text between block tags; ``good`` stays None while it is undecided.

    ``wrappers`` counts the elements around it that may be furniture or wrap the page.
    """
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    wrappers: int = 0
    furniture: bool = False
    article: bool = False
    heading: bool = False
    good: bool | None = None
    text: str = ""


def _furniture(tag: str, attributes: str, in_article: bool) -> int:
    """0 for no furniture, 1 for what may also wrap a page, ``SURE`` for other furniture."""
    if (tag in FURNITURE and tag != "form") or (tag == "header" and not in_article):
        return SURE
    found = set()
    if attributes:
        if _HIDDEN.search(attributes):
            return SURE
        if tag not in ("body", "html"):
            names = _LAYOUT.sub(" ", " ".join(_NAMES.findall(attributes)).lower())
            found = FURNITURE_WORDS.intersection(re.findall(r"[a-z]+", names))
    return SURE if found - WRAPPER_WORDS else int(bool(found) or tag == "form")


def _around(tag: str, attributes: str, wrappers: int, in_article: bool) -> int:
    """The count of ``wrappers`` inside an element that stands in so many."""
    if tag == "main" or (tag == "article" and wrappers < SURE):
        wrappers = 0  # it says itself that it is no furniture
    return wrappers + _furniture(tag, attributes, in_article)


def page_blocks(page: str) -> list[Block]:
    """The non-empty blocks of a page, in page order."""
    blocks, block, links = [], Block(), 0
    #: Open containers: tag, count of wrappers, whether article (each with those around it).
    around: list[tuple[str, int, bool]] = [("", 0, False)]

    def say(raw: str) -> None:
        if raw:
            text = html.unescape(raw)
            block.parts.append(text)
            if links:
                block.linked += len(text)

    def begin(wrappers: int, heading: bool) -> None:
        nonlocal block
        if block.parts:
            blocks.append(block)
        block = Block(wrappers=wrappers, article=around[-1][2], heading=heading)

    at = 0
    while found := _TAG.search(page, at):
        say(page[at:found.start()])
        at = found.end()
        closing, tag, attributes = found[1], (found[2] or "").lower(), found[3]
        if tag in _END and not closing:
            end = _END[tag].search(page, at)
            at = end.end() if end else len(page)
        elif tag == "a":
            links = 0 if closing else 1
        elif tag == "br":
            block.parts.append(" ")
        elif tag in BLOCKS:
            links = 0
            _, wrappers, article = around[-1]
            if tag in LEAVES:
                begin(wrappers + (0 if closing else _furniture(tag, attributes, article)),
                      not closing and tag[0] == "h")
                continue
            if closing:
                depth = next((i for i in range(len(around) - 1, 0, -1) if around[i][0] == tag), 0)
                if depth:
                    del around[depth:]
            else:
                around.append((tag, _around(tag, attributes, wrappers, article), article or tag in ARTICLE))
            begin(around[-1][1], False)
    say(page[at:])
    begin(0, False)
    for b in blocks:
        b.text = " ".join("".join(b.parts).split())
    blocks = [b for b in blocks if b.text]
    _unwrap(blocks)
    return blocks


def _unwrap(blocks: list[Block]) -> None:
    """Set what is furniture: all that has more wrappers than most of the running text."""
    running = {0: 0} | {b.wrappers: 0 for b in blocks if b.wrappers < SURE}
    if len(running) > 1:
        for b in blocks:
            if b.wrappers in running and _judged(b):
                running[b.wrappers] += len(b.text)
    page = max(running, key=lambda n: (running[n], -n))
    for b in blocks:
        b.furniture = b.wrappers > page


def _judged(b: Block) -> bool | None:
    """What a block's own text says of it; None where that is not enough."""
    if b.furniture:
        return False
    if b.linked > (LINKED_IN_ARTICLE if b.article else LINKED) * len(b.text):
        return None if b.article and b.heading else False
    if len(b.text) < SHORT:
        return None
    words = b.text.lower().split()
    stops = sum(w.strip(".,;:!?\"'()") in STOP_WORDS for w in words) / len(words)
    if stops < STOP_LOW:
        return None  # also a table or a listing in the main text
    return True if len(b.text) >= LONG and stops >= STOP_HIGH else None


def _nearest(blocks: list[Block]) -> list[tuple[tuple[int, bool] | None, tuple[int, bool] | None]]:
    """For each block, place and label of the last decided one up to it, and of the next."""
    def seen(places: Iterable[int]) -> Iterator[tuple[int, bool] | None]:
        last = None
        for i in places:
            last = (i, blocks[i].good) if blocks[i].good is not None else last
            yield last

    after = list(seen(range(len(blocks) - 1, -1, -1)))
    return list(zip(seen(range(len(blocks))), reversed(after), strict=True))


def _settle_articles(blocks: list[Block]) -> None:
    """Keep the open blocks of articles, except those between dropped ones."""
    for b, (before, after) in zip(blocks, _nearest(blocks), strict=True):
        if b.good is None:
            b.good = b.heading or not before or not after or before[1] or after[1]


def label_blocks(blocks: list[Block]) -> None:
    """Decide which blocks belong to the main text."""
    for b in blocks:
        b.good = _judged(b)
    sure = [b for b in blocks if b.good]
    # articles without running text, beside running text elsewhere, are teasers
    if not sure or any(b.article for b in sure):
        _settle_articles([b for b in blocks if b.article and not b.furniture])
    # furniture says nothing of the blocks beside it
    content = [b for b in blocks if not b.furniture]
    for i, (b, near) in enumerate(zip(content, _nearest(content), strict=True)):
        if b.good is None:
            found = [x for x in near if x]
            if b.heading and near[1]:
                b.good = near[1][1]  # a heading belongs to what it stands over
            elif found:
                least = min(abs(x[0] - i) for x in found)
                b.good = all(x[1] for x in found if abs(x[0] - i) == least)
            else:
                b.good = len(b.text) >= SHORT  # a page of undecided blocks only


def main_text(page: str | None) -> str:
    """The page's main text, a line for each block."""
    blocks = page_blocks(page or "")
    label_blocks(blocks)
    return "\n".join([b.text for b in blocks if b.good])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` with ``html`` replaced by ``text`` and its length ``n_chars`` in code points.

    Needs ``page_id``, ``url`` and ``html``; only these are used. Null and empty
    pages, and pages without main text, get an empty text. Every row is read by itself.
    """
    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py()) for page in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                 pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), "html").mapInArrow(
        read, "page_id long, url string, text string, n_chars long")
