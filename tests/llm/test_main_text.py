"""Main text of hand-made pages."""
import re

import pytest

from hiresight.llm.main_text import extract_main_text, main_text

LONG = "The town lies on the river and has been a port for the ships of the region since it was built in the year " \
       "that the old road to the coast was closed, and that is why it has the name that it has to this day."

# made up for the test
PAGES = [
    (None, ""), ("", ""), ("plain & short", ""), (f"{LONG}", LONG),
    ("<nav><a href='/'>Home</a></nav><article><h1>A &amp; B</h1><p><b>One\n two<br><p>%%% ###</article><footer>x</footer>",
     "A & B\nOne two\n%%% ###"),
    ("<main><header><h1>T</h1></header><p>x &lt;b&gt; y&nbsp;z</p><aside>no</aside><div class='comments'><p>no</div>"
     "<p class=\"cookie-notice\">no</p><form><p>no</form><p>end", "T\nx <b> y z\nend"),
    ("<article><script>if (a<b) '</p>'</script><p>a<!-- <p>no --> b</p><style>p{}</style>c</article>", "a b\nc"),
    (f"<div><a href=x>Home</a> <a href=y>News</a></div><h2>Title</h2><p>{LONG}</p><p>Short.</p><p>{LONG}</p>"
     "<div><a href=z>More of this and that</a></div><p>(c) us</p><div><a>Top</a></div>", f"Title\n{LONG}\nShort.\n{LONG}"),
    # densities decide inside articles, too
    (f"<article><h1><a href=x>Title</a></h1><p>3 May</p><p>{LONG}</p><p>x = 1</p><ul><li><a href=y>Ten more ports</a>"
     "<li>or<li><a href=z>All ships</a></ul></article>", f"Title\n3 May\n{LONG}\nx = 1"),
    # and outside of them
    (f"<div><h2>Title</h2><p>{LONG}</p></div><div><a href=x>Home</a></div><article><p>Read this next</p></article>"
     "<div><a href=y>Top</a></div>", f"Title\n{LONG}"),
    # wrappers of the whole page
    (f"<form id=page><div class=nav><a href=x>Home</a></div><div><h2>Title</h2><p>{LONG}</p></div>"
     f"<div class=comments><p>{LONG}</p></div></form>", f"Title\n{LONG}"),
    (f"<div class='layout no-sidebar'><h2>Title</h2><p>{LONG}</p></div>", f"Title\n{LONG}"),
    (f"<div class='sidebar-page'><h2>Title</h2><p>{LONG}</p><form>Search<input></form></div>", f"Title\n{LONG}"),
    ("<form><nav>x</nav><article><h1>A</h1><p>b</p></article></form>", "A\nb"),
    (f"<div class=related><article><p>{LONG}</p></article></div><div class='cookie-notice'>{LONG}</div>", ""),
]


@pytest.mark.parametrize(("page", "text"), PAGES)
def test_main_text(page, text):
    assert main_text(page) == text


def test_every_row_gets_a_text(spark, documents):
    rows = [(i, "http://x.example", p, "extra") for i, (p, _) in enumerate(PAGES)]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string"))
    assert {r.page_id: (r.text, r.n_chars) for r in found.collect()} == {
        i: (t, len(t)) for i, (_, t) in enumerate(PAGES)}


def test_densities_find_the_text_without_article_tags(spark, sf001):
    """The sample pages with their article marked up as plain blocks keep nine tenths of it, and nothing else."""
    pages = [r["html"] or "" for r in spark.read.parquet(f"{sf001}/pages.parquet").select("html").collect()]
    total = kept = 0
    for page in pages:
        marked = main_text(page).split("\n")
        plain = main_text(re.sub(r"<(/?)(article|main)\b", r"<\1div", page)).split("\n")
        assert set(plain) <= {*marked, ""}
        total += sum(map(len, marked))
        kept += sum(len(block) for block in marked if block in plain)
    assert kept >= 0.9 * total > 0
