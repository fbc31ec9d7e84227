"""Main text of made-up pages, and of all stored pages against their article element."""

import html
import os
import re

import pyarrow.parquet as pq
import pytest

from skymetrics.llm.html_text import extract_pages, main_text

LONG = "Plain words of an article go on for a while, so that this line is long and dense."

PAGES = {
    "div page": (f"""<html><head><title>T</title></head><body><div class="top-nav"><a href="/">Home</a></div>
      <div id=content><h2>A &amp; B</h2><p>{LONG}</p><p>Short.<div class=ad-box>Buy</div><ul><li>one<li>two</ul>
      <p>{LONG}</p></div><div><a href=1>More</a> <a href=2>links</a></div><div id="comments"><p>{LONG}</p></div></body>""",
                 f"A & B\n{LONG}\nShort.\none\ntwo\n{LONG}"),
    "article": (f"""<header><h1>Site</h1></header><div class=cookieNotice>{LONG}</div><main><article>
      <h1>Title</h1><section><p>{LONG}  &nbsp; <b>bold</b>&#33;</p></section><section><p>End</section>
      <aside>{LONG}</aside><form><p>Mail me</form></article></main><footer>{LONG}</footer>""",
                f"Title\n{LONG} bold!\nEnd"),
    "unclosed": (f"<body><article><p><b>{LONG}<br><p>Next <i>one<p>Last</article><footer>no</footer>", f"{LONG}\nNext one\nLast"),
    "layout names": (f"""<div class="content-sidebar-wrap"><div class="no-comments"><p>{LONG}</p><p>{LONG}</p><p>{LONG}</p></div>
      <div class="sidebar"><p>{LONG}</p></div></div><p>{LONG[:60]}</p>""", f"{LONG}\n{LONG}\n{LONG}\n{LONG[:60]}"),
    "article in a layout": (f"""<div class="has-sidebar"><article><p>{LONG}</p></article><ol id=comments><li class=comment>
      <article><p>{LONG[:70]}</p></article></ol></div>""", LONG),
    "article of widgets": ("".join(f'<div class="text-widget"><p>{LONG[:n]}</p></div>' for n in (80, 50, 70)) + "<h2>End</h2>",
                           f"{LONG[:80]}\n{LONG[:50]}\n{LONG[:70]}\nEnd"),
    "article in parts": (f"""<div><a href=1>More</a> <a href=2>links</a></div><div><div>Lead.</div><div>{f"<p>{LONG}</p>" * 20}</div>
      <div><ul><li>one</ul></div><section><p>{LONG}</p></section></div>""", "\n".join(["Lead.", *[LONG] * 20, "one", LONG])),
    "two articles": (f"<p>Site</p><article>{f'<p>{LONG}</p>' * 20}</article><article><p>{LONG}</p></article>", "\n".join([LONG] * 21)),
    "page in a form": (f"""<body><form action="/"><nav>Menu</nav><div><h1>Title</h1><p>{LONG}</p><p>{LONG}</p></div><div><form><p>Search</p></form></div>
      </form></body>""", f"Title\n{LONG}\n{LONG}"),
    "unclosed in a menu": (f"<nav><div><a href=1>Menu</a></nav><header><div>Site</header><article><p>{LONG}</p></article><footer><div>no</footer>", LONG),
    "title in a header": (f"<header><h1>Site</h1></header><article><header><h1>Title</h1><p>By one</p></header><p>{LONG}</p></article>", f"Title\n{LONG}"),
    "text only": ("just  text", "just text"),
    "cut off": (f"<article><p>{LONG}</p><p>ends in a ta<b", f"{LONG}\nends in a ta"),
    "script": ('<script>var a = "<p>no</p>";</script><style>p{}</style><!-- <p>no</p> --><p>yes</p>', "yes"),
    "nothing": ("<html><body><nav>Menu</nav></body></html>", ""),
    "empty": ("", ""), "null": (None, ""),
}


@pytest.mark.parametrize("name", PAGES)
def test_pages(name):
    page, text = PAGES[name]
    assert main_text(page) == text


def test_extract_pages(spark):
    rows = [(i, f"u{i}", page, "x") for i, (page, _) in enumerate(PAGES.values())] + [(0, "u0", PAGES["div page"][0], "x")]
    out = extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string, text string"))
    want = [text for _, text in PAGES.values()]
    assert sorted(map(tuple, out.collect())) == sorted((i, u, want[i], len(want[i])) for i, u, *_ in rows)
    assert out.limit(0).collect() == []


def test_stored_pages_give_their_article():
    table = pq.read_table(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "pages.parquet"), columns=["html"])
    for page in table["html"].to_pylist():
        inner = re.search("<article>(.*)</article>", page, re.S)[1]
        blocks = [html.unescape(re.sub("<[^>]*>", " ", b)) for b in re.split(r"</?(?:p|h1)>", inner)]
        assert main_text(page) == "\n".join(" ".join(b.split()) for b in blocks if b.split())
