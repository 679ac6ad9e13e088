"""Main texts of made-up pages in several layouts, with and without an element that labels them."""

import pytest

from slabstat.llm import page_text

WORDS = "the old river runs slowly past the quiet mill and turns its wheel at dawn".split()


def sentence(k, n=40):
    return " ".join(WORDS[(k + i * (k % 5 + 1)) % len(WORDS)] for i in range(n)) + f" no {k}."


TOP = '<html><head><title>Site</title><style>p{}</style><script>var a="<p>x</p>";</script></head><body class="has-sidebar">'
MENU = '<header>My site</header><nav><ul><li><a href=/a>Home</a><li><a href=/b>News</a></ul></nav>'
NOTICE = '<div class="cookie-notice">We use cookies on this site, please accept them all.</div>'
ADVERT = '<div class="ad">Buy two pairs of shoes and get one of them for free today.</div>'
SIDE = '<aside><h3>Most read</h3><p>Ten things you did not know about mills.</p></aside>'
FORM = '<form><label>Your name</label><input name=q><button>Send</button></form>'
COMMENTS = '<section id="comments"><h2>Comments</h2><div><p>Great text, I read it twice and liked it.</p></div></section>'
END = "<footer>&copy; My site &middot; All rights reserved by the owners.</footer></body></html>"


def page(k, wrap):
    blocks = [f"Title {k} &amp; more", sentence(k), sentence(k + 1, 3), sentence(k + 2)]
    html = f"<h1>{blocks[0]}</h1>" + "".join(f"<p>{b}</p>\n" for b in blocks[1:])
    return wrap.replace("@", html), " ".join(blocks).replace("&amp;", "&")


LAYOUTS = {
    "article": TOP + MENU + "<!-- x -->" + ADVERT + "<article>@</article>" + END,
    "article with junk inside": TOP + MENU + "<article>@" + ADVERT + FORM + COMMENTS + "</article>" + SIDE + END,
    "main": TOP + NOTICE + MENU + '<main id="content">@</main>' + SIDE + COMMENTS + END,
    "no label": TOP + MENU + NOTICE + '<div id="page"><div class="post-content">@</div></div>' + SIDE + COMMENTS + END,
    "table": TOP + MENU + "<table><tr><td>@</td></tr></table>" + FORM + END,
    "never closed": TOP + MENU + ADVERT + "<article>@" + END.split("</body>")[0],
}


@pytest.fixture(scope="module")
def extracted(spark):
    made = {(name, k): page(k, wrap) for name, wrap in LAYOUTS.items() for k in range(30)}
    rows = [(i, name, html) for i, ((name, _), (html, _)) in enumerate(made.items())]
    table = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    got = {r.page_id: r.text for r in page_text.extract_text(table).collect()}
    return [(name, got[i], text) for i, ((name, _), (_, text)) in enumerate(made.items())]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_text_is_whole_and_nothing_else(extracted, layout):
    for name, got, expected in extracted:
        if name == layout:
            assert got == expected


ODD = {
    "": "",
    "plain words": "plain words",
    "<article></article>": "",
    "<article><p>a<b>b</b>c<br>d &lt;e&gt;&nbsp;\n f</p><p>1 < 2</article>": "abc d <e> f 1 < 2",
    "<article><p title='x>y'>one</p><p title=\"two>three</p></article>": "one three",
    "<article><P CLASS=Ad>no</P><p>yes<p>again": "yes again",
    "<article>" + "<div>" * 3_000 + "deep": "deep",
    "<article>" + "<p>w" * 20_000: " ".join("w" * 20_000),
    "<article><h1>One</h1>" + "<br>" * 5_000 + "<ul><li>two<li><a>three</a></ul></article>": "One two three",
    "<script>never closed <p>x</p>": "",
    "<article><p>ends in a tag <a href=": "ends in a tag",
}


def test_odd_pages(spark):
    rows = [*enumerate(ODD), (100, None)]
    table = spark.createDataFrame([(i, None, html, "other") for i, html in rows], "page_id long, url string, html string, text string")
    got = {r.page_id: r.text for r in page_text.extract_text(table).collect()}
    assert got == dict(enumerate(ODD.values())) | {100: ""}
    assert page_text.extract_text(table.limit(0)).count() == 0
