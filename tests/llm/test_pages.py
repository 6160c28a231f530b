"""The article remains; what surrounds it, marked or only repeated over a site, goes."""

from __future__ import annotations

from panelcast.llm.pages import main_text

MARKED = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head>
<body class="has-sidebar"><header><h1>Site</h1></header><nav><ul><li><a href="/">Home</a></ul></nav>
<div class="cookie-notice">We use cookies</div><!-- ad --><div class="ad">Buy</div>
<article><h1>A &amp; B</h1><p><b>Bold<br>line<p>Second&nbsp;one
  wraps<i>in</i>line &lt;x&gt;</p><form><input>Sign up</form><div class="comments"><p>First!</p></div></article>
<aside>More</aside><div id="sidebar">Side</div><footer>&copy; 2020</footer>"""


def texts(spark, rows, **options):
    pages = spark.createDataFrame([(*r, 1) for r in rows], "page_id long, url string, html string, text int")
    return {r.page_id: r.text for r in main_text(pages, **options).collect()}


def test_marked_page(spark):
    got = texts(spark, [(1, "http://a.example/x", MARKED), (2, None, MARKED), (3, "odd", None), (4, "http://a.example/", ""), (5, None, "plain <b>te")])
    assert got[1] == got[2] == "A & B Bold line Second one wrapsinline <x>"
    assert (got[3], got[4], got[5]) == ("", "", "plain te")


def test_wrappers_named_like_side_parts(spark):
    story, side = "<p>" + "A long story. " * 30 + "</p>", "<div class='sidebar'>Side</div>"
    comments = "<div id='comments'>" + "<article><p>First! I say so.</p></article>" * 300 + "</div>"
    pages = [
        f"<body><div class='layout with-sidebar'>{side}<article>{story}</article>{comments}</div><div>Beside</div>",
        f"<body><form id='aspnetForm'><nav>Home</nav><div class='layout with-sidebar'>{side}<div>{story}</div></div></form>",
        f"<body><form>{side}<main>{story}<form>Sign up</form></main></form>",
        f"<body><div class='post comments-open'><article>{story}</article>{comments}</div>",
        f"<body><div>{story}</div>{comments}{side}",
        f"<body><article>{story}{comments}</article>",
    ]
    got = texts(spark, [(i, None, html) for i, html in enumerate(pages)])
    assert got == dict.fromkeys(range(6), ("A long story. " * 30).strip())


def test_unmarked_branches_by_their_site(spark):
    page = "<html><body><div class='zk'>Home News Sport</div><div class='qx'><p>Story {0}</p><p>told {0} times</p></div></body></html>"
    rows = [(i, f"https://Site.example/{i}", page.format(i)) for i in range(40)]
    rows += [(100 + i, f"https://small.example/{i}", page.format(i)) for i in range(3)]
    got = texts(spark, rows)
    assert all(got[i] == f"Story {i} told {i} times" for i in range(40))
    assert got[100] == "Home News Sport Story 0 told 0 times"


def test_copies_of_a_page_are_one_page(spark):
    page = "<div class='zk'>Home News Sport</div><div class='qx'>Story {0} told {0} times</div>"
    rows = [(i, "https://one.example/", page.format(7)) for i in range(10)]
    rows += [(100 + i, "https://three.example/", page.format(i % 3)) for i in range(60)]
    rows += [(200 + i, "https://many.example/", page.format(i % 12 if i < 24 else 0)) for i in range(100)]
    got = texts(spark, rows)
    assert all(f"Story {7 if i < 100 else (i - 100) % 3} told" in got[i] for i in got if i < 200)
    assert [got[i] for i in (200, 211, 290)] == [f"Story {k} told {k} times" for k in (0, 11, 0)]


def test_long_page_and_empty_table(spark):
    html = "<article>" + "<div><p>deep &eacute;" * 3000 + "</article><footer>x</footer>"
    assert texts(spark, [(1, "http://b.example/", html)])[1] == " ".join(["deep é"] * 3000)
    assert texts(spark, []) == {}
