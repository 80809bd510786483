"""Main text of web pages.  All pages are made up for the tests."""

import time

import pytest

from payrisk.llm import main_text as mt

MARKED = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head>
<body><nav><ul><li><a href="/a">Home</a></li><li><a href="/b">News</a></li></ul></nav><!-- ad --><div class="ad">Buy it.</div>
<article><h1>A  head&amp;line</h1><p><b>First&nbsp;line<br>goes on.<p>Is <a href="/c">linked</a>.</p><aside>Read also this.</aside>
<ul><li>one<li>two &lt;3</ul><p>End.</p></article>
<section id="comments"><article class="comment"><p>So many good words from a reader who liked it.</p></article></section>
<form>Your mail <input></form><footer>&copy; us</footer>"""
TEXT = "A head&line\nFirst line goes on.\nIs linked.\none\ntwo <3\nEnd."
UNMARKED = """<body><div><a href=/>Home</a> <a href=/n>News</a></div><div class="content"><h2>Head</h2>
<div>First text of several words.</div><div class="ad">Buy this now or never.</div><div>Second text<br>with a <a href=x>link</a>.</div>
<ul><li>one item<li>two items</ul></div><div class=comments>Nice words!</div><div><a>Imprint</a> <a>Contact</a></div>"""


@pytest.fixture(scope="module")
def scores():
    return mt.learn_scores(mt.count_marks([MARKED] * 50))


def test_learned_scores(scores):
    assert scores["word"] > 0 > scores["p"] > scores["nav"] and scores["link"] < scores["word"]


def test_pages(scores):
    assert mt.main_text(MARKED, scores) == TEXT
    assert mt.main_text(UNMARKED, scores) == "Head\nFirst text of several words.\nSecond text with a link.\none item\ntwo items"
    # Without its article element the page still gives its article.
    plain = MARKED.replace("<article>", "<div>").replace("</article>\n", "</div>\n")
    assert mt.main_text(plain, scores) == TEXT


@pytest.mark.parametrize("html", [None, "", " \n", "<p>", "<script>let a = 1", "<!-- open", "<nav><a>x</a></nav>", "<p clas"])
def test_pages_without_text(scores, html):
    assert mt.main_text(html, scores) == ""


def test_broken_markup(scores):
    assert mt.main_text("<article><p>a < b and c > d</i></div><p>cut &amp", scores) == "a < b and c > d\ncut &"
    assert mt.main_text("just text", scores) == "just text"


def test_best_stretch_equals_brute_force():
    values, costs = [3.0, 0.0, 1.0, 5.0, 0.5, 2.0, 2.0], [-1.0, -2.0, -2.0, -0.5, -3.0, -1.0, -0.25]
    total = lambda a, b: sum(values[a:b]) + sum(costs[a + 1 : b])
    best = max((total(a, b), -a, -b) for a in range(7) for b in range(a + 1, 8))
    assert mt.best_stretch(values, costs) == (-best[1], -best[2])
    assert mt.best_stretch([-1.0, 0.0], [0.0, 0.0]) == mt.best_stretch([], []) == (0, 0)


def test_long_odd_pages_take_little_time(scores):
    start = time.time()
    for piece in ("<a ", "<p><b>", "<li>x<div>", "<a \"x' ", "<td>", "<!-", "&"):
        mt.main_text(piece * 100_000, scores)
    assert time.time() - start < 30


def test_table(spark):
    rows = [(1, "u", MARKED, "x"), (1, "u", MARKED, "x"), (2, None, None, None), (None, "v", UNMARKED, "y")]
    found = mt.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string"))
    assert found.columns == ["page_id", "url", "text", "n_chars"]
    got = sorted(found.collect(), key=lambda r: (r.page_id or 0, r.url or ""))
    assert [(r.page_id, r.n_chars) for r in got[1:]] == [(1, len(TEXT)), (1, len(TEXT)), (2, 0)] and got[1].text == TEXT
    assert mt.extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).isEmpty()
