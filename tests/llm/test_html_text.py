import os
import random

import pytest

from laborcube.llm.html_text import Weights, best_run, extracted, fit, main_text, read_page, weights

#: Made up for the tests: an article among everything that is not one.
PAGE = """<!DOCTYPE html><html class="no-js has-sidebar"><head><title>Fishing & more</title><style>p{{}}</style></head><body>
<header class="site"><a href="/">Home</a> Daily Fish</header><div id="cookie-notice">We use cookies. <button>Fine</button></div>
<ul class="main-menu"><li><a href=a>Rivers</a><li><a href=b>Lakes</a></ul><div class="adBox">Buy rods now, today only!</div>
{open}<h1>Of&nbsp;trout</h1><p class="lead">A trout <b>b</b>ites at&#32;dawn,<br>says R&amp;D &lt;here&gt;.
<p>It<script>var t = "</p><p>no";</script>s old rule: wait &mdash; and wait.<div class="ad-slot">Hooks, cheap</div>
<form>Your e-mail <input name=x></form><ul><li>one rod<li>two hooks</ul><table><tr><td>bait<td>5</table>
<blockquote>Patience.</blockquote><p>End{close}
<aside>Weather: rain</aside><section id="comments"><p>Great read, I have fished like that for years and years with my uncle!</p></section>
<div role="navigation">Next page</div><footer>&copy; Daily Fish. All rights reserved.</footer></body></html>"""
TEXT = "Of trout A trout bites at dawn, says R&D <here>. Its old rule: wait — and wait. one rod two hooks bait 5 Patience. End"
TABLE = "page_id long, url string, html string, text string, n_chars int"


@pytest.fixture(scope="module")
def counted():
    """Weights as counted on a few pages that mark their article."""
    pages = [read_page(PAGE.format(open="<article>", close="</article>")) for _ in range(5)]
    return weights(sum((p.inside for p in pages), pages[0].inside), sum((p.outside for p in pages), pages[0].outside))


@pytest.mark.parametrize("around", [("<article class='post with-sidebar'>", "</article>"), ("<MAIN id=main>", "</MAIN>"),
                                    ("<div class='entry-content'>", "</div>"), ("", "")])
def test_article_among_everything_else(counted, around):
    assert main_text(PAGE.format(open=around[0], close=around[1]), counted) == TEXT


def test_odd_pages(counted):
    for empty in ("", " \n", "<p></p>", "<!-- <p>never</p>", "<script>x", "<nav>only a menu</nav>", "<a href='never ends"):
        assert main_text(empty, counted) == ""
    assert main_text("plain text, 1 < 2 & 3 > 2", counted) == "plain text, 1 < 2 & 3 > 2"
    long = "word " * 200_000
    assert main_text(f"<body><article><p>{long}</article><footer>no</footer>", counted) == long.strip()
    assert main_text("<article>" + "<p>a <b>" * 20_000, counted).count("a") == 20_000


def test_best_run_equals_all_runs():
    draw = random.Random(2)
    for _ in range(300):
        gains = [draw.randint(1, 5) for _ in range(draw.randint(1, 9))]
        losses = [-draw.randint(0, 9) for _ in gains]

        def score(a, b):
            return sum(gains[a:b + 1]) + sum(losses[a + 1:b + 1])
        first, last = best_run(gains, losses)
        assert score(first, last) == max(score(a, b) for a in range(len(gains)) for b in range(a, len(gains)))
    assert best_run([], []) == (0, -1)


def test_table_with_odd_rows(spark):
    rows = [(1, "u", PAGE.format(open="<article>", close="</article>"), "x", 1), (1, "u", None, "x", 1), (None, None, "", None, None)]
    pages = spark.createDataFrame(rows, TABLE)
    assert [tuple(r) for r in extracted(pages, fit(pages)).collect()] == [(1, "u", TEXT, len(TEXT)), (1, "u", "", 0), (None, None, "", 0)]
    assert extracted(pages.limit(0), fit(pages.limit(0))).count() == 0
    assert fit(pages.where("html = ''")) == Weights(1.0, {}, -2.0)


def test_pages_of_the_tables(spark, sf0001):
    """What lies between the article tags, stripped of tags by Spark, is what is found."""
    pages = spark.read.parquet(os.path.join(sf0001, "pages.parquet")).where("html is not null")
    plain = pages.selectExpr("page_id", r"""regexp_replace(replace(replace(regexp_replace(regexp_extract(html, '(?s)<article>(.*)</article>', 1),
        '</?b>', ''), '&quot;', '"'), '&amp;', '&'), '<[^>]*>|\\s+', ' ') as plain""")
    found = extracted(pages, fit(pages)).join(plain, "page_id").selectExpr("text", r"trim(regexp_replace(plain, '\\s+', ' ')) as plain").collect()
    assert found and all(r.text == r.plain for r in found if "&" not in r.plain)
