import time

import pytest

from sockmetrics.llm.html_text import main_text, with_main_text

LONG = "A sentence with enough words to count as text of an article, and then some more."


@pytest.mark.parametrize(("html", "text"), [
    (None, ""),
    ("", ""),
    ("plain &amp; simple", "plain & simple"),
    ("<p>one<p>two", "one\ntwo"),
    ("<script>var a = '<p>no</p>'</script><p>yes", "yes"),
    ("<p>never closed <b>bold<br>next line</p><!-- open comment <p>x", "never closed bold next line"),
    (f"<nav><a href=/>Home</a></nav><article><h1>T</h1><p>{LONG}</p><p>x</p></article><footer>f</footer>", f"T\n{LONG}\nx"),
    (f"<div class='site-menu'>Menu</div><div id=main><h1>T</h1><div><p>{LONG}</p><p>{LONG}</p></div></div><div id=comments><article><p>{LONG * 9}</p></article></div>",
     f"T\n{LONG}\n{LONG}"),
    (f"<div class=cookieNotice>{LONG}</div><article><section><p>{LONG}</section><section><p>b</section><aside>c</aside></article>", f"{LONG}\nb"),
    (f"<article><ul><li>a<li>b</ul><table><tr><td>1<td>2<tr><td>3</table><p>{LONG}", f"a\nb\n1 2\n3\n{LONG}"),
    (f"<main><article><p>{LONG}<p>{LONG}</article><article><p>{LONG}</article><article><p>{LONG}<p>z</article></main>", f"{LONG}\n{LONG}\n{LONG}\n{LONG}\nz"),
    (f"<article><p>{LONG}<article><p>{LONG}<p>{LONG}</article><p>end</article>", f"{LONG}\n{LONG}\n{LONG}\nend"),
    ("<div>" * 3000 + "deep", "deep"),
    (f"<form id=aspnetForm><div class=menu>Menu</div><div><p>{LONG}</p><p>{LONG}</p></div></form>", f"{LONG}\n{LONG}"),
    (f"<div class='content has-sidebar'><p>{LONG}</p><p>{LONG}</p><div class=sidebar>s</div></div>", f"{LONG}\n{LONG}"),
    (f"<article class='post comments-open'><p>{LONG}</p><p>{LONG}</p><div id=comments><p>{LONG * 9}</p></div></article>", f"{LONG}\n{LONG}"),
    (f"<div class='post comments-open'><p>{LONG}</p><p>{LONG}</p></div>", f"{LONG}\n{LONG}"),
    (f"<div class=cookie-consent><p>{LONG * 4}</p></div><article><p>{LONG}</p></article>", LONG),
    ("<p>cut off in a tag <a hr", "cut off in a tag"),
    (f"<article><h2 class='section-header'>a</h2><p>{LONG}</p></article>", f"a\n{LONG}"),
    (f"<article><div class='entry-header'><h1>a</h1></div><p>{LONG}</p></article>", f"a\n{LONG}"),
    (f"<article><p>{LONG}</p><section class='related-work'><p>a</p></section><section id='discussion'><h2>b</h2>c</section></article>", f"{LONG}\na\nb\nc"),
    (f"<article><p id='social-history'>a</p><h2 id='search-algorithms'>b</h2><p>{LONG} <span class='notice-text'>c</span> d</p></article>", f"a\nb\n{LONG} c d"),
    (f"<article><p>{LONG}</p><div class='ad'>buy</div><div class='related'><a href=/>more</a></div><div class='search-box'>find <input></div><div id=comments>c</div></article>", LONG),
])
def test_main_text(html, text):
    assert main_text(html) == text


def test_table(spark, docs):
    pages = spark.createDataFrame([(1, None, "<p>a  b"), (1, "u", None)], "page_id int, text string, html string")
    assert sorted(tuple(r) for r in with_main_text(pages).select("html", "text", "n_chars").fillna("").collect()) == [("", "", 0), ("<p>a  b", "a b", 3)]
    assert with_main_text(pages.limit(0)).count() == 0


def test_very_deep_pages_take_time_in_proportion():
    def seconds(depth):
        start = time.process_time()
        assert main_text("<div>" * depth + "deep") == "deep"
        return time.process_time() - start

    seconds(1000)
    assert seconds(100_000) < 40 * seconds(10_000) + 1
