"""Texts of small pages that the test makes up."""

from aulametrics.llm.page_text import extract_text, main_text

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body class="no-sidebar">
<header><h1>Site</h1></header><nav><ul><li><a href="/a">Menu</a></li></ul></nav><!-- note --><div class="ad top">Buy</div>
<article><h1>Cats &amp; dogs&hellip;</h1><p>One<br>two   <b>three</b>.<p>Four&nbsp;five &lt;b&gt; AT&T</p><aside>Side</aside>
<div id="cookie-notice">We</div><ul><li>x<li>y</ul><form><input>Mail</form><section class="comments"><p>Nice!</p></section></article>
<footer>&copy; me</footer></body></html>"""


def test_single_pages():
    assert main_text(PAGE) == "Cats & dogs…\nOne two three .\nFour five <b> AT&T\nx\ny".replace("three .", "three.")
    assert main_text(None) == main_text("") == main_text("<p") == ""
    assert main_text("just text") == "just text"
    assert main_text("<p>a < b and c<d</p><p>e") .startswith("a < b and c")
    assert main_text("<div><p><b>one<br><p>two</div><script>x") == "one\ntwo"
    assert main_text("<article>  </article><p>outside</p>") == "outside"
    assert main_text("<div>" * 3000 + "deep") == "deep"
    nested = "<div>" * 300 + "deep<nav>Menu</nav>" + "</div>" * 300
    assert main_text(f"<div><article>{nested}<p>After</p></article></div>") == "deep\nAfter"


def test_marks_spare_the_article_and_its_headings():
    story = '<article><header class="entry-header"><h1>Cats</h1></header><h2 id="search-methods">How</h2><h2 id="search">Where</h2><p>Text</p></article>'
    assert main_text(story) == "Cats\nHow\nWhere\nText"
    for name in ("content-sidebar-wrap", "sidebar", "widget"):
        assert main_text(f'<div class="{name}">{story}</div><p>Rest</p>') == "Cats\nHow\nWhere\nText"
    assert main_text('<article><div class="header"><h1>Cats</h1></div><p>Text</p><div class="share"><h1>Share</h1></div></article>') == "Cats\nText"
    assert main_text('<div><h1>Cats</h1><p>A longer text</p></div><div class="comments"><article>Nice!</article></div>') == "Cats\nA longer text"
    assert main_text("<header><h1>Cats</h1></header><p>Text</p>") == "Cats\nText"


def test_recurring_elements_go_per_host(spark):
    def page(i, host, body):
        return (i, f"https://{host}/p{i}?q=1", f"<html><body><div><span>Follow us on all channels</span></div>{body}</body></html>", "x")

    rows = [page(i, "A.example.com:80", f"<div><p>Story number {i} is told here at some length, page by page.</p></div>") for i in range(8)]
    rows += [page(100 + i, "b.example.com", f"<p>Tale {i}</p>") for i in range(3)]
    rows += [page(200 + i, "c.example.com", "<article><p>The same article everywhere</p></article>") for i in range(9)]
    rows += [(300, None, "<p>no host</p>", "x"), (301, "https://a.example.com/", None, "x"), (None, "bad url", "<p>odd</p>", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host string")
    found = {r.page_id: r.text for r in extract_text(pages).collect()}
    assert len(found) == len(rows)
    assert all(found[i] == f"Story number {i} is told here at some length, page by page." for i in range(8))
    assert all(found[100 + i] == f"Follow us on all channels\nTale {i}" for i in range(3))
    assert all(found[200 + i] == "The same article everywhere" for i in range(9))
    assert (found[300], found[301], found[None]) == ("no host", "", "odd")
    assert extract_text(pages.limit(0)).count() == 0


def test_blocks_that_recur_inside_articles_go(spark):
    def page(i):
        return (f"<main><article><h1>Weekly letter</h1><p>Letter {i} <b>never</b> ends.</p><ul><li>Salt</li><li>{i} eggs</li></ul>"
                "<div><p>Follow us on all channels</p><p>Written by the editors</p></div></article></main>")

    rows = [(i, f"https://a.example.com/{i}", page(i)) for i in range(8)]
    rows += [(100 + i, f"https://a.example.com/0?from={i}", page(0)) for i in range(8)]
    found = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: f"Weekly letter\nLetter {i} never ends.\nSalt\n{i} eggs" for i in range(8)} | {
        100 + i: "Weekly letter\nLetter 0 never ends.\nSalt\n0 eggs" for i in range(8)}


def test_a_notice_on_few_pages_of_a_large_host_goes(spark):
    rows = [(i, f"https://a.example.com/{i}", f"<p>Story {i}</p>" + "<div>Closed on Mondays</div>" * (i < 12)) for i in range(400)]
    found = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {i: f"Story {i}" for i in range(400)}


def test_sentences_that_recur_in_articles_stay(spark):
    def page(i):
        last = "<p>And so it went on.</p>" if i % 10 == 0 else f"<p>End of {i}.</p>"
        return f"<article><h1>Day {i}</h1><p>Number {i} was <b>cold</b>.</p><h2>Later</h2>{last}</article>"

    rows = [(i, f"https://a.example.com/{i}", page(i)) for i in range(100)]
    found = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {
        i: f"Day {i}\nNumber {i} was cold.\nLater\n" + (f"End of {i}." if i % 10 else "And so it went on.") for i in range(100)}
