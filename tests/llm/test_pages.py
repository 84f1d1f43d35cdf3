"""Addresses, main texts and preference pairs on small invented rows."""

import time

import pytest

from lexiforge.llm import html_extraction as pages
from lexiforge.llm.preferences import format_preferences
from lexiforge.llm.url_filter import Rule, judge


def test_addresses(spark):
    urls = ["http://A.example.net/en/1", "https://www.bad.com/x/?utm_source=f#top", "http://bad.com/x?y=1", "bad.com/x", None, "https://example.net/de/", "https://myexample.net/en/"]
    listed = spark.createDataFrame([("http://bad.com/x",), (None,)], "address string")
    rules = [Rule("block", "net", "/"), Rule("allow", "example.net", "/en/")]
    got = judge(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), listed, rules).collect()
    assert {r.page_id: (r.host, r.rule, r.verdict) for r in got} == {
        0: ("a.example.net", "example.net/en/", "allow"),
        1: ("www.bad.com", None, "block"),
        2: ("bad.com", None, "allow"),
        3: ("", None, "allow"),
        4: ("", None, "allow"),
        5: ("example.net", "net/", "block"),
        6: ("myexample.net", "net/", "block"),
    }


def test_main_text(spark):
    page = (
        '<html><head><title>T{0}</title><script>var a="</p>";</script></head><body><nav><ul><li><a href="/">Home {0}</a></li></ul></nav>'
        '<div class="ad">Buy things</div><article><h1>Head &amp; {0}</h1><p>Some  <b>bold</b>\n text that goes on for a while.<p>More of it, and more.</article><footer>Imprint</footer></body></html>'
    )
    rows = [(k, page.format(k)) for k in range(30)] + [(30, None), (31, ""), (32, "<br>")]
    table = spark.createDataFrame(rows, "page_id long, html string")
    got = {r.page_id: r.text for r in pages.extract(table, pages.learn(table)).collect()}
    assert got[7] == "Head & 7\n\nSome bold text that goes on for a while.\n\nMore of it, and more."
    assert [got[k] for k in (30, 31, 32)] == ["", "", ""]


@pytest.mark.parametrize("page, texts", [
    ("<p title=it's>Hello there</p>", ["Hello there"]),
    ("""<p title="x>Hello <a href="y">there</a></p>""", ["Hello there"]),
    ("""<p title="x > y" class='a'>Hello</p>""", ["Hello"]),
    ("<p>5 < 6 &lt; 7</p></p><style-box>b</style-box><!-- open", ["5 < 6 < 7", "b"]),
    ("<div><p>a</div>b</p>c<script>x", ["a", "bc"]),
])
def test_broken_markup_leaves_no_trace(page, texts):
    assert [t for _, t in sorted(t for b in pages.parse(page) for t in b.texts)] == texts


@pytest.mark.parametrize("part", ["<p ", """<p title="x""", "<p title='", "<a b=\"c' ", "<!", "<div>", "<div></p>"])
def test_broken_pages_take_linear_time(part):
    start = time.monotonic()
    pages.parse(part * (1_000_000 // len(part)))
    assert time.monotonic() - start < 30


def test_preferences(spark):
    # Invented turns.
    kind = "conv_id long, turn int, role string, text string"
    chosen = spark.createDataFrame([(1, 0, "user", "a"), (1, 1, "assistant", "b"), (1, 2, "user", "q"), (2, 0, "user", None)], kind)
    rejected = spark.createDataFrame([(1, 0, "user", "a"), (1, 1, "assistant", "c"), (1, 1, "assistant", "c")], kind)
    got = format_preferences(chosen, rejected, opening="[{role}]", closing=";").collect()
    assert {(r.conv_id, r.part, r.turn, r.text, r.text[r.loss_begin : r.loss_end]) for r in got} == {
        (1, "prompt", 0, "[user]a;", ""),
        (1, "chosen", 1, "[assistant]b;", "b;"),
        (1, "rejected", 1, "[assistant]c;", "c;"),
        (1, "chosen", 2, "[user]q;", ""),
        (2, "chosen", 0, "[user];", ""),
    }
