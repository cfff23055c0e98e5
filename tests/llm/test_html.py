"""Page text: exact expected articles on small made-up pages of several shapes."""

from __future__ import annotations

import numpy as np
import pytest

from meridian.llm.html import extracted, main_text, stretches

BODY = "<p>First   part &amp; more.</p><p>Second&nbsp;part <b>bold</b> on.<br>Line</p>"
TEXT = "First part & more.\nSecond part bold on. Line"
MENU = "<nav><ul><li><a href='/a'>A</a></li><li><a href='/b'>B</a></li></ul></nav>"
PAGES = {
    "marked": (f"<html><head><title>T</title><script>var t='</p>';</script></head><body>{MENU}<div class='ad'>Buy this now "
               f"please.</div><article><h1>Head</h1>{BODY}</article><footer>&copy; A long closing line.</footer>",
               f"Head\n{TEXT}"),
    "unclosed advert": (f"<body><div class='ad'>Buy.<article>{BODY}</article></body>", TEXT),
    "advert and comments inside": (f"<main>{BODY}<div class='advert'>Buy.</div><p>Third.</p>"
                                   "<section id='comments'><p>Nice read!</p></section></main>", f"{TEXT}\nThird."),
    "plain blocks": (f"<div id='menu'>Home</div>{MENU}<div>{BODY}</div><form>Name <input></form>"
                     "<div class='footer'>End</div>", TEXT),
    "advert and form inside plain text": (f"<div>{BODY}<div class='ad'><p>Buy.<p>Now.<p>Here.</div><form><p>Name<p>Mail<p>Go</form>"
                                          "<p>Third.</p></div>", f"{TEXT}\nThird."),
    "links inside plain text": (f"<ul><li><a>Home</a><li><a>News</a><li><a>Shop</a></ul><div>{BODY}<ul><li><a>See</a><li><a>This</a>"
                                "<li><a>Too</a></ul><p>By <a>Somebody Else</a></p><ol><li>Some longer item<li><a>Linked</a></ol></div>"
                                "<div><a>Up</a></div><div><a>Top</a></div><div><a>Map</a></div><div>End</div>",
                                f"{TEXT}\nBy Somebody Else\nSome longer item\nLinked"),
    "head without end": (f"<html><head><meta charset='utf-8'><title>T</title><style>p {{}}</style><body>{BODY}</body></html>", TEXT),
    "neither head end nor body": (f"<head><title>T</title><noscript><p>Off</p></noscript>\n<div>{BODY}</div>", TEXT),
    "unclosed inline": ("<article><p><b>One.<br><p>Two.</p></article><footer>F</footer>", "One.\nTwo."),
    "whole page in a form": (f"<form action='/p'><input type='hidden' name='v'>{MENU}<div>{BODY}</div><input name='q'></form>", TEXT),
    "much text in a form": (f"<div>Short.</div><form><input name='q'><div>{BODY * 9}</div></form>", "\n".join(["Short.", *[TEXT] * 9])),
    "names of an article's parts": (f"<article><div class='page-header'><h1 class='page-header'>Head</h1></div>{BODY}<p class='notice-board'>Third."
                                    "</p><h2 class='related'>On</h2><div class='related-links'>See</div></article>", f"Head\n{TEXT}\nThird.\nOn"),
    "two articles": (f"<article>{BODY}</article><p>1<p>2<p>3<p>4<article><p>Third.</article>", f"{TEXT}\nThird."),
    "links between texts": (f"<div>{BODY}</div><div><a>Up</a></div><div><a>Top</a></div><div><a>Map</a></div><div>{BODY * 3}</div>",
                            "\n".join([TEXT] * 4)),
    "page named like a sidebar": (f"<div class='sidebar-left'>{BODY}</div>", TEXT),
    "cut off": ("<article><p>One &am", "One &am"),
    "no text": ("<html><script>x</script></html>", ""),
    "not markup": ("just text", "just text"),
}


@pytest.mark.parametrize("name", PAGES)
def test_expected_article(name):
    html, text = PAGES[name]
    assert main_text(html) == text


def test_stretches_with_much_text_win():
    lengths = np.array([5, 0, 0, 0, 0, 40, 0, 60, 0, 0, 0, 9, 0, 0, 0, 0, 30])
    assert stretches(lengths) == [slice(3, 8), slice(14, 17)]
    assert stretches(lengths, least_share=0.6) == [slice(3, 8)] and len(stretches(lengths, least_share=0)) == 4
    assert stretches(np.array([], "i8")) == []


def test_column_handles_nulls_and_long_pages(spark):
    pages = [None, "", "<article>" + "<p>word</p>" * 50_000]
    df = spark.createDataFrame([(i, p, "kept") for i, p in enumerate(pages)], "page_id long, html string, text string")
    rows = {r.page_id: r for r in df.withColumn("main", extracted(df.html)).collect()}
    assert [rows[i].main for i in (0, 1)] == ["", ""]
    assert rows[2].main == "\n".join(["word"] * 50_000) and rows[2].text == "kept"
