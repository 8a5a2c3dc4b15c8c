from time import process_time

import pytest

from fieldspark.llm.html_text import extract_text, visible_text


@pytest.mark.parametrize(("html", "text"), [
    (None, ""),
    ("", ""),
    ("<p>One<p>Two <b>bold</b>\n text", "One\n\nTwo bold text"),
    ("<title>t</title><script>var a='<p>';</script><style>p{}</style><div>A</div><div>B<br>C</div>", "A\nB\nC"),
    ("<p hidden>no</p><p style='display: none'>no</p><div style='visibility:hidden'><p>no</div>yes", "yes"),
    ("<ul><li>a<li>b<ol start=3><li>c<li>d</ol></ul>after", "- a\n- b\n  3. c\n  4. d\n\nafter"),
    ("<table><tr><th>Name<th>n<tr><td>Anna<td>1<tr><td>Bo<td>22</table>", "Name  n\nAnna  1\nBo    22"),
    ("<pre>a  b\n  c</pre>", "a  b\n  c"),
    ("a &amp; b &copy; &#233;<!-- no -->", "a & b © é"),
    ("<table><tr><td>x<p>y</td></tr></table></table></p></li><li>z", "x\n\ny\n\n- z"),
    ("<![if x]>a<![endif]><blockquote>q<br>r</blockquote>", "a\n\n> q\n> r"),
    ("<b>" * 3000 + "deep", "deep"),
    ("<html><head><title>t</title><body><p>text", "text"),
    ("<head><meta charset=utf-8><style>p{}</style><template><p>no</p></template>\n<h1>A</h1><p>text", "A\n\ntext"),
    ("<head><title>t</title>bare <b>text</b>", "bare text"),
    ("<p>So <math><semantics><mrow><mi>x</mi><mo>=</mo><mn>1</mn></mrow><annotation>x=1</annotation></semantics></math> holds",
     "So x=1 holds"),
    ("<svg><title>no</title><defs/><style>t{}</style><defs><text>no</text></defs><text>Pump</text><path d=''/><text>Valve</text>"
     "<text display=none>no</text></svg>after", "Pump\nValve\nafter"),
    ("<table><tr><td colspan=2>Both<td>c<tr><td>aaa<td>bbb<td>ccc</table>", "Both      c\naaa  bbb  ccc"),
    ("<table><tr><td rowspan=2>Pump<td>1<tr><td>2<tr><td>Fan<td>3</table>", "Pump  1\n      2\nFan   3"),
    ("<table><tr><td colspan=2>a long heading<td>x<tr><td>a<td>b<td>y</table>", "a long heading  x\na  b            y"),
    ("<table><tr><td>" + "w" * 70 + "<td>b<td>c<tr><td>a<td>b<td>c</table>",
     "w" * 70 + "  b  c\na" + " " * 61 + "b  c"),
    ("<div style='visibility:hidden'>no <b style='visibility: visible'>yes</b> no</div>", "yes"),
    ("<p style='backface-visibility:hidden'>shown", "shown"),
    ("text <a href=", "text"),
])
def test_visible_text(html, text):
    assert visible_text(html) == text


@pytest.mark.parametrize("html", [
    "<a " * 300_000, "<b>" * 300_000, "<blockquote>q" * 70_000, "<p><button>" + "<div>" * 180_000, "<ul><li>x" * 100_000,
    "<table><tr><td>x" * 60_000, "<table>" + "<td rowspan=999>x" * 10_000 + "<tr><td>x" * 90_000, "&" * 1_000_000, "<!--" * 250_000,
    "<table>" + "<tr><td colspan=1000>x" * 40_000, "<script>" * 120_000, "</p" * 300_000, "<a b='" * 160_000 + ">",
], ids=lambda html: html[:24])
def test_a_malformed_megabyte_takes_seconds(html):
    began = process_time()
    assert len(visible_text(html)) < 100 * len(html)
    assert process_time() - began < 30


def test_column(spark):
    pages = spark.createDataFrame([(1, "<p>a"), (2, None)], "page_id long, html string")
    assert {r.page_id: r.text for r in extract_text(pages).collect()} == {1: "a", 2: ""}
    assert sorted(r.text for r in extract_text(pages.union(pages)).collect()) == ["", "", "a", "a"]
    assert extract_text(pages.limit(0)).collect() == []
