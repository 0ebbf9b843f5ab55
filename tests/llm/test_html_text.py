"""Layout of visible text."""

import re
from time import process_time

import pytest

from tidemark.llm.html_text import extract, visible_text


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("plain &amp; simple", "plain & simple"),
    ("<p>One\n  two<p>Three<br>four</p>", "One two\n\nThree\nfour"),
    ("<div>a</div><div>b <b>c</b>d</div>", "a\nb cd"),
    ("<ul><li>a<li>b<ol start=3><li>c<li>d</ol></ul>e", "- a\n- b\n  3. c\n  4. d\n\ne"),
    ("<table><tr><th>Name<th>Age<tr><td>Ann<td>7<tr><td>Bartholomew<td>31</table>", "Name         Age\nAnn          7\nBartholomew  31"),
    ("<head><title>t</title><style>p{}</style></head><script>x<y</script><p hidden>h</p><p style='display: none'>n</p>seen", "seen"),
    ("<pre>a  b\n  c</pre>", "a  b\n  c"),
    ("<div hidden><p>x<div>y</div></div>z<!-- no --></p></b>", "z"),
    ("<td>loose</td> text", "loose text"), ("a&nbsp;&nbsp;b", "a  b"), ("<div>" * 3000 + "deep", "deep"), ("<a <b> c", "c"),
    ("<table><tr><td><table><tr><td>in</table><td>out</table>", "in  out"),
    ("<head><title>T</title><p>Hello", "Hello"), ("<html><head><meta charset=utf-8>\n<title>T</title>\nHello <b>you</b>", "Hello you"),
    ("<head><noscript><img src=x>no</noscript><style>p{}</style><link href=x><h1>Top</h1></head>rest", "Top\n\nrest"),
    ("<table><tr><td colspan=2>Wide<td>Y<tr><td>a<td>b<td>c</table>", "Wide  Y\na  b  c"),
    ("<table><tr><td rowspan=2>tall<td>x<tr><td>y<tr><td>z</table>", "tall  x\n      y\nz"),
    ("<table><tr><td colspan=2>a long heading<td>Y<tr><td>a<td>b<td>c</table>", "a long heading  Y\na  b            c"),
    ("<div style='visibility:hidden'>no<b style='visibility: visible'>yes</b>no</div>", "yes"),
    ("<div style='display:none'>no<b style='visibility: visible'>no</b></div>x", "x"),
    ("<dialog>no</dialog><dialog open>yes</dialog><details>no<summary>more</summary>no</details><details open><summary>a</summary>b</details>", "yes\nmore\na\nb"),
    ("<ul><li><p>a</p><p>b</p><li>c<blockquote>d<br>e</blockquote></ul>", "- a\n\n  b\n- c\n\n    d\n    e"),
])
def test_layout(html, text):
    assert visible_text(html) == text


@pytest.mark.parametrize("part", ["<ul><li>a", "<div>a", "<table><tr><td>a", "<td colspan=99 rowspan=99>a", "<blockquote>a", "<li>a", "<p>a", " ", "</b>", "<table><tr><td rowspan=9>a<td>b</table>"])
def test_time_grows_with_the_page(part):
    start = process_time()
    text = visible_text(part * (1_000_000 // len(part)))
    assert text.count("a") == re.sub("<[^>]*>", "", part).count("a") * (1_000_000 // len(part))
    assert process_time() - start < 60


def test_extract_keeps_other_columns(spark):
    rows = spark.createDataFrame([(1, "<p>x", "old"), (1, None, None)], "page_id long, html string, text string")
    assert extract(rows).collect() == [(1, "<p>x", "x"), (1, None, "")]
    assert extract(rows.limit(0)).count() == 0
