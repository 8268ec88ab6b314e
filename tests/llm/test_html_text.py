"""Visible text of small pages."""

from __future__ import annotations

import pytest

from surveyspark.llm.html_text import render_pages, visible_text


@pytest.mark.parametrize("html, text", [
    ("", ""), ("plain &amp; simple", "plain & simple"), ("a<b>b</b>c <i> d</i>", "abc d"),
    ("<p>one<p>two<div>three</div>four", "one\n\ntwo\n\nthree\nfour"),
    ("a<br>b<br><br>c", "a\nb\n\nc"),
    ("<head><title>t</title><style>p{}</style></head><body>x<script>var t='</p>';</script><!-- no -->y", "xy"),
    ("<p>a</p><p hidden>b</p><p style='display: none'>c<b>d</b></p><p>e</p>", "a\n\ne"),
    ("""<p class="nav hidden md:block">a<p title='A hidden gem'>b<p data-a="display:none" style="color: red">c""", "a\n\nb\n\nc"),
    ("""<p id=x HIDDEN=''>a</p><p title="x"hidden>b</p><p style="color:red; Display : NONE !important;display:block">c</p><p style=visibility:hidden>d</p>e""", "e"),
    ("<ul><li>a<li>b<ol start=3><li>c</li><li>d</ol><li>e</ul>f", "- a\n- b\n\n  3. c\n  4. d\n\n- e\n\nf"),
    ("<table><tr><th>name<th>n<tr><td>apple<td>1<tr><td>fig<td>12</table>end", "name   n\napple  1\nfig    12\n\nend"),
    ("<table><td>a<td>b<tr><td colspan=2>wide one<tr><td>c<td>d</table>", "a  b\nwide one\nc  d"),
    ("<table><tr><td><table><tr><td>in<td>ner</table><td>out</table>", "in  ner  out"),
    ("<table><tr><td rowspan=2>a<td>b<tr><td>c<tr><td>d<td>e</table>", "a  b\n   c\nd  e"),
    ("<table><tr><td>a<td colspan=2 rowspan='2'>b<td>c<tr><td>d<td>e<tr><td>f<td>g<td>h<td>i</table>", "a  b     c\nd        e\nf  g  h  i"),
    ("<table><tr><td rowspan=0>a<td>b<tr><td>c<tr><td>d</table>", "a  b\n   c\n   d"),
    ("<div><table><tr><td>a</div>b<td>c", "ab  c"), ("<b><table></b><tr><td>a</b></tr><tr><td>b</tbody></table></b>c", "a\nb\n\nc"),
    ("<table><tr><td>x<table></td><tr><td>in</table></td><td>y</table>z", "x   y\nin\n\nz"),
    ("<b><table><td>" + "<i>" * 20000 + "</b>" * 20000 + "deep", "deep"),
    ("<pre>a  b\n  c</pre>x", "a  b\n  c\n\nx"), ("<dl><dt>t<dd>d<dt>u<dd>e</dl>", "t\nd\nu\ne"),
    ("</p></td><td>x</b><a href='>'>y</a><a title=\"un>closed", "xyclosed"), ("<!-- open", ""), ("1 < 2 <3", "1 < 2 <3"),
    ("<div>" * 20000 + "deep", "deep")])
def test_visible_text(html, text):
    assert visible_text(html) == text


def test_rows_stay_and_html_gives_way_to_text(spark):
    rows = [(1, "<p>x", "old"), (1, "<p>x", "old"), (2, None, "old"), (None, "", "old")]
    found = render_pages(spark.createDataFrame(rows, "page_id long, html string, text string")).collect()
    assert sorted((r.page_id or 0, r.text) for r in found if r.text is not None) == [(0, ""), (1, "x"), (1, "x")] and len(found) == 4
