"""Web pages that took too long, and layout that depends on attributes. All pages are made up."""

import time

import pytest

from paytrail.llm.page_text import visible_text


@pytest.mark.parametrize("part", [
    "<a ", "<a href='x", '<a b="', "<a>", "<b/>", "<p><table><b>", "</i><b>", "<div><span>", "<!-", "<svg><b/>", "</p>", "<td>", "<li><ul>", "<a b=",
])
def test_a_large_broken_page_takes_little_time(part):
    start = time.process_time()
    visible_text("seen" + part * (1_000_000 // len(part)))
    assert time.process_time() - start < 10


@pytest.mark.parametrize(
    ("page", "want"),
    [
        ("<table><tr><td rowspan=2>a<td>b<tr><td>c<tr><td>d<td>e</table>", "a  b\n   c\nd  e"),
        ("<table><tr><td>a<td rowspan=3 colspan=2>b<td>x<tr><td>c<td>y</table>", "a  b    x\nc       y"),
        ("<ol start=5><li>a<li>b<li value=9>c<li>d</ol>", "5. a\n6. b\n9. c\n10. d"),
        ("<ol start=0><li>a<li>b</ol>", "0. a\n1. b"),
        ("a<dialog>no</dialog><dialog open>yes</dialog>", "a\nyes"),
        ("<div style='visibility:hidden'>no <b style='visibility: visible'>yes</b> no</div> too", "yes\ntoo"),
        ("one <a title='a > b' href=x>two</a> three <a", "one two three"),
        ("<a title=it's>x</a> it's", "x it's"),
    ],
)
def test_layout_by_attributes(page, want):
    assert visible_text(page) == want
