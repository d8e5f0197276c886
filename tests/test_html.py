"""The tree of a page; all markup below is made up, and much of it is malformed on purpose."""

from html.parser import HTMLParser

import pytest

from hopgrid.functions import html

MARKUP = [
    "", "text only", "<p>a<p>b<i>c</p>d", "<table><tr><td>1<td>2<tr><th>3</table>4", "<dl><dt>a<dd>b<dt>c</dl>",
    '<a href="/x?a=1&amp;b=2" Class="one two">R&amp;D</A>', "<a href='x' id=y checked>z</a>", '<a\x0bb="c">d', '<a b="c"d="e">f', '<a b="1" b="2">g',
    '<a title="1 > 0">h</a>', "<br/><hr /><img src=\"i.jpg\">", "<script>if (a<b) c('<i>')</script><i>j</i>", "<title>k<b></title>", "<!-- <b>l</b> --><b>m</b>",
    "<!DOCTYPE html><html>n", "</b>o</ i>p</i x>", "1 < 2 <", "<b", '<b class="q', "&lt;b&gt; &amp", f'<a href="{"long" * 40}">r</a>',
]


def tree(node):
    return node.tag, dict(node.attrs), node.data, [tree(child) for child in node.children]


def below(node):
    for child in node.children:
        yield child
        yield from below(child)


@pytest.mark.parametrize("markup", MARKUP)
def test_plain_tags_are_read_as_by_the_standard_parser(markup, monkeypatch):
    found = tree(html.parse(markup))
    for name in ("parse_starttag", "parse_endtag"):
        monkeypatch.delattr(html._TreeBuilder, name)
    assert found == tree(html.parse(markup))


def test_the_standard_parser_reads_only_unusual_tags(monkeypatch):
    read, standard = [], HTMLParser.parse_starttag
    monkeypatch.setattr(HTMLParser, "parse_starttag", lambda self, i: read.append(i) or standard(self, i))
    html.parse('<div id="a"><span class="b">c</span><br><a href=d>e</a></div>')
    assert len(read) == 1


@pytest.mark.parametrize("markup", MARKUP)
def test_nodes_below_each_node_in_document_order(markup):
    root = html.parse(markup)
    for node in [root, *below(root)]:
        assert [*map(id, html.descendants(node))] == [*map(id, below(node))]
