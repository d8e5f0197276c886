"""A minimal HTML tree for the page parsers.

The extraction rules depend on sibling order and on bare text nodes, so the
tree keeps every text node (whitespace included), closes void elements such
as ``<br>`` and ``<img>``, tolerates unclosed cells, rows and list items,
and decodes character references.  It runs inside executors, one page at a
time, as a helper of the extraction jobs; it is not a general-purpose DOM.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from html import unescape
from html.parser import HTMLParser

# HTML void elements: they never have children or an end tag.
VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Start tag -> (open tags it closes implicitly, tags that stop the search).
_IMPLIED_END = {
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr", "td", "th"}, {"table", "tbody", "thead", "tfoot"}),
    "li": ({"li"}, {"ul", "ol"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "p": ({"p"}, {"div", "td", "li", "body"}),
}


# Nearly all tags of a page: a name, attributes in double quotes and nothing else.
_PLAIN_START = re.compile(r'<([a-zA-Z][a-zA-Z0-9]*)((?:[ \t\r\n]+[a-zA-Z][-\w]*="[^"]*")*)[ \t\r\n]*>', re.ASCII)
_PLAIN_ATTRIBUTE = re.compile(r'([a-zA-Z][-\w]*)="([^"]*)"', re.ASCII)
_PLAIN_END = re.compile(r"</([a-zA-Z][a-zA-Z0-9]*)>")

# Elements whose content is not read as markup.
_RAW_CONTENT = frozenset("iframe noembed noframes noscript plaintext script style textarea title xmp".split())

# Start tags up to this length are remembered, as pages repeat most of them.
_SHORT_TAG = 100

_NO_ATTRIBUTES: dict[str, str] = {}  # shared by all nodes without any


class Node:
    """An element (``tag`` set) or a text node (``tag`` is None, ``data`` set).

    ``page`` lists all nodes in document order; those below this one are at
    the places from ``start`` to ``end``.
    """

    __slots__ = ("tag", "attrs", "children", "parent", "data", "index", "page", "start", "end")

    def __init__(self, tag: str | None, attrs: dict | None = None, data: str | None = None):
        self.tag = tag
        self.attrs = attrs or _NO_ATTRIBUTES
        self.children: Sequence[Node] = [] if tag else ()  # texts have none
        self.parent: Node | None = None
        self.data = data

    @property
    def is_text(self) -> bool:
        return self.tag is None

    def append(self, child: Node) -> None:
        """Add a child behind all nodes that the page has so far."""
        child.parent = self
        child.index = len(self.children)
        self.children.append(child)
        child.page = page = self.page
        page.append(child)
        child.start = child.end = len(page)

    def __repr__(self) -> str:
        return f"Text({self.data!r})" if self.is_text else f"<{self.tag} {self.attrs}>"


@lru_cache(maxsize=1024)
def _plain_tag(markup: str) -> tuple[str, dict[str, str]] | None:
    """Name and attributes of a start tag; None if it is not a plain one."""
    found = _PLAIN_START.fullmatch(markup)
    if found is None or found[1].lower() in _RAW_CONTENT:
        return None
    return found[1].lower(), {name.lower(): unescape(value) for name, value in _PLAIN_ATTRIBUTE.findall(found[2])}


class _TreeBuilder(HTMLParser):
    """Builds the tree.  Plain tags are read here, all other markup by the standard parser."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Node("#document")
        self.root.page, self.root.index, self.root.start = [], 0, 0
        self.stack = [self.root]

    def parse_starttag(self, i):
        end = self.rawdata.find(">", i) + 1
        if 0 < end <= i + _SHORT_TAG and (plain := _plain_tag(self.rawdata[i:end])):
            self._open(*plain)
            return end
        return super().parse_starttag(i)

    def parse_endtag(self, i):
        plain = _PLAIN_END.match(self.rawdata, i)
        if plain is None or self.cdata_elem is not None:
            return super().parse_endtag(i)
        self.handle_endtag(plain[1].lower())
        return plain.end()

    def updatepos(self, i, j):
        """Line numbers are not kept."""
        return j

    def close_from(self, depth: int) -> None:
        """Close the open elements from ``depth`` on."""
        for node in self.stack[depth:]:
            node.end = len(node.page)
        del self.stack[depth:]

    def _close_implied(self, tag: str) -> None:
        closes, stops = _IMPLIED_END[tag]
        for i in range(len(self.stack) - 1, 0, -1):
            t = self.stack[i].tag
            if t in closes:
                self.close_from(i)
                return
            if t in stops:
                return

    def handle_starttag(self, tag, attrs):
        self._open(tag, {k: (v if v is not None else "") for k, v in attrs})

    def _open(self, tag: str, attrs: dict[str, str]) -> None:
        if tag in _IMPLIED_END:
            self._close_implied(tag)
        node = Node(tag, attrs)
        self.stack[-1].append(node)
        if tag not in VOID:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        node = Node(tag, {k: (v if v is not None else "") for k, v in attrs})
        self.stack[-1].append(node)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                self.close_from(i)
                return

    def handle_data(self, data):
        parent = self.stack[-1]
        if parent.children and parent.children[-1].tag is None:
            parent.children[-1].data += data
        else:
            parent.append(Node(None, data=data))


def parse(html: str) -> Node:
    """Parse a page into a tree rooted at a ``#document`` node."""
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    builder.close_from(0)
    return builder.root


# ------------------------------------------------------------------ matching

def has_class(node: Node, cls: str) -> bool:
    value = node.attrs.get("class")
    if value is None:
        return False
    return value == cls or cls in value.split()


def _matcher(tag=None, cls=None, id=None, attrs=None, pred=None) -> Callable[[Node], bool]:
    def ok(n: Node) -> bool:
        if n.tag is None:
            return False
        if tag is not None and n.tag != tag:
            return False
        if cls is not None and not has_class(n, cls):
            return False
        if id is not None and n.attrs.get("id") != id:
            return False
        if attrs:
            for k, v in attrs.items():
                if isinstance(v, re.Pattern):
                    if k not in n.attrs or not v.search(n.attrs[k]):
                        return False
                elif k == "class":
                    if not has_class(n, v):
                        return False
                elif n.attrs.get(k) != v:
                    return False
        return pred is None or pred(n)

    return ok


def descendants(node: Node) -> list[Node]:
    """All nodes below ``node`` in document order."""
    return node.page[node.start:node.end]


def _matching(node: Node | None, tag=None, cls=None, id=None, attrs=None, pred=None) -> Iterator[Node]:
    """The elements below ``node`` that match; most others fall to one quick test."""
    nodes = iter(descendants(node) if node is not None else ())
    if id is not None:
        nodes = (n for n in nodes if n.attrs.get("id") == id)
    elif cls is not None:
        nodes = (n for n in nodes if "class" in n.attrs)
    elif tag is not None:
        nodes = (n for n in nodes if n.tag == tag)
    return filter(_matcher(tag, cls, id, attrs, pred), nodes)


def find_all(node: Node | None, tag=None, cls=None, id=None, attrs=None, pred=None) -> list[Node]:
    return list(_matching(node, tag, cls, id, attrs, pred))


def find(node: Node | None, tag=None, cls=None, id=None, attrs=None, pred=None) -> Node | None:
    return next(_matching(node, tag, cls, id, attrs, pred), None)


def children(node: Node | None, tag: str | None = None) -> list[Node]:
    """Direct child elements, optionally of one tag."""
    if node is None:
        return []
    return [c for c in node.children if not c.is_text and (tag is None or c.tag == tag)]


def table_rows(table: Node | None) -> list[Node]:
    """Direct rows of a table, looking through ``tbody``, ``thead`` and ``tfoot``."""
    rows = []
    for c in children(table):
        if c.tag == "tr":
            rows.append(c)
        elif c.tag in ("tbody", "thead", "tfoot"):
            rows.extend(children(c, "tr"))
    return rows


# ------------------------------------------------------------------ text

def text(node: Node | None) -> str:
    """All text below ``node``, concatenated."""
    if node is None:
        return ""
    if node.is_text:
        return node.data
    return "".join(n.data for n in descendants(node) if n.is_text)


def string(node: Node | None) -> str | None:
    """The node's only string: a text node itself, or the string of a sole child."""
    while node is not None:
        if node.is_text:
            return node.data
        if len(node.children) != 1:
            return None
        node = node.children[0]
    return None


def first_text(node: Node | None) -> str | None:
    """Text of the node's first child: the child itself if it is text."""
    if node is None or not node.children:
        return None
    return text(node.children[0])
