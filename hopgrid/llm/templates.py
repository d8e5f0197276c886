r"""A small sandboxed template language for conversations.

::

    {% for message in messages %}### {{ message.role }}: {% generation %}{{ message.text | escape('<') }}{% endgeneration %}
    {% endfor %}

A template is parsed into a syntax tree, constant parts are folded, and the
rest becomes Python closures.  Expressions know strings, whole numbers,
``true``, ``false``, ``none``, names, ``a.b`` for keys of mappings (never
Python attributes), ``~`` for joining text, ``==``, ``!=``, ``not``, ``and``,
``or`` and the filters in ``FILTERS``.  Nothing else can be called, so a
template from an untrusted source can only make text.  ``{% generation %}``
marks the text that a model shall learn to write.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any

#: ``escape(chars)`` puts a backslash before each backslash and each of ``chars``.
FILTERS: dict[str, Callable[..., Any]] = {
    "escape": lambda value, chars="": text_of(value).translate({ord(c): "\\" + c for c in "\\" + chars}),
    "upper": lambda value: text_of(value).upper(),
    "lower": lambda value: text_of(value).lower(),
    "trim": lambda value: text_of(value).strip(),
}

_TAGS = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.DOTALL)
_TOKENS = re.compile(r"""\s*(?:('(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*")|(\d+)|([A-Za-z_]\w*)|(==|!=|[~|.(),]))""", re.DOTALL)
_CONSTANTS = {"true": True, "false": False, "none": None}


class TemplateError(ValueError):
    """The template's text is not valid."""


def text_of(value: Any) -> str:
    return "" if value is None else value if isinstance(value, str) else str(value)


# Syntax tree.  Expressions: ("const", value), ("name", name), ("key", node, name),
# ("filter", name, [nodes]), ("join" | "==" | "!=" | "and" | "or", left, right), ("not", node).
# Statements: ("text", expression), ("for", name, expression, [statements]),
# ("if", expression, [statements], [statements]), ("generation", [statements]).


class _Expression:
    """Recursive descent over the tokens of one expression, folding as it goes."""

    def __init__(self, source: str):
        self.tokens: list[tuple[str, Any]] = []
        at, source = 0, source.rstrip()
        while at < len(source):
            if not (m := _TOKENS.match(source, at)):
                raise TemplateError(f"unexpected text in expression: {source[at:at + 20]!r}")
            string, number, word, sign = m.groups()
            if string is not None:
                self.tokens.append(("const", re.sub(r"\\(.)", lambda e: {"n": "\n", "t": "\t"}.get(e[1], e[1]), string[1:-1], flags=re.DOTALL)))
            elif number is not None:
                self.tokens.append(("const", int(number)))
            elif word is not None:
                self.tokens.append(("const", _CONSTANTS[word]) if word in _CONSTANTS else ("word", word))
            else:
                self.tokens.append(("sign", sign))
            at = m.end()

    def take(self, *wanted: str) -> str | None:
        if self.tokens and self.tokens[0][0] in ("word", "sign") and self.tokens[0][1] in wanted:
            return self.tokens.pop(0)[1]
        return None

    def word(self) -> str:
        if not self.tokens or self.tokens[0][0] != "word":
            raise TemplateError("a name is missing")
        return self.tokens.pop(0)[1]

    def whole(self) -> tuple:
        node = self.either()
        if self.tokens:
            raise TemplateError(f"unexpected {self.tokens[0][1]!r}")
        return node

    def either(self) -> tuple:
        node = self.both()
        while self.take("or"):
            node = fold(("or", node, self.both()))
        return node

    def both(self) -> tuple:
        node = self.negated()
        while self.take("and"):
            node = fold(("and", node, self.negated()))
        return node

    def negated(self) -> tuple:
        return fold(("not", self.negated())) if self.take("not") else self.compared()

    def compared(self) -> tuple:
        node = self.joined()
        while sign := self.take("==", "!="):
            node = fold((sign, node, self.joined()))
        return node

    def joined(self) -> tuple:
        node = self.filtered()
        while self.take("~"):
            node = fold(("join", node, self.filtered()))
        return node

    def filtered(self) -> tuple:
        node = self.value()
        while self.take("|"):
            name, given = self.word(), [node]
            if name not in FILTERS:
                raise TemplateError(f"unknown filter {name!r}")
            if self.take("("):
                while not self.take(")"):
                    given.append(self.either())
                    self.take(",")
            node = fold(("filter", name, given))
        return node

    def value(self) -> tuple:
        if self.take("("):
            node = self.either()
            if not self.take(")"):
                raise TemplateError("a closing bracket is missing")
        elif self.tokens and self.tokens[0][0] == "const":
            node = self.tokens.pop(0)
        else:
            node = ("name", self.word())
        while self.take("."):
            node = ("key", node, self.word())
        return node


def fold(node: tuple) -> tuple:
    """The node's value as a constant where all its parts are constants."""
    parts = node[2] if node[0] == "filter" else node[1:]
    if all(isinstance(part, tuple) and part[0] == "const" for part in parts):
        return ("const", expression(node)({}))
    return node


def parse(source: str) -> list[tuple]:
    """The statements of a template, constants folded and neighbouring texts joined."""
    root: list[tuple] = []
    open_blocks: list[tuple[str, list[tuple], tuple]] = [("", root, ())]
    at = 0
    for tag in _TAGS.finditer(source):
        body = open_blocks[-1][1]
        _add_text(body, ("const", source[at:tag.start()]))
        at = tag.end()
        if tag[1] is not None:
            _add_text(body, _Expression(tag[1]).whole())
            continue
        word, _, rest = tag[2].strip().partition(" ")
        if word == "for":
            name, _, of = rest.strip().partition(" in ")
            if not name.isidentifier() or not of:
                raise TemplateError(f"write for NAME in EXPRESSION, not {rest!r}")
            open_blocks.append(("for", [], (name, _Expression(of).whole())))
        elif word == "if":
            open_blocks.append(("if", [], (_Expression(rest).whole(), None)))
        elif word == "generation":
            open_blocks.append(("generation", [], ()))
        elif word == "else" and open_blocks[-1][0] == "if" and open_blocks[-1][2][1] is None:
            _, then, (test, _) = open_blocks.pop()
            open_blocks.append(("if", [], (test, then)))
        elif word == f"end{open_blocks[-1][0]}" and len(open_blocks) > 1:
            _close(*open_blocks.pop(), open_blocks[-1][1])
        else:
            raise TemplateError(f"unexpected tag {tag[2].strip()!r}")
    if len(open_blocks) > 1:
        raise TemplateError(f"{open_blocks[-1][0]!r} is not closed")
    _add_text(root, ("const", source[at:]))
    return root


def _add_text(body: list[tuple], node: tuple) -> None:
    if node == ("const", ""):
        return
    if node[0] == "const" and body and body[-1][0] == "text" and body[-1][1][0] == "const":
        node = ("const", text_of(body.pop()[1][1]) + text_of(node[1]))
    body.append(("text", node))


def _close(kind: str, body: list[tuple], head: tuple, outer: list[tuple]) -> None:
    """Add a finished block to the one around it; an ``if`` on a constant leaves one branch."""
    if kind != "if":
        outer.append((kind, *head, body))
        return
    test, then = head
    then, other = (body, []) if then is None else (then, body)
    if test[0] != "const":
        outer.append(("if", test, then, other))
        return
    for statement in then if test[1] else other:
        _add_text(outer, statement[1]) if statement[0] == "text" else outer.append(statement)


def expression(node: tuple) -> Callable[[Mapping], Any]:
    """A closure that gives the expression's value for a scope."""
    kind = node[0]
    if kind == "const":
        return lambda scope, value=node[1]: value
    if kind == "name":
        return lambda scope, name=node[1]: scope.get(name)
    if kind == "key":
        of, name = expression(node[1]), node[2]
        return lambda scope: held.get(name) if isinstance(held := of(scope), Mapping) else None
    if kind == "filter":
        function, given = FILTERS[node[1]], [expression(part) for part in node[2]]
        return lambda scope: function(*(part(scope) for part in given))
    if kind == "not":
        inner = expression(node[1])
        return lambda scope: not inner(scope)
    left, right = expression(node[1]), expression(node[2])
    return {
        "join": lambda scope: text_of(left(scope)) + text_of(right(scope)),
        "==": lambda scope: left(scope) == right(scope),
        "!=": lambda scope: left(scope) != right(scope),
        "and": lambda scope: left(scope) and right(scope),
        "or": lambda scope: left(scope) or right(scope),
    }[kind]


Writer = Callable[[Mapping, bool], Iterator[tuple[str, bool]]]


def statements(body: list[tuple]) -> Writer:
    """A closure that yields the texts of a block and whether each is marked as generated."""
    parts = [_statement(node) for node in body]

    def write(scope: Mapping, marked: bool) -> Iterator[tuple[str, bool]]:
        for part in parts:
            yield from part(scope, marked)

    return write


def _statement(node: tuple) -> Writer:
    if node[0] == "text":
        value = expression(node[1])

        def write(scope, marked):
            if text := text_of(value(scope)):
                yield text, marked

    elif node[0] == "generation":
        inner = statements(node[1])

        def write(scope, marked):
            return inner(scope, True)

    elif node[0] == "if":
        test, then, other = expression(node[1]), statements(node[2]), statements(node[3])

        def write(scope, marked):
            return (then if test(scope) else other)(scope, marked)

    else:
        name, of, inner = node[1], expression(node[2]), statements(node[3])

        def write(scope, marked):
            for item in of(scope) or ():
                yield from inner({**scope, name: item}, marked)

    return write


class Template:
    """A compiled template."""

    def __init__(self, source: str):
        self.source = source
        self.tree = parse(source)
        self._write = statements(self.tree)

    def stream(self, **scope: Any) -> Iterator[tuple[str, bool]]:
        """Pieces of the output, each with its generation mark.

        Values given to a ``for`` may be iterators; they are read as the
        output is, so a conversation need not fit in memory.
        """
        return self._write(scope, False)

    def render(self, messages: Iterable[Mapping], **scope: Any) -> tuple[str, list[tuple[int, int]]]:
        """The whole text and the spans of it that are marked as generated."""
        return joined(self.stream(messages=messages, **scope))


def joined(pieces: Iterable[tuple[str, bool]]) -> tuple[str, list[tuple[int, int]]]:
    """One text from pieces, and its marked spans; neighbouring spans stay apart."""
    texts, spans, at = [], [], 0
    for text, marked in pieces:
        if marked:
            spans.append((at, at + len(text)))
        texts.append(text)
        at += len(text)
    return "".join(texts), spans
