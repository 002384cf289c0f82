"""A small sandboxed template language for chat formats, compiled to Python closures.

A template is text with three kinds of marks::

    {{ expression }}                         writes a value
    {% for x in xs %} ... {% endfor %}       repeats; loop.index (from 1) and loop.first are set
    {% if e %} ... {% elif e %} ... {% else %} ... {% endif %}
    {% generation %} ... {% endgeneration %} marks text that a model is trained to write

Expressions have names, string and integer literals, ``a.b`` (a key of a mapping), ``==``,
``!=``, ``not``, ``and``, ``or``, ``+``, parentheses and ``value | filter``.  There are no calls,
no subscripts and no access to Python attributes, so a template cannot reach beyond the values it
is given.  Parts without names are evaluated once, when the template is compiled.

Rendering is lazy: it yields fragments while it walks through an iterator of messages, so the
memory it takes does not depend on the length of a conversation.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass

#: A piece of output and whether it lies inside a generation block.
Fragment = tuple[str, bool]
Scope = dict[str, object]

_MARK = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.S)
_TOKEN = re.compile(r"""\s*(?:(?P<text>"[^"]*"|'[^']*')|(?P<int>\d+)|(?P<name>[A-Za-z_]\w*)"""
                    r"""|(?P<op>==|!=|[.|+()]))""")


class TemplateError(ValueError):
    """The template is malformed or uses something the sandbox does not offer."""


@dataclass(frozen=True)
class Constant:
    value: object


@dataclass(frozen=True)
class Name:
    name: str


@dataclass(frozen=True)
class Operation:
    """``function`` applied to the values of ``parts``; and/or evaluate lazily."""

    kind: str
    parts: tuple
    function: Callable | None = None


@dataclass(frozen=True)
class Write:
    value: object


@dataclass(frozen=True)
class Loop:
    name: str
    items: object
    body: tuple


@dataclass(frozen=True)
class Choice:
    branches: tuple  # (condition, body) pairs; the condition of "else" is a true constant


@dataclass(frozen=True)
class Generation:
    body: tuple


def _key(value: object, name: str) -> object:
    return value.get(name) if isinstance(value, Mapping) else None


def _text(value: object) -> str:
    return "" if value is None else str(value)


_BINARY: dict[str, Callable] = {
    "==": lambda a, b: a == b,
    "!=": lambda a, b: a != b,
    "+": lambda a, b: a + b if isinstance(a, int) and isinstance(b, int) else _text(a) + _text(b),
}
_WORDS = {"and", "or", "not"}


class _Expression:
    """Recursive-descent parser of one expression."""

    def __init__(self, source: str, filters: Mapping[str, Callable[[str], str]]):
        self.tokens, self.filters, at = [], filters, 0
        source = source.rstrip()
        while at < len(source):
            found = _TOKEN.match(source, at)
            if not found:
                raise TemplateError(f"cannot read {source[at:]!r}")
            self.tokens.append((found.lastgroup, found[found.lastgroup]))
            at = found.end()
        self.tokens.append(("end", ""))

    def take(self, *values: str) -> str | None:
        kind, value = self.tokens[0]
        if kind in ("op", "name") and value in values:
            self.tokens.pop(0)
            return value
        return None

    def whole(self) -> object:
        node = self.either()
        if self.tokens[0][0] != "end":
            raise TemplateError(f"unexpected {self.tokens[0][1]!r}")
        return node

    def either(self) -> object:
        node = self.both()
        while self.take("or"):
            node = fold(Operation("or", (node, self.both())))
        return node

    def both(self) -> object:
        node = self.negated()
        while self.take("and"):
            node = fold(Operation("and", (node, self.negated())))
        return node

    def negated(self) -> object:
        if self.take("not"):
            return fold(Operation("call", (self.negated(),), lambda a: not a))
        node = self.sum()
        while op := self.take("==", "!="):
            node = fold(Operation("call", (node, self.sum()), _BINARY[op]))
        return node

    def sum(self) -> object:
        node = self.filtered()
        while self.take("+"):
            node = fold(Operation("call", (node, self.filtered()), _BINARY["+"]))
        return node

    def filtered(self) -> object:
        node = self.atom()
        while op := self.take(".", "|"):
            kind, name = self.tokens.pop(0)
            if kind != "name":
                raise TemplateError(f"a name must follow {op!r}")
            if op == ".":
                node = fold(Operation("call", (node,), lambda a, name=name: _key(a, name)))
            elif name in self.filters:
                node = fold(Operation("call", (node,), lambda a, f=self.filters[name]: f(_text(a))))
            else:
                raise TemplateError(f"no filter {name!r}")
        return node

    def atom(self) -> object:
        if self.take("("):
            node = self.either()
            if not self.take(")"):
                raise TemplateError("a parenthesis is not closed")
            return node
        kind, value = self.tokens.pop(0)
        if kind == "text":
            return Constant(value[1:-1])
        if kind == "int":
            return Constant(int(value))
        if kind == "name" and value not in _WORDS:
            return Name(value)
        raise TemplateError(f"unexpected {value or 'end'!r}")


def fold(node: object) -> object:
    """The node, or the constant that it always gives."""
    if isinstance(node, Operation) and all(isinstance(p, Constant) for p in node.parts):
        return Constant(_value(node)({}))
    return node


def _value(node: object) -> Callable[[Scope], object]:
    """A closure that evaluates an expression."""
    if isinstance(node, Constant):
        return lambda scope, value=node.value: value
    if isinstance(node, Name):
        return lambda scope, name=node.name: scope.get(name)
    parts = [_value(p) for p in node.parts]
    if node.kind == "and":
        return lambda scope: parts[0](scope) and parts[1](scope)
    if node.kind == "or":
        return lambda scope: parts[0](scope) or parts[1](scope)
    return lambda scope: node.function(*[p(scope) for p in parts])


def parse(template: str, filters: Mapping[str, Callable[[str], str]] | None = None) -> tuple:
    """The template's syntax tree, constants folded."""
    filters = filters or {}
    expression = lambda source: _Expression(source, filters).whole()
    open_blocks: list[tuple[str, object, list]] = [("", None, [])]

    def close(kind: str) -> tuple[object, tuple]:
        name, head, body = open_blocks.pop()
        if name != kind:
            raise TemplateError(f"the end of {kind!r} meets {name or 'no block'!r}")
        return head, tuple(body)

    at = 0
    for mark in _MARK.finditer(template):
        if mark.start() > at:
            open_blocks[-1][2].append(Write(Constant(template[at:mark.start()])))
        at = mark.end()
        if mark[1] is not None:
            open_blocks[-1][2].append(Write(expression(mark[1])))
            continue
        word, _, rest = mark[2].strip().partition(" ")
        if word == "for":
            found = re.fullmatch(r"\s*([A-Za-z_]\w*)\s+in\s+(.+)", rest, re.S)
            if not found:
                raise TemplateError(f"cannot read {mark[0]!r}")
            open_blocks.append(("for", (found[1], expression(found[2])), []))
        elif word == "endfor":
            (name, items), body = close("for")
            open_blocks[-1][2].append(Loop(name, items, body))
        elif word == "if":
            open_blocks.append(("if", ([], expression(rest)), []))
        elif word in ("elif", "else"):
            (done, condition), body = close("if")
            done.append((condition, body))
            open_blocks.append(("if", (done, expression(rest) if word == "elif" else Constant(True)), []))
        elif word == "endif":
            (done, condition), body = close("if")
            open_blocks[-1][2].append(Choice((*done, (condition, body))))
        elif word == "generation":
            open_blocks.append(("generation", None, []))
        elif word == "endgeneration":
            _, body = close("generation")
            open_blocks[-1][2].append(Generation(body))
        else:
            raise TemplateError(f"no statement {word!r}")
    if at < len(template):
        open_blocks[-1][2].append(Write(Constant(template[at:])))
    return close("")[1]


def _block(body: tuple, learned: bool) -> Callable[[Scope], Iterator[Fragment]]:
    """A closure that renders a list of nodes; neighbouring constant text is joined."""
    steps: list[Callable[[Scope], Iterable[Fragment]]] = []
    fixed = ""
    for node in (*body, None):
        if isinstance(node, Write) and isinstance(node.value, Constant):
            fixed += _text(node.value.value)
            continue
        if fixed:
            steps.append(lambda scope, out=((fixed, learned),): out)
            fixed = ""
        if node is not None:
            steps.append(_step(node, learned))

    def render(scope: Scope) -> Iterator[Fragment]:
        for step in steps:
            yield from step(scope)

    return render


def _step(node: object, learned: bool) -> Callable[[Scope], Iterable[Fragment]]:
    if isinstance(node, Write):
        value = _value(node.value)
        return lambda scope: ((_text(value(scope)), learned),)
    if isinstance(node, Generation):
        return _block(node.body, True)
    if isinstance(node, Choice):
        branches = [(_value(c), _block(b, learned)) for c, b in node.branches]

        def choose(scope: Scope) -> Iterable[Fragment]:
            return next((body(scope) for condition, body in branches if condition(scope)), ())

        return choose
    items, body = _value(node.items), _block(node.body, learned)

    def repeat(scope: Scope) -> Iterator[Fragment]:
        for i, item in enumerate(items(scope) or (), 1):
            yield from body({**scope, node.name: item, "loop": {"index": i, "first": i == 1}})

    return repeat


def compile_template(template: str, filters: Mapping[str, Callable[[str], str]] | None = None,
                     ) -> Callable[[Scope], Iterator[Fragment]]:
    """Compile ``template``; the result renders a scope of named values as fragments."""
    return _block(parse(template, filters), False)
