"""A small template language for chat formats, compiled to Python closures.

Templates hold text, ``{{ expression }}`` and the blocks ``for x in y``,
``if``/``elif``/``else``, ``set x = y`` and ``generation``, which marks what a
model is to learn. Expressions know strings, numbers, names, ``x['key']`` and
``x.key`` (keys of mappings only), ``+``, comparisons, ``and``, ``or``, ``not``
and filters. Nothing else can be reached from a template: no attributes, no
calls, no imports.
"""

from __future__ import annotations

import ast
import operator
import re
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from typing import Any

TAG = re.compile(r"\{\{(.*?)\}\}|\{%-?(.*?)-?%\}", re.DOTALL)
TOKEN = re.compile(r"""\s*(?:(?P<text>'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*")|(?P<number>\d+)"""
                   r"""|(?P<name>[A-Za-z_]\w*)|(?P<sign>==|!=|<=|>=|[<>+\[\]().|=]))""", re.DOTALL)
COMPARE = {"==": operator.eq, "!=": operator.ne, "<": operator.lt, ">": operator.gt,
           "<=": operator.le, ">=": operator.ge}
CONSTANTS = {"true": True, "false": False, "none": None}

Value = Callable[[dict], Any]
Body = Callable[[dict], Iterator[tuple[str, bool]]]


class TemplateError(ValueError):
    """The template is not valid, or asks for something that is not there."""


@dataclass(frozen=True)
class Node:
    """Syntax tree: ``kind`` names the construct, ``parts`` are its operands."""

    kind: str
    parts: tuple


class ExpressionParser:
    """Recursive descent over the tokens of one tag."""

    def __init__(self, source: str):
        self._tokens, at = [], 0
        while source[at:].strip():
            found = TOKEN.match(source, at)
            if not found:
                raise TemplateError(f"cannot read {source[at:].strip()!r}")
            self._tokens.append((found.lastgroup, found[found.lastgroup]))
            at = found.end()

    def take(self, *wanted: str) -> str | None:
        """The next token if it is one of those wanted."""
        if self._tokens and self._tokens[0][0] != "text" and self._tokens[0][1] in wanted:
            return self._tokens.pop(0)[1]
        return None

    def need(self, wanted: str) -> None:
        if not self.take(wanted):
            raise TemplateError(f"{wanted!r} is missing")

    def name(self) -> str:
        kind, value = self._tokens.pop(0) if self._tokens else (None, None)
        if kind != "name":
            raise TemplateError("a name is missing")
        return value

    def whole(self) -> Node:
        node = self._either()
        self.end()
        return node

    def end(self) -> None:
        if self._tokens:
            raise TemplateError(f"{self._tokens[0][1]!r} is out of place")

    def _either(self) -> Node:
        node = self._both()
        while self.take("or"):
            node = Node("or", (node, self._both()))
        return node

    def _both(self) -> Node:
        node = self._negated()
        while self.take("and"):
            node = Node("and", (node, self._negated()))
        return node

    def _negated(self) -> Node:
        if self.take("not"):
            return Node("not", (self._negated(),))
        node = self._sum()
        if sign := self.take(*COMPARE):
            node = Node("compare", (sign, node, self._sum()))
        return node

    def _sum(self) -> Node:
        node = self._filtered()
        while self.take("+"):
            node = Node("add", (node, self._filtered()))
        return node

    def _filtered(self) -> Node:
        node = self._item()
        while self.take("|"):
            node = Node("filter", (self.name(), node))
        return node

    def _item(self) -> Node:
        if not self._tokens:
            raise TemplateError("an expression is missing")
        kind, value = self._tokens.pop(0)
        if kind in ("text", "number"):
            node = Node("constant", (ast.literal_eval(value),))
        elif value == "(":
            node = self._either()
            self.need(")")
        elif kind == "name":
            known = value in CONSTANTS
            node = Node("constant", (CONSTANTS[value],)) if known else Node("name", (value,))
        else:
            raise TemplateError(f"{value!r} is out of place")
        while sign := self.take("[", "."):
            key = self._either() if sign == "[" else Node("constant", (self.name(),))
            if sign == "[":
                self.need("]")
            node = Node("key", (node, key))
        return node


def parse(template: str) -> Node:
    """The syntax tree of a template."""
    pieces, at = [], 0
    for found in TAG.finditer(template):
        if found.start() > at:
            pieces.append(("text", template[at:found.start()]))
        pieces.append(("show", found[1]) if found[1] is not None else ("tag", found[2]))
        at = found.end()
    if at < len(template):
        pieces.append(("text", template[at:]))
    pieces.reverse()
    node, end, _ = _block(pieces, ())
    return node


def _block(pieces: list, ends: tuple[str, ...]) -> tuple[Node, str | None, ExpressionParser | None]:
    """Read up to one of the closing tags; also return that tag."""
    body = []
    while pieces:
        kind, source = pieces.pop()
        if kind == "text":
            body.append(Node("show", (Node("constant", (source,)),)))
            continue
        rest = ExpressionParser(source)
        if kind == "show":
            body.append(Node("show", (rest.whole(),)))
            continue
        word = rest.name()
        if word in ends:
            return Node("block", tuple(body)), word, rest
        if word == "for":
            variable = rest.name()
            rest.need("in")
            items = rest.whole()
            body.append(Node("for", (variable, items, _block(pieces, ("endfor",))[0])))
        elif word == "if":
            body.append(_branches(pieces, rest))
        elif word == "set":
            variable = rest.name()
            rest.need("=")
            body.append(Node("set", (variable, rest.whole())))
        elif word == "generation":
            body.append(Node("generation", (_block(pieces, ("endgeneration",))[0],)))
        else:
            raise TemplateError(f"{word!r} is not known here")
    if ends:
        raise TemplateError(f"{ends[-1]!r} is missing")
    return Node("block", tuple(body)), None, None


def _branches(pieces: list, rest: ExpressionParser) -> Node:
    test = rest.whole()
    then, end, rest = _block(pieces, ("elif", "else", "endif"))
    other = Node("block", ())
    if end == "elif":
        other = _branches(pieces, rest)
    elif end == "else":
        other = _block(pieces, ("endif",))[0]
    return Node("if", (test, then, other))


def fold(node: Node, filters: Mapping[str, Callable]) -> Node:
    """Work out what does not depend on the data, and join neighbouring texts."""
    parts = tuple(fold(p, filters) if isinstance(p, Node) else p for p in node.parts)
    node = Node(node.kind, parts)
    inner = [p for p in parts if isinstance(p, Node)]
    constant = bool(inner) and all(p.kind == "constant" for p in inner)
    if node.kind in ("add", "compare", "and", "or", "not", "filter") and constant:
        return Node("constant", (_value(node, filters)({}),))
    if node.kind == "if" and parts[0].kind == "constant":
        return parts[1] if parts[0].parts[0] else parts[2]
    if node.kind == "block":
        flat: list[Node] = []
        for part in (q for p in parts for q in (p.parts if p.kind == "block" else (p,))):
            texts = [p.parts[0].parts[0] if p.kind == "show" and p.parts[0].kind == "constant" else None
                     for p in (*flat[-1:], part)]
            if len(texts) == 2 and None not in texts:
                flat[-1] = Node("show", (Node("constant", (_shown(texts[0]) + _shown(texts[1]),)),))
            else:
                flat.append(part)
        return Node("block", tuple(flat))
    return node


def _shown(value: Any) -> str:
    return "" if value is None else str(value)


def _value(node: Node, filters: Mapping[str, Callable]) -> Value:
    """Closure that computes an expression from the names in scope."""
    if node.kind == "constant":
        value = node.parts[0]
        return lambda scope: value
    if node.kind == "name":
        name = node.parts[0]
        return lambda scope: scope.get(name)
    if node.kind == "filter":
        if node.parts[0] not in filters:
            raise TemplateError(f"there is no filter {node.parts[0]!r}")
        change, inner = filters[node.parts[0]], _value(node.parts[1], filters)
        return lambda scope: change(_shown(inner(scope)))
    if node.kind == "compare":
        test, (a, b) = COMPARE[node.parts[0]], (_value(p, filters) for p in node.parts[1:])
        return lambda scope: test(a(scope), b(scope))
    if node.kind == "not":
        inner = _value(node.parts[0], filters)
        return lambda scope: not inner(scope)
    a, b = (_value(p, filters) for p in node.parts)
    if node.kind == "key":
        def look_up(scope):
            held = a(scope)
            if not isinstance(held, Mapping):
                raise TemplateError("only mappings have keys")
            return held.get(b(scope))
        return look_up
    return {"add": lambda scope: a(scope) + b(scope), "and": lambda scope: a(scope) and b(scope),
            "or": lambda scope: a(scope) or b(scope)}[node.kind]


def _body(node: Node, filters: Mapping[str, Callable], learnt: bool) -> Body:
    """Closure that yields the texts of a part of the template, in order."""
    if node.kind == "show":
        value = _value(node.parts[0], filters)

        def show(scope):
            yield _shown(value(scope)), learnt
        return show
    if node.kind == "generation":
        return _body(node.parts[0], filters, True)
    if node.kind == "set":
        name, assigned = node.parts[0], _value(node.parts[1], filters)

        def keep(scope):
            scope[name] = assigned(scope)
            yield from ()
        return keep
    if node.kind == "if":
        test, then, other = _value(node.parts[0], filters), *(_body(p, filters, learnt) for p in node.parts[1:])
        return lambda scope: (then if test(scope) else other)(scope)
    if node.kind == "for":
        name, items, inner = node.parts[0], _value(node.parts[1], filters), _body(node.parts[2], filters, learnt)

        def repeat(scope):
            for index, item in enumerate(items(scope) or ()):
                yield from inner(scope | {name: item, "loop": {"index0": index, "first": index == 0}})
        return repeat
    parts = [_body(p, filters, learnt) for p in node.parts]

    def all_parts(scope):
        for part in parts:
            yield from part(scope)
    return all_parts


def compile_template(template: str, filters: Mapping[str, Callable[[str], str]]) -> Body:
    """A function from names to the rendered texts, each with its learning mark.

    Loops take their items one by one, so a conversation may be a stream.
    """
    return _body(fold(parse(template), filters), filters, False)
