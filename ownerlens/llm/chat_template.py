"""Compiles chat templates to Python closures.

A template is text with ``{{ value }}`` and the tags ``for``, ``if`` / ``elif`` / ``else``,
``set`` and ``generation``; a ``-`` inside a brace trims the white space next to it. It is
sandboxed: values are made of names, fields, constants, comparisons, ``and`` / ``or`` / ``not``,
``+``, conditions and the filters given to :func:`compile_template`. Fields are looked up in
messages only, never on Python objects, and nothing can be called.

A compiled template reads its messages one after the other and hands on its output piece by
piece, so a long conversation is never held as a whole. ``{% generation %}`` marks what a model
would write, which is what a training loss is taken over.
"""

from __future__ import annotations

import ast
import operator
import re
from collections.abc import Callable, Iterable, Iterator, Mapping

Scope = dict[str, object]
Value = Callable[[Scope], object]
Piece = tuple[str, bool]  # text, and whether it is marked as generated
Render = Callable[[Scope], Iterator[Piece]]

_TAGS = re.compile(r"(\{\{-?.*?-?\}\}|\{%-?.*?-?%\})", re.S)
_COMPARE = {ast.Eq: operator.eq, ast.NotEq: operator.ne, ast.In: lambda a, b: a in b,
            ast.NotIn: lambda a, b: a not in b}


class TemplateError(ValueError):
    """A template that can't be compiled."""


class Constant:
    """A value known when the template is compiled."""

    def __init__(self, value: object):
        self.value = value

    def __call__(self, scope: Scope) -> object:
        return self.value


def _folded(run: Callable[..., object], *parts: Value) -> Value:
    """``run`` over the values of ``parts``, worked out at once if all are constant."""
    if all(isinstance(p, Constant) for p in parts):
        return Constant(run(*[p.value for p in parts]))
    return lambda scope: run(*[p(scope) for p in parts])


def _field(owner: object, name: object) -> object:
    if not isinstance(owner, Mapping):
        raise TemplateError(f"no field {name!r}: not a message")
    return owner.get(name)


def _choice(test: Value, then: Value, other: Value) -> Value:
    if isinstance(test, Constant):
        return then if test.value else other
    return lambda scope: (then if test(scope) else other)(scope)


def _value(node: ast.expr, filters: Mapping[str, Callable]) -> Value:
    def inner(n: ast.expr) -> Value:
        return _value(n, filters)

    match node:
        case ast.Constant(value=str() | int() | float() | bool() | None):
            return Constant(node.value)
        case ast.Name(id=name):
            return lambda scope: scope.get(name)
        case ast.Attribute(value=owner, attr=name):
            return _folded(_field, inner(owner), Constant(name))
        case ast.Subscript(value=owner, slice=name):
            return _folded(_field, inner(owner), inner(name))
        case ast.BinOp(left=left, op=ast.BitOr(), right=ast.Name(id=name)):
            if name not in filters:
                raise TemplateError(f"unknown filter {name!r}")
            return _folded(filters[name], inner(left))
        case ast.BinOp(left=left, op=ast.Add(), right=right):
            return _folded(operator.add, inner(left), inner(right))
        case ast.UnaryOp(op=ast.Not(), operand=part):
            return _folded(operator.not_, inner(part))
        case ast.BoolOp(op=op, values=[*first, last]):
            out = inner(last)
            for part in map(inner, reversed(first)):
                out = _choice(part, part, out) if isinstance(op, ast.Or) else _choice(part, out, part)
            return out
        case ast.Compare(left=left, ops=[op], comparators=[right]) if type(op) in _COMPARE:
            return _folded(_COMPARE[type(op)], inner(left), inner(right))
        case ast.IfExp(test=test, body=then, orelse=other):
            return _choice(inner(test), inner(then), inner(other))
        case ast.Tuple(elts=parts) | ast.List(elts=parts):
            return _folded(lambda *values: values, *map(inner, parts))
    raise TemplateError(f"not allowed in a template: {ast.unparse(node)}")


def _text(value: object) -> str:
    return "" if value is None else str(value)


class _Parser:
    """Turns tags into a tree of (kind, parts), then into closures."""

    def __init__(self, source: str, filters: Mapping[str, Callable]):
        self.filters = filters
        parts = _TAGS.split(source)
        for i in range(1, len(parts), 2):
            if parts[i][2] == "-":
                parts[i - 1] = parts[i - 1].rstrip()
            if parts[i][-3] == "-":
                parts[i + 1] = parts[i + 1].lstrip()
        self.parts, self.at = parts, 0

    def value(self, source: str) -> Value:
        try:
            return _value(ast.parse(source.strip(), mode="eval").body, self.filters)
        except SyntaxError as e:
            raise TemplateError(f"can't read {source.strip()!r}") from e

    def tree(self, *ends: str) -> tuple[list[tuple], str]:
        """Nodes up to one of the tags ``ends``, and that tag."""
        nodes: list[tuple] = []
        while self.at < len(self.parts):
            part, is_tag = self.parts[self.at], self.at % 2
            self.at += 1
            if not is_tag or part.startswith("{{"):
                value = self.value(part[2:-2].strip("-")) if is_tag else Constant(part)
                if isinstance(value, Constant):
                    text = _text(value.value)
                    if nodes and nodes[-1][0] == "text":
                        text = nodes.pop()[1] + text
                    nodes += [("text", text)] if text else []
                else:
                    nodes.append(("value", value))
                continue
            word, _, rest = part[2:-2].strip("-").strip().partition(" ")
            if word in ends:
                return nodes, f"{word} {rest}"
            nodes += self.tag(word, rest)
        if ends:
            raise TemplateError(f"{ends[-1]} is missing")
        return nodes, ""

    def tag(self, word: str, rest: str) -> list[tuple]:
        if word == "generation":
            return [("generation", self.tree("endgeneration")[0])]
        if word == "set" and (m := re.fullmatch(r"\s*(\w+)\s*=(?!=)(.*)", rest, re.S)):
            return [("set", m[1], self.value(m[2]))]
        if word == "for" and (m := re.fullmatch(r"\s*(\w+)\s+in\s+messages\s*", rest)):
            return [("for", m[1], self.tree("endfor")[0])]
        if word == "if":
            test = self.value(rest)
            then, end = self.tree("elif", "else", "endif")
            other: list[tuple] = []
            if end.startswith("elif"):
                other = self.tag("if", end[4:])
            elif end.startswith("else"):
                other = self.tree("endif")[0]
            if isinstance(test, Constant):
                return then if test.value else other
            return [("if", test, then, other)]
        raise TemplateError(f"unknown tag {word} {rest}".rstrip())


def _loops(nodes: list[tuple]) -> int:
    return sum((node[0] == "for") + sum(_loops(p) for p in node if isinstance(p, list)) for node in nodes)


def _with_neighbours(messages: Iterable[Mapping]) -> Iterator[tuple[Mapping, Scope]]:
    messages, index = iter(messages), 0
    message = next(messages, None)
    previous = None
    while message is not None:
        following = next(messages, None)
        yield message, {"index": index + 1, "index0": index, "first": index == 0, "last": following is None,
                        "previtem": previous, "nextitem": following}
        previous, message, index = message, following, index + 1


def _render(nodes: list[tuple], marked: bool = False) -> Render:
    """One closure for a list of nodes; ``marked`` inside a generation tag."""
    steps = []
    for kind, *rest in nodes:
        if kind == "text":
            steps.append(lambda scope, piece=(rest[0], marked): (piece,))
        elif kind == "value":
            steps.append(lambda scope, value=rest[0]: ((_text(value(scope)), marked),))
        elif kind == "set":
            steps.append(lambda scope, name=rest[0], value=rest[1]: scope.update({name: value(scope)}) or ())
        elif kind == "generation":
            steps.append(_render(rest[0], True))
        elif kind == "if":
            then, other = _render(rest[1], marked), _render(rest[2], marked)
            steps.append(lambda scope, test=rest[0], then=then, other=other: (then if test(scope) else other)(scope))
        else:
            steps.append(_loop(rest[0], _render(rest[1], marked)))

    def run(scope: Scope) -> Iterator[Piece]:
        for step in steps:
            yield from step(scope)
    return run


def _loop(name: str, body: Render) -> Render:
    def run(scope: Scope) -> Iterator[Piece]:
        for message, loop in _with_neighbours(scope["messages"]):
            scope[name], scope["loop"] = message, loop
            yield from body(scope)
    return run


def compile_template(source: str, filters: Mapping[str, Callable] | None = None
                     ) -> Callable[[Iterable[Mapping]], Iterator[Piece]]:
    """A function from messages to the pieces of their rendered text.

    Messages are read as a stream, so a template may loop over them once. Names and fields that
    don't exist are empty. Variables keep their value from one message to the next.
    """
    nodes, _ = _Parser(source, {"trim": lambda s: _text(s).strip(), **(filters or {})}).tree()
    if _loops(nodes) > 1:
        raise TemplateError("messages can be looped over only once")
    render = _render(nodes)
    return lambda messages: (p for p in render({"messages": messages}) if p[0])
