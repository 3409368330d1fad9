"""A small sandboxed template language for chat formats, compiled to Python closures.

Templates hold text, ``{{ expression }}``, ``{% for m in messages %}``, ``{% if %}``,
``{% elif %}``, ``{% else %}`` and ``{% generation %}``, which marks what a model is to
learn.  Expressions know literals, names, ``m.role``, ``loop.first``, ``loop.last``,
``loop.index``, comparisons, ``and``, ``or``, ``not``, ``+`` and filters (``m.text | trim``), which apply to a whole sum.
Dots read keys of the given data only, so a template cannot reach Python objects.

A compiled template yields its output piece by piece and reads ``messages`` as a stream,
so a conversation of any length is rendered in bounded memory.
"""

from __future__ import annotations

import ast
import operator
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

Piece = tuple[str, bool]
_TAGS = re.compile(r"(\{%.*?%\}|\{\{.*?\}\})", re.S)
_COMPARE = {ast.Eq: operator.eq, ast.NotEq: operator.ne, ast.Lt: operator.lt, ast.Gt: operator.gt,
            ast.In: lambda a, b: a in b, ast.NotIn: lambda a, b: a not in b}
FILTERS: dict[str, Callable[[object], object]] = {
    "trim": lambda x: _text(x).strip(), "upper": lambda x: _text(x).upper(), "lower": lambda x: _text(x).lower()}


class TemplateError(ValueError):
    """The template is not in the language."""


@dataclass
class Output:
    """An expression whose value is written; a constant after folding."""
    value: ast.expr


@dataclass
class Loop:
    """A body repeated for each item."""
    name: str
    items: ast.expr
    body: list


@dataclass
class Choice:
    """The first branch whose test holds."""
    branches: list[tuple[ast.expr, list]]


@dataclass
class Generation:
    """Output that belongs to the loss mask."""
    body: list


def parse(source: str) -> list:
    """The syntax tree of a template."""
    tokens = [t for t in _TAGS.split(source) if t]

    def expression(text: str) -> ast.expr:
        try:
            return ast.parse(text.strip(), mode="eval").body
        except SyntaxError as e:
            raise TemplateError(f"not an expression: {text.strip()}") from e

    def block(*ends: str) -> tuple[list, str]:
        out: list = []
        while tokens:
            token = tokens.pop(0)
            if token.startswith("{{"):
                out.append(Output(expression(token[2:-2])))
            elif not token.startswith("{%"):
                out.append(Output(ast.Constant(token)))
            else:
                words = token[2:-2].split(None, 1) or [""]
                word, rest = words[0], words[1].strip() if len(words) > 1 else ""
                if word in ends:
                    return out, f"{word} {rest}"
                if word == "for" and (m := re.fullmatch(r"(\w+)\s+in\s+(.+)", rest, re.S)):
                    out.append(Loop(m[1], expression(m[2]), block("endfor")[0]))
                elif word == "generation":
                    out.append(Generation(block("endgeneration")[0]))
                elif word == "if":
                    branches, test = [], rest
                    while test:
                        body, end = block("elif", "else", "endif")
                        branches.append((expression(test), body))
                        test = end[5:] if end.startswith("elif") else "True" if end.startswith("else") else ""
                    out.append(Choice(branches))
                else:
                    raise TemplateError(f"unknown tag: {token}")
        if ends:
            raise TemplateError(f"missing {ends[-1]}")
        return out, ""

    return block()[0]


def _value(node: ast.expr, filters: dict) -> tuple[Callable[[dict], object], bool]:
    """A closure that computes an expression, and whether it is constant."""
    if isinstance(node, ast.Constant):
        return lambda env: node.value, True
    if isinstance(node, ast.Name):
        return lambda env: env[node.id], False
    if isinstance(node, ast.Attribute) or isinstance(node, ast.Subscript) and isinstance(node.slice, ast.Constant):
        of, key = _value(node.value, filters)[0], node.attr if isinstance(node, ast.Attribute) else node.slice.value

        def member(env: dict) -> object:
            owner = of(env)
            if not isinstance(owner, dict):
                raise TemplateError(f"{key} is not a field")
            return owner.get(key)

        return member, False
    if isinstance(node, ast.BinOp) and isinstance(node.op, ast.BitOr) and isinstance(node.right, ast.Name):
        if node.right.id not in filters:
            raise TemplateError(f"unknown filter: {node.right.id}")
        parts, use = [node.left], filters[node.right.id]
    elif isinstance(node, ast.BinOp) and isinstance(node.op, ast.Add):
        parts, use = [node.left, node.right], operator.add
    elif isinstance(node, ast.Compare) and len(node.ops) == 1 and type(node.ops[0]) in _COMPARE:
        parts, use = [node.left, node.comparators[0]], _COMPARE[type(node.ops[0])]
    elif isinstance(node, ast.UnaryOp) and isinstance(node.op, ast.Not):
        parts, use = [node.operand], operator.not_
    elif isinstance(node, ast.BoolOp):
        tests, stop = [_value(v, filters) for v in node.values], isinstance(node.op, ast.Or)

        def decide(env: dict) -> object:
            for test, _ in tests:
                if bool(out := test(env)) == stop:
                    break
            return out

        return _folded(decide, all(c for _, c in tests))
    else:
        raise TemplateError(f"not allowed: {ast.unparse(node)}")
    inputs = [_value(p, filters) for p in parts]
    return _folded(lambda env: use(*(f(env) for f, _ in inputs)), all(c for _, c in inputs))


def _folded(run: Callable[[dict], object], constant: bool) -> tuple[Callable[[dict], object], bool]:
    if constant:
        value = run({})
        return lambda env: value, True
    return run, False


def _body(nodes: list, filters: dict, learn: bool) -> Callable[[dict], Iterator[Piece]]:
    """A closure that renders nodes; constants are folded and joined, dead branches dropped."""
    steps: list = []
    for node in nodes:
        if isinstance(node, Output):
            value, constant = _value(node.value, filters)
            if constant and steps and isinstance(steps[-1], str):
                steps[-1] += _text(value({}))
            else:
                steps.append(_text(value({})) if constant else _writer(value, learn))
        elif isinstance(node, Generation):
            steps.append(_body(node.body, filters, True))
        elif isinstance(node, Loop):
            steps.append(_looper(node.name, _value(node.items, filters)[0], _body(node.body, filters, learn)))
        else:
            branches = []
            for test, body in node.branches:
                value, constant = _value(test, filters)
                if not constant or value({}):
                    branches.append((value, _body(body, filters, learn)))
                if constant and value({}):
                    break
            steps.append(_chooser(branches))

    def render(env: dict) -> Iterator[Piece]:
        for step in steps:
            if isinstance(step, str):
                yield step, learn
            else:
                yield from step(env)

    return render


def _text(value: object) -> str:
    return "" if value is None else str(value)


def _writer(value: Callable, learn: bool) -> Callable:
    return lambda env: iter([(_text(value(env)), learn)])


def _chooser(branches: list) -> Callable:
    def choose(env: dict) -> Iterator[Piece]:
        return next((body(env) for test, body in branches if test(env)), iter(()))
    return choose


def _looper(name: str, items: Callable, body: Callable) -> Callable:
    def repeat(env: dict) -> Iterator[Piece]:
        stream, end = iter(items(env)), object()
        item, index = next(stream, end), 0
        while item is not end:
            index, following = index + 1, next(stream, end)
            yield from body(env | {name: item, "loop": {"index": index, "first": index == 1, "last": following is end}})
            item = following
    return repeat


def compile_template(source: str, filters: dict | None = None) -> Callable[[Iterable[dict]], Iterator[Piece]]:
    """A function from messages to pieces of output, each with its place in the loss mask."""
    render = _body(parse(source), FILTERS | (filters or {}), False)
    return lambda messages: render({"messages": messages})
