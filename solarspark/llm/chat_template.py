"""Compiler for chat templates: a small, closed template language for formatting conversations.

    {{ expression }}                                        its value
    {% for m in messages %} ... {% endfor %}                each element; loop.index, loop.first and loop.last tell where
    {% if e %} ... {% elif e %} ... {% else %} ... {% endif %}
    {% generation %} ... {% endgeneration %}                text that a model learns to produce

Expressions hold texts, integers, ``true``, ``false``, ``none``, names, fields (``m.role``), ``+``, ``==``, ``!=``,
``in``, ``not``, ``and``, ``or``, brackets and filters (``m.text | trim``). Fields are looked up in dicts alone and
nothing can be called, so a template reaches only the values it is given. A template becomes a syntax
tree, whose constant parts are worked out once, and then nested Python closures.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from typing import Any


class TemplateError(ValueError):
    """The template is malformed or asks for a value that is not there."""


# Syntax tree ------------------------------------------------------------------------------------

@dataclass(frozen=True)
class Const:
    value: Any


@dataclass(frozen=True)
class Name:
    name: str


@dataclass(frozen=True)
class Field:
    of: Any
    name: str


@dataclass(frozen=True)
class Apply:
    """A pure function of its arguments."""
    function: Callable
    arguments: tuple


@dataclass(frozen=True)
class Choice:
    """``first`` if its truth is ``stop``, else ``second``: the operators and / or."""
    stop: bool
    first: Any
    second: Any


@dataclass(frozen=True)
class Output:
    value: Any


@dataclass(frozen=True)
class If:
    condition: Any
    then: tuple
    otherwise: tuple


@dataclass(frozen=True)
class For:
    name: str
    over: Any
    body: tuple


@dataclass(frozen=True)
class Generation:
    body: tuple


# Parser -----------------------------------------------------------------------------------------

_TAG = re.compile(r"""(\{\{(?:'[^']*'|"[^"]*"|[^'"])*?\}\}|\{%(?:'[^']*'|"[^"]*"|[^'"])*?%\})""")
_TOKEN = re.compile(r"""\s*(?:('[^']*'|"[^"]*")|(\d+)|([A-Za-z_]\w*)|(==|!=|[+|.()]))""")
_CONSTANTS = {"true": True, "false": False, "none": None}
_KEYWORDS = {"and", "or", "not", "in"}


def as_text(value: Any) -> str:
    return "" if value is None else str(value)


FILTERS = {"trim": lambda x: as_text(x).strip(), "upper": lambda x: as_text(x).upper(), "lower": lambda x: as_text(x).lower(),
           "length": lambda x: len(x or "")}


class _Expression:
    """Recursive-descent parser of one tag's tokens."""

    def __init__(self, source: str, filters: Mapping[str, Callable]):
        self.source, self.filters, self.tokens, at = source, filters, [], 0
        while source[at:].strip():
            m = _TOKEN.match(source, at)
            if not m:
                raise TemplateError(f"can't read {source[at:]!r}")
            self.tokens.append((m.lastindex, m[m.lastindex]))
            at = m.end()
        self.tokens.append((0, ""))

    def take(self, *values: str) -> str | None:
        kind, value = self.tokens[0]
        if kind > 2 and value in values:
            return self.tokens.pop(0)[1]
        return None

    def need(self, value: str) -> None:
        if not self.take(value):
            raise TemplateError(f"{value!r} expected in {self.source!r}")

    def name(self) -> str:
        kind, value = self.tokens.pop(0)
        if kind != 3 or value in _KEYWORDS:
            raise TemplateError(f"a name expected in {self.source!r}")
        return value

    def end(self, node):
        if self.tokens[0][0]:
            raise TemplateError(f"{self.tokens[0][1]!r} is left over in {self.source!r}")
        return node

    def either(self):
        node = self.both()
        while self.take("or"):
            node = Choice(True, node, self.both())
        return node

    def both(self):
        node = self.negated()
        while self.take("and"):
            node = Choice(False, node, self.negated())
        return node

    def negated(self):
        if self.take("not"):
            return Apply(lambda x: not x, (self.negated(),))
        node = self.joined()
        while op := self.take("==", "!=", "in"):
            function = {"==": lambda a, b: a == b, "!=": lambda a, b: a != b, "in": lambda a, b: a in (b or ())}[op]
            node = Apply(function, (node, self.joined()))
        return node

    def joined(self):
        node = self.filtered()
        while self.take("+"):
            node = Apply(lambda a, b: a + b if isinstance(a, int) and isinstance(b, int) else as_text(a) + as_text(b), (node, self.filtered()))
        return node

    def filtered(self):
        node = self.atom()
        while True:
            if self.take("."):
                node = Field(node, self.name())
            elif self.take("|"):
                name = self.name()
                if name not in self.filters:
                    raise TemplateError(f"no filter {name!r}")
                node = Apply(self.filters[name], (node,))
            else:
                return node

    def atom(self):
        if self.take("("):
            node = self.either()
            self.need(")")
            return node
        kind, value = self.tokens[0]
        if kind in (1, 2):
            self.tokens.pop(0)
            return Const(value[1:-1] if kind == 1 else int(value))
        name = self.name()
        return Const(_CONSTANTS[name]) if name in _CONSTANTS else Name(name)


def parse(source: str, filters: Mapping[str, Callable]) -> tuple:
    """The syntax tree of a template: a tuple of nodes."""
    parts = _TAG.split(source)

    def block(*ends: str) -> tuple[tuple, str, str]:
        """Nodes up to a tag that starts with one of ``ends``; also that word and what follows it."""
        nodes = []
        while parts:
            part = parts.pop(0)
            if part.startswith("{{"):
                e = _Expression(part[2:-2], filters)
                nodes.append(Output(e.end(e.either())))
            elif part.startswith("{%"):
                word, _, rest = part[2:-2].strip().partition(" ")
                if word in ends:
                    return tuple(nodes), word, rest
                nodes.append(statement(word, rest))
            elif part:
                nodes.append(Output(Const(part)))
        if ends:
            raise TemplateError(f"{ends[-1]!r} is missing")
        return tuple(nodes), "", ""

    def statement(word: str, rest: str):
        e = _Expression(rest, filters)
        if word == "if":
            condition = e.end(e.either())
            then, end, rest = block("elif", "else", "endif")
            if end == "elif":
                return If(condition, then, (statement("if", rest),))
            return If(condition, then, block("endif")[0] if end == "else" else ())
        if word == "for":
            name = e.name()
            e.need("in")
            over = e.end(e.either())
            return For(name, over, block("endfor")[0])
        if word == "generation":
            e.end(None)
            return Generation(block("endgeneration")[0])
        raise TemplateError(f"unknown statement {word!r}")

    return block()[0]


# Constants --------------------------------------------------------------------------------------

def fold(node):
    """The node with every constant part worked out."""
    if isinstance(node, tuple):
        out = []
        for n in map(fold, node):
            for n in n if isinstance(n, tuple) else (n,):  # a decided condition leaves its branch
                if out and isinstance(n, Output) and isinstance(out[-1], Output) and isinstance(n.value, Const) and isinstance(out[-1].value, Const):
                    out[-1] = Output(Const(as_text(out[-1].value.value) + as_text(n.value.value)))
                else:
                    out.append(n)
        return tuple(out)
    if isinstance(node, Apply):
        arguments = tuple(map(fold, node.arguments))
        if all(isinstance(a, Const) for a in arguments):
            return Const(node.function(*(a.value for a in arguments)))
        return replace(node, arguments=arguments)
    if isinstance(node, Choice):
        first = fold(node.first)
        if isinstance(first, Const):
            return first if bool(first.value) == node.stop else fold(node.second)
        return replace(node, first=first, second=fold(node.second))
    if isinstance(node, If):
        condition = fold(node.condition)
        if isinstance(condition, Const):
            return fold(node.then if condition.value else node.otherwise)
        return If(condition, fold(node.then), fold(node.otherwise))
    if isinstance(node, Field):
        return replace(node, of=fold(node.of))
    if isinstance(node, Output):
        return Output(fold(node.value))
    if isinstance(node, For):
        return replace(node, over=fold(node.over), body=fold(node.body))
    if isinstance(node, Generation):
        return Generation(fold(node.body))
    return node


# Closures ---------------------------------------------------------------------------------------

@dataclass
class _Written:
    parts: list[str] = field(default_factory=list)
    length: int = 0
    spans: list[tuple[int, int]] = field(default_factory=list)

    def add(self, text: str) -> None:
        self.parts.append(text)
        self.length += len(text)


def _value(node) -> Callable[[dict], Any]:
    """A function of the names in scope that gives an expression's value."""
    if isinstance(node, Const):
        return lambda scope: node.value
    if isinstance(node, Name):
        def name(scope):
            if node.name not in scope:
                raise TemplateError(f"no value named {node.name!r}")
            return scope[node.name]
        return name
    if isinstance(node, Field):
        of = _value(node.of)

        def look_up(scope):
            value = of(scope)
            if not isinstance(value, dict) or node.name not in value:
                raise TemplateError(f"no field {node.name!r}")
            return value[node.name]
        return look_up
    if isinstance(node, Choice):
        first, second = _value(node.first), _value(node.second)

        def choose(scope):
            value = first(scope)
            return value if bool(value) == node.stop else second(scope)
        return choose
    arguments = [_value(a) for a in node.arguments]
    return lambda scope: node.function(*(a(scope) for a in arguments))


def _writer(node) -> Callable[[dict, _Written], None]:
    """A function that writes a node's text."""
    if isinstance(node, tuple):
        steps = [_writer(n) for n in node]

        def block(scope, out):
            for step in steps:
                step(scope, out)
        return block
    if isinstance(node, Output):
        value = _value(node.value)
        return lambda scope, out: out.add(as_text(value(scope)))
    if isinstance(node, If):
        condition, then, otherwise = _value(node.condition), _writer(node.then), _writer(node.otherwise)
        return lambda scope, out: (then if condition(scope) else otherwise)(scope, out)
    if isinstance(node, For):
        over, body = _value(node.over), _writer(node.body)

        def loop(scope, out):
            items = over(scope) or ()
            for i, item in enumerate(items):
                body(scope | {node.name: item, "loop": {"index": i + 1, "first": i == 0, "last": i == len(items) - 1}}, out)
        return loop
    body = _writer(node.body)

    def generation(scope, out):
        start = out.length
        body(scope, out)
        out.spans.append((start, out.length))
    return generation


def compile_template(source: str, filters: Mapping[str, Callable] = {}) -> Callable[..., tuple[str, list[tuple[int, int]]]]:
    """A function that renders the template for the values given by name.

    It returns the text and the spans, in code points, that ``generation`` blocks wrote, in order.
    ``filters`` adds pure functions of one value to ``FILTERS``.
    """
    write = _writer(fold(parse(source, FILTERS | dict(filters))))

    def render(**values) -> tuple[str, list[tuple[int, int]]]:
        out = _Written()
        write(values, out)
        return "".join(out.parts), out.spans

    return render
