"""Chat templates: a small sandboxed language compiled to Python closures.

A template is text with `{{ expression }}`, `{% set name = expression %}`, `{% for name in expression %}`,
`{% if %}`/`{% elif %}`/`{% else %}`, each closed by its `end` tag, and `{% generation %}` around what a model is
to learn. Expressions know literals, names, `a.key`, `a['key']`, `a[0]`, `+`, `~` (joins as text), comparisons,
`in`, `and`, `or`, `not` and filters (`x | trim`). They reach values of dicts and lists only: no attributes, calls
or imports, so a template from outside cannot do harm.

`compile_template` parses a template into a syntax tree, folds what is constant, and turns each node into a
closure. Rendering gives the text and the spans, in code points, of its generation blocks.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Callable
from typing import NamedTuple

TAGS = re.compile(r"""(\{\{(?:'[^']*'|"[^"]*"|[^'"])*?\}\}|\{%(?:'[^']*'|"[^"]*"|[^'"])*?%\})""")
TOKENS = re.compile(r"""\s*(?:(\d+)|('(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*")|(\w+)|(==|!=|<=|>=|[-+~<>.,|()\[\]=]))""")
CONTROLS = ("\\", "###", "</turn>")


class TemplateError(ValueError):
    """A template that cannot be parsed, or a value it cannot use."""


class Node(NamedTuple):
    """A syntax tree node: `kind`, a plain value if it has one, and the nodes below it."""

    kind: str
    value: object = None
    below: tuple = ()


def escape(text: object, *more: str) -> str:
    """Put a backslash before every control string, and every backslash, of a text."""
    return re.sub("|".join(map(re.escape, (*CONTROLS, *more))), lambda m: "\\" + m[0], str(text))


def unescape(text: str) -> str:
    """The text that `escape` was given."""
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


FILTERS: dict[str, Callable] = {"escape": escape, "trim": lambda x: str(x).strip(), "lower": lambda x: str(x).lower(),
                                "upper": lambda x: str(x).upper(), "length": len}
COMPARE = {"==": operator.eq, "!=": operator.ne, "<": operator.lt, ">": operator.gt, "<=": operator.le,
           ">=": operator.ge, "in": lambda a, b: a in b}
CONSTANTS = {"true": True, "false": False, "none": None}


class _Expression:
    """Recursive-descent parser of one expression."""

    def __init__(self, source: str):
        self.tokens, at = [], 0
        source = source.rstrip()
        while at < len(source):
            found = TOKENS.match(source, at)
            if not found:
                raise TemplateError(f"cannot read {source[at:]!r}")
            self.tokens.append(found[0].strip())
            at = found.end()
        self.tokens.append("")

    def take(self, *wanted: str) -> str:
        if self.tokens[0] in wanted:
            return self.tokens.pop(0)
        return ""

    def need(self, wanted: str) -> None:
        if self.tokens.pop(0) != wanted:
            raise TemplateError(f"expected {wanted or 'the end'!r}")

    def name(self) -> str:
        if not re.fullmatch(r"[^\W\d]\w*", self.tokens[0]):
            raise TemplateError(f"expected a name, found {self.tokens[0]!r}")
        return self.tokens.pop(0)

    def whole(self) -> Node:
        node = self.either()
        self.need("")
        return node

    def either(self) -> Node:
        node = self.both()
        while self.take("or"):
            node = Node("or", None, (node, self.both()))
        return node

    def both(self) -> Node:
        node = self.negated()
        while self.take("and"):
            node = Node("and", None, (node, self.negated()))
        return node

    def negated(self) -> Node:
        return Node("not", None, (self.negated(),)) if self.take("not") else self.compared()

    def compared(self) -> Node:
        node = self.joined()
        while sign := self.take(*COMPARE):
            node = Node("compare", sign, (node, self.joined()))
        return node

    def joined(self) -> Node:
        node = self.filtered()
        while sign := self.take("+", "~"):
            node = Node("join", sign, (node, self.filtered()))
        return node

    def filtered(self) -> Node:
        node = self.item()
        while self.take("|"):
            name, arguments = self.name(), []
            if name not in FILTERS:
                raise TemplateError(f"no filter {name!r}")
            if self.take("("):
                while not self.take(")"):
                    arguments.append(self.either())
                    self.take(",")
            node = Node("filter", name, (node, *arguments))
        return node

    def item(self) -> Node:
        token = self.tokens[0]
        if self.take("("):
            node = self.either()
            self.need(")")
        elif token.isdigit():
            node = Node("constant", int(self.tokens.pop(0)))
        elif token[:1] in ("'", '"'):
            plain = {"n": "\n", "t": "\t"}
            node = Node("constant", re.sub(r"\\(.)", lambda m: plain.get(m[1], m[1]), self.tokens.pop(0)[1:-1]))
        elif token in CONSTANTS:
            node = Node("constant", CONSTANTS[self.tokens.pop(0)])
        else:
            node = Node("name", self.name())
        while sign := self.take(".", "["):
            if sign == ".":
                node = Node("item", None, (node, Node("constant", self.name())))
            else:
                node = Node("item", None, (node, self.either()))
                self.need("]")
        return node


def parse(template: str) -> Node:
    """The syntax tree of a template."""
    parts = TAGS.split(template)
    at = 0

    def block(*ends: str) -> tuple[Node, str]:
        nonlocal at
        nodes = []
        while at < len(parts):
            part = parts[at]
            at += 1
            if part.startswith("{{"):
                nodes.append(Node("print", None, (_Expression(part[2:-2]).whole(),)))
            elif part.startswith("{%"):
                tag, _, rest = part[2:-2].strip().partition(" ")
                if tag in ends:
                    return Node("block", None, tuple(nodes)), f"{tag} {rest}"
                nodes.append(statement(tag, rest))
            elif part:
                nodes.append(Node("text", part))
        if ends:
            raise TemplateError(f"no {' or '.join(ends)} at the end")
        return Node("block", None, tuple(nodes)), ""

    def statement(tag: str, rest: str) -> Node:
        if tag == "for":
            head = _Expression(rest)
            name = head.name()
            head.need("in")
            return Node("for", name, (head.whole(), block("endfor")[0]))
        if tag == "if":
            body, end = block("elif", "else", "endif")
            tag, _, more = end.partition(" ")
            other = statement("if", more) if tag == "elif" else block("endif")[0] if tag == "else" else Node("block")
            return Node("if", None, (_Expression(rest).whole(), body, other))
        if tag == "set":
            head = _Expression(rest)
            name = head.name()
            head.need("=")
            return Node("set", name, (head.whole(),))
        if tag == "generation":
            return Node("generation", None, (block("endgeneration")[0],))
        raise TemplateError(f"unknown tag {tag!r}")

    return block()[0]


def fold(node: Node) -> Node:
    """Work out what does not depend on the input, drop branches never taken and join neighbouring text."""
    below = tuple(map(fold, node.below))
    node = node._replace(below=below)
    constant = bool(below) and all(n.kind == "constant" for n in below)
    if constant and node.kind in ("or", "and", "not", "compare", "join", "filter", "item"):
        return Node("constant", _value(node)({}))
    if constant and node.kind == "print":
        return Node("text", _text(below[0].value))
    if node.kind == "if" and below[0].kind == "constant":
        return below[1] if below[0].value else below[2]
    if node.kind == "block":
        joined: list[Node] = []
        for child in below:
            for part in child.below if child.kind == "block" else (child,):
                if part.kind == "text" and joined and joined[-1].kind == "text":
                    part = Node("text", joined.pop().value + part.value)
                joined.append(part)
        return Node("block", None, tuple(joined))
    return node


def _text(value: object) -> str:
    return "" if value is None else str(value)


def _item(value: object, key: object) -> object:
    if isinstance(value, dict):
        return value.get(key)
    if isinstance(value, list) and isinstance(key, int):
        return value[key] if -len(value) <= key < len(value) else None
    return None


def _value(node: Node) -> Callable[[dict], object]:
    """A closure from the variables to the value of an expression."""
    below = [_value(n) for n in node.below]
    if node.kind == "constant":
        return lambda names: node.value
    if node.kind == "name":
        return lambda names: names.get(node.value)
    if node.kind == "not":
        return lambda names: not below[0](names)
    if node.kind == "filter":
        apply = FILTERS[node.value]
        return lambda names: apply(*[f(names) for f in below])
    left, right = below
    if node.kind == "or":
        return lambda names: left(names) or right(names)
    if node.kind == "and":
        return lambda names: left(names) and right(names)
    if node.kind == "compare":
        compare = COMPARE[node.value]
        return lambda names: compare(left(names), right(names))
    if node.kind == "item":
        return lambda names: _item(left(names), right(names))
    if node.value == "~":
        return lambda names: _text(left(names)) + _text(right(names))
    return lambda names: left(names) + right(names)


class _Output:
    """Text written so far, and the spans of generation blocks in it."""

    def __init__(self):
        self.parts: list[str] = []
        self.length = 0
        self.spans: list[tuple[int, int]] = []

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.length += len(text)


def _writer(node: Node) -> Callable[[dict, _Output], None]:
    """A closure that writes a node's text."""
    if node.kind == "text":
        return lambda names, out: out.write(node.value)
    if node.kind == "block":
        writers = [_writer(n) for n in node.below]

        def block(names: dict, out: _Output) -> None:
            for write in writers:
                write(names, out)
        return block
    if node.kind == "generation":
        inner = _writer(node.below[0])

        def generation(names: dict, out: _Output) -> None:
            start = out.length
            inner(names, out)
            out.spans.append((start, out.length))
        return generation
    value = _value(node.below[0])
    if node.kind == "print":
        return lambda names, out: out.write(_text(value(names)))
    if node.kind == "set":
        return lambda names, out: names.__setitem__(node.value, value(names))
    if node.kind == "if":
        yes, no = map(_writer, node.below[1:])
        return lambda names, out: (yes if value(names) else no)(names, out)
    body = _writer(node.below[1])

    def loop(names: dict, out: _Output) -> None:
        items = value(names) or []
        for k, item in enumerate(items):
            body(names | {node.value: item, "loop": {"index0": k, "first": k == 0, "last": k == len(items) - 1}}, out)
    return loop


def compile_template(template: str) -> Callable[..., tuple[str, list[tuple[int, int]]]]:
    """A function of named values that renders a template to (text, generation spans)."""
    write = _writer(fold(parse(template)))

    def render(**names: object) -> tuple[str, list[tuple[int, int]]]:
        out = _Output()
        write(dict(names), out)
        return "".join(out.parts), out.spans
    return render
