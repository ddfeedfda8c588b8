"""Parse chat templates into an abstract syntax tree (AST).

The language is the subset of Jinja that chat templates use: ``{{ value }}``, ``{# comments #}``, the
tags ``if``, ``elif``, ``else``, ``for``, ``set`` and ``generation``, and a ``-`` inside a delimiter
to strip adjacent whitespace. Expressions support literals, lists, variables, lookups, filters,
addition, subtraction, modulo, comparisons, ``in``, ``is defined``, ``is none``, ``and``, ``or``,
``not`` and ``a if b else c``. Function calls are not supported.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass, is_dataclass


class TemplateError(ValueError):
    """Raised when a template is malformed or uses an operation that the sandbox does not allow."""


@dataclass(frozen=True)
class Constant:
    value: object


@dataclass(frozen=True)
class Name:
    name: str


@dataclass(frozen=True)
class Apply:
    """An operator or filter applied to its operands."""

    function: str
    operands: tuple


@dataclass(frozen=True)
class ConditionalExpression:
    """A short-circuiting conditional. A ``None`` branch evaluates to the value of ``test``."""

    test: object
    then: object
    otherwise: object


@dataclass(frozen=True)
class Output:
    value: object


@dataclass(frozen=True)
class Assign:
    name: str
    value: object


@dataclass(frozen=True)
class If:
    test: object
    then: tuple
    otherwise: tuple


@dataclass(frozen=True)
class For:
    name: str
    items: object
    body: tuple


@dataclass(frozen=True)
class Generation:
    """Marks the text that the model is trained to generate."""

    body: tuple


_STRING = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*\""""
_TAG_BODY = rf"""(?:{_STRING}|[^'"])*?"""
_TAG = re.compile(
    rf"(\{{\{{{_TAG_BODY}\}}\}}|\{{%{_TAG_BODY}%\}}|\{{#.*?#\}})", re.DOTALL
)
_TOKEN = re.compile(rf"{_STRING}|\w+|[=!<>]=|\S", re.DOTALL)
_ESCAPES = {"n": "\n", "t": "\t", "r": "\r", "\\": "\\", "'": "'", '"': '"'}
_LITERALS = {"true": True, "false": False, "none": None}

# Binary operators from lowest to highest precedence.
_PRECEDENCE_LEVELS = (
    ("==", "!=", "<", "<=", ">", ">=", "in"),
    ("+", "-"),
    ("~",),
    ("%",),
)


def parse_template(source: str) -> tuple:
    """Parse a template into a tuple of statement nodes."""
    segments = _TAG.split(source)
    for index in range(1, len(segments), 2):
        if segments[index][2] == "-":
            segments[index - 1] = segments[index - 1].rstrip()
        if segments[index][-3] == "-":
            segments[index + 1] = segments[index + 1].lstrip()
    if any(re.search(r"\{[{%#]", text) for text in segments[::2]):
        raise TemplateError("a tag is not closed")
    return _parse_statements(iter(segments), until=())[0]


def iter_nodes(tree: object) -> Iterator:
    """Yield every statement and expression node of an AST in pre-order."""
    if is_dataclass(tree):
        yield tree
        tree = tuple(vars(tree).values())
    if isinstance(tree, tuple):
        for child in tree:
            yield from iter_nodes(child)


def _parse_statements(segments, until: tuple[str, ...]) -> tuple[tuple, "_Tag | None"]:
    """Parse up to the first tag whose keyword is in ``until``; return the statements and that tag."""
    body = []
    for segment in segments:
        if segment.startswith("{{"):
            body.append(Output(_Tag(segment).last_expression()))
        elif segment.startswith("{%"):
            tag = _Tag(segment)
            if tag.peek() in until:
                return tuple(body), tag
            body.append(_parse_statement(tag, segments))
        elif not segment.startswith("{#"):
            body.append(Output(Constant(segment)))
    if until:
        raise TemplateError(f"{until[-1]} is missing")
    return tuple(body), None


def _parse_statement(tag: "_Tag", segments):
    def parse_body(end_keyword: str) -> tuple:
        statements, end_tag = _parse_statements(segments, (end_keyword,))
        end_tag.take()
        end_tag.end()
        return statements

    match tag.take():
        case "if":
            return _parse_if(tag, segments)
        case "for":
            name = tag.name(then="in")
            return For(name, tag.last_expression(), parse_body("endfor"))
        case "set":
            name = tag.name(then="=")
            return Assign(name, tag.last_expression())
        case "generation":
            tag.end()
            return Generation(parse_body("endgeneration"))
        case other:
            raise TemplateError(f"unexpected tag {other!r}")


def _parse_if(tag: "_Tag", segments) -> If:
    test = tag.last_expression()
    then, next_tag = _parse_statements(segments, ("elif", "else", "endif"))
    keyword = next_tag.take()
    if keyword == "elif":
        return If(test, then, (_parse_if(next_tag, segments),))
    next_tag.end()
    return If(
        test,
        then,
        _parse_statements(segments, ("endif",))[0] if keyword == "else" else (),
    )


class _Tag:
    """Recursive descent parser for the tokens in a single tag."""

    def __init__(self, source: str):
        self.source = source
        self.tokens = _TOKEN.findall(source[2:-2].removeprefix("-").removesuffix("-"))[
            ::-1
        ]

    def peek(self) -> str | None:
        return self.tokens[-1] if self.tokens else None

    def take(self) -> str:
        if not self.tokens:
            raise TemplateError(f"{self.source} ends too early")
        return self.tokens.pop()

    def accept(self, *options: str) -> str | None:
        return self.take() if self.peek() in options else None

    def expect(self, token: str) -> None:
        if not self.accept(token):
            raise TemplateError(f"expected {token!r} in {self.source}")

    def end(self) -> None:
        if self.tokens:
            raise TemplateError(f"unexpected {self.peek()!r} in {self.source}")

    def name(self, then: str | None = None) -> str:
        if not (name := self.take()).isidentifier():
            raise TemplateError(f"unexpected {name!r} in {self.source}")
        if then:
            self.expect(then)
        return name

    def last_expression(self):
        node = self.expression()
        self.end()
        return node

    def expression(self):
        node = self.disjunction()
        if not self.accept("if"):
            return node
        test = self.disjunction()
        return ConditionalExpression(
            test, node, self.expression() if self.accept("else") else Constant(None)
        )

    def disjunction(self):
        node = self.conjunction()
        return (
            ConditionalExpression(node, None, self.disjunction())
            if self.accept("or")
            else node
        )

    def conjunction(self):
        node = self.negation()
        return (
            ConditionalExpression(node, self.conjunction(), None)
            if self.accept("and")
            else node
        )

    def negation(self):
        if self.accept("not"):
            return Apply("not", (self.negation(),))
        node = self.binary(0)
        if self.accept("not"):
            self.expect("in")
            return Apply("not", (Apply("in", (node, self.binary(1))),))
        if self.accept("is"):
            is_negated = self.accept("not")
            test = Apply(f"?{self.name()}", (node,))
            return Apply("not", (test,)) if is_negated else test
        return node

    def binary(self, level: int):
        if level == len(_PRECEDENCE_LEVELS):
            return self.postfix()
        node = self.binary(level + 1)
        while operator := self.accept(*_PRECEDENCE_LEVELS[level]):
            node = Apply(operator, (node, self.binary(level + 1)))
        return node

    def postfix(self):
        node = self.atom()
        while operator := self.accept(".", "[", "|"):
            if operator == ".":
                node = Apply("[]", (node, Constant(self.name())))
            elif operator == "[":
                node = Apply("[]", (node, self.expression()))
                self.expect("]")
            else:
                name = self.name()
                arguments = self.items(")") if self.accept("(") else ()
                node = Apply(f"|{name}", (node, *arguments))
        return node

    def atom(self):
        if self.accept("("):
            node = self.expression()
            self.expect(")")
            return node
        if self.accept("["):
            return Apply("list", self.items("]"))
        if self.accept("-"):
            return Apply("-", (Constant(0), self.postfix()))
        if re.fullmatch(_STRING, self.peek() or "", re.DOTALL):
            return Constant(
                re.sub(r"\\(.)", lambda m: _ESCAPES.get(m[1], m[0]), self.take()[1:-1])
            )
        if (self.peek() or "").isdecimal():
            return Constant(int(self.take()))
        name = self.name()
        return (
            Constant(_LITERALS[name.lower()])
            if name.lower() in _LITERALS
            else Name(name)
        )

    def items(self, closing_token: str) -> tuple:
        nodes = []
        while not self.accept(closing_token):
            if nodes:
                self.expect(",")
            nodes.append(self.expression())
        return tuple(nodes)
