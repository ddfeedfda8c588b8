"""Compile a chat template: parse it, fold its constants, and generate closures that render it.

The result is sandboxed by construction. No Python source is generated or evaluated, lookups are
restricted to dictionaries and sequences, and the only functions are the operators and filters
listed here or passed to the compiler. Intermediate values, output and loop iterations count against
a budget that scales with input size, so a runaway template fails before it exhausts an executor.
"""

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from dockhour.llm.template_syntax import (
    Apply,
    Assign,
    ConditionalExpression,
    Constant,
    For,
    Generation,
    If,
    Name,
    Output,
    TemplateError,
    iter_nodes,
    parse_template,
)

Functions = Mapping[str, Callable]

# The render budget, in characters, is a base amount plus an allowance per input character.
BASE_BUDGET = 2**24
BUDGET_PER_CHARACTER = 64
MAX_FOLDED_COST = 2**16

_LOOP_COST = 32
# Scope key for the budget. It is not a valid identifier, so templates cannot reference it.
_BUDGET = "#budget"


class RenderResult(NamedTuple):
    """Rendered text and the end-exclusive code-point spans of its ``generation`` blocks."""

    text: str
    spans: list[tuple[int, int]]


@dataclass(frozen=True)
class ListSlice:
    """A chunk of ``items`` at offset ``start`` in a list of length ``total``, for chunked rendering.

    Loop variables are relative to the full list. Output before the loop is kept only in the first
    chunk and output after it only in the last, so concatenating the chunks gives the full text.
    If the template does not loop over the list, the first chunk contains all the text.
    """

    items: Sequence
    start: int
    total: int

    def __len__(self) -> int:
        return self.total


@dataclass
class _Budget:
    left: int

    def spend(self, cost: int) -> None:
        self.left -= cost
        if self.left < 0:
            raise TemplateError("the template builds far more than it was given")


def _estimate_size(value: object) -> int:
    """Estimate a value's size as its character count plus one per element and container."""
    match value:
        case str():
            return len(value) + 1
        case list() | tuple():
            return sum(map(_estimate_size, value)) + 1
        case dict():
            return sum(map(_estimate_size, value.values())) + 1
        case ListSlice():
            return _estimate_size(value.items)
    return 1


def _estimate_cost(name: str, operands: list) -> int:
    """Estimate the result size of an operator or filter without evaluating it."""
    match name, operands:
        case "|replace", [value, str(old), str(new)]:
            return _estimate_size(operands) + _as_text(value).count(old) * len(new)
        case "|length" | "|default", _:
            return 0
    return (
        _estimate_size(operands)
        if name in ("+", "~", "list") or name.startswith("|")
        else 0
    )


def _as_text(value: object) -> str:
    if isinstance(value, ListSlice):
        raise TemplateError("a list in parts cannot be turned into text as a whole")
    return "" if value is None else str(value)


def _get_item(container: object, key: object) -> object:
    """Return a dictionary or sequence item, or ``None`` if missing. Never looks up attributes."""
    if isinstance(container, dict):
        return container.get(key)
    if not isinstance(container, str | list | ListSlice) or not isinstance(key, int):
        return None
    if not -len(container) <= key < len(container):
        return None
    if not isinstance(container, ListSlice):
        return container[key]
    if (
        not 0
        <= (index := key % container.total - container.start)
        < len(container.items)
    ):
        raise TemplateError(
            "a template that is rendered in parts cannot look into another part"
        )
    return container.items[index]


def _remainder(left: object, right: object) -> int:
    if not isinstance(left, int):
        raise TemplateError("% is for whole numbers; it does not format text")
    return left % right


_FUNCTIONS = {
    "==": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "in": lambda item, container: item in container,
    "not": operator.not_,
    "+": operator.add,
    "-": operator.sub,
    "%": _remainder,
    "~": lambda left, right: _as_text(left) + _as_text(right),
    "[]": _get_item,
    "list": lambda *items: list(items),
    "?defined": lambda value: value is not None,
    "?none": lambda value: value is None,
    "|trim": lambda value: _as_text(value).strip(),
    "|lower": lambda value: _as_text(value).lower(),
    "|upper": lambda value: _as_text(value).upper(),
    "|capitalize": lambda value: _as_text(value).capitalize(),
    "|replace": lambda value, old, new: _as_text(value).replace(old, new),
    "|default": lambda value, fallback: fallback if value is None else value,
    "|length": len,
}


def compile_template(
    source: str, filters: Functions | None = None
) -> Callable[..., RenderResult]:
    """Compile ``source`` into a render function that takes variables as keyword arguments.

    ``filters`` adds pure functions for ``value | name``. Undefined variables render as empty.
    """
    functions = _FUNCTIONS | {
        f"|{name}": filter_fn for name, filter_fn in (filters or {}).items()
    }
    try:
        render_body = _compile_block(
            fold_constants(parse_template(source), functions), functions
        )
    except RecursionError:
        raise TemplateError("the template is nested too deeply") from None

    def render(**variables: object) -> RenderResult:
        buffer = _OutputBuffer()
        budget = _Budget(BASE_BUDGET + BUDGET_PER_CHARACTER * _estimate_size(variables))
        render_body(variables | {_BUDGET: budget}, buffer)
        is_later_chunk = any(
            isinstance(v, ListSlice) and v.start for v in variables.values()
        )
        if is_later_chunk and not buffer.has_excerpt:
            return RenderResult("", [])
        return RenderResult("".join(buffer.pieces), buffer.spans)

    return render


def supports_chunked_rendering(source: str, name: str) -> bool:
    """Return whether the list ``name`` can be passed as a ``ListSlice``, regardless of its contents.

    The template may only take the list's length and loop over it at most once, at the top level.
    """
    statements = parse_template(source)
    list_node = Name(name)
    nodes = list(iter_nodes(statements))
    n_loops = sum(
        isinstance(node, For) and node.items == list_node for node in statements
    )
    n_length_filters = nodes.count(Apply("|length", (list_node,)))
    return n_loops <= 1 and nodes.count(list_node) == n_loops + n_length_filters


def fold_constants(statements: tuple, functions: Functions = _FUNCTIONS) -> tuple:
    """Evaluate constant expressions, eliminate dead branches and merge adjacent literal output."""
    folded = []
    for statement in statements:
        for simplified in _fold_statement(statement, functions):
            match folded[-1:], simplified:
                case _, Output(Constant("" | None)):
                    pass
                case [Output(Constant(previous))], Output(Constant(current)):
                    folded[-1] = Output(
                        Constant(_as_text(previous) + _as_text(current))
                    )
                case _:
                    folded.append(simplified)
    return tuple(folded)


def _fold_statement(statement: object, functions: Functions) -> tuple:
    match statement:
        case Output(value):
            return (Output(_fold_expression(value, functions)),)
        case Assign(name, value):
            return (Assign(name, _fold_expression(value, functions)),)
        case For(name, items, body):
            return (
                For(
                    name,
                    _fold_expression(items, functions),
                    fold_constants(body, functions),
                ),
            )
        case Generation(body):
            return (Generation(fold_constants(body, functions)),)
        case If(test, then, otherwise):
            then = fold_constants(then, functions)
            otherwise = fold_constants(otherwise, functions)
            if isinstance(test := _fold_expression(test, functions), Constant):
                return then if test.value else otherwise
            return (If(test, then, otherwise),)


def _fold_expression(value: object, functions: Functions) -> object:
    match value:
        case Apply(name, _) if name not in functions:
            raise TemplateError(f"unknown filter or test {name[1:]!r}")
        case Apply(name, operands):
            operands = tuple(
                _fold_expression(operand, functions) for operand in operands
            )
            if all(isinstance(operand, Constant) for operand in operands):
                values = [operand.value for operand in operands]
                if _estimate_cost(name, values) <= MAX_FOLDED_COST:
                    return Constant(_apply_function(name, functions[name], values))
            return Apply(name, operands)
        case ConditionalExpression(test, then, otherwise):
            test, then, otherwise = (
                _fold_expression(expr, functions) for expr in (test, then, otherwise)
            )
            if isinstance(test, Constant):
                return (then if test.value else otherwise) or test
            return ConditionalExpression(test, then, otherwise)
    return value


@dataclass
class _OutputBuffer:
    """Accumulates rendered output. Once ``is_closed``, writes belong to a later chunk and are ignored."""

    pieces: list[str] = field(default_factory=list)
    spans: list[tuple[int, int]] = field(default_factory=list)
    length: int = 0
    in_generation: bool = False
    has_excerpt: bool = False
    is_closed: bool = False

    def write(self, text: str) -> None:
        if not self.is_closed:
            self.pieces.append(text)
            self.length += len(text)

    def walk(self, items: Sequence | ListSlice):
        """Enumerate loop items, discarding any surrounding output that belongs to another chunk."""
        if not isinstance(items, ListSlice):
            yield from enumerate(items)
            return
        if self.has_excerpt or self.in_generation:
            raise TemplateError(
                "a list in parts allows one loop, outside any generation block"
            )
        self.has_excerpt = True
        if items.start:
            self.pieces, self.spans, self.length = [], [], 0
        yield from enumerate(items.items, items.start)
        self.is_closed = items.start + len(items.items) < items.total


def _apply_function(name: str, function: Callable, operands: list) -> object:
    try:
        return function(*operands)
    except (TypeError, ZeroDivisionError) as error:
        raise TemplateError(f"{name} cannot be applied: {error}") from error


def _compile_expression(
    value: object, functions: Functions
) -> Callable[[dict], object]:
    match value:
        case Constant(constant):
            return lambda scope: constant
        case Name(name):
            return lambda scope: scope.get(name)
        case Apply(name, operands):
            function = functions[name]
            operand_fns = [_compile_expression(expr, functions) for expr in operands]

            def evaluate_call(scope: dict) -> object:
                values = [operand_fn(scope) for operand_fn in operand_fns]
                scope[_BUDGET].spend(_estimate_cost(name, values))
                return _apply_function(name, function, values)

            return evaluate_call
        case ConditionalExpression(test, then, otherwise):
            test = _compile_expression(test, functions)
            then, otherwise = (
                expr and _compile_expression(expr, functions)
                for expr in (then, otherwise)
            )

            def evaluate_conditional(scope: dict) -> object:
                branch = then if (test_result := test(scope)) else otherwise
                return branch(scope) if branch else test_result

            return evaluate_conditional


def _compile_block(
    statements: tuple, functions: Functions
) -> Callable[[dict, _OutputBuffer], None]:
    statement_fns = [
        _compile_statement(statement, functions) for statement in statements
    ]

    def render_block(scope: dict, buffer: _OutputBuffer) -> None:
        for statement_fn in statement_fns:
            statement_fn(scope, buffer)

    return render_block


def _compile_statement(
    statement: object, functions: Functions
) -> Callable[[dict, _OutputBuffer], None]:
    match statement:
        case Output(value):
            return _compile_output(_compile_expression(value, functions))
        case Assign(name, value):
            value = _compile_expression(value, functions)
            return lambda scope, buffer: scope.update({name: value(scope)})
        case If(test, then, otherwise):
            test = _compile_expression(test, functions)
            then = _compile_block(then, functions)
            otherwise = _compile_block(otherwise, functions)
            return lambda scope, buffer: (then if test(scope) else otherwise)(
                scope, buffer
            )
        case For(name, items, body):
            return _compile_loop(
                name,
                _compile_expression(items, functions),
                _compile_block(body, functions),
            )
        case Generation(body):
            return _compile_generation(_compile_block(body, functions))


def _compile_output(value: Callable) -> Callable[[dict, _OutputBuffer], None]:
    def render_output(scope: dict, buffer: _OutputBuffer) -> None:
        result = value(scope)
        scope[_BUDGET].spend(_estimate_size(result))
        buffer.write(_as_text(result))

    return render_output


def _compile_loop(
    name: str, items_fn: Callable, body_fn: Callable
) -> Callable[[dict, _OutputBuffer], None]:
    def render_loop(scope: dict, buffer: _OutputBuffer) -> None:
        items = items_fn(scope) or []
        if not isinstance(items, Sequence | dict | ListSlice):
            raise TemplateError(
                f"a loop cannot run over a value of type {type(items).__name__}"
            )
        for index, item in buffer.walk(items):
            scope[_BUDGET].spend(_LOOP_COST)
            loop_context = {
                "index0": index,
                "index": index + 1,
                "length": len(items),
                "first": index == 0,
                "last": index + 1 == len(items),
            }
            body_fn(scope | {name: item, "loop": loop_context}, buffer)

    return render_loop


def _compile_generation(body_fn: Callable) -> Callable[[dict, _OutputBuffer], None]:
    def render_generation(scope: dict, buffer: _OutputBuffer) -> None:
        start, is_nested, buffer.in_generation = (
            buffer.length,
            buffer.in_generation,
            True,
        )
        body_fn(scope, buffer)
        buffer.in_generation = is_nested
        if not is_nested and not buffer.is_closed:
            buffer.spans.append((start, buffer.length))

    return render_generation
