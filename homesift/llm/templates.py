"""A compiler for chat templates written in a small sandboxed language with Jinja-like syntax.

    {{ value }}                                 prints a value
    {% if a %} {% elif b %} {% else %} {% endif %}
    {% for message in messages %} {% endfor %}  required exactly once, at the top level
    {% generation %} {% endgeneration %}        includes its output in the loss mask
    {# a comment #}                             '-' inside any delimiter strips adjacent whitespace

Values are strings, integers, ``true``, ``false``, named constants, ``message.role``, ``message.text``
and ``loop.index0``, ``.index``, ``.first``, ``.last`` and ``.length``. The operators, from lowest to highest
precedence, are ``or``; ``and``; ``not``; ``== != < > in``; ``~ + -``; ``%``; and ``| filter``.

A template is parsed into a syntax tree, constant-folded wherever it does not depend on a message,
and compiled into nested closures. Templates cannot call, import or look up anything else, and every
name is validated at compile time.
"""

from __future__ import annotations

import ast
import operator
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field

Scope = Mapping[str, object]

FILTERS = {
    "trim": str.strip,
    "lower": str.lower,
    "upper": str.upper,
    "capitalize": str.capitalize,
    "length": len,
}

_TAG = re.compile(
    r"""(\{#.*?#\}|\{[{%](?:'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|[^'"])*?[}%]\})""",
    re.DOTALL,
)
_TOKEN = re.compile(
    r"""'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|[\w.]+|[=!]=|\S""", re.DOTALL
)
_LOOP_FIELDS = ("index0", "index", "first", "last", "length")
_PRECEDENCE_LEVELS = (
    ("or",),
    ("and",),
    ("not",),
    ("==", "!=", "<", ">", "in"),
    ("~", "+", "-"),
    ("%",),
)
_OPERATORS = {
    "or": lambda a, b: a or b,
    "and": lambda a, b: a and b,
    "==": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    ">": operator.gt,
    "in": lambda a, b: str(a) in str(b),
    "~": lambda a, b: f"{a}{b}",
    "+": operator.add,
    "-": operator.sub,
    "%": lambda a, b: operator.index(a) % b,
}


class TemplateError(ValueError):
    """Raised when a template is malformed or uses an unsupported name or construct."""


@dataclass(frozen=True)
class Constant:
    value: object


@dataclass(frozen=True)
class Name:
    name: str


@dataclass(frozen=True)
class Apply:
    function: Callable
    arguments: tuple[Expression, ...]


@dataclass(frozen=True)
class Print:
    value: Expression


@dataclass(frozen=True)
class If:
    condition: Expression
    then: Block
    otherwise: Block


@dataclass(frozen=True)
class Loop:
    variable: str
    body: Block


@dataclass(frozen=True)
class Generation:
    body: Block


Expression = Constant | Name | Apply
Statement = Print | If | Loop | Generation
Block = tuple[Statement, ...]


@dataclass
class RenderBuffer:
    """Rendered text ``pieces``, their total ``length`` in code points, and end-exclusive ``loss`` mask spans."""

    pieces: list[str] = field(default_factory=list)
    length: int = 0
    loss: list[tuple[int, int]] = field(default_factory=list)

    @property
    def text(self) -> str:
        return "".join(self.pieces)


RenderStep = Callable[[Scope, RenderBuffer], None]


class Template:
    """A compiled template. ``constants`` and ``filters`` extend the built-in names available to it."""

    def __init__(
        self,
        source: str,
        constants: Scope | None = None,
        filters: Mapping[str, Callable] | None = None,
    ):
        all_constants = {"true": True, "false": False, **(constants or {})}
        self.tree = fold_constants(
            _Parser(source, all_constants, {**FILTERS, **(filters or {})}).block()[0]
        )
        loop_indices = [
            index for index, node in enumerate(self.tree) if isinstance(node, Loop)
        ]
        if len(loop_indices) != 1:
            raise TemplateError("a template needs exactly one loop over messages")
        prefix, (loop, *suffix) = (
            self.tree[: loop_indices[0]],
            self.tree[loop_indices[0] :],
        )
        self._names = _loop_scope_names(loop.variable)
        self._opening, self._turn, self._closing = map(
            _compile, (prefix, loop.body, suffix)
        )

    def render(
        self,
        messages: Iterable[tuple[str, str]],
        start_turn: int = 0,
        total_turns: int | None = None,
    ) -> RenderBuffer:
        """Render (role, text) pairs. They may be a chunk, beginning at ``start_turn``, of a conversation
        with ``total_turns`` turns; concatenating the rendered chunks then gives the full conversation.
        """
        messages, out = list(messages), RenderBuffer()
        total_turns = len(messages) if total_turns is None else total_turns
        if start_turn == 0:
            self._opening({}, out)
        for index, (role, text) in enumerate(messages, start_turn):
            loop_values = (
                index,
                index + 1,
                index == 0,
                index + 1 == total_turns,
                total_turns,
            )
            self._turn(dict(zip(self._names, (role, text, *loop_values))), out)
        if start_turn + len(messages) == total_turns:
            self._closing({}, out)
        return out


def fold_constants(block: Block) -> Block:
    """Evaluate constant expressions, remove unreachable branches, and merge adjacent literals."""
    folded: list[Statement] = []
    for node in (part for statement in block for part in _fold_statement(statement)):
        match folded[-1:], node:
            case [Print(Constant(previous))], Print(Constant(value)):
                folded[-1] = Print(Constant(f"{previous}{value}"))
            case _ if node != Print(Constant("")):
                folded.append(node)
    return tuple(folded)


def _fold_statement(node: Statement) -> Block:
    match node:
        case Print(value):
            return (Print(_fold_expression(value)),)
        case If(condition, then, otherwise):
            condition = _fold_expression(condition)
            if isinstance(condition, Constant):
                return fold_constants(then if condition.value else otherwise)
            return (If(condition, fold_constants(then), fold_constants(otherwise)),)
        case Loop(variable, body):
            return (Loop(variable, fold_constants(body)),)
    return (Generation(fold_constants(node.body)),)


def _fold_expression(node: Expression) -> Expression:
    if not isinstance(node, Apply):
        return node
    arguments = tuple(map(_fold_expression, node.arguments))
    if not all(isinstance(argument, Constant) for argument in arguments):
        return Apply(node.function, arguments)
    try:
        return Constant(node.function(*(argument.value for argument in arguments)))
    except (TypeError, ArithmeticError) as error:
        raise TemplateError(f"a constant expression fails: {error}") from error


def _compile(block: Block) -> RenderStep:
    steps = [_compile_statement(node) for node in block]

    def render_block(scope: Scope, out: RenderBuffer) -> None:
        for step in steps:
            step(scope, out)

    return steps[0] if len(steps) == 1 else render_block


def _compile_statement(node: Statement) -> RenderStep:
    if isinstance(node, If):
        condition = _compile_expression(node.condition)
        then = _compile(node.then)
        otherwise = _compile(node.otherwise)
        return lambda scope, out: (then if condition(scope) else otherwise)(scope, out)
    if isinstance(node, Generation):
        body = _compile(node.body)

        def render_generation(scope: Scope, out: RenderBuffer) -> None:
            start = out.length
            body(scope, out)
            out.loss.append((start, out.length))

        return render_generation
    evaluate = _compile_expression(node.value)

    def render_value(scope: Scope, out: RenderBuffer) -> None:
        out.pieces.append(text := str(evaluate(scope)))
        out.length += len(text)

    return render_value


def _compile_expression(node: Expression) -> Callable[[Scope], object]:
    match node:
        case Constant(value):
            return lambda scope: value
        case Name(name):
            return operator.itemgetter(name)
    function = node.function
    arguments = [_compile_expression(argument) for argument in node.arguments]
    return lambda scope: function(*[argument(scope) for argument in arguments])


def _loop_scope_names(variable: str) -> tuple[str, ...]:
    return (
        f"{variable}.role",
        f"{variable}.text",
        *(f"loop.{name}" for name in _LOOP_FIELDS),
    )


def _scan(source: str) -> Iterator[tuple[str, list[str]]]:
    """Yield ('', [text]) for literal text and (opening delimiter, tokens) for tags."""
    parts = _TAG.split(source)
    for previous_tag, text, tag in zip(
        ["", *parts[1::2]], parts[::2], [*parts[1::2], ""]
    ):
        if re.search(r"\{[{%#]", text) or tag[:2] + tag[-2:] not in (
            "",
            "{{}}",
            "{%%}",
            "{##}",
        ):
            raise TemplateError(f"a tag is not closed in {text + tag!r}")
        text = text.lstrip() if previous_tag[-3:-2] == "-" else text
        yield "", [text.rstrip() if tag[2:3] == "-" else text]
        if tag[:2] in ("{{", "{%"):
            yield tag[:2], _TOKEN.findall(tag[2:-2].strip("-"))


class _Parser:
    """A recursive descent parser. ``parent_tags`` lists the blocks enclosing the one being parsed."""

    def __init__(self, source: str, constants: Scope, filters: Mapping[str, Callable]):
        self._parts = _scan(source)
        self._constants = constants
        self._filters = filters
        self._variables: tuple[str, ...] = ()

    def block(
        self, parent_tags: tuple[str, ...] = (), end_tags: tuple[str, ...] = ()
    ) -> tuple[Block, list[str]]:
        """Parse up to a tag whose keyword is in ``end_tags``, and return the statements and that tag's tokens."""
        nodes: list[Statement] = []
        for delimiter, tokens in self._parts:
            if delimiter != "{%":
                nodes.append(
                    Print(self._whole(tokens) if delimiter else Constant(tokens[0]))
                )
            elif (
                tokens[:1]
                and tokens[0] in end_tags
                and (tokens[0] == "elif" or len(tokens) == 1)
            ):
                return tuple(nodes), tokens
            else:
                nodes.append(self._statement(tokens, parent_tags))
        if end_tags:
            raise TemplateError(f"{end_tags[-1]} is missing")
        return tuple(nodes), []

    def _statement(self, tokens: list[str], parent_tags: tuple[str, ...]) -> Statement:
        match tokens:
            case ["if", *rest]:
                condition = self._whole(rest)
                then, (keyword, *rest) = self.block(
                    (*parent_tags, "if"), ("elif", "else", "endif")
                )
                if keyword == "elif":
                    return If(
                        condition, then, (self._statement(["if", *rest], parent_tags),)
                    )
                return If(
                    condition,
                    then,
                    (
                        self.block((*parent_tags, "if"), ("endif",))[0]
                        if keyword == "else"
                        else ()
                    ),
                )
            case ["for", variable, "in", "messages"] if (
                variable.isidentifier() and not parent_tags
            ):
                self._variables = _loop_scope_names(variable)
                loop = Loop(variable, self.block(("for",), ("endfor",))[0])
                self._variables = ()
                return loop
            case ["generation"] if "generation" not in parent_tags:
                return Generation(
                    self.block((*parent_tags, "generation"), ("endgeneration",))[0]
                )
        raise TemplateError(f"'{' '.join(tokens)}' is not allowed here")

    def _whole(self, tokens: list[str]) -> Expression:
        token_stack = ["", *reversed(tokens)]
        expression = self._expression(token_stack, 0)
        if token_stack[-1]:
            raise TemplateError(
                f"unexpected {token_stack[-1]!r} in '{' '.join(tokens)}'"
            )
        return expression

    def _expression(self, token_stack: list[str], level: int) -> Expression:
        if level == len(_PRECEDENCE_LEVELS):
            return self._filtered(token_stack)
        if _PRECEDENCE_LEVELS[level] == ("not",):
            if token_stack[-1] != "not":
                return self._expression(token_stack, level + 1)
            token_stack.pop()
            return Apply(operator.not_, (self._expression(token_stack, level),))
        left = self._expression(token_stack, level + 1)
        while token_stack[-1] in _PRECEDENCE_LEVELS[level]:
            left = Apply(
                _OPERATORS[token_stack.pop()],
                (left, self._expression(token_stack, level + 1)),
            )
        return left

    def _filtered(self, token_stack: list[str]) -> Expression:
        value = self._atom(token_stack)
        while token_stack[-1] == "|":
            token_stack.pop()
            if (name := token_stack.pop()) not in self._filters:
                raise TemplateError(f"unknown filter {name!r}")
            value = Apply(self._filters[name], (value,))
        return value

    def _atom(self, token_stack: list[str]) -> Expression:
        token = token_stack.pop()
        if token == "(":
            inner = self._expression(token_stack, 0)
            if token_stack.pop() != ")":
                raise TemplateError("a bracket is not closed")
            return inner
        if token.isascii() and token.isdigit():
            return Constant(int(token))
        if len(token) > 1 and token[0] in "'\"":
            return Constant(ast.literal_eval(token.replace("\n", "\\n")))
        if token in self._variables:
            return Name(token)
        if token in self._constants:
            return Constant(self._constants[token])
        raise TemplateError(
            f"unknown name {token!r}" if token else "a value is missing"
        )
