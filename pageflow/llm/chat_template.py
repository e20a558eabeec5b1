"""Chat templates: a small, sandboxed template language compiled to Python closures.

``{{ value }}`` prints a value, ``{% for x in list %}``, ``{% if %}``, ``{% elif %}``,
``{% else %}`` and their ends do as they say, and ``{% generation %}`` marks what a
model is to learn to write. Expressions have strings, whole numbers, names, fields
(``turn.role``), ``+``, ``==``, ``!=``, ``not``, ``and``, ``or`` and filters
(``turn.text | escape``). Inside a loop, ``loop.first``, ``loop.last`` and ``loop.index``
tell where it is. Names reach only the values given, and fields only dictionary keys, so
a template can't touch anything else.

A template is parsed to a syntax tree, constants in it are folded, and each node
becomes a closure.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property, partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pageflow.llm.conversations import in_order


class TemplateError(ValueError):
    """A template that can't be compiled, or a value that it can't print."""


# The syntax tree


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
    """A function of ``functions`` on one or two expressions."""

    function: str
    arguments: tuple


@dataclass(frozen=True)
class Print:
    value: Any


@dataclass(frozen=True)
class If:
    test: Any
    then: tuple
    otherwise: tuple = ()


@dataclass(frozen=True)
class For:
    name: str
    items: Any
    body: tuple


@dataclass(frozen=True)
class Generation:
    body: tuple


TAG = re.compile(r"""\{\{((?:'[^']*'|"[^"]*"|[^'"])*?)\}\}|\{%((?:'[^']*'|"[^"]*"|[^'"])*?)%\}""")
TOKEN = re.compile(r"""\s*(?:('[^']*'|"[^"]*")|(\d+)|([A-Za-z_]\w*)|(==|!=|[.+|()]))""")

OPERATORS: dict[str, Callable] = {
    "+": lambda a, b: a + b,
    "==": lambda a, b: a == b,
    "!=": lambda a, b: a != b,
    "not": lambda a: not a,
}
#: Binary operators from the loosest to the tightest.
LEVELS = (("or",), ("and",), ("==", "!="), ("+",))


class _Expression:
    """Parses one expression by recursive descent."""

    def __init__(self, source: str):
        self.source, self.tokens, at = source, [], 0
        source = source.rstrip()
        while at < len(source):
            found = TOKEN.match(source, at)
            if not found:
                raise TemplateError(f"can't read {source[at:]!r}")
            self.tokens.append((found.lastindex, found[found.lastindex]))
            at = found.end()
        self.tokens.append((0, ""))

    def take(self, *wanted: str) -> str | None:
        kind, text = self.tokens[0]
        if kind in (3, 4) and text in wanted:
            return self.tokens.pop(0)[1]
        return None

    def name(self) -> str:
        kind, text = self.tokens.pop(0)
        if kind != 3:
            raise TemplateError(f"a name is missing in {self.source!r}")
        return text

    def whole(self) -> Any:
        tree = self.binary(0)
        if self.tokens[0][0]:
            raise TemplateError(f"unexpected {self.tokens[0][1]!r} in {self.source!r}")
        return tree

    def binary(self, level: int) -> Any:
        if level == len(LEVELS):
            return self.unary()
        if level == 2 and self.take("not"):
            return Apply("not", (self.binary(level),))
        tree = self.binary(level + 1)
        while operator := self.take(*LEVELS[level]):
            tree = Apply(operator, (tree, self.binary(level + 1)))
        return tree

    def unary(self) -> Any:
        kind, text = self.tokens.pop(0)
        if kind == 1:
            tree: Any = Const(text[1:-1])
        elif kind == 2:
            tree = Const(int(text))
        elif kind == 3:
            tree = Name(text)
        elif text == "(":
            tree = self.binary(0)
            if not self.take(")"):
                raise TemplateError(f"a bracket is open in {self.source!r}")
        else:
            raise TemplateError(f"a value is missing in {self.source!r}")
        while mark := self.take(".", "|"):
            tree = Field(tree, self.name()) if mark == "." else Apply(f"|{self.name()}", (tree,))
        return tree


class _Parser:
    """Parses a template into nodes."""

    def __init__(self, source: str):
        self.tags: list[tuple[str, str]] = []
        at = 0
        for tag in TAG.finditer(source):
            self.tags.append(("text", source[at : tag.start()]))
            self.tags.append(("print", tag[1]) if tag[1] is not None else ("do", tag[2].strip()))
            at = tag.end()
        self.tags.append(("text", source[at:]))

    def body(self, *ends: str) -> tuple[tuple, str]:
        """The nodes up to one of the tags ``ends``, and that tag."""
        nodes: list[Any] = []
        while self.tags:
            kind, text = self.tags.pop(0)
            word, _, rest = text.partition(" ")
            if kind == "text":
                nodes.append(Print(Const(text)))
            elif kind == "print":
                nodes.append(Print(_Expression(text).whole()))
            elif word in ends:
                return tuple(nodes), text
            elif word == "if":
                nodes.append(self.branch(rest))
            elif word == "for":
                name, _, items = rest.partition(" in ")
                nodes.append(For(_Expression(name).name(), _Expression(items).whole(), self.body("endfor")[0]))
            elif text == "generation":
                nodes.append(Generation(self.body("endgeneration")[0]))
            else:
                raise TemplateError(f"unexpected tag {text!r}")
        if ends:
            raise TemplateError(f"{ends[-1]!r} is missing")
        return tuple(nodes), ""

    def branch(self, test: str) -> If:
        then, end = self.body("elif", "else", "endif")
        otherwise: tuple = ()
        if end.startswith("elif"):
            otherwise = (self.branch(end.removeprefix("elif")),)
        elif end == "else":
            otherwise = self.body("endif")[0]
        return If(_Expression(test).whole(), then, otherwise)


# Folding


def _folded(node: Any, functions: dict[str, Callable]) -> Any:
    """An expression with its constant parts worked out."""
    if isinstance(node, Field):
        return replace(node, of=_folded(node.of, functions))
    if not isinstance(node, Apply):
        return node
    node = replace(node, arguments=tuple(_folded(a, functions) for a in node.arguments))
    first = node.arguments[0]
    if node.function in ("and", "or"):
        if not isinstance(first, Const):
            return node
        return node.arguments[1] if bool(first.value) == (node.function == "and") else first
    if node.function not in functions:
        raise TemplateError(f"unknown filter {node.function[1:]!r}")
    if all(isinstance(a, Const) for a in node.arguments):
        return Const(functions[node.function](*[a.value for a in node.arguments]))
    return node


def fold(nodes: tuple, functions: dict[str, Callable]) -> tuple:
    """``nodes`` without branches that are never taken, and with neighbouring constant texts as one."""
    done: list[Any] = []
    for node in nodes:
        if isinstance(node, If):
            node = If(_folded(node.test, functions), fold(node.then, functions), fold(node.otherwise, functions))
            new = (node.then if node.test.value else node.otherwise) if isinstance(node.test, Const) else (node,)
        elif isinstance(node, For):
            new = (For(node.name, _folded(node.items, functions), fold(node.body, functions)),)
        elif isinstance(node, Generation):
            new = (Generation(fold(node.body, functions)),)
        else:
            new = (Print(_folded(node.value, functions)),)
        for part in new:
            if isinstance(part, Print) and isinstance(part.value, Const):
                text = _text(part.value.value)
                if done and isinstance(done[-1], Print) and isinstance(done[-1].value, Const):
                    text = done.pop().value.value + text
                part = Print(Const(text))
                if not text:
                    continue
            done.append(part)
    return tuple(done)


def _text(value: Any) -> str:
    if isinstance(value, (str, int)):
        return str(value)
    raise TemplateError(f"can't print a {type(value).__name__}")


# Closures


@dataclass
class Output:
    """The text written so far, and the spans of it that stand in generation blocks, in code points."""

    parts: list[str] = field(default_factory=list)
    size: int = 0
    spans: list[tuple[int, int]] = field(default_factory=list)

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.size += len(text)


def _field(value: Any, name: str) -> Any:
    if isinstance(value, dict) and name in value:
        return value[name]
    raise TemplateError(f"no field {name!r}")


def _value(node: Any, functions: dict[str, Callable]) -> Callable[[dict], Any]:
    """The closure that works out an expression from the names in scope."""
    if isinstance(node, Const):
        return lambda scope: node.value
    if isinstance(node, Name):
        return lambda scope: _field(scope, node.name)
    if isinstance(node, Field):
        of = _value(node.of, functions)
        return lambda scope: _field(of(scope), node.name)
    first, *more = (_value(a, functions) for a in node.arguments)
    if node.function == "and":
        return lambda scope: first(scope) and more[0](scope)
    if node.function == "or":
        return lambda scope: first(scope) or more[0](scope)
    function = functions[node.function]
    return (lambda scope: function(first(scope), more[0](scope))) if more else (lambda scope: function(first(scope)))


Writer = Callable[[dict, Output], None]


def _writer(nodes: tuple, functions: dict[str, Callable]) -> Writer:
    """The closure that writes ``nodes``."""
    writers = [_node_writer(node, functions) for node in nodes]

    def write(scope: dict, out: Output) -> None:
        for writer in writers:
            writer(scope, out)

    return writers[0] if len(writers) == 1 else write


def _node_writer(node: Any, functions: dict[str, Callable]) -> Writer:
    if isinstance(node, Print):
        value = _value(node.value, functions)
        return lambda scope, out: out.write(_text(value(scope)))
    if isinstance(node, If):
        test, then, otherwise = _value(node.test, functions), _writer(node.then, functions), _writer(node.otherwise, functions)
        return lambda scope, out: (then if test(scope) else otherwise)(scope, out)
    body = _writer(node.body, functions)
    if isinstance(node, Generation):

        def generate(scope: dict, out: Output) -> None:
            start = out.size
            body(scope, out)
            out.spans.append((start, out.size))

        return generate
    items = _value(node.items, functions)

    def repeat(scope: dict, out: Output) -> None:
        values = items(scope)
        if not isinstance(values, list):
            raise TemplateError(f"can't loop over a {type(values).__name__}")
        for i, value in enumerate(values):
            place = {"index": i + 1, "first": i == 0, "last": i == len(values) - 1}
            body({**scope, node.name: value, "loop": place}, out)

    return repeat


# Control strings


class Escapes:
    """Makes control strings harmless inside texts, and back: ``</s>`` becomes ``<\\/s>``.

    A backslash goes in after the first character, one more where some stand already, so
    every text comes back as it was. No control string may hold a backslash, nor its own
    or another's first character again.
    """

    def __init__(self, controls: Sequence[str]):
        heads = {c[:1] for c in controls}
        if any(len(c) < 2 or "\\" in c or heads & set(c[1:]) for c in controls):
            raise TemplateError("control strings can't be told apart from texts")
        # Each alternative starts with a plain character, so the search skips all text without one.
        tails = {head: "|".join(re.escape(c[1:]) for c in controls if c[0] == head) for head in sorted(heads)}
        either = "|".join(rf"{re.escape(head)}\\*(?={tail})" for head, tail in tails.items())
        self.pattern = re.compile(either) if controls else None

    def escape(self, text: str) -> str:
        return self.pattern.sub(lambda m: m[0] + "\\", text) if self.pattern else text

    def unescape(self, text: str) -> str:
        return self.pattern.sub(lambda m: m[0][0] + m[0][2:], text) if self.pattern else text


@dataclass(frozen=True)
class ChatTemplate:
    """A template for lists of turns, and the control strings it escapes in texts."""

    source: str
    controls: tuple[str, ...] = ()

    @cached_property
    def escapes(self) -> Escapes:
        return Escapes(self.controls)

    @cached_property
    def writer(self) -> Writer:
        functions = OPERATORS | {"|escape": self.escapes.escape, "|trim": str.strip, "|lower": str.lower, "|upper": str.upper}
        return _writer(fold(_Parser(self.source).body()[0], functions), functions)

    def render(self, turns: list[dict], **names: Any) -> tuple[str, list[tuple[int, int]]]:
        """The formatted conversation and the spans of it that a model learns to write."""
        out = Output()
        self.writer({**names, "turns": turns}, out)
        return "".join(out.parts), out.spans


#: Marks turns, and escapes its own marks and those of other common templates. Assistant texts are learnt.
TURNS = ChatTemplate(
    "{% for turn in turns %}<|turn|>{{ turn.role | escape }}<|text|>"
    "{% if turn.role == 'assistant' %}{% generation %}{{ turn.text | escape }}{% endgeneration %}"
    "{% else %}{{ turn.text | escape }}{% endif %}<|end|>\n{% endfor %}",
    ("<|turn|>", "<|text|>", "<|end|>", "<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]"),
)

FORMATTED = "conv_id {}, formatted string, loss_spans array<struct<start: bigint, end: bigint>>"


def _formatted(template: ChatTemplate, rows: Iterator[tuple]) -> Iterator[tuple]:
    turns: list[dict] = []
    conversation = None
    for conv_id, _, role, text in rows:
        if turns and conv_id != conversation:
            yield conversation, *template.render(turns)
            turns = []
        conversation = conv_id
        turns.append({"role": role, "text": text})
    if turns:
        yield conversation, *template.render(turns)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = TURNS,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Each conversation as one text with the spans to learn: (conv_id, formatted, loss_spans).

    Spans are in code points, their end excluded. Turns are taken by number, NULL first, and
    equal numbers by role and text; a NULL role or text is empty, and rows with a NULL id form
    a conversation of their own. Other columns are left out. A formatted conversation is one
    value, so it has to fit in memory.
    """
    template.writer  # a faulty template fails here, not in a task
    plain = ChatTemplate(template.source, template.controls)
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    rows = turns.select(F.col(id_col).alias("conv_id"), F.col(turn_col).alias("turn"), role.alias("role"), text.alias("text"))
    schema = FORMATTED.format(turns.schema[id_col].dataType.simpleString())
    return in_order(rows, ["turn", "role", "text"], partial(_formatted, plain), schema)


#: Role and text of a turn. Each reaches up to the next mark, and the search only stops at a ``<`` to look for it.
TURN = re.compile(r"<\|turn\|>((?:[^<]++|<(?!\|text\|>))*+)<\|text\|>((?:[^<]++|<(?!\|end\|>\n))*+)<\|end\|>\n")


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) of each turn in a conversation that was formatted with :data:`TURNS`."""
    return [(TURNS.escapes.unescape(role), TURNS.escapes.unescape(text)) for role, text in TURN.findall(formatted)]
