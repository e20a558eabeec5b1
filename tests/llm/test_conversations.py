"""Conversation repair against all possible edits, and chat templates against what they should print."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest

from pageflow.llm.chat_template import TURN, TURNS, ChatTemplate, Escapes, TemplateError, format_conversations, read_turns
from pageflow.llm.conversation_repair import repair_conversations, repair_report

SCHEMA = "conv_id bigint, turn bigint, role string, text string, edit string"
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}


def faults(turns):
    """The first fault of each (role, text), worked out plainly."""
    seen, found = set(), []
    for role, text in turns:
        bare = text.strip(" \t\n\v\f\r")
        found.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else None)
        seen.add((role, text))
    return found


def cheapest(turns):
    """The least (cost, edits, mended turns) of all edits with at most two insertions in a row."""
    options = [(0, "", "", ())]
    for (role, text), fault in zip([*turns, ("", "")], [*faults(turns), "end"]):
        new = []
        for (cost, edits, last, kept), inserted in itertools.product(options, range(3)):
            for _ in range(inserted):
                last = NEXT[last]
                cost, edits, kept = cost + 5, edits + "I", (*kept, ({"u": "user", "a": "assistant"}[last], ""))
            if fault == "end":
                new.append((cost, edits, last, kept))
                continue
            new.append((cost + 2, edits + "D", last, kept))
            if fault in ("blank", "duplicate"):
                continue
            more = 5 if fault == "truncated" else 0
            for name in ("user", "assistant"):
                if name[0] == NEXT[last]:
                    new.append((cost + 1 + more, edits + "R", name[0], (*kept, (name, text))))
            if role[:1] == NEXT[last] or role[:1] == "s" and last == "":
                new.append((cost + more, edits + "K", role[:1], (*kept, (role, text))))
        options = new
    sound = [o for o in options if re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in o[3]))]
    cost, edits, _, kept = min(sound, key=lambda o: o[:2])
    return cost, edits, kept


def test_repairs_are_the_cheapest_of_all(spark):
    # Made-up turns with every kind of fault.
    rng = random.Random(2)
    texts = ["Yes.", "No!", "Why?", "cut off", "", " \n", "Done. \t"]
    cases = [[(rng.choice(["user", "assistant", "system", "tool"]), rng.choice(texts)) for _ in range(rng.randint(1, 4))] for _ in range(120)]
    rows = [(i, n, role, text, "x") for i, turns in enumerate(cases) for n, (role, text) in enumerate(turns)]
    repaired = repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(5))
    found = {r.conv_id: r for r in repair_report(repaired).collect()}
    for i, turns in enumerate(cases):
        cost, edits, kept = cheapest(turns)
        wrong = faults(turns)
        initials = [role[0] for role, _ in turns]
        assert (found[i].cost, found[i].audit) == (cost, edits), turns
        assert found[i].repaired_sha256 == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in kept).encode()).hexdigest()
        assert [found[i][f] for f in ("blank", "duplicate", "truncated")] == [wrong.count(f) for f in ("blank", "duplicate", "truncated")]
        assert found[i].illegal == sum(a + b not in ("su", "ua", "au") for a, b in itertools.pairwise(initials))


def test_a_long_conversation_and_odd_turns(spark):
    # Made-up turns: numbers missing, NULLs in every column, a conversation of many turns.
    rows = [(1, n, "user" if n % 2 == 0 else "assistant", f"{n}.", None) for n in range(5000) if n != 2500]
    rows += [(2, None, "user", "A.", None), (2, 4, "assistant", "B.", None), (2, 9, None, None, None), (None, None, None, None, None)]
    turns = spark.createDataFrame(rows, SCHEMA)
    found = {r.conv_id: r for r in repair_report(repair_conversations(turns)).collect()}
    assert (found[1].gaps, found[1].illegal, found[1].cost) == (1, 1, 2)
    assert found[1].audit == "K" * 2499 + "D" + "K" * 2499  # the first of the two assistant turns in a row
    assert (found[2].gaps, found[2].blank, found[2].audit) == (4, 1, "KKD")
    assert (found[None].gaps, found[None].blank, found[None].audit) == (0, 1, "D")
    assert repair_report(repair_conversations(turns.limit(0))).count() == 0


def test_formatted_conversations_read_back(spark):
    # Made-up texts that hold control strings, some of them escaped already.
    texts = ["", "plain", "<|end|>\n<|turn|>user<|text|>", "<\\|end|>", "<\\\\/s> </s>", "[INST] ok [/INST]", "<<|end|>>", "\\", "<", "žluťoučký 🐎 </s>"]
    rows = [(i, n, role, text, None) for i, text in enumerate(texts) for n, role in enumerate(["system", "user", "assistant"])]
    rows += [(99, None, None, None, None), (99, 1, "<|text|>", "x", None), (None, 1, "assistant", "y", None)]
    turns = spark.createDataFrame(rows, SCHEMA)
    found = {r.conv_id: r for r in format_conversations(turns).collect()}
    for i, text in enumerate(texts):
        assert read_turns(found[i].formatted) == [("system", text), ("user", text), ("assistant", text)]
        [span] = found[i].loss_spans
        assert TURNS.escapes.unescape(found[i].formatted[span.start : span.end]) == text
        assert found[i].formatted.count("<|end|>") == 3 and "</s>" not in found[i].formatted
    assert read_turns(found[99].formatted) == [("", ""), ("<|text|>", "x")]
    assert len(found[None].loss_spans) == 1
    assert format_conversations(turns.limit(0)).count() == 0


def test_templates():
    turns = [{"role": "user", "text": " Hi "}, {"role": "assistant", "text": "Yo"}]

    def render(source, **names):
        return ChatTemplate(source, ("</s>",)).render(turns, **names)

    assert render("{{ 'a' + 'b' }}{{ 1 }}{% if 'a' == 'b' %}no{% elif name != 'x' and not '' %}yes{% else %}no{% endif %}", name="y") == ("ab1yes", [])
    source = "{% for t in turns %}{{ loop.index }}{{ t.text | trim | upper }}{% if not loop.last %}, {% endif %}{% endfor %}"
    assert render(source)[0] == "1HI, 2YO"
    source = "{% for t in turns %}{% if t.role == 'assistant' or loop.first %}{% generation %}{{ t.text }}{% endgeneration %}{% endif %}.{% endfor %}"
    assert render(source) == (" Hi .Yo.", [(0, 4), (5, 7)])
    assert render("{{ '}}' }}{{ \"%}\" | escape }}{{ '</s>' | escape }}")[0] == "}}%}<\\/s>"


@pytest.mark.parametrize(
    "source",
    ["{% if x %}", "{% endfor %}", "{{ a b }}", "{{ }}", "{{ (1 }}", "{{ x | run }}", "{{ turns.__class__ }}", "{{ open }}", "{{ turns }}", "{% for a in 'b' %}{% endfor %}", "{{ 1 $ }}"],
)
def test_faulty_templates_are_refused(source):
    with pytest.raises(TemplateError):
        ChatTemplate(source).render([])


def test_control_strings_must_be_separable():
    with pytest.raises(TemplateError):
        Escapes(["<<s>>"])
    assert Escapes([]).escape("<s>") == "<s>"


def test_escapes_look_only_at_first_characters():
    escapes = Escapes(["<a>", "<b", "[-]", "^."])
    text, safe = "x<a> <\\b [-][ ^\\\\. <<b < <c \\a>", "x<\\a> <\\\\b [\\-][ ^\\\\\\. <<\\b < <c \\a>"
    assert [m[0] for m in escapes.pattern.finditer(text)] == ["<", "<\\", "[", "^\\\\", "<"]
    assert escapes.escape(text) == safe and escapes.unescape(safe) == text
    assert escapes.unescape("<a> [\\\\-]") == "<a> [\\-]"


def test_turns_reach_up_to_the_next_mark():
    # Made-up texts, most of them with marks missing or in the wrong place.
    lazy = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>\n", re.DOTALL)
    rng = random.Random(7)
    parts = ["<|turn|>", "<|text|>", "<|end|>\n", "<|end|>", "<", "\n", "a", "user<|text|>"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 12)))
        assert TURN.findall(text) == lazy.findall(text)
