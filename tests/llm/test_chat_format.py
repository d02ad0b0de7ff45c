import hashlib
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from ownerlens.llm import chat_format
from ownerlens.llm.chat_format import CONTROL, escape, format_conversations, read_back, unescape
from ownerlens.llm.chat_template import TemplateError, compile_template


def rendered(template, messages, **filters):
    return "".join(t for t, _ in compile_template(template, filters)(messages))


# Made-up chat turns.
TALK = [{"role": "system", "text": "Be brief."}, {"role": "user", "text": "Hi"}, {"role": "assistant", "text": " Hello "}]


def test_template_language():
    assert rendered("{% for m in messages %}{{ loop.index }}{{ m['role'] }}{{ ',' if not loop.last else '.' }}"
                    "{% endfor %}", TALK) == "1system,2user,3assistant."
    assert rendered("{% set who = 'x' + 'y' %}{% for m in messages %}{% if m.role == 'user' %}{% set who = m.text %}"
                    "{% elif m.role in ('assistant', 'tool') %}{{ who }}>{{ m.text | trim }}{% else %}-{% endif %}"
                    "{% endfor %}", TALK) == "-Hi>Hello"
    assert rendered("a {{- ' b' -}}  c{{ nothing }}{% if false_ or 'd' %}d{% endif %}", []) == "a bcd"
    assert rendered("{% for m in messages %}{{ loop.previtem.role if loop.previtem else 'none' }} {% endfor %}",
                    TALK) == "none system user "


def test_constants_are_folded():
    calls = []
    render = compile_template("{{ 'a' + 'b' | seen }}{% if 1 == 2 %}{{ x | seen }}{% endif %}",
                              {"seen": lambda s: calls.append(s) or s})
    assert calls == ["ab"]
    assert list(render([])) == [("ab", False)] and calls == ["ab"]


@pytest.mark.parametrize("template", [
    "{{ open('x') }}", "{{ messages.__class__() }}", "{{ [x for x in y] }}", "{{ x | unknown }}", "{{ 1 + }}",
    "{% if x %}", "{% for m in others %}{% endfor %}", "{% include 'x' %}",
    "{% for m in messages %}{% endfor %}{% for m in messages %}{% endfor %}"])
def test_refused_templates(template):
    with pytest.raises(TemplateError):
        compile_template(template)


def test_fields_of_objects_are_closed():
    with pytest.raises(TemplateError):
        rendered("{% for m in messages %}{{ m.text.__class__ }}{% endfor %}", TALK)


@given(st.lists(st.sampled_from([*CONTROL, "\\", "<", "/", "s>", "[", "INST]", "a", "é", "\n"])).map("".join))
def test_escaping(text):
    coded = escape(text)
    assert unescape(coded) == text and not any(c in coded for c in CONTROL)


def plain_digests(rows):
    talks = defaultdict(list)
    for conv, turn, role, text in rows:
        talks[conv].append((turn is None, turn or 0, role is not None, role or "", text is not None, text or ""))
    out = set()
    for conv, turns in talks.items():
        said = [(t[3], t[5]) for t in sorted(turns)]
        loss = "".join(t for r, t in said if r == "assistant")
        out.add((conv, len(said), hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in said).encode()).hexdigest(),
                 len(loss), hashlib.sha256(loss.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("block", [1, 1 << 18])
def test_conversations_are_read_back(spark, odd, monkeypatch, block):
    monkeypatch.setattr(chat_format, "BLOCK_CHARS", block)
    table = pq.read_table(f"{odd}/conversations.parquet").to_pydict()
    rows = list(zip(*(table[c] for c in ("conv_id", "turn", "role", "text"))))
    # Made-up turns that hold control strings, and odd roles.
    rows += [(-1, i, r, "</s>[INST] ok [/INST]") for i, r in enumerate(["user", "assistant"])]
    rows += [(-2, 0, "[INST]\n<s>", "\\</s>\\\\<"), (-2, 0, "assistant", None), (-2, None, "assistant", "é" * 300_000),
             (None, 1, None, "x"), (-3, 1, "user", ""), (-3, 1, "user", "")]
    table = spark.createDataFrame([(*r, "extra") for r in rows], "conv_id long, turn long, role string, text string, block string")
    formatted = format_conversations(table)
    got = read_back(formatted).collect()
    assert {tuple(r)[:5] for r in got} == plain_digests(rows) and len(got) == len({r[0] for r in rows})
    assert sum(r.formatted_chars for r in got) == sum(len(r.text) for r in formatted.collect())


def test_no_conversations(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert read_back(format_conversations(empty)).collect() == []
