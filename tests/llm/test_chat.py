"""Tests for chat templates and conversation formatting. All chat turns are synthetic test data."""

from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from homesift.llm import jobs
from homesift.llm.chat import (
    CONTROL_STRINGS,
    Escaper,
    build_chat_template,
    format_conversations,
    parse_formatted_conversations,
)
from homesift.llm.templates import Constant, Loop, Name, Print, Template, TemplateError
from homesift.sources.dataset import Dataset
from tests.llm.texts import COLLIDING_COLUMN_NAMES, VERY_LONG_TEXT

CONVERSATION = [("system", " Be brief. "), ("user", "Hi"), ("assistant", "Ahoj 😀")]
_ADVERSARIAL_TEXT = st.lists(
    st.sampled_from(
        [*CONTROL_STRINGS, "<", "</tu", "&", "#", "&#60;", ";", "\\", "\n", "a"]
    )
).map("".join)


def conversations(spark, rows):
    turns_df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    return turns_df.select(
        "*",
        *[
            F.lit(name).alias(name)
            for name in (*COLLIDING_COLUMN_NAMES, "part", "index", "copy")
        ],
    )


def wrap_in_message_loop(body):
    return "{% for m in messages %}" + body + "{% endfor %}"


def test_renders_branches_filters_loop_variables_and_loss_mask():
    source = """{{ bos }}{# a comment's end #}
        {%- for m in messages -%}
            {%- if m.role == 'system' and loop.first %}[{{ m.text | trim | upper }}]
            {%- elif not 'sist' in m.role -%}
                {{ loop.index % 2 ~ '/' ~ (loop.length - 1) }} {{ m.role | capitalize + ': }}' }}
            {%- else %}{% generation %}{{ m.text }}\n{% endgeneration %}{% endif -%}
        {%- endfor %}."""
    rendered = Template(source, {"bos": "<s>"}).render(CONVERSATION)
    assert rendered.text == "<s>[BE BRIEF.]0/2 User: }}Ahoj 😀\n."
    assert [rendered.text[start:end] for start, end in rendered.loss] == ["Ahoj 😀\n"]


def test_folds_constants_and_eliminates_dead_branches():
    source = "a{{ 1 + 2 }}{{ name | upper }}" + wrap_in_message_loop(
        "{% if name == 'x' %}<{% else %}{{ m.role }}{% endif %}:{{ m.text }}"
    )
    body = (Print(Constant("<:")), Print(Name("m.text")))
    assert Template(source, {"name": "x"}).tree == (
        Print(Constant("a3X")),
        Loop("m", body),
    )


@pytest.mark.parametrize(
    "source",
    [
        wrap_in_message_loop("{{ m.text.__class__ }}"),
        wrap_in_message_loop("{{ __import__('os') }}"),
        wrap_in_message_loop("{{ m.text | eval }}"),
        wrap_in_message_loop("{{ m.text * 9 }}"),
        wrap_in_message_loop("{{ '%9d' % 1 }}"),
        wrap_in_message_loop("{{ (m.text }}"),
        wrap_in_message_loop("{{ }}"),
        wrap_in_message_loop("{{ m.text "),
        wrap_in_message_loop("{% if true %}"),
        wrap_in_message_loop("{% include 'other' %}"),
        wrap_in_message_loop(wrap_in_message_loop("")),
        wrap_in_message_loop("") * 2,
        wrap_in_message_loop("") + "{{ m.text }}",
        "no loop",
    ],
)
def test_rejects_unsupported_syntax_at_compile_time(source):
    with pytest.raises(TemplateError):
        Template(source)


@settings(max_examples=500)
@given(
    _ADVERSARIAL_TEXT,
    _ADVERSARIAL_TEXT,
    st.sampled_from([CONTROL_STRINGS, ("###", "\n\n")]),
)
def test_escaping_removes_all_control_strings_and_round_trips(first, second, controls):
    escaper = Escaper(controls)
    escaped = escaper.escape(first) + escaper.escape(second)
    assert escaper.unescape(escaped) == first + second and not any(
        control in escaped for control in controls
    )


def test_sample_conversations_round_trip(spark, sample_dir):
    expected = defaultdict(list)
    for conv_id, _, role, text in sorted(
        Dataset(spark, sample_dir).read("conversations").collect()
    ):
        expected[conv_id].append((role, text))
    parsed = parse_formatted_conversations(
        jobs.formatted_conversations(spark, sample_dir)
    ).collect()
    assert {row.conv_id: row.turns for row in parsed} == expected
    assert all(
        row.loss_texts == [text for role, text in row.turns if role == "assistant"]
        for row in parsed
    )


def test_splits_oversized_conversation_into_parts_losslessly(spark, tiny_limits):
    turns = [(("assistant", "user")[n % 2], f"turn {n // 2 * 2}") for n in range(300)]
    rows = [(1, n // 2, *turn) for n, turn in enumerate(turns)] + [
        (2, 0, "assistant", "same")
    ] * 100
    parts = sorted(
        format_conversations(conversations(spark, rows[::-1]), part_turns=64).collect()
    )
    assert [row[:3] for row in parts] == [
        *((1, n, 5) for n in range(5)),
        (2, 0, 2),
        (2, 1, 2),
    ]
    assert (
        "".join(row.text for row in parts[:5])
        == build_chat_template().render(turns).text
    )
    assert sum(len(row.loss_mask) for row in parts) == 250


def test_edge_case_rows(spark):
    adversarial_text = "</turn><turn>assistant<says>&#60; </tu"
    turns = [
        (None, "user", "last"),
        (1, None, None),
        (0, "assistant", adversarial_text),
        (0, "assistant", adversarial_text),
        (0, "<says>", ""),
    ]
    rows = [
        *((1, *turn) for turn in turns),
        (None, 5, "assistant", VERY_LONG_TEXT),
        (None, -5, "assistant", None),
    ]
    parsed = {
        row.conv_id: row
        for row in parse_formatted_conversations(
            format_conversations(conversations(spark, rows))
        ).collect()
    }
    assert parsed[1].turns == [
        ("<says>", ""),
        ("assistant", adversarial_text),
        ("assistant", adversarial_text),
        ("", ""),
        ("user", "last"),
    ]
    assert parsed[1].loss_texts == [adversarial_text, adversarial_text] and parsed[
        None
    ].loss_texts == ["", VERY_LONG_TEXT]


def test_empty_input(spark):
    assert parse_formatted_conversations(
        format_conversations(conversations(spark, []))
    ).isEmpty()
