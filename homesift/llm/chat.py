"""Format conversations as training text with a loss mask, and parse that text back into turns."""

from __future__ import annotations

import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homesift.llm.columns import select_with_struct_fields, quoted_col
from homesift.llm.tasks import (
    Arrays,
    arrow_schema,
    to_record_batch,
    make_text_udf,
    valid_text,
)
from homesift.llm.templates import Template
from homesift.llm.words import block_slices
from homesift.operators.timelines import Timeline, apply_over_timelines, total

MAX_TURNS_PER_PART = 256

CONTROL_STRINGS = ("<chat>", "</chat>", "<turn>", "<says>", "</turn>")
CHAT_TEMPLATE = r"""
{{- '<chat>' ~ newline -}}
{%- for message in messages -%}
    <turn>{{ message.role | escape }}<says>
    {%- if message.role == trained_role -%}
        {%- generation -%} {{ message.text | escape }} {%- endgeneration -%}
    {%- else -%}
        {{ message.text | escape }}
    {%- endif -%}
    </turn>{{ newline }}
{%- endfor -%}
</chat>"""

_TURN = re.compile("<turn>(.*?)<says>(.*?)</turn>", re.DOTALL)
_FORMATTED_SCHEMA = "text string, loss_mask array<struct<start: int, end: int>>"
_PARSED_SCHEMA = (
    "turns array<struct<role: string, text: string>>, loss_texts array<string>"
)
_PARTS_PER_BLOCK = 256


class Escaper:
    """Reversibly escapes control strings in text.

    The first character of a control string is replaced by its numeric character reference, e.g. '<' becomes
    '&#60;'. The same applies to a partial control string at the end of the text, and to '&#' itself.
    """

    def __init__(self, control_strings: Sequence[str]):
        if any(
            re.search(r"[&;]|^[0-9]|^#(?![^0-9])", control)
            for control in control_strings
        ):
            raise ValueError(
                "a control string must not overlap a character reference such as &#60;"
            )
        reserved = ("&#", *control_strings)
        prefix_patterns = {
            re.escape(control[:size]) + r"\Z"
            for control in reserved
            for size in range(1, len(control))
        }
        self._risky = re.compile(
            f"(?={'|'.join([*map(re.escape, reserved), *sorted(prefix_patterns)])}).",
            re.DOTALL,
        )
        self._first = re.compile(
            "|".join(re.escape(control[0]) for control in reserved)
        )

    def escape(self, text: str) -> str:
        return (
            self._risky.sub(lambda match: f"&#{ord(match[0])};", text)
            if self._first.search(text)
            else text
        )

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub("&#([0-9]+);", lambda match: chr(int(match[1])), text)


def build_chat_template(trained_role: str = "assistant") -> Template:
    """Build the template that ``parse_formatted_conversations`` inverts.

    The loss mask covers exactly the message texts of ``trained_role``.
    """
    constants = {"newline": "\n", "trained_role": trained_role}
    return Template(
        CHAT_TEMPLATE, constants, {"escape": Escaper(CONTROL_STRINGS).escape}
    )


def format_conversations(
    turns_df: DataFrame,
    template: Template | None = None,
    columns: tuple[str, str, str, str] = ("conv_id", "turn", "role", "text"),
    part_turns: int = MAX_TURNS_PER_PART,
) -> DataFrame:
    """Render each conversation with a chat template. ``columns`` names the id, turn, role and text columns.

    Each output row has the conversation id, the ``part`` index, the total number of ``parts``, the ``text``
    and the ``loss_mask`` as code point spans. A part holds up to ``part_turns`` turns, so a typical
    conversation is one row and a very long one is split across tasks. Concatenating the parts gives the
    full text.

    Rows are ordered by turn (nulls last), then by role and text. Duplicate rows are all rendered. A null
    role or text is treated as empty, and texts may have any length. Rows with a null id form a single
    conversation. Other columns are ignored, and empty input produces empty output.
    """
    template, output_schema = template or build_chat_template(), arrow_schema(
        _FORMATTED_SCHEMA
    )
    id_col, turn_col, role_col, text_col = columns
    normalized_df = turns_df.select(
        quoted_col(id_col).alias("id"),
        quoted_col(turn_col).isNull().alias("unnumbered"),
        quoted_col(turn_col).alias("turn"),
        valid_text(role_col).alias("role"),
        valid_text(text_col).alias("text"),
        F.monotonically_increasing_id().alias("copy"),
    )

    def group_into_parts(df: DataFrame, timeline: Timeline) -> DataFrame:
        indexed_df = timeline.after(
            timeline.before(df, "index", total(F.lit(1))), "later", total(F.lit(1))
        )
        grouped = indexed_df.fillna(0, ["index", "later"]).groupBy(
            "id", F.expr(f"index div {part_turns:d} AS part")
        )
        return grouped.agg(
            F.expr("max(index + later + 1) AS total"),
            F.expr("sort_array(collect_list(struct(index, role, text))) AS turns"),
        )

    @F.arrow_udf(_FORMATTED_SCHEMA)
    def render(parts: pa.Array, turn_counts: pa.Array) -> pa.Array:
        chunks = [pa.array([], pa.struct(output_schema))]
        for block in block_slices(len(parts), _PARTS_PER_BLOCK):
            rendered = [
                template.render(
                    ((turn["role"], turn["text"]) for turn in part),
                    part[0]["index"],
                    turn_count,
                )
                for part, turn_count in zip(
                    parts[block].to_pylist(), turn_counts[block].to_pylist()
                )
            ]
            arrays = {
                "text": [result.text for result in rendered],
                "loss_mask": [result.loss for result in rendered],
            }
            chunks.append(to_record_batch(arrays, output_schema).to_struct_array())
        return pa.concat_arrays(chunks)

    parts_df = apply_over_timelines(
        normalized_df, ["id"], normalized_df.columns[1:], group_into_parts
    )
    extra_cols = {
        id_col: F.col("id"),
        "part": F.col("part"),
        "parts": F.expr(f"(total - 1) div {part_turns:d} + 1"),
    }
    return select_with_struct_fields(
        parts_df, render.asNondeterministic()("turns", "total"), **extra_cols
    )


def parse_formatted_conversations(formatted_df: DataFrame) -> DataFrame:
    """Parse parts rendered with the ``build_chat_template`` template, adding ``turns`` (role and text)
    and ``loss_texts`` (the spans covered by the loss mask), all unescaped."""

    def parse(texts: pa.Array, masks: pa.Array) -> Arrays:
        turns = []
        loss_texts = []
        unescape = Escaper.unescape
        for text, mask in zip(texts.to_pylist(), masks.to_pylist()):
            turns.append(
                [
                    (unescape(role), unescape(content))
                    for role, content in _TURN.findall(text)
                ]
            )
            loss_texts.append(
                [unescape(text[span["start"] : span["end"]]) for span in mask]
            )
        return {"turns": turns, "loss_texts": loss_texts}

    parsed = make_text_udf(parse, _PARSED_SCHEMA)("text", "loss_mask")
    return select_with_struct_fields(
        formatted_df,
        parsed,
        **{name: quoted_col(name) for name in formatted_df.columns},
    )
