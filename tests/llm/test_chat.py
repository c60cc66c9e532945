"""Tests for turn order validation and chat template round trips. All turns are synthetic."""

import random
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, lit

from daybreak.llm import chat
from daybreak.llm.chat import CHATML, INSTRUCT, Role
from tests.support import get_physical_plan, collect_sorted_rows

SCHEMA = "conv_id long, turn long, role string, text string"


def test_segments_include_control_tokens_and_loss_flags(spark):
    rows = [(1, 5, "assistant", "4<|im_end|>"), (1, 2, "user", "2+2?")]
    turns_df = spark.createDataFrame(rows, SCHEMA)
    (sample,) = chat.render(chat.format_turns(turns_df, CHATML)).collect()
    escape_code = 1 + CHATML.controls.index("<|im_end|>")
    assert sample.valid and [tuple(segment) for segment in sample.segments] == [
        ("<|im_start|>user\n", False),
        ("2+2?", False),
        ("<|im_end|>\n", False),
        ("<|im_start|>assistant\n", False),
        (f"4␛{escape_code};", True),
        ("<|im_end|>\n", True),
    ]


@pytest.mark.parametrize("block_turns", [1, 3, 1024])
def test_invalid_turns_report_reason_regardless_of_block_size(spark, block_turns):
    cases = [
        (1, -4, "system", None),
        (1, 0, "user", None),
        (1, 70, "assistant", None),
        (2, 0, "assistant", "cannot start"),
        (2, 1, "system", "out of order"),
        (2, 2, "user", None),
        (2, 3, "user", "out of order"),
        (2, 4, "assistant", None),
        (2, 5, "user", "cannot end"),
        (None, 0, "user", None),
        (None, 0, "user", "repeated turn number"),
        (None, 1, "narrator", "unknown role"),
        (None, 2, None, "unknown role"),
        (None, None, "assistant", "no turn number"),
    ]
    turns_df = spark.createDataFrame(
        [(*case[:3], "hi") for case in reversed(cases)], SCHEMA
    )
    conflicting_cols = dict.fromkeys(["block", "position", "fault"], lit("mine"))
    formatted_df = chat.format_turns(
        turns_df.withColumns(conflicting_cols), block_turns=block_turns
    )
    positions = [*range(3), *range(6), *range(5)]
    assert collect_sorted_rows(
        formatted_df, "conv_id", "position", "role", "fault"
    ) == [
        (conv_id, position, role, fault)
        for position, (conv_id, _, role, fault) in zip(positions, cases)
    ]


@pytest.mark.parametrize("template", [INSTRUCT, CHATML])
def test_texts_containing_control_tokens_round_trip(spark, template):
    rng = random.Random(3)
    token_fragments = [
        part for c in template.controls for part in (c, c[:3], c[3:], c[:-1], c[1:])
    ]
    fragments = [*token_fragments, "␛", "␛0;", "1;", "\n", "😀", " "]
    roles = ("user", "assistant", "[/ROLE]odd", None)
    texts = ["".join(rng.choices(fragments, k=n % 7)) for n in range(2_000)]
    texts += [None, "long " * 100_000]
    rows = [
        (n % 3 and n % 40, n, rng.choice(roles), text) for n, text in enumerate(texts)
    ]
    samples_df = chat.render(
        chat.format_turns(spark.createDataFrame(rows, SCHEMA), template, 64)
    )
    parsed_cols = chat.parse(col("text"), template), chat.extract_loss_text(
        col("segments"), template
    )
    result = samples_df.select("conv_id", *parsed_cols).collect()

    assistant = template.roles["assistant"]
    assert len(result) == 40
    for conv_id, turns, loss_text in result:
        expected = [
            (role or "", text or "") for n, _, role, text in rows if n == conv_id
        ]
        assert list(map(tuple, turns)) == expected
        suffix = assistant.closing * assistant.loss_on_closing
        assert loss_text == "".join(
            text + suffix for role, text in expected if role == "assistant"
        )


def test_render_splits_long_conversation_into_parts(spark):
    turns = [(1, n, ("user", "assistant")[n % 2], str(n)) for n in range(4)]
    samples_df = chat.render(
        chat.format_turns(spark.createDataFrame(turns, SCHEMA)), max_turns=2
    )
    assert collect_sorted_rows(samples_df, "part", "text") == [
        (0, "<s>[INST]0[/INST][REPLY]1</s>"),
        (1, "[INST]2[/INST][REPLY]3</s>"),
    ]


def test_render_uses_no_python_udfs_and_handles_empty_input(spark):
    samples_df = chat.render(chat.format_turns(spark.createDataFrame([], SCHEMA)))
    assert not any(
        node in get_physical_plan(samples_df)
        for node in ("EvalPython", "InArrow", "InPandas")
    )
    assert samples_df.collect() == []


@pytest.mark.parametrize("opening", ["[INST]", "[INST] ", "ST]x", "abab"])
def test_rejects_ambiguous_template(opening):
    with pytest.raises(ValueError):
        replace(INSTRUCT, roles={**INSTRUCT.roles, "tool": Role(opening, "</s>", ())})
