"""Tests for preference pair formatting. All chat turns are synthetic."""

import random
from collections import defaultdict
from os.path import commonprefix

import pytest

from tests.llm.made_up_corpus import with_conflicting_columns
from tests.support import get_executed_plan, create_df
from tillbook.llm.preferences import ChatTemplate, format_preferences

COMPACT_TEMPLATE = ChatTemplate("<", ":", ">", trained_role="a")


def create_turns_df(spark, rows):
    df = create_df(spark, "conv_id bigint, turn bigint, role string, text string", rows)
    return with_conflicting_columns(df.repartition(3))


def run_format_preferences(spark, chosen, rejected, **options):
    result = format_preferences(
        create_turns_df(spark, chosen), create_turns_df(spark, rejected), **options
    )
    return result.orderBy("conv_id", "page")


def test_prompt_is_common_prefix_and_loss_spans_cover_only_replies(spark):
    prefix = [(1, 0, "user", "2+2?"), (1, 1, "assistant", "4"), (1, 2, "user", "3+3?")]
    chosen = [*prefix, (1, 3, "assistant", "6 \U0001f600")]
    rejected = [
        *prefix,
        (1, 3, "assistant", "7"),
        (1, 4, "user", "no"),
        (1, 5, "assistant", "8"),
    ]

    [pair] = (result := run_format_preferences(spark, chosen, rejected)).collect()

    assert (pair.page, pair.prompt_turns, pair.trainable) == (0, 3, True)
    assert pair.prompt == (
        "<|im_start|>user\n2+2?<|im_end|>\n<|im_start|>assistant\n4<|im_end|>\n"
        "<|im_start|>user\n3+3?<|im_end|>\n"
    )
    assert pair.chosen == "<|im_start|>assistant\n6 \U0001f600<|im_end|>\n"
    assert [pair.chosen[a:b] for a, b in pair.chosen_loss_spans] == [
        "6 \U0001f600<|im_end|>\n"
    ]
    replies = [pair.rejected[a:b] for a, b in pair.rejected_loss_spans]
    assert replies == ["7<|im_end|>\n", "8<|im_end|>\n"]
    assert "Python" not in get_executed_plan(result)


def test_handles_nulls_ties_duplicates_and_unpaired_conversations(spark):
    long_text = "x" * 1_000_000
    chosen = [
        (1, None, None, None),
        (1, 1, "u", "b"),
        (1, 1, "a", "z"),
        (1, 1, "a", "z"),
    ]
    rejected = [(1, 0, "unknown", ""), (1, 5, "a", None)]
    chosen += [
        (2, 0, "a", long_text),
        (3, 0, "a", "only"),
        (None, 0, "a", "lost"),
        (5, 0, "u", "<a:x>"),
    ]
    rejected += [(2, 0, "a", long_text), (4, 0, "a", "only"), (5, 0, "a", "<a:x>")]
    assert run_format_preferences(
        spark, chosen, rejected, template=COMPACT_TEMPLATE
    ).collect() == [
        (1, 0, 1, "<unknown:>", "<a:z><u:b>", [(3, 5)], "<a:>", [(3, 4)], True),
        (2, 0, 1, f"<a:{long_text}>", "", [], "", [], False),
        (3, 0, 0, "", "<a:only>", [(3, 8)], "", [], False),
        (4, 0, 0, "", "", [], "<a:only>", [(3, 8)], False),
        (5, 0, 0, "", "<u:<a:x>>", [], "<a:<a:x>>", [(3, 9)], False),
    ]


@pytest.mark.parametrize("page_turns", [1024, 3])
def test_concatenated_pages_match_python_reference(spark, page_turns):
    rng = random.Random(0)
    sides = ([], [])
    expected = {}

    def generate_turns(min_turns):
        return [
            (rng.choice("ua"), rng.choice("xé"))
            for _ in range(rng.randint(min_turns, 7))
        ]

    def render_turns(turns):
        return "".join(f"<{role}:{text}>" for role, text in turns)

    def render_loss_text(turns):
        return "".join(f"{text}>" for role, text in turns if role == "a")

    for conv_id in range(150):
        prefix, suffix = generate_turns(1), generate_turns(0)
        pair = [prefix + generate_turns(0) + suffix for _ in sides]
        for side, conversation in zip(sides, pair):
            side += [(conv_id, index, *turn) for index, turn in enumerate(conversation)]
        prompt = commonprefix(pair)
        completions = [conversation[len(prompt) :] for conversation in pair]
        expected[conv_id] = [
            render_turns(prompt),
            *map(render_turns, completions),
            *map(render_loss_text, completions),
        ]

    actual = defaultdict(lambda: [""] * 5)
    for page in run_format_preferences(
        spark, *sides, template=COMPACT_TEMPLATE, page_turns=page_turns
    ).collect():
        parts = [page.prompt, page.chosen, page.rejected]
        for side in "chosen", "rejected":
            parts.append(
                "".join(page[side][a:b] for a, b in page[f"{side}_loss_spans"])
            )
        actual[page.conv_id] = [a + b for a, b in zip(actual[page.conv_id], parts)]
    assert actual == expected


def test_empty_input_returns_no_rows(spark):
    assert run_format_preferences(spark, [], []).collect() == []
