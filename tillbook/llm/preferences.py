"""Preference pairs for training: one shared prompt and two completions with loss masks.

The longest common prefix of turns in the chosen and rejected conversations is rendered once, as the
prompt. The remaining turns on each side form its completion, in which only assistant replies
contribute to the loss. Uses only built-in SQL functions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.expressions import floor_div, whole_text
from tillbook.operators.joins import join_per_key
from tillbook.sources.scratch import materialize

UNKNOWN_ROLE = "unknown"

_SPANS_TYPE = "array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class ChatTemplate:
    """Formats a turn as `turn_start`, role, `role_end`, text, `turn_end`. Defaults to ChatML."""

    turn_start: str = "<|im_start|>"
    role_end: str = "\n"
    turn_end: str = "<|im_end|>\n"
    trained_role: str = "assistant"

    def render(self, turns: Column) -> Column:
        """Render an array of `(role, text)` turns as a single string."""
        rendered = F.transform(
            turns, lambda turn: F.concat(self._head(turn), self._body(turn))
        )
        return F.array_join(rendered, "")

    def loss_spans(self, turns: Column) -> Column:
        """Return the `(start, end)` span of each `trained_role` turn's text and end marker.

        Spans are zero-based, end-exclusive code point offsets into the rendered string. They are
        computed from lengths rather than by searching for markers, so text that contains template
        markers cannot alter the loss mask.
        """

        def make_state(end: Column, spans: Column) -> Column:
            return F.struct(end.alias("end"), spans.alias("spans"))

        def accumulate_spans(acc: Column, turn: Column) -> Column:
            start = acc["end"] + F.length(self._head(turn))
            end = start + F.length(self._body(turn))
            span = F.struct(start.alias("start"), end.alias("end"))
            updated_spans = F.array_append(acc["spans"], span)
            is_trained = turn["role"] == self.trained_role
            return make_state(
                end, F.when(is_trained, updated_spans).otherwise(acc["spans"])
            )

        return F.aggregate(
            turns, make_state(F.lit(0), F.array().cast(_SPANS_TYPE)), accumulate_spans
        )["spans"]

    def _head(self, turn: Column) -> Column:
        return F.concat(F.lit(self.turn_start), turn["role"], F.lit(self.role_end))

    def _body(self, turn: Column) -> Column:
        return F.concat(turn["text"], F.lit(self.turn_end))


CHAT_ML = ChatTemplate()


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = CHAT_ML,
    page_turns: int = 1024,
) -> DataFrame:
    """Pair two tables of `(conv_id, turn, role, text)` by conversation, and render each pair.

    Returns conv_id, page, prompt_turns, prompt, chosen, chosen_loss_spans, rejected,
    rejected_loss_spans, and `trainable`, which is true if both completions contain a reply.
    Concatenating `prompt` and a completion gives that side's full conversation.

    `turn` is the sequence number that orders the turns. Each conversation produces one row, with
    `page` 0, unless `turn` reaches `page_turns`; it then continues in further rows, to be
    concatenated column by column. A long conversation therefore need not fit in one row or task.

    Turns are compared by role and text. A null role defaults to "unknown", a null text to empty,
    and a null turn to 0. Ties are broken by role and text, and rows are deduplicated. Rows with a
    null conv_id are dropped. If the sides are identical, both completions are empty; if one side is
    missing, the prompt is empty. Other columns are ignored.
    """
    turns = _prepare_turns(chosen, True, page_turns).unionByName(
        _prepare_turns(rejected, False, page_turns)
    )
    pages = (
        turns.join(_find_pages_after_divergence(turns), "key", "left")
        .groupBy("key")
        .agg(
            F.bool_or("after_fork").alias("after_fork"),
            *_aggregate_turns_by_side(F.col("content")),
        )
    )
    turn_matches = F.zip_with(
        "chosen", "rejected", lambda left, right: F.equal_null(left, right)
    )
    prefix_length = (
        F.array_position(F.array_append(turn_matches, False), False).cast("int") - 1
    )
    pages = pages.withColumn(
        "prompt_turns", F.when(F.col("after_fork"), 0).otherwise(prefix_length)
    )

    def build_completion_columns(side: str) -> list[Column]:
        completion_turns = F.slice(side, F.col("prompt_turns") + 1, F.size(side))
        spans = template.loss_spans(completion_turns)
        return [
            template.render(completion_turns).alias(side),
            spans.alias(f"{side}_loss_spans"),
        ]

    pairs = pages.select(
        "key.*",
        "prompt_turns",
        template.render(F.slice("chosen", 1, F.col("prompt_turns"))).alias("prompt"),
        *build_completion_columns("chosen"),
        *build_completion_columns("rejected"),
    )
    has_replies = (
        F.least(F.size("chosen_loss_spans"), F.size("rejected_loss_spans")) > 0
    )
    return pairs.withColumn("trainable", has_replies)


def _prepare_turns(turns: DataFrame, is_chosen: bool, page_turns: int) -> DataFrame:
    turn = F.coalesce(F.col("turn").cast("bigint"), F.lit(0))
    role = F.coalesce(F.col("role").cast("string"), F.lit(UNKNOWN_ROLE))
    return turns.filter(F.isnotnull("conv_id")).select(
        F.struct("conv_id", floor_div(turn, page_turns).alias("page")).alias("key"),
        F.lit(is_chosen).alias("is_chosen"),
        turn.alias("turn"),
        F.struct(role.alias("role"), whole_text("text").alias("text")).alias("content"),
    )


def _aggregate_turns_by_side(content: Column) -> list[Column]:
    """Build `chosen` and `rejected` aggregates of the content of their distinct turns, in order."""
    turn = F.struct("turn", content.alias("content"))
    return [
        F.sort_array(F.collect_set(F.when(is_side, turn)))["content"].alias(name)
        for name, is_side in (
            ("chosen", F.col("is_chosen")),
            ("rejected", ~F.col("is_chosen")),
        )
    ]


def _find_pages_after_divergence(turns: DataFrame) -> DataFrame:
    """Return each conversation's pages after the first one where chosen and rejected differ.

    Only multi-page conversations can have such pages, and only their digests are shuffled.
    """
    keys = turns.select("key").distinct().select("key", "key.*")
    multi_page_ids = (
        keys.groupBy("conv_id").count().filter(F.col("count") > 1).select("conv_id")
    )
    keys = materialize(join_per_key(keys, multi_page_ids, "conv_id"), "pages")
    digests = turns.withColumn("content", F.unhex(F.sha2(F.to_json("content"), 256)))
    divergences = (
        digests.join(keys, "key")
        .groupBy(*keys.columns)
        .agg(*_aggregate_turns_by_side(F.col("content")))
        .filter(F.col("chosen") != F.col("rejected"))
        .groupBy("conv_id")
        .agg(F.min("page").alias("fork_page"))
    )
    later_pages = join_per_key(keys, divergences, "conv_id").filter(
        F.col("page") > F.col("fork_page")
    )
    return later_pages.select("key", F.lit(True).alias("after_fork"))
