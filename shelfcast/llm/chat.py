"""Format conversations as training windows using only built-in Spark functions.

Each turn is rendered as `<turn><role>ROLE</role>TEXT</turn>` plus a newline. Conversations over the
token budget are split at turn boundaries. Subsequent windows start with the system turn and recent
history for context, but only a turn's first occurrence contributes to the loss.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.arrays import bind, indices, prefix_scan
from shelfcast.llm.joins import broadcast_if_small, lookup_join
from shelfcast.operators.ordering import OrderedGroups

SYSTEM, ASSISTANT = "system", "assistant"

_OPEN = "<turn><role>"
_AFTER_ROLE = "</role>"
_CLOSE = "</turn>\n"
_MARKUP_TOKENS = 5
_SORT_COLUMNS = ("turn_is_null", "turn", "role", "text")


def escape(text: Column) -> Column:
    """Escape text by doubling backslashes and inserting one after the `<` of each control tag."""
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.regexp_replace(doubled, "<(/?(?:turn|role)>)", r"<\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(.)", "$1")


def parse_turns(text: Column | str) -> Column:
    """Parse a formatted window into an array of turns, each with `role` and `text`."""

    def parse_turn(turn: Column) -> Column:
        role = F.substring_index(F.substring_index(turn, _AFTER_ROLE, 1), _OPEN, -1)
        content = F.substring_index(turn, _AFTER_ROLE, -1)
        return F.struct(unescape(role).alias("role"), unescape(content).alias("text"))

    return F.transform(F.array_remove(F.split(text, _CLOSE), ""), parse_turn)


def estimate_tokens(text: Column) -> Column:
    """Estimate the subword token count: one per four letters, three digits or single symbol."""
    return F.regexp_count(text, F.lit(r"\p{L}{1,4}|\p{N}{1,3}|\S"))


@dataclass(frozen=True)
class ChatFormatter:
    """Splits conversations into windows of at most `max_tokens`, as measured by `count_tokens`.

    Each window repeats up to `history_turns` previous turns, capped at `history_tokens`. A task
    handles up to `section_turns` turns of a conversation. Longer conversations are distributed
    across tasks and start a new window at every multiple of `section_turns`.
    """

    max_tokens: int = 1024
    history_turns: int = 2
    history_tokens: int = 256
    section_turns: int = 256
    count_tokens: Callable[[Column], Column] = estimate_tokens

    def __post_init__(self):
        if not 0 <= self.history_turns < self.section_turns:
            raise ValueError("history_turns must be at least 0 and below section_turns")

    def format(self, turns_df: DataFrame) -> DataFrame:
        """Convert rows of `conv_id`, `turn`, `role` and `text` into one row per window.

        Output columns:
        - `conv_id` and `first_turn`, the number of turns introduced by earlier windows.
        - `text`: `n_repeated` context turns followed by `n_turns` new turns, totaling `n_tokens`.
        - `loss_spans`: `start` and `end` code point offsets of each new assistant turn's text.
        - `section` and `n_sections`. Grouping by `conv_id` and `section` needs no extra shuffle.

        The first turn counts as the system turn if it has that role. Turns are never truncated: an
        oversized turn gets an over-budget window, shared only with the system turn. Every row is a
        turn, including duplicates. Turns are sorted by `turn` (nulls last), then role and text.
        Null roles and texts are treated as empty, and rows with a null `conv_id` form a single
        conversation. Extra columns are ignored, and empty input produces empty output.
        """
        role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
        df = turns_df.select(
            "conv_id",
            F.isnull("turn").alias("turn_is_null"),
            "turn",
            role.alias("role"),
            text.alias("text"),
        )
        sorted_turns = F.sort_array(
            F.collect_list(F.struct("position", *_SORT_COLUMNS))
        ).alias("turns")
        n_sections = F.coalesce(F.ceil(F.max("n_turns") / self.section_turns), F.lit(1))
        by_section = self._in_sections(df).groupBy("conv_id", "section")
        sections_df = by_section.agg(sorted_turns, n_sections.alias("n_sections"))
        token_counts = F.transform(
            "turns",
            lambda turn: _MARKUP_TOKENS
            + self.count_tokens(escape(turn["role"]))
            + self.count_tokens(escape(turn["text"])),
        )
        windows = F.inline(bind(prefix_scan(token_counts), self._windows))
        return sections_df.select("conv_id", windows, "section", "n_sections")

    def _in_sections(self, df: DataFrame) -> DataFrame:
        """Assign each turn a `section` and, in long conversations, a 0-based `position`.

        Turns are replicated into any later sections that may need them as context.
        """
        join_key = F.struct("conv_id")
        counts_df = df.groupBy(join_key.alias("key")).count()
        long_convs_df = broadcast_if_small(
            counts_df.filter(F.col("count") > self.section_turns), row_bytes=128
        )
        df, match = lookup_join(df, long_convs_df, join_key)
        df = df.withColumn("n_turns", match["count"]).drop(match)
        short_df = df.filter(F.isnull("n_turns")).withColumn("section", F.lit(0))
        ordered = OrderedGroups.of(
            df.filter(F.isnotnull("n_turns")), ["conv_id"], _SORT_COLUMNS
        )
        position = F.col("number") - 1
        last_position = F.col("n_turns") - 1
        context_end = F.when(
            (position == 0) & (F.col("role") == SYSTEM), last_position
        ).otherwise(F.least(position + self.history_turns, last_position))
        sections = F.sequence(
            *(F.floor(p / self.section_turns) for p in (position, context_end))
        )
        exploded_df = ordered.row_number("number").rows.select(
            *df.columns,
            position.alias("position"),
            F.explode(sections).alias("section")
        )
        return short_df.unionByName(exploded_df, allowMissingColumns=True)

    def _windows(self, cum_tokens: Column) -> Column:
        """Split `turns` into windows, where `cum_tokens[i]` is the token count before turn `i`."""
        turns = F.col("turns")
        section_start = F.col("section") * self.section_turns
        n_copied = F.size(
            F.filter(turns, lambda turn: turn["position"] < section_start)
        )
        n_system = (
            (turns[0]["role"] == SYSTEM) & (F.zeroifnull(turns[0]["position"]) == 0)
        ).cast("int")

        def sum_tokens(start: Column, end: Column) -> Column:
            """Count the tokens in `turns[start:end]`, plus the system turn if it precedes them."""
            return (
                cum_tokens[F.least(start, n_system)]
                + cum_tokens[end]
                - cum_tokens[start]
            )

        def start_window(first_new: Column) -> Column:
            valid_starts = F.filter(
                indices(
                    F.greatest(first_new - self.history_turns, n_system), first_new
                ),
                lambda start: (
                    cum_tokens[first_new] - cum_tokens[start] <= self.history_tokens
                )
                & (sum_tokens(start, first_new + 1) <= self.max_tokens),
            )
            start = F.coalesce(F.array_min(valid_starts), first_new)
            return F.array(F.struct(start.alias("start"), first_new.alias("first_new")))

        def add_turn(spans: Column, index: Column) -> Column:
            fits = (
                sum_tokens(F.try_element_at(spans, F.lit(-1))["start"], index + 1)
                <= self.max_tokens
            )
            return F.when(fits, spans).otherwise(F.concat(spans, start_window(index)))

        def build_windows(spans: Column) -> Column:
            def build_window(span: Column, index: Column) -> Column:
                start = span["start"]
                first_new = span["first_new"]
                end = F.coalesce(F.get(spans, index + 1)["first_new"], F.size(turns))
                system_indices = indices(F.lit(0), F.least(start, n_system))
                window_turns = F.transform(
                    F.concat(system_indices, indices(start, end)), lambda i: turns[i]
                )
                n_repeated = F.size(system_indices) + first_new - start
                return bind(
                    _render_window(window_turns, n_repeated),
                    lambda rendered: F.struct(
                        (section_start + first_new - n_copied).alias("first_turn"),
                        n_repeated.alias("n_repeated"),
                        (end - first_new).alias("n_turns"),
                        sum_tokens(start, end).alias("n_tokens"),
                        rendered["text"].alias("text"),
                        rendered["loss_spans"].alias("loss_spans"),
                    ),
                )

            return F.transform(spans, build_window)

        empty_spans = F.array().cast("array<struct<start: int, first_new: int>>")
        return bind(
            F.aggregate(indices(n_copied, F.size(turns)), empty_spans, add_turn),
            build_windows,
        )


def _render_window(turns: Column, n_repeated: Column) -> Column:
    """Render a window's `text` and `loss_spans`. The spans exclude the first `n_repeated` turns."""

    def render_turn(turn: Column, index: Column) -> Column:
        content = escape(turn["text"])
        header = F.concat(F.lit(_OPEN), escape(turn["role"]), F.lit(_AFTER_ROLE))
        is_target = (turn["role"] == ASSISTANT) & (index >= n_repeated)
        return F.struct(
            F.concat(header, content, F.lit(_CLOSE)).alias("text"),
            F.when(is_target, F.length(header)).alias("target_at"),
        )

    def concat_turns(rendered_turns: Column) -> Column:
        def build_spans(offsets: Column) -> Column:
            return F.transform(
                rendered_turns,
                lambda turn, index: F.struct(
                    (offsets[index] + turn["target_at"]).alias("start"),
                    (offsets[index + 1] - len(_CLOSE)).alias("end"),
                ),
            )

        offsets = prefix_scan(
            F.transform(rendered_turns, lambda turn: F.length(turn["text"]))
        )
        loss_spans = F.filter(
            bind(offsets, build_spans), lambda span: span["start"].isNotNull()
        )
        return F.struct(
            F.array_join(rendered_turns["text"], "").alias("text"),
            loss_spans.alias("loss_spans"),
        )

    return bind(F.transform(turns, render_turn), concat_turns)
