"""Format conversations for training: validate the role order with a state machine and apply a chat template.

The input has one row per turn: `conv_id`, `turn`, `role` and `text`; other columns are ignored. Turns are sorted
by `turn`, nulls last, with ties broken by role and text. Duplicate rows are kept as repeated turns. A null role
or text is treated as empty, rows with a null `conv_id` form one conversation, and text is never truncated.
Empty input gives empty output.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    flatten,
    floor,
    format_string,
    lit,
    map_from_arrays,
    replace,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    try_element_at,
    when,
)

from fieldpace.llm.text import let, text_or_empty

TURNS_PER_CHUNK = 1_024


@dataclass(frozen=True)
class ChatTemplate:
    """Formatting, validation and loss masking rules for conversations.

    A turn is rendered as `turn_start`, the role, `role_end`, the text, `turn_end` and `separator`.

    `transitions` are (state, role, next state) tuples, and the first one gives the initial state. A conversation is
    valid if it ends in one of `final_states`. The loss mask covers the texts of `trained_roles`, plus their `turn_end`
    if `train_turn_end` is set. In roles and texts, control strings are replaced by `escape`, a number and a semicolon.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "\n"
    turn_end: str = "<|im_end|>"
    separator: str = "\n"
    other_controls: tuple[str, ...] = ("<|endoftext|>",)
    escape: str = "\N{SYMBOL FOR ESCAPE}"
    transitions: tuple[tuple[str, str, str], ...] = (
        ("opening", "system", "instructed"),
        ("opening", "user", "asked"),
        ("instructed", "user", "asked"),
        ("asked", "assistant", "answered"),
        ("answered", "user", "asked"),
        ("answered", "tool", "asked"),
    )
    final_states: tuple[str, ...] = ("answered",)
    trained_roles: tuple[str, ...] = ("assistant",)
    train_turn_end: bool = False

    def __post_init__(self):
        if len(self.escape) != 1 or self.escape in "0123456789;":
            raise ValueError(
                "The escape must be one character, and neither a digit nor a semicolon."
            )
        for control, _ in self.escapes(in_role=True)[1:]:
            if not control or self.escape in control or control[0] in "0123456789;":
                raise ValueError(
                    f"The control string {control!r} could be confused with an escape."
                )
            suffixes = [control[i:] for i in range(1, len(control))]
            terminators = (self.role_end, self.turn_end + self.separator)
            if any(
                terminator.startswith(suffix) or suffix.startswith(terminator)
                for suffix in suffixes
                for terminator in terminators
            ):
                raise ValueError(
                    f"The control string {control!r} could begin in the end of a role or text."
                )

    def escapes(self, in_role: bool) -> list[tuple[str, str]]:
        """Return the (control string, escape sequence) pairs for a text or role."""
        controls = [
            self.escape,
            self.turn_start,
            self.turn_end,
            *self.other_controls,
            *[self.role_end] * in_role,
        ]
        return [
            (control, f"{self.escape}{index};")
            for index, control in enumerate(controls)
        ]


def escape(text: Column, template: ChatTemplate, in_role: bool = False) -> Column:
    """Escape control strings so that the text cannot inject a turn."""
    return _replace_all(text, template.escapes(in_role))


def unescape(text: Column, template: ChatTemplate, in_role: bool = False) -> Column:
    """Restore the control strings replaced by `escape`."""
    return _replace_all(
        text,
        [
            (escaped, control)
            for control, escaped in reversed(template.escapes(in_role))
        ],
    )


def build_turn_segments(role: Column, text: Column, template: ChatTemplate) -> Column:
    """Render one turn as an array of segments, each with its `text` and a `loss` mask flag."""
    is_trained_role = role.isin(*template.trained_roles)
    header = concat(
        lit(template.turn_start),
        escape(role, template, in_role=True),
        lit(template.role_end),
    )
    segments = [
        (header, lit(False)),
        (escape(text, template), is_trained_role),
        (lit(template.turn_end), is_trained_role & lit(template.train_turn_end)),
        (lit(template.separator), lit(False)),
    ]
    return array(
        *(
            struct(content.alias("text"), loss_mask.alias("loss"))
            for content, loss_mask in segments
        )
    )


def format_chunks(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_chunk: int = TURNS_PER_CHUNK,
) -> DataFrame:
    """Format conversations in chunks of `turns_per_chunk` turn numbers to distribute long ones across tasks.

    Each row has `conv_id`, `piece` (the chunk index), `segments` and `runs`. A chunk's start state is not yet known,
    so `runs` maps every possible start state to the resulting `state` (null after an invalid transition) and the
    number of turns `accepted`.
    """
    turn_struct = struct(
        "turn", text_or_empty("role").alias("role"), text_or_empty().alias("text")
    )
    chunk_index = coalesce(floor(col("turn") / turns_per_chunk), lit(2**63 - 1))
    chunks = turns.groupBy("conv_id", chunk_index.alias("piece")).agg(
        sort_array(collect_list(turn_struct)).alias("turns")
    )

    def apply_transition(acc: Column, role: Column) -> Column:
        next_states = [
            when((acc["state"] == state) & (role == expected_role), target)
            for state, expected_role, target in template.transitions
        ]
        return let(
            coalesce(*next_states),
            lambda state: _make_run_result(
                state, acc["accepted"] + state.isNotNull().cast("long")
            ),
        )

    states = lit(sorted({state for state, _, _ in template.transitions}))
    runs = transform(
        states,
        lambda state: aggregate(
            "turns.role", _make_run_result(state, lit(0)), apply_transition
        ),
    )
    segments = flatten(
        transform(
            "turns",
            lambda turn: build_turn_segments(turn["role"], turn["text"], template),
        )
    )
    return chunks.select(
        "conv_id",
        "piece",
        segments.alias("segments"),
        map_from_arrays(states, runs).alias("runs"),
    )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_chunk: int = TURNS_PER_CHUNK,
) -> DataFrame:
    """Return one training example per conversation, with `conv_id`, `formatted`, `segments`, `valid` and `problem`.

    Invalid conversations are also formatted, with the validation error in `problem`. For conversations that
    are too long to fit in a single value, use `format_chunks`.
    """
    chunks = format_chunks(turns, template, turns_per_chunk)
    conversations = chunks.groupBy("conv_id").agg(
        collect_list(struct("piece", "segments", "runs")).alias("pieces")
    )
    sorted_chunks = array_sort(
        "pieces", lambda a, b: when(a["piece"] < b["piece"], -1).otherwise(1)
    )

    def apply_chunk(acc: Column, runs: Column) -> Column:
        chunk_run = try_element_at(runs, acc["state"])
        return _make_run_result(
            chunk_run["state"],
            acc["accepted"] + coalesce(chunk_run["accepted"], lit(0)),
        )

    initial_run = _make_run_result(lit(template.transitions[0][0]), lit(0))
    merged = conversations.withColumn("pieces", sorted_chunks).select(
        "conv_id",
        flatten("pieces.segments").alias("segments"),
        aggregate("pieces.runs", initial_run, apply_chunk).alias("run"),
    )
    problem = when(
        col("run.state").isNull(),
        format_string("unexpected role after %d turns", "run.accepted"),
    )
    problem = problem.when(~col("run.state").isin(*template.final_states), "unfinished")
    formatted = concat_ws("", "segments.text").alias("formatted")
    return merged.select(
        "conv_id",
        formatted,
        "segments",
        problem.isNull().alias("valid"),
        problem.alias("problem"),
    )


def parse_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse a formatted conversation into an array of structs with `role` and `text`."""

    def parse_turn(raw_turn: Column) -> Column:
        parts = split(
            substring_index(raw_turn, template.turn_end, 1),
            _escape_regex(template.role_end),
            2,
        )
        role = unescape(parts[0], template, in_role=True)
        text = unescape(parts[1], template)
        return struct(role.alias("role"), text.alias("text"))

    return transform(
        F.filter(
            split(formatted, _escape_regex(template.turn_start)), lambda _, i: i > 0
        ),
        parse_turn,
    )


def extract_loss_text(
    segments: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Concatenate and unescape the text of all segments included in the loss."""
    return unescape(
        concat_ws("", F.filter(segments, lambda segment: segment["loss"])["text"]),
        template,
    )


def _make_run_result(state: Column, accepted: Column) -> Column:
    return struct(state, accepted).cast("struct<state: string, accepted: long>")


def _replace_all(text: Column, replacements: Iterable[tuple[str, str]]) -> Column:
    return reduce(lambda acc, pair: replace(acc, *map(lit, pair)), replacements, text)


def _escape_regex(text: str) -> str:
    """Return a regular expression that matches `text` literally."""
    return "".join(f"\\x{{{ord(character):x}}}" for character in text)
