"""Chat formatting from a declarative template, using only DataFrame functions.

A template is a finite-state machine that consumes a conversation's roles in turn order. Each role
triggers a transition and emits three segments: the opening marker, the turn's text and the closing
marker, each with a training loss flag. Control strings in the text are escaped, so a text cannot
inject a turn and ``parse_chat`` recovers the turns exactly.

``emit_segments``, ``validate_turns`` and ``format_parts`` distribute long conversations across
tasks. ``format_chats`` builds one training example per conversation, which must fit in one row.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordlean.llm.columns import case_when, null_to_empty
from wordlean.llm.frames import with_join_hint
from wordlean.session import store

ROLE_PLACEHOLDER = "{role}"
TURNS_PER_PART = 4096

_REJECTED_STATE = -1
_PARTING_CHARS = 8


@dataclass(frozen=True)
class RoleFormat:
    """A turn's opening and closing markers, with loss flags for its text and closing marker."""

    opening: str
    closing: str
    loss: bool = False
    closing_loss: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """A state machine over roles and the output format of each role.

    ``transitions`` maps a state and a role to the next state; its first key is the initial state.
    ``other_role`` formats roles that are not in ``roles``, substituting the name for ``{role}``.
    """

    transitions: Mapping[str, Mapping[str, str]]
    accepting: frozenset[str]
    roles: Mapping[str, RoleFormat]
    other_role: RoleFormat
    control_strings: tuple[str, ...]
    preamble: str = ""

    def __post_init__(self) -> None:
        targets = {
            state
            for next_states in self.transitions.values()
            for state in next_states.values()
        }
        if undeclared := (targets | self.accepting) - set(self.transitions):
            raise ValueError(f"undeclared states: {sorted(undeclared)}")
        controls = self.control_strings
        if any(len(control) < 2 or "\\" in control for control in controls):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )
        for first, second in product(controls, repeat=2):
            overlaps = any(second.startswith(first[i:]) for i in range(1, len(first)))
            if overlaps or (first != second and second in first):
                raise ValueError(
                    f"control strings {first!r} and {second!r} can overlap"
                )
        formats = [*self.roles.values(), self.other_role]
        for marker in [text for fmt in formats for text in (fmt.opening, fmt.closing)]:
            if not any(control in marker for control in controls):
                raise ValueError(f"marker {marker!r} holds no control string")
        if self.other_role.opening.count(ROLE_PLACEHOLDER) != 1:
            raise ValueError(
                f"the opening of other roles must hold {ROLE_PLACEHOLDER} once"
            )


INSTRUCTION_TEMPLATE = ChatTemplate(
    transitions={
        "start": {"system": "briefed", "user": "asked"},
        "briefed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked"},
    },
    accepting=frozenset({"answered"}),
    roles={
        "system": RoleFormat("<<SYS>>", "<</SYS>>"),
        "user": RoleFormat("[INST]", "[/INST]"),
        "assistant": RoleFormat("[REPLY]", "</s>", loss=True),
    },
    other_role=RoleFormat("[ROLE]{role}[TEXT]", "[/TEXT]"),
    control_strings=tuple(
        "<s> </s> <<SYS>> <</SYS>> [INST] [/INST] [REPLY] [ROLE] [TEXT] [/TEXT]".split()
    ),
    preamble="<s>",
)


def escape(text: Column, template: ChatTemplate = INSTRUCTION_TEMPLATE) -> Column:
    """Insert a backslash after each control string's first character, and double backslashes."""
    pattern = "|".join(map(re.escape, [*template.control_strings, "\\"]))
    return F.regexp_replace(text, f"(?s)(?={pattern})(.)", r"$1\\")


def unescape(text: Column) -> Column:
    """Reverse the escaping applied by ``escape``."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _segment(text: Column, loss: bool) -> Column:
    return F.struct(text.alias("text"), F.lit(loss).alias("loss"))


def emit_segments(
    turns: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Add each turn's ``segments`` of ``text, loss``. A null role or text is treated as empty."""
    role = null_to_empty("role")
    text = escape(null_to_empty("text"), template)

    def build_segments(fmt: RoleFormat) -> Column:
        opening = F.lit(fmt.opening)
        if ROLE_PLACEHOLDER in fmt.opening:
            opening = F.replace(
                opening, F.lit(ROLE_PLACEHOLDER), escape(role, template)
            )
        closing = _segment(F.lit(fmt.closing), fmt.closing_loss)
        return F.array(_segment(opening, False), _segment(text, fmt.loss), closing)

    cases = [
        (role == name, build_segments(fmt)) for name, fmt in template.roles.items()
    ]
    return turns.withColumn(
        "segments", case_when(cases, build_segments(template.other_role))
    )


def _collect_sorted(order_col: str, *payload: Column | str) -> Column:
    """Collect a group's rows by ascending ``order_col``, nulls last, breaking ties by payload."""
    return F.sort_array(
        F.collect_list(F.struct(F.isnull(order_col), order_col, *payload))
    )


def _outcome(state: Column, n_accepted: Column) -> Column:
    return F.struct(state.alias("state"), n_accepted.cast("bigint").alias("n_accepted"))


def _run_state_machine(
    template: ChatTemplate, roles: Column | str, initial_state: Column
) -> Column:
    """Run the state machine over an array of roles. States are numbered in template order."""
    states = list(template.transitions)

    def apply_transition(acc: Column, role: Column) -> Column:
        cases = [
            (
                (acc["state"] == states.index(state)) & (role == name),
                states.index(target),
            )
            for state, next_states in template.transitions.items()
            for name, target in next_states.items()
        ]
        state = case_when(cases, F.lit(_REJECTED_STATE))
        return _outcome(
            state, acc["n_accepted"] + (state != _REJECTED_STATE).cast("int")
        )

    return F.aggregate(roles, _outcome(initial_state, F.lit(0)), apply_transition)


def _validation_columns(template: ChatTemplate, outcome: Column) -> list[Column]:
    accepting = [
        i for i, state in enumerate(template.transitions) if state in template.accepting
    ]
    is_valid = outcome["state"].isin(accepting)
    return [outcome["n_accepted"].alias("n_accepted"), is_valid.alias("valid")]


def validate_turns(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCTION_TEMPLATE,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Validate role order and return ``conv_id, n_turns, n_accepted, valid`` per conversation.

    ``n_accepted`` counts the turns before the first invalid transition. A conversation is valid
    if every transition is allowed and the state machine ends in an accepting state.

    Each part of ``turns_per_part`` turn numbers is evaluated from every possible state, and the
    outcomes are then composed in order. This distributes very long conversations across tasks.
    """

    def apply_part(acc: Column, outcomes: Column) -> Column:
        part_outcome = F.get(outcomes, acc["state"])
        combined = _outcome(
            part_outcome["state"], acc["n_accepted"] + part_outcome["n_accepted"]
        )
        return F.when(acc["state"] == _REJECTED_STATE, acc).otherwise(combined)

    all_states = F.lit(list(range(len(template.transitions))))
    return (
        turns.groupBy("conv_id", F.floor(F.col("turn") / turns_per_part).alias("part"))
        .agg(
            _collect_sorted("turn", null_to_empty("role").alias("role"))["role"].alias(
                "roles"
            )
        )
        .withColumn(
            "outcomes",
            F.transform(
                all_states, lambda state: _run_state_machine(template, "roles", state)
            ),
        )
        .groupBy("conv_id")
        .agg(
            F.sum(F.size("roles")).alias("n_turns"),
            _collect_sorted("part", "outcomes").alias("parts"),
        )
        .withColumn(
            "end",
            F.aggregate("parts.outcomes", _outcome(F.lit(0), F.lit(0)), apply_part),
        )
        .select("conv_id", "n_turns", *_validation_columns(template, F.col("end")))
    )


def format_chats(
    turns: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Return each conversation's ``validate_turns`` columns, ``segments`` and formatted ``text``.

    Every ``conv_id, turn, role, text`` row is a turn, including duplicates, and invalid
    conversations are still formatted. Null turn numbers sort last, and ties are broken by role and
    escaped text. A null role or text is treated as empty. Rows with a null ``conv_id`` form one
    conversation. Other columns are dropped, and empty input produces no rows.
    """
    preamble = F.array(_segment(F.lit(template.preamble), False))
    return (
        emit_segments(turns, template)
        .groupBy("conv_id")
        .agg(
            _collect_sorted(
                "turn", null_to_empty("role").alias("role"), "segments"
            ).alias("turns")
        )
        .withColumn("end", _run_state_machine(template, "turns.role", F.lit(0)))
        .select(
            "conv_id",
            F.size("turns").cast("bigint").alias("n_turns"),
            *_validation_columns(template, F.col("end")),
            F.concat(preamble, F.flatten("turns.segments")).alias("segments"),
        )
        .withColumn("text", F.array_join("segments.text", ""))
    )


def format_parts(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCTION_TEMPLATE,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format conversations as ``conv_id, part, segments, text`` rows without splitting turns.

    Concatenating the preamble and the parts in ``part`` order gives the ``format_chats`` result.
    A part spans ``turns_per_part`` turn numbers. If duplicate or null turn numbers make it exceed
    that many turns, it is split further by turn number, role and text prefix.
    """
    block = F.struct("conv_id", F.floor(F.col("turn") / turns_per_part).alias("number"))
    keyed = turns.select("conv_id", "turn", "role", "text", block.alias("block"))
    skewed_blocks = store(
        keyed.groupBy("block").count().where(F.col("count") > turns_per_part)
    )
    role = null_to_empty("role").alias("role")
    text_prefix = F.substring(F.col("segments")[1]["text"], 1, _PARTING_CHARS).alias(
        "start"
    )
    part = F.struct(
        F.isnull("turn").alias("unnumbered"),
        F.col("block.number"),
        F.when(F.col("count").isNotNull(), F.struct("turn", role, text_prefix)).alias(
            "within"
        ),
    )
    return (
        emit_segments(
            keyed.join(with_join_hint(skewed_blocks), "block", "left"), template
        )
        .withColumn("part", part)
        .groupBy("conv_id", "part")
        .agg(
            F.flatten(_collect_sorted("turn", role, "segments")["segments"]).alias(
                "segments"
            )
        )
        .withColumn("text", F.array_join("segments.text", ""))
    )


def parse_chat(text: Column, template: ChatTemplate = INSTRUCTION_TEMPLATE) -> Column:
    """Parse a formatted conversation into an array of ``role, text`` turns."""

    def build_pattern(fmt: RoleFormat) -> str:
        prefix, placeholder, suffix = fmt.opening.partition(ROLE_PLACEHOLDER)
        role_group = "(.*?)" if placeholder else "()"
        return f"{re.escape(prefix)}{role_group}{re.escape(suffix)}(.*?){re.escape(fmt.closing)}"

    def parse_turn(turn: Column) -> Column:
        def extract_fields(fmt: RoleFormat, role: str | None = None) -> Column:
            name, body = (
                unescape(F.regexp_extract(turn, f"(?s){build_pattern(fmt)}", n))
                for n in (1, 2)
            )
            return F.struct(
                (name if role is None else F.lit(role)).alias("role"),
                body.alias("text"),
            )

        cases = [
            (turn.startswith(fmt.opening), extract_fields(fmt, role))
            for role, fmt in template.roles.items()
        ]
        return case_when(cases, extract_fields(template.other_role))

    turn_pattern = "|".join(
        map(build_pattern, [*template.roles.values(), template.other_role])
    )
    return F.transform(
        F.regexp_extract_all(text, F.lit(f"(?s){turn_pattern}"), 0), parse_turn
    )


def loss_text(segments: Column) -> Column:
    """Concatenate and unescape the segments included in the loss, with no separator."""
    return unescape(
        F.array_join(F.filter(segments, lambda segment: segment["loss"])["text"], "")
    )
