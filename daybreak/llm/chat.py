"""Chat formatting from a declarative template, using only built-in DataFrame functions.

The template's roles are the states of a finite-state machine that validates turn order. Each turn
is split into text segments, each with a flag indicating whether the training loss applies to it.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import combinations, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    flatten,
    isnull,
    lag,
    lead,
    length,
    lit,
    map_from_arrays,
    max_by,
    replace,
    row_number,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    try_element_at,
    when,
)

from daybreak.functions.rows import make_struct

BLOCK_TURNS = 1_024
_END_BLOCK_SENTINEL = 2**63 - 1


@dataclass(frozen=True)
class Role:
    """A chat role: its turn markers, allowed state transitions and loss mask settings."""

    opening: str
    closing: str
    followers: tuple[str, ...]
    may_start: bool = False
    may_end: bool = False
    loss_on_text: bool = False
    loss_on_closing: bool = False


@dataclass(frozen=True)
class Template:
    """A chat template. Raises ``ValueError`` if message text could spoof one of its markers.

    Attributes:
        begin: prefix written once, before the first turn.
        unknown: fallback markers for an unlisted role, placed before its name, after its name and
            after the text.
        escape: the escape character. In message text it is encoded as ``<escape>0;``, and the n-th
            control string as ``<escape>n;``.
        reserved: additional control strings, such as special tokens contained in the markers.
    """

    roles: Mapping[str, Role]
    begin: str = ""
    unknown: tuple[str, str, str] = ("[ROLE]", "[/ROLE]", "[/TURN]")
    escape: str = "␛"
    reserved: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        openings = [role.opening for role in self.roles.values()] + [self.unknown[0]]
        if any(_is_either_prefix(*pair) for pair in combinations(openings, 2)):
            raise ValueError(
                "every role needs an opening marker that does not begin another"
            )
        if any(
            name not in self.roles
            for role in self.roles.values()
            for name in role.followers
        ):
            raise ValueError("a role is followed by one that the template lacks")
        if len(self.escape) != 1 or self.escape in "0123456789;" + "".join(
            self.controls
        ):
            raise ValueError(
                "the escape must be one character that no marker or code contains"
            )
        if any(control[0] in "0123456789;" for control in self.controls):
            raise ValueError("a marker cannot begin with a digit or a semicolon")
        for marker, opening in product(self.controls, openings):
            marker_suffixes = (marker[i:] for i in range(1, len(marker)))
            opening_suffixes = (opening[i:] for i in range(1, len(opening)))
            if any(_is_either_prefix(s, opening) for s in marker_suffixes) or any(
                _is_either_prefix(s, marker) for s in opening_suffixes
            ):
                raise ValueError(f"text next to {marker!r} could complete {opening!r}")

    @property
    def controls(self) -> list[str]:
        """The control strings to escape in message text, longest first."""
        markers = {
            m for role in self.roles.values() for m in (role.opening, role.closing)
        }
        markers |= {self.begin, *self.unknown, *self.reserved}
        return sorted(markers - {""}, key=lambda marker: (-len(marker), marker))

    def escaped(self, text: Column) -> Column:
        """Escape all control strings in ``text``."""
        for literal, escape_sequence in self._codes():
            text = replace(text, lit(literal), lit(escape_sequence))
        return text

    def unescaped(self, text: Column) -> Column:
        """Restore the original text; the exact inverse of ``escaped``."""
        for literal, escape_sequence in reversed(self._codes()):
            text = replace(text, lit(escape_sequence), lit(literal))
        return text

    def _codes(self) -> list[tuple[str, str]]:
        return [
            (s, f"{self.escape}{n};")
            for n, s in enumerate([self.escape, *self.controls])
        ]


def _is_either_prefix(first: str, second: str) -> bool:
    return first.startswith(second) or second.startswith(first)


INSTRUCT = Template(
    begin="<s>",
    roles={
        "system": Role("[SYS]", "[/SYS]", followers=("user",), may_start=True),
        "user": Role("[INST]", "[/INST]", followers=("assistant",), may_start=True),
        "assistant": Role(
            "[REPLY]", "</s>", followers=("user",), may_end=True, loss_on_text=True
        ),
    },
)

CHATML = Template(
    roles={
        "system": Role(
            "<|im_start|>system\n", "<|im_end|>\n", ("user",), may_start=True
        ),
        "user": Role(
            "<|im_start|>user\n", "<|im_end|>\n", ("assistant",), may_start=True
        ),
        "assistant": Role(
            "<|im_start|>assistant\n",
            "<|im_end|>\n",
            ("user", "tool"),
            may_end=True,
            loss_on_text=True,
            loss_on_closing=True,
        ),
        "tool": Role("<|im_start|>tool\n", "<|im_end|>\n", ("tool", "assistant")),
    },
    reserved=("<|im_start|>", "<|im_end|>"),
)


def format_turns(
    turns_df: DataFrame, template: Template = INSTRUCT, block_turns: int = BLOCK_TURNS
) -> DataFrame:
    """Validate and format rows of ``conv_id``, ``turn``, ``role`` and ``text``; no row is dropped.

    Returns ``conv_id``, a zero-based ``position``, ``role``, ``segments`` and ``fault`` (the
    validation error, or null). Other input columns are ignored. Rows are ordered by turn, role and
    text, nulls last. A null text or role is treated as empty, null ids form one conversation, and
    a null or duplicate turn number is a validation error.

    Conversations are partitioned into blocks of ``block_turns`` turn numbers to spread very long
    ones across tasks. Only each block's row count and final state carry over to the next block.
    """
    block_number = coalesce(expr(f"turn div {block_turns:d}"), lit(_END_BLOCK_SENTINEL))
    block_key = struct("conv_id", block_number.alias("number"))
    keyed_df = turns_df.select(block_key.alias("block"), "turn", "role", "text")
    role = coalesce("role", lit(""))

    block_window = Window.partitionBy("block.conv_id").orderBy("block.number")
    final_state = max_by(role, struct("turn", isnull("role"), "role"))
    block_boundaries_df = (
        keyed_df.groupBy("block")
        .agg(count("*").alias("size"), final_state.alias("state"))
        .select(
            "block",
            (F.sum("size").over(block_window) - col("size")).alias("turns_before"),
            lag("state").over(block_window).alias("entry_state"),
            lead(lit(True)).over(block_window).alias("continued"),
        )
        .filter("turns_before > 0 OR continued")
    )

    turn_window = Window.partitionBy("block").orderBy(
        asc_nulls_last("turn"), asc_nulls_last("role"), asc_nulls_last("text")
    )
    ranked_df = keyed_df.withColumns(
        {
            "place": row_number().over(turn_window).cast("long") - 1,
            "last_role": lag(role).over(turn_window),
            "last_turn": lag("turn").over(turn_window),
            "followed": lead(lit(True)).over(turn_window),
        }
    ).join(block_boundaries_df, "block", "left")

    prev_role = coalesce("last_role", "entry_state")
    is_last = coalesce("followed", "continued").isNull()
    validation_error = (
        when(col("turn").isNull(), "no turn number")
        .when(col("turn") == col("last_turn"), "repeated turn number")
        .otherwise(_transition_error(template, prev_role, role, is_last))
    )
    return ranked_df.select(
        "block.conv_id",
        (col("place") + coalesce("turns_before", lit(0))).alias("position"),
        "role",
        _build_segments(
            template, role, coalesce("text", lit("")), prev_role.isNull()
        ).alias("segments"),
        validation_error.alias("fault"),
    )


def render(formatted_df: DataFrame, max_turns: int | None = None) -> DataFrame:
    """Concatenate turns into samples: ``conv_id``, ``part``, ``text``, ``segments``, ``valid``.

    Each sample is one row, so set ``max_turns`` to split conversations that are too long for a
    single row. A sample is valid if all its turns passed validation.
    """
    part = expr(f"position div {max_turns:d}") if max_turns else lit(0).cast("long")
    sorted_turns = sort_array(collect_list(struct("position", "segments")))
    samples_df = formatted_df.groupBy("conv_id", part.alias("part")).agg(
        flatten(sorted_turns["segments"]).alias("segments"),
        (count("fault") == 0).alias("valid"),
    )
    text = array_join("segments.text", "")
    return samples_df.select("conv_id", "part", text.alias("text"), "segments", "valid")


def parse(text: Column, template: Template = INSTRUCT) -> Column:
    """Parse rendered text into an array of turns, each with a ``role`` and the original ``text``."""
    role_prefix, role_suffix, turn_suffix = template.unknown
    openings = [role.opening for role in template.roles.values()] + [role_prefix]

    def strip_markers(turn: Column, start: Column, closing: str) -> Column:
        return substring(turn, start + 1, length(turn) - start - len(closing))

    def parse_turn(turn: Column) -> Column:
        header = substring_index(turn, role_suffix, 1)
        role_name = strip_markers(header, lit(len(role_prefix)), "")
        content = strip_markers(turn, length(header) + len(role_suffix), turn_suffix)
        for known_name, role in template.roles.items():
            matches = turn.startswith(role.opening)
            role_content = strip_markers(turn, lit(len(role.opening)), role.closing)
            role_name = when(matches, known_name).otherwise(role_name)
            content = when(matches, role_content).otherwise(content)
        return make_struct(
            role=template.unescaped(role_name), text=template.unescaped(content)
        )

    opening_pattern = "|".join(map(re.escape, openings))
    chunks = split(text, f"(?={opening_pattern})")
    return transform(
        F.filter(chunks, lambda chunk: chunk.rlike(f"^(?:{opening_pattern})")),
        parse_turn,
    )


def extract_loss_text(segments: Column, template: Template = INSTRUCT) -> Column:
    """Concatenate, in order, the segments that contribute to the loss and unescape the result."""
    loss_segments = F.filter(segments, lambda segment: segment["loss"])
    return template.unescaped(array_join(loss_segments["text"], ""))


def _transition_error(
    template: Template, prev_role: Column, role: Column, is_last: Column
) -> Column:
    """Return the role transition's error, or null. ``prev_role`` is null on the first turn."""
    allowed_roles = _get_role_attribute(template, "followers", prev_role).cast(
        "array<string>"
    )
    return (
        when(~role.isin(*template.roles), "unknown role")
        .when(
            prev_role.isNull() & ~_get_role_attribute(template, "may_start", role),
            "cannot start",
        )
        .when(~array_contains(allowed_roles, role), "out of order")
        .when(is_last & ~_get_role_attribute(template, "may_end", role), "cannot end")
    )


def _build_segments(
    template: Template, role: Column, text: Column, is_first: Column
) -> Column:
    def make_segment(content: Column, loss: Column) -> Column:
        return make_struct(text=content, loss=coalesce(loss, lit(False)))

    role_prefix, role_suffix, turn_suffix = map(lit, template.unknown)
    fallback_opening = concat(role_prefix, template.escaped(role), role_suffix)
    opening = coalesce(_get_role_attribute(template, "opening", role), fallback_opening)
    closing = coalesce(_get_role_attribute(template, "closing", role), turn_suffix)
    return array(
        make_segment(
            concat(when(is_first, template.begin).otherwise(""), opening), lit(False)
        ),
        make_segment(
            template.escaped(text), _get_role_attribute(template, "loss_on_text", role)
        ),
        make_segment(closing, _get_role_attribute(template, "loss_on_closing", role)),
    )


def _get_role_attribute(template: Template, attribute: str, role: Column) -> Column:
    """Look up an attribute by role name, returning null for an unknown role."""
    values = [getattr(role_spec, attribute) for role_spec in template.roles.values()]
    literals = [
        lit(list(value) if isinstance(value, tuple) else value) for value in values
    ]
    return try_element_at(
        map_from_arrays(lit(list(template.roles)), array(*literals)), role
    )
