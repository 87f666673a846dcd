"""Format conversations for training using a declarative chat template.

A finite-state machine over roles validates the turn order, and each turn produces text segments
with a loss mask flag. The state after a turn is its role, so long conversations can be split into
parts and formatted in parallel: each part only needs the last role of the previous one.
Implemented entirely with DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    expr,
    flatten,
    lag,
    length,
    lit,
    max_by,
    regexp_extract,
    regexp_replace,
    replace,
    row_number,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

START = None
TURNS_PER_PART = 256

_LAST_PART = 2**63 - 1


def _default_role_transitions() -> dict[str | None, tuple[str, ...]]:
    return {
        START: ("system", "user"),
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user", "tool"),
        "tool": ("assistant", "tool"),
    }


@dataclass(frozen=True)
class ChatTemplate:
    """Configuration for turn formatting, loss masking and allowed role transitions.

    A turn is rendered as ``turn_start``, role, ``role_end``, text, ``turn_end``, ``separator``. To
    prevent turn injection, the escape character is doubled in roles and texts, and inserted after
    the first character of any marker they contain. ``transitions`` maps each role, or ``START``, to
    the roles that may follow it. A complete conversation ends with one of ``final_roles``.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "\n"
    turn_end: str = "<|im_end|>"
    separator: str = "\n"
    escape_character: str = "\\"
    loss_roles: tuple[str, ...] = ("assistant",)
    loss_on_turn_end: bool = False
    transitions: Mapping[str | None, tuple[str, ...]] = field(
        default_factory=_default_role_transitions
    )
    final_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        markers = (self.turn_start, self.turn_end)
        if len(self.escape_character) != 1 or len(self.role_end) != 1:
            raise ValueError("escape_character and role_end must be single characters")
        if self.escape_character in "".join((*markers, self.role_end)):
            raise ValueError("The escape character must not be part of the markup")
        if min(map(len, markers)) < 2 or any(
            self.role_end in marker for marker in markers
        ):
            raise ValueError(
                "A marker needs two characters or more, and must not hold role_end"
            )
        if any(
            a.endswith(b[:n])
            for a in markers
            for b in markers
            for n in range(1, len(b))
        ):
            raise ValueError(
                "A marker must not end as a marker begins, or a text could extend it"
            )

    def escape(self, text: Column) -> Column:
        escaped = replace(
            text, lit(self.escape_character), lit(2 * self.escape_character)
        )
        marker_start = (
            f"(?s)(?={_escape_regex(self.turn_start)}|{_escape_regex(self.turn_end)})."
        )
        return regexp_replace(escaped, marker_start, "$0\\" + self.escape_character)

    def unescape(self, text: Column) -> Column:
        return regexp_replace(
            text, f"(?s){_escape_regex(self.escape_character)}(.)", "$1"
        )

    def allows(self, state: Column, role: Column) -> Column:
        """Check whether the transition from ``state`` (initially null) to ``role`` is allowed."""
        allowed = lit(False)
        for from_state, next_roles in self.transitions.items():
            allowed |= state.eqNullSafe(from_state) & role.isin(*next_roles)
        return allowed

    def segments(self, role: Column, text: Column) -> Column:
        """Render a turn as an array of structs with ``kind``, ``text`` and ``loss`` fields."""

        def build_segment(kind: str, text: Column, loss: Column) -> Column:
            return struct(
                lit(kind).alias("kind"), text.alias("text"), loss.alias("loss")
            )

        role_end = lit(self.role_end)
        is_loss_role = role.isin(*self.loss_roles)
        escaped_role = replace(
            self.escape(role), role_end, lit(self.escape_character + self.role_end)
        )
        return array(
            build_segment(
                "header",
                concat(lit(self.turn_start), escaped_role, role_end),
                lit(False),
            ),
            build_segment("content", self.escape(text), is_loss_role),
            build_segment(
                "end", lit(self.turn_end), is_loss_role & lit(self.loss_on_turn_end)
            ),
            build_segment("separator", lit(self.separator), lit(False)),
        )

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation back into an array of (``role``, ``text``) structs."""
        escape = _escape_regex(self.escape_character)
        role_end = _escape_regex(self.role_end)
        role_pattern = f"(?s)^(?:[^{escape}{role_end}]++|{escape}.)*+"

        def parse_turn(formatted_turn: Column) -> Column:
            role = regexp_extract(formatted_turn, role_pattern, 0)
            text = substr(
                substring_index(formatted_turn, self.turn_end, 1), length(role) + 2
            )
            return struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        chunks = split(formatted, _escape_regex(self.turn_start))
        return transform(F.slice(chunks, 2, size(chunks)), parse_turn)


def format_parts(
    turns_df: DataFrame,
    template: ChatTemplate | None = None,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format turns in parts, without aggregating entire conversations.

    The input columns are ``conv_id``, ``turn``, ``role`` and ``text``. Each output row covers
    ``turns_per_part`` turn numbers and has ``conv_id``, ``part`` (zero-based), ``n_parts``,
    ``n_turns``, ``n_illegal`` (turns with an illegal role transition), ``end_state`` and
    ``segments``. Illegal turns are counted and formatted, and validation continues from their role.

    Null texts and roles become empty strings, which makes a null role illegal. Null turn numbers
    sort last. Ties, including duplicate rows, are retained and ordered by role and text. Rows with
    a null ``conv_id`` form one conversation. Text is never truncated. Empty input produces empty
    output, and extra columns are ignored.
    """
    template = template or ChatTemplate()
    block = coalesce(expr(f"bigint(turn) div {turns_per_part:d}"), lit(_LAST_PART))
    keyed_df = turns_df.select(
        struct("conv_id", block.alias("block")).alias("key"),
        col("turn").cast("long").alias("turn"),
        coalesce("role", lit("")).alias("role"),
        coalesce("text", lit("")).alias("text"),
    )
    conversation_window = Window.partitionBy("key.conv_id").orderBy("key.block")
    states_df = (
        keyed_df.groupBy("key")
        .agg(F.max(struct("turn", "role"))["role"].alias("end_state"))
        .withColumn("start_state", lag("end_state").over(conversation_window))
        .withColumn("part", row_number().over(conversation_window) - 1)
        .withColumn("n_parts", count("*").over(Window.partitionBy("key.conv_id")))
    )
    parts_df = keyed_df.groupBy("key").agg(
        sort_array(collect_list(struct("turn", "role", "text"))).alias("turns")
    )

    def is_illegal(turn: Column, index: Column) -> Column:
        state = when(index == 0, col("start_state")).otherwise(
            col("turns")[index - 1].role
        )
        return ~template.allows(state, turn.role)

    segments = transform("turns", lambda turn: template.segments(turn.role, turn.text))
    return parts_df.join(states_df, "key").select(
        "key.conv_id",
        "part",
        "n_parts",
        size("turns").cast("long").alias("n_turns"),
        size(F.filter("turns", is_illegal)).cast("long").alias("n_illegal"),
        "end_state",
        flatten(segments).alias("segments"),
    )


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate | None = None,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Return one formatted row per conversation. See ``format_parts`` for edge case handling.

    The output columns are ``conv_id``, ``n_turns``, ``n_illegal``, ``valid`` (no illegal turns),
    ``complete`` (ends with a final role), ``segments`` and their concatenated ``text``. Only
    multi-part conversations need another shuffle. If a conversation could be too large for a
    single row, write the output of ``format_parts`` instead.
    """
    template = template or ChatTemplate()
    parts_df = format_parts(turns_df, template, turns_per_part)
    sorted_parts = sort_array(collect_list(struct("part", "segments")))
    multi_part_df = (
        parts_df.filter("n_parts > 1")
        .groupBy("conv_id")
        .agg(
            F.sum("n_turns").alias("n_turns"),
            F.sum("n_illegal").alias("n_illegal"),
            max_by("end_state", "part").alias("end_state"),
            flatten(sorted_parts["segments"]).alias("segments"),
        )
    )
    conversations_df = (
        parts_df.filter("n_parts = 1")
        .select(*multi_part_df.columns)
        .unionByName(multi_part_df)
    )
    return conversations_df.select(
        "conv_id",
        "n_turns",
        "n_illegal",
        (col("n_illegal") == 0).alias("valid"),
        col("end_state").isin(*template.final_roles).alias("complete"),
        "segments",
        array_join("segments.text", "").alias("text"),
    )


def conversation_digests(
    turns_df: DataFrame, template: ChatTemplate | None = None
) -> DataFrame:
    """Compute checksums after a format/parse round trip to audit for data loss or masking errors.

    ``turns_sha256`` hashes the parsed roles and texts, each followed by a newline. ``loss_chars``
    and ``loss_sha256`` cover the unescaped text of all segments included in the loss.
    """
    template = template or ChatTemplate()
    loss_texts = F.filter("segments", lambda segment: segment.loss)["text"]
    parsed_df = format_conversations(turns_df, template).withColumns(
        {
            "turns": template.parse(col("text")),
            "learnt": array_join(transform(loss_texts, template.unescape), ""),
        }
    )
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    return parsed_df.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("learnt").cast("long").alias("loss_chars"),
        sha2("learnt", 256).alias("loss_sha256"),
        length("text").cast("long").alias("formatted_chars"),
        "n_illegal",
        "valid",
        "complete",
    )


def _escape_regex(text: str) -> str:
    """Escape text as a Java regex literal that is also safe inside a character class."""
    return "".join(f"\\x{{{ord(character):x}}}" for character in text)
