"""Render conversations as training text with a loss mask, using only Spark built-in functions.

A template defines the turn delimiters, the segments included in the loss, and a finite-state machine whose state is
the previous turn's role. Conversations are rendered in chunks ("pieces") with a bounded number of turns. Only the state
is passed between pieces, so a conversation of any length can be distributed across all tasks.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.functions.structs import make_struct
from tickerloom.llm.columns import text_or_empty

START_STATE = None


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as three segments: `header` (opening, role, separator), `text` and `footer` (closing).

    `transitions` lists the allowed (state, next role) pairs, where a state is a role or `START_STATE`. `final_roles`
    lists the roles that may end a conversation, and `loss` the (role, segment) pairs included in the loss. In texts and
    roles, `escape` is encoded as `escape` + "0;" and the n-th control string as `escape` + "n;". This encoding is
    reversible and prevents a text from injecting a turn.
    """

    opening: str = "<|im_start|>"
    separator: str = "\n"
    closing: str = "<|im_end|>\n"
    control_strings: tuple[str, ...] = ("<|im_start|>", "<|im_end|>")
    escape: str = "\N{SYMBOL FOR ESCAPE}"
    transitions: tuple[tuple[str | None, str], ...] = (
        (START_STATE, "system"),
        (START_STATE, "user"),
        ("system", "user"),
        ("user", "assistant"),
        ("assistant", "user"),
        ("assistant", "tool"),
        ("tool", "tool"),
        ("tool", "assistant"),
    )
    final_roles: tuple[str, ...] = ("assistant",)
    loss: tuple[tuple[str, str], ...] = (("assistant", "text"),)

    def __post_init__(self) -> None:
        markers = (*self.control_strings, self.separator)
        if len(self.escape) != 1 or any(
            not marker or self.escape in marker or marker[0] in "0123456789;"
            for marker in markers
        ):
            raise ValueError(
                "The escape must be one character, and no control string may overlap an escape code"
            )
        if not any(control in self.closing for control in self.control_strings):
            raise ValueError(
                "The closing must contain a control string, or a text could forge it"
            )

    def escape_text(self, text: Column) -> Column:
        return self._encode(text, self.control_strings)

    def escape_role(self, role: Column) -> Column:
        return self._encode(role, (*self.control_strings, self.separator))

    def unescape(self, escaped: Column) -> Column:
        """Decode an escaped text or role, or any concatenation of them."""
        for code, marker in reversed(
            list(enumerate((self.escape, *self.control_strings, self.separator)))
        ):
            escaped = F.replace(escaped, F.lit(f"{self.escape}{code};"), F.lit(marker))
        return escaped

    def _encode(self, text: Column, markers: Sequence[str]) -> Column:
        for code, marker in enumerate((self.escape, *markers)):
            text = F.replace(text, F.lit(marker), F.lit(f"{self.escape}{code};"))
        return text

    def segments(self, role: Column, text: Column) -> Column:
        """Return the segments of one turn as an array of (kind, text, loss) structs."""
        contents = {
            "header": F.concat(
                F.lit(self.opening), self.escape_role(role), F.lit(self.separator)
            ),
            "text": self.escape_text(text),
            "footer": F.lit(self.closing),
        }
        loss_mask = {
            kind: role.isin([name for name, segment in self.loss if segment == kind])
            for kind in contents
        }
        return F.array(
            *(
                make_struct(kind=F.lit(kind), text=contents[kind], loss=loss_mask[kind])
                for kind in contents
            )
        )

    def allows(self, state: Column, role: Column) -> Column:
        """Check whether the transition from `state` to `role` is allowed. The start state is null."""
        transitions = [
            make_struct(state=F.lit(src).cast("string"), role=F.lit(dst))
            for src, dst in self.transitions
        ]
        return F.array_contains(
            F.array(*transitions), make_struct(state=state, role=role)
        )

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of (role, text) structs."""

        def parse_turn(raw_turn: Column) -> Column:
            body = F.substr(raw_turn, F.lit(len(self.opening) + 1))
            text = F.substr(body, F.instr(body, self.separator) + len(self.separator))
            return make_struct(
                role=self.unescape(F.substring_index(body, self.separator, 1)),
                text=self.unescape(text),
            )

        return F.transform(
            F.filter(
                F.split(formatted, re.escape(self.closing)),
                lambda raw_turn: raw_turn != "",
            ),
            parse_turn,
        )


def format_chats(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), piece_turns: int = 256
) -> DataFrame:
    """Render rows of `conv_id`, `turn`, `role` and `text` as one row per piece of `piece_turns` turn numbers.

    Returns `conv_id`, `piece` (a zero-based index), `n_turns`, `segments`, `misplaced_turns` (turn numbers with an
    invalid transition; validation continues from their role) and `unfinished` (true if this is the last piece and it
    does not end in a final role). Invalid turns are still rendered, and other input columns are ignored.

    A null text or role is treated as empty. Null turn numbers sort last, ties are broken by role and text, and duplicate
    rows are kept as separate turns. Rows with a null `conv_id` form one conversation.
    """
    message_struct = make_struct(
        turn=F.col("turn").cast("bigint"),
        role=F.coalesce("role", F.lit("")),
        text=text_or_empty(),
    )
    message_rows = turns.select(
        "conv_id",
        F.expr(f"turn div {piece_turns}").alias("stretch"),
        message_struct.alias("message"),
    )
    # Union the small entry-state rows with the turns, so that the turns are shuffled only once.
    pieces = (
        message_rows.unionByName(
            _compute_entry_states(message_rows), allowMissingColumns=True
        )
        .groupBy("conv_id", "stretch")
        .agg(
            F.sort_array(F.collect_list("message")).alias("messages"),
            F.max("entry").alias("entry"),
        )
    )
    messages = F.col("messages")
    entry = F.col("entry")
    segments = F.flatten(
        F.transform(
            messages, lambda message: template.segments(message.role, message.text)
        )
    )

    def is_invalid_transition(message: Column, index: Column) -> Column:
        return ~template.allows(
            F.coalesce(F.get(messages, index - 1).role, entry.state), message.role
        )

    return pieces.select(
        "conv_id",
        entry.piece.alias("piece"),
        F.size(messages).cast("bigint").alias("n_turns"),
        segments.alias("segments"),
        F.filter(messages, is_invalid_transition).turn.alias("misplaced_turns"),
        (
            entry.is_last & ~F.element_at(messages, -1).role.isin(*template.final_roles)
        ).alias("unfinished"),
    )


def assemble_chats(pieces: DataFrame) -> DataFrame:
    """Merge the pieces from `format_chats` into one row per conversation. Each conversation must fit in task memory.

    Returns `conv_id`, `n_turns`, `segments`, `formatted` (the concatenated segments), `misplaced_turns` and `valid`
    (whether the state machine accepts the conversation).
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("piece", "segments", "misplaced_turns"))
    )
    segments = F.flatten(F.col("pieces").segments)
    misplaced_turns = F.flatten(F.col("pieces").misplaced_turns)
    return (
        pieces.groupBy("conv_id")
        .agg(
            F.sum("n_turns").alias("n_turns"),
            sorted_pieces.alias("pieces"),
            F.bool_or("unfinished").alias("unfinished"),
        )
        .select(
            "conv_id",
            "n_turns",
            segments.alias("segments"),
            F.array_join(segments.text, "").alias("formatted"),
            misplaced_turns.alias("misplaced_turns"),
            ((F.size(misplaced_turns) == 0) & ~F.col("unfinished")).alias("valid"),
        )
    )


def _compute_entry_states(message_rows: DataFrame) -> DataFrame:
    """Compute each piece's `entry` struct: its index, the previous piece's final state, and whether it is the last."""
    conversation_window = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("stretch")
    )
    entry = make_struct(
        piece=F.row_number().over(conversation_window) - 1,
        state=F.lag("last.role").over(conversation_window),
        is_last=F.lead("last.role").over(conversation_window).isNull(),
    )
    return (
        message_rows.groupBy("conv_id", "stretch")
        .agg(F.max(F.struct("message.turn", "message.role")).alias("last"))
        .select("conv_id", "stretch", entry.alias("entry"))
    )
