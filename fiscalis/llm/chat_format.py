"""Format conversations as training text with a loss mask.

A template names the control strings, the roles whose text is learned and the
allowed order of roles as a finite-state machine. Formatting gives one text per
conversation and its segments, each with a flag that says whether the training
loss covers it.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _turn_order() -> dict[str, dict[str, str]]:
    return {"start": {"system": "instructed", "user": "asked"},
            "instructed": {"user": "asked"},
            "asked": {"assistant": "answered"},
            "answered": {"user": "asked"}}


@dataclass(frozen=True)
class ChatTemplate:
    """Control strings, learned roles and turn order of a chat format.

    Every control string starts with ``<|``; inside texts that pair is escaped,
    so no text can open or close a turn.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "\n"
    turn_end: str = "<|im_end|>\n"
    learned_roles: tuple[str, ...] = ("assistant",)
    # state -> role -> next state
    transitions: Mapping[str, Mapping[str, str]] = field(default_factory=_turn_order)
    final_states: tuple[str, ...] = ("answered",)


def escape(text: Column) -> Column:
    """Put one more backslash between ``<`` and ``|``, whatever number is there."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def _escape_role(role: Column) -> Column:
    return escape(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def _unescape_role(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def _final_state(turns: Column, template: ChatTemplate) -> Column:
    moves = [(f"{state} {role}", after) for state, roles in template.transitions.items() for role, after in roles.items()]
    table = F.create_map(*[F.lit(x) for move in moves for x in move])
    return F.aggregate(turns, F.lit("start"), lambda state, turn: F.coalesce(
        F.try_element_at(table, F.concat_ws(" ", state, turn["role"])), F.lit("invalid")))


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted``, ``segments``, ``valid_order``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored. ``segments`` is an array of (text, learned) whose texts, joined, are
    ``formatted``. ``valid_order`` says whether the roles follow the template's
    turn order and end in a final state; conversations that don't are formatted
    all the same, so that the caller may count, mend or drop them.

    A null text or role counts as empty. Turns with equal numbers go by role,
    then text; repeated rows stay. Rows without a conversation id form one
    conversation. An empty table gives an empty result. A conversation's text
    is one value, so a single conversation must stay below 2 GB.
    """
    listed = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")))).alias("turns"))
    segments = F.flatten(F.transform("turns", lambda t: F.array(
        F.struct(F.concat(F.lit(template.turn_start), _escape_role(t["role"]), F.lit(template.role_end)).alias("text"),
                 F.lit(False).alias("learned")),
        F.struct(escape(t["text"]).alias("text"), t["role"].isin(*template.learned_roles).alias("learned")),
        F.struct(F.lit(template.turn_end).alias("text"), F.lit(False).alias("learned")))))
    return listed.select("conv_id", segments.alias("segments"),
                         _final_state(F.col("turns"), template).isin(*template.final_states).alias("valid_order")) \
        .select("conv_id", F.array_join(F.col("segments.text"), "").alias("formatted"), "segments", "valid_order")


def read_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The turns of a formatted text as an array of (role, text)."""
    pieces = F.filter(F.split(formatted, re.escape(template.turn_start)), lambda _, i: i > 0)
    size_end = len(template.turn_end)

    def turn(piece: Column) -> Column:
        at = F.instr(piece, template.role_end)
        start = at + len(template.role_end)
        return F.struct(
            _unescape_role(F.substring(piece, F.lit(1), at - 1)).alias("role"),
            unescape(F.substring(piece, start, F.char_length(piece) - size_end - start + 1)).alias("text"))

    return F.transform(pieces, turn)


def conversation_digests(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Check values per conversation, read back from its formatted text and segments.

    ``turns_sha256`` covers role, newline, text, newline of every turn;
    ``loss_sha256`` and ``loss_chars`` the unescaped text under the loss mask.
    """
    out = format_conversations(turns, template)
    back = read_turns(F.col("formatted"), template)
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["learned"]), lambda s: unescape(s["text"])), "")
    return out.select("conv_id", back.alias("turns"), learned.alias("learned"), "formatted", "valid_order").select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256)
        .alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"), "valid_order")
