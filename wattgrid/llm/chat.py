"""Conversations as training text, with a loss flag on every segment.

A template states the markers around a turn, the roles whose text is learned,
and the order in which roles may speak. Turn order is checked by a
finite-state machine over the roles. Everything is built-in expressions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are written: ``start`` role ``text`` content ``end``.

    ``reserved`` lists further strings that a tokenizer may read as control
    tokens; inside roles and texts they are escaped like the markers.
    ``follows`` maps a role to the roles that may come before it; ``None``
    stands for the beginning.
    """

    start: str = "<|start|>"
    text: str = "<|text|>"
    end: str = "<|end|>"
    learned: tuple[str, ...] = ("assistant",)
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|im_start|>", "<|im_end|>")
    follows: dict[str, tuple[str | None, ...]] = field(default_factory=lambda: {
        "system": (None,), "user": (None, "system", "assistant"), "assistant": ("user",)})

    def __post_init__(self) -> None:
        firsts = {c[0] for c in self.controls}
        if any(len(c) < 2 or "\\" in c or firsts & set(c[1:]) for c in self.controls):
            raise ValueError("control strings need two characters or more, no backslash, and first characters "
                             "that occur nowhere else in them")

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.start, self.text, self.end, *self.reserved)

    def escape(self, text: Column) -> Column:
        """Double backslashes, and break control strings by one after their first character."""
        begins = "|".join(f"{_quoted(c[0])}(?={_quoted(c[1:])})" for c in self.controls)
        return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), f"({begins})", "$1\\\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, r"\\(\\?)", "$1")


def _quoted(text: str) -> str:
    return re.sub(r"([^\w\s])", r"\\\1", text)


def formatted_chats(turns: DataFrame, template: ChatTemplate = ChatTemplate(), conv_id: str = "conv_id",
                    turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Format each conversation of ``turns`` (one row per turn).

    Returns ``conv_id``, ``n_turns``, ``valid`` (whether the roles speak in
    an order that the template allows) and ``segments``, an array of
    ``text`` and ``loss``; joined, the texts are the formatted conversation.

    Turns are ordered by their number, then role, then text, nulls first;
    repeated rows count as turns. Null roles and texts are empty strings.
    Conversations out of order are formatted all the same. Other columns are
    ignored.
    """
    said = F.struct(F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"),
                    F.coalesce(F.col(text), F.lit("")).alias("text"))
    chats = turns.groupBy(F.col(conv_id).alias("conv_id")).agg(F.sort_array(F.collect_list(said)).alias("turns"))
    allowed = F.array(*(F.lit(f"{before or ''}\n{after}") for after, many in template.follows.items()
                        for before in many))
    # The state is the role that spoke last; null once the order is broken.
    last = F.aggregate("turns", F.lit(""), lambda state, t: F.when(
        F.array_contains(allowed, F.concat(state, F.lit("\n"), t.role)), t.role))

    def segments(t: Column) -> Column:
        return F.array(
            _segment(F.concat(F.lit(template.start), template.escape(t.role), F.lit(template.text)), F.lit(False)),
            _segment(template.escape(t.text), t.role.isin(*template.learned)),
            _segment(F.lit(template.end), F.lit(False)))

    return chats.select("conv_id", F.size("turns").alias("n_turns"), last.isNotNull().alias("valid"),
                        F.flatten(F.transform("turns", segments)).alias("segments"))


def _segment(text: Column, loss: Column) -> Column:
    return F.struct(text.alias("text"), loss.alias("loss"))


def parsed_chats(formatted: DataFrame, template: ChatTemplate = ChatTemplate(), text: str = "formatted") -> DataFrame:
    """Add ``turns``, an array of ``role`` and ``text``, read from formatted conversations."""
    def turn(part: Column) -> Column:
        sides = F.split(F.substring_index(part, template.end, 1), _quoted(template.text))
        return F.struct(template.unescape(sides[0]).alias("role"), template.unescape(sides[1]).alias("text"))

    parts = F.split(F.col(text), _quoted(template.start))
    return formatted.withColumn("turns", F.transform(F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0))), turn))


def chat_digests(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Format conversations, read them back, and digest what was read.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, newline,
    text, newline per turn), ``loss_chars`` and ``loss_sha256`` (of the text
    to be learned), ``formatted_chars`` and ``valid``.
    """
    chats = formatted_chats(turns, template)
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s.loss), lambda s: template.unescape(s.text)), "")
    chats = parsed_chats(chats.select("conv_id", "valid", learned.alias("learned"),
                                      F.array_join("segments.text", "").alias("formatted")), template)
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return chats.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "valid")
