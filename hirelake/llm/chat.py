"""Conversations as training text: turns between markers, with the texts a model learns from flagged.

A ``Template`` says how a turn is written, which roles' texts are learned and, as a finite-state
machine, which role may follow which. Markers inside a role or text get a backslash after their
first character, and those written that way already get one more, so the formatted text reads back
exactly.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, BROKEN = "start", ""


@dataclass(frozen=True)
class Template:
    """A turn is ``begin``, its role, ``says``, its text and ``end``.

    ``steps`` maps a state and a role to the next state, from ``START`` on; a conversation may end
    in the states ``ends``. Only texts of the roles ``learned`` count for the loss.
    """

    begin: str = "<turn>"
    says: str = "<says>"
    end: str = "</turn>"
    learned: tuple[str, ...] = ("assistant",)
    steps: Mapping[tuple[str, str], str] = field(default_factory=lambda: {
        (START, "system"): "told",
        (START, "user"): "asked",
        ("told", "user"): "asked",
        ("asked", "assistant"): "answered",
        ("answered", "user"): "asked",
    })
    ends: tuple[str, ...] = ("answered",)

    def __post_init__(self):
        marks = self.marks
        if any(len(m) < 2 or "\\" in m for m in marks) or len(set(marks)) < 3:
            raise ValueError("markers must be three different texts of two characters or more, without backslashes")
        for a, b in product(marks, repeat=2):
            if a != b and a in b or any(a.endswith(b[:k]) for k in range(1, min(len(a), len(b)))):
                raise ValueError(f"markers must not overlap: {a!r} and {b!r}")

    @property
    def marks(self) -> tuple[str, str, str]:
        return self.begin, self.says, self.end


def _quoted(text: str) -> str:
    return f"\\Q{text}\\E"


def escape(text: Column, template: Template) -> Column:
    """``text`` without any marker: each gets a backslash after its first character."""
    places = "|".join(rf"(?<={_quoted(m[0])})(?=\\*{_quoted(m[1:])})" for m in template.marks)
    return F.regexp_replace(text, places, r"\\")


def unescape(text: Column, template: Template) -> Column:
    """What ``escape`` was given."""
    places = "|".join(rf"(?<={_quoted(m[0])})\\(?=\\*{_quoted(m[1:])})" for m in template.marks)
    return F.regexp_replace(text, places, "")


def format_chats(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """One row per conversation: its text in ``segments``, and the turn that breaks the order, if any.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Each segment has a ``text`` and whether
    it counts for the ``loss``; joined, they are the formatted conversation, which has to fit into one
    row. ``fault`` is the number, from 1, of the first turn whose role may not come there, one more
    than there are turns if the conversation may not end yet, and null if all is in order.
    Conversations with a fault are formatted all the same.

    A null role or text is empty. Turns with equal numbers come in order of role and text, repeated
    rows stay, and turns without a number come last. Rows without ``conv_id`` are one conversation. An
    empty table gives an empty one.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    written = turns.select(
        "conv_id", F.struct(F.col("turn").isNull().alias("unplaced"), "turn", role.alias("role"), escape(text, template).alias("text")).alias("said"))
    chats = written.groupBy("conv_id").agg(F.array_sort(F.collect_list("said")).alias("said"))

    steps = F.create_map(*[F.lit(x) for (state, r), to in template.steps.items() for x in (f"{state} {r}", to)])

    def step(at: Column, said: Column) -> Column:
        to = F.coalesce(F.try_element_at(steps, F.concat(at["state"], F.lit(" "), said["role"])), F.lit(BROKEN))
        return F.struct(to.alias("state"), (at["right"] + F.when(to == BROKEN, 0).otherwise(1)).alias("right"))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def segments(said: Column) -> Column:
        head = F.concat(F.lit(template.begin), escape(said["role"], template), F.lit(template.says))
        return F.array(segment(head, F.lit(False)), segment(said["text"], said["role"].isin(*template.learned)),
                       segment(F.lit(template.end), F.lit(False)))

    begin = F.struct(F.lit(START).alias("state"), F.lit(0).alias("right"))
    ended = F.aggregate("said", begin, step)
    return chats.withColumn("ended", ended).select(
        "conv_id", F.flatten(F.transform("said", segments)).alias("segments"),
        F.when(~F.col("ended.state").isin(*template.ends), F.col("ended.right") + 1).alias("fault"))


def formatted(segments: Column) -> Column:
    """The conversation's whole text."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned(segments: Column, template: Template = Template()) -> Column:
    """Texts that count for the loss, as they were before formatting."""
    return F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"], template))


def read_turns(text: Column, template: Template = Template()) -> Column:
    """The turns of a formatted conversation: an array of ``role`` and ``text``."""

    def turn(part: Column) -> Column:
        head = F.substring_index(part, template.says, 1)
        return F.struct(
            unescape(F.substr(head, F.lit(len(template.begin) + 1)), template).alias("role"),
            unescape(F.substr(part, F.length(head) + len(template.says) + 1), template).alias("text"))

    parts = F.split(text, _quoted(template.end), -1)
    return F.transform(F.slice(parts, 1, F.size(parts) - 1), turn)
