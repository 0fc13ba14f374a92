"""Chat formatting: conversations as marked-up training texts with a loss flag for every segment.

A declarative template names the markers and the roles whose text is learned. A
finite-state machine over the roles checks the order of turns; its states are the
roles, and its table lists which role may follow which. Conversations that break
the order are formatted like all others and carry the first offending turn, so
that the caller decides what to do with them.

Control strings inside a text are escaped, so that a marker in the output is
always one of the template's; `read_turns` takes the output apart again. All of it
is built-in column functions. A conversation is one training text and must fit a
task's memory, as its text must anyway.

Turns are ordered by turn number, equal numbers by role and text. A null role or
text is empty; a null conversation id is a conversation of its own.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """Markers around each turn, and the table of allowed turns (state -> next roles; "" is the start)."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    learned: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user", "tool"), "tool": ("assistant",)}
    )
    final: tuple[str, ...] = ("assistant",)


CHATML = Template()


def escape(text: Column) -> Column:
    r"""No "<|" is left: one backslash more goes between the two characters, however many are there."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def segments_of(role: Column, text: Column, template: Template) -> Column:
    """A turn as an array of segments: the opening marker with the role, the text, the closing marker."""
    segment = lambda s, loss: F.struct(s.alias("text"), loss.alias("loss"))
    return F.array(
        segment(F.concat(F.lit(template.start), F.url_encode(role), F.lit("\n")), F.lit(False)),
        segment(escape(text), role.isin(*template.learned)),
        segment(F.lit(template.end + "\n"), F.lit(False)),
    )


def first_break(roles: Column, template: Template) -> Column:
    """Index of the first turn (from 0) that the state machine refuses; their number if the end comes too soon; else null."""
    moves = [F.lit(f"{state}>{role}") for state, after in template.follows.items() for role in after]
    start = F.struct(F.lit("").alias("state"), F.lit(0).alias("at"), F.lit(None).cast("int").alias("broken"))
    step = lambda s, role: F.struct(
        role.alias("state"),
        (s["at"] + 1).alias("at"),
        F.when(s["broken"].isNull() & ~F.array_contains(F.array(*moves), F.concat(s["state"], F.lit(">"), role)), s["at"]).otherwise(s["broken"]).alias("broken"),
    )
    return F.aggregate(roles, start, step, lambda s: F.coalesce(s["broken"], F.when(~s["state"].isin(*template.final), s["at"])))


def format_chats(conversations: DataFrame, template: Template = CHATML) -> DataFrame:
    """One row per conversation: conv_id, segments (array of text, loss), broken_at (see `first_break`)."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turns = conversations.select("conv_id", F.struct("turn", role.alias("role"), text.alias("text")).alias("t"))
    turns = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    return turns.select(
        "conv_id",
        F.flatten(F.transform("turns", lambda t: segments_of(t["role"], t["text"], template))).alias("segments"),
        first_break(F.transform("turns", lambda t: t["role"]), template).alias("broken_at"),
    )


def formatted(segments: Column) -> Column:
    """The training text."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_turns(text: Column, template: Template = CHATML) -> Column:
    """The turns of a formatted text, as an array of (role, text)."""
    parts = F.split(text, _quoted(template.start))
    parts = F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0)))

    def turn(part: Column) -> Column:
        head = F.substring_index(part, "\n", 1)
        skip = F.length(head) + 1
        body = F.substring(part, skip + 1, F.length(part) - skip - len(template.end) - 1)
        return F.struct(F.url_decode(head).alias("role"), unescape(body).alias("text"))

    return F.transform(parts, turn)


def _quoted(s: str) -> str:
    return "".join("\\" + c if not c.isalnum() and c != "_" else c for c in s)


def learned_text(segments: Column) -> Column:
    """All text under the loss mask, as it was before escaping, with nothing in between."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
