"""Turns conversations into training text with loss flags, by a declarative template.

The template names the marks around a turn, the roles that may follow each
other and the roles whose text counts towards the loss.  Marks that occur
inside a role or text are escaped, so the result can be read back exactly.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are marked, which role may follow which, and what is learned.

    All marks begin with ``control``, which escaped text never contains.
    """

    control: str = "<|"
    turn_start: str = "<|im_start|>"
    turn_end: str = "<|im_end|>"
    after_turn: str = "\n"
    start_state: str = "start"
    #: Allowed moves of the state machine, whose state is the role of the last turn.
    next_roles: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            "start": ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user",),
        }
    )
    learned_roles: tuple[str, ...] = ("assistant",)


def escape(text: Column, template: ChatTemplate) -> Column:
    """Text without line breaks of its header or control marks: each backslash starts a code."""
    text = F.replace(text, F.lit("\\"), F.lit("\\b"))
    head, last = template.control[:-1], template.control[-1]
    return F.replace(text, F.lit(head + last), F.lit(head + "\\p"))


def unescape(text: Column, template: ChatTemplate) -> Column:
    """The text that ``escape`` was given."""
    text = F.replace(text, F.lit("\\n"), F.lit("\n"))
    text = F.replace(text, F.lit("\\p"), F.lit(template.control[-1]))
    return F.replace(text, F.lit("\\b"), F.lit("\\"))


def _valid_order(roles: Column, template: ChatTemplate) -> Column:
    """Runs the state machine over the roles; a role that may not follow ends in no state."""
    moves = [F.lit(f"{a}\n{b}") for a, following in template.next_roles.items() for b in following]

    def step(state: Column, role: Column) -> Column:
        return F.when(F.array_contains(F.array(*moves), F.concat(state, F.lit("\n"), role)), role)

    return F.aggregate(roles, F.lit(template.start_state), step).isNotNull()


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    conversation: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """One row per conversation: its id, ``segments`` and ``valid_order``.

    ``segments`` is an array of (text, loss) in order, which joined is the
    training text; ``loss`` marks what the model learns to write.  Turns are
    ordered by number, equal numbers by role and text, and repeated rows all
    count.  A null role or text is empty, and rows without a conversation id
    form one conversation.  Turns in an order that the template doesn't allow
    are formatted all the same, with ``valid_order`` false.

    Each turn is formatted before the turns of a conversation come together.
    A conversation is one training text, so it must fit into a task's memory.
    """
    role_text = F.coalesce(F.col(role), F.lit(""))
    header = F.replace(escape(role_text, template), F.lit("\n"), F.lit("\\n"))
    rows = turns.select(
        F.col(conversation),
        F.struct(
            F.col(turn).alias("turn"),
            role_text.alias("role"),
            escape(F.coalesce(F.col(text), F.lit("")), template).alias("body"),
            F.concat(F.lit(template.turn_start), header, F.lit("\n")).alias("head"),
        ).alias("__turn"),
    )
    learned = F.array(*map(F.lit, template.learned_roles))

    def segments(t: Column) -> Column:
        parts = (
            (t["head"], F.lit(False)),
            (t["body"], F.array_contains(learned, t["role"])),
            (F.lit(template.turn_end + template.after_turn), F.lit(False)),
        )
        return F.array(*(F.struct(part.alias("text"), loss.alias("loss")) for part, loss in parts))

    grouped = rows.groupBy(conversation).agg(F.array_sort(F.collect_list("__turn")).alias("__turns"))
    return grouped.select(
        conversation,
        F.flatten(F.transform("__turns", segments)).alias("segments"),
        _valid_order(F.transform("__turns", lambda t: t["role"]), template).alias("valid_order"),
    )


def read_chats(formatted: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Read formatted conversations back from their training text and loss flags.

    Adds ``formatted`` (the training text), ``turns`` (array of role and text)
    and ``learned`` (all text under the loss flags, unescaped) and drops the
    segments.
    """

    def joined(segments: Column) -> Column:
        return F.array_join(F.transform(segments, lambda s: s["text"]), "")

    def parsed(piece: Column) -> Column:
        body = F.substring_index(piece, template.turn_end, 1)
        role = F.substring_index(body, "\n", 1)
        text = F.substring(body, F.char_length(role) + 2, F.char_length(body))
        return F.struct(
            unescape(role, template).alias("role"), unescape(text, template).alias("text")
        )

    pieces = F.split(F.col("formatted"), r"\Q" + template.turn_start + r"\E")
    return (
        formatted.withColumn("formatted", joined(F.col("segments")))
        .withColumn("turns", F.transform(F.slice(pieces, 2, F.size(pieces)), parsed))
        .withColumn("learned", unescape(joined(F.filter("segments", lambda s: s["loss"])), template))
        .drop("segments")
    )
