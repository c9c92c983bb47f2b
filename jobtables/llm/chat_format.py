"""Chat training texts: conversations written out by a template, with the parts that a model learns from.

A template states the marks around each role's turns, which roles are learned, and
which role may follow which.  The last part is a finite-state machine that checks
the order of turns.  The output is a list of segments: marks and texts, each with a
flag that says whether it counts for the loss.

Texts can hold strings that look like marks.  Such a string gets a backslash after
its first character, one more than it already has there, so a text can neither end
its own turn nor start another, and taking one backslash away gives it back.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtables.functions.once import with_column_once

#: Marks of turns whose role the template does not know: the role is written out between the first two.
OTHER = ("[TURN]", "[:]", "[/TURN]")


@dataclass(frozen=True)
class ChatTemplate:
    """How conversations are written.

    A control string has at least two characters and its first one occurs in no
    control string again, nor does it end any; the marks around texts hold control
    strings and blanks only.
    """

    marks: Mapping[str, tuple[str, str]] = field(default_factory=lambda: {
        "system": ("[SYS] ", " [/SYS]"),
        "user": ("[INST] ", " [/INST]"),
        "assistant": (" ", "</s>"),
    })
    learned: tuple[str, ...] = ("assistant",)
    control: tuple[str, ...] = ("<s>", "</s>", "[SYS]", "[/SYS]", "[INST]", "[/INST]", *OTHER)
    start: str = "start"
    steps: Mapping[tuple[str, str], str] = field(default_factory=lambda: {
        ("start", "system"): "briefed",
        ("start", "user"): "asked",
        ("briefed", "user"): "asked",
        ("asked", "assistant"): "answered",
        ("answered", "user"): "asked",
    })
    complete: tuple[str, ...] = ("answered",)

    def _lookalike(self) -> tuple[str, str]:
        """Patterns of a control string's first character, and of the rest."""
        first = "".join(sorted({re.escape(c[0]) for c in self.control}))
        return f"([{first}])", "(?:" + "|".join(re.escape(c[1:]) for c in self.control) + ")"

    def escaped(self, text: Column) -> Column:
        first, rest = self._lookalike()
        return F.regexp_replace(text, rf"{first}(\\*{rest})", r"$1\\$2")

    def unescaped(self, text: Column) -> Column:
        first, rest = self._lookalike()
        return F.regexp_replace(text, rf"{first}\\(\\*{rest})", "$1$2")

    def final_state(self, roles: Column) -> Column:
        """State after all roles and number of turns taken; the machine halts before a turn that may not follow."""
        table = F.create_map(*(F.lit(x) for (state, role), to in self.steps.items() for x in (f"{state} {role}", to)))

        def move(at: Column, role: Column) -> Column:
            to = F.when(~at["halted"], F.try_element_at(table, F.concat_ws(" ", at["state"], role)))
            return F.struct(
                F.coalesce(to, at["state"]).alias("state"),
                (at["taken"] + to.isNotNull().cast("int")).alias("taken"),
                to.isNull().alias("halted"),
            )

        begin = F.struct(F.lit(self.start).alias("state"), F.lit(0).alias("taken"), F.lit(False).alias("halted"))
        return F.aggregate(roles, begin, move)


CHAT = ChatTemplate()


def _segment(text: Column | str, loss: bool = False) -> Column:
    return F.struct((F.lit(text) if isinstance(text, str) else text).alias("text"), F.lit(loss).alias("loss"))


def format_conversations(turns: DataFrame, template: ChatTemplate = CHAT) -> DataFrame:
    """Write out every conversation.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``, one row per turn.  Returns ``conv_id``,
    ``segments`` (``text`` and ``loss`` of each mark and each text, in order; joined they
    are the training text), ``in_order`` (the roles follow each other as the template
    says, up to a complete exchange) and ``turns_in_order`` (how many do from the start).

    Conversations out of order are written out as well.  Turns are ordered by
    ``turn``, null first, and equal ones by role and written text.  A null role or text counts
    as empty, repeated rows are repeated turns, and rows without ``conv_id`` form one
    conversation.  Other columns are ignored.  A conversation is one output row, so
    it has to fit into a task.
    """
    text, role = template.escaped(F.coalesce("text", F.lit(""))), F.coalesce("role", F.lit(""))
    written = F.array(_segment(OTHER[0]), _segment(template.escaped(role)), _segment(OTHER[1]), _segment(text), _segment(OTHER[2]))
    for name, (before, after) in template.marks.items():
        own = F.array(_segment(before), _segment(text, name in template.learned), _segment(after))
        written = F.when(role == name, own).otherwise(written)
    rows = turns.select("conv_id", F.struct("turn", role.alias("role"), written.alias("segments")).alias("item"))
    grouped = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("item")).alias("items"))
    return with_column_once(grouped, "state", template.final_state(F.col("items.role"))).select(
        "conv_id",
        F.flatten("items.segments").alias("segments"),
        (~F.col("state.halted") & F.col("state.state").isin(*template.complete)).alias("in_order"),
        F.col("state.taken").cast("long").alias("turns_in_order"),
    )


def joined_text(segments: Column) -> Column:
    """The training text."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned_text(segments: Column, template: ChatTemplate = CHAT) -> Column:
    """All text that counts for the loss, as it was before it was escaped."""
    own = F.filter(segments, lambda s: s["loss"])
    return F.array_join(F.transform(own, lambda s: template.unescaped(s["text"])), "")


def read_turns(text: Column, template: ChatTemplate = CHAT) -> Column:
    """The turns (``role`` and ``text``) that a training text holds."""
    marks = {**template.marks, None: (OTHER[0], OTHER[2])}
    pattern = "|".join(f"{re.escape(a)}.*?{re.escape(b)}" for a, b in sorted(marks.values(), key=lambda m: -len(m[0])))

    def parsed(turn: Column) -> Column:
        body = F.substring(turn, len(OTHER[0]) + 1, F.length(turn) - len(OTHER[0] + OTHER[2]))
        at = F.locate(OTHER[1], body)
        role, said = F.substring(body, F.lit(1), at - 1), F.substring(body, at + len(OTHER[1]), F.length(body))
        found = F.struct(template.unescaped(role).alias("role"), template.unescaped(said).alias("text"))
        for name, (before, after) in sorted(template.marks.items(), key=lambda m: len(m[1][0])):
            said = F.substring(turn, F.lit(len(before) + 1), F.length(turn) - len(before + after))
            own = F.struct(F.lit(name).alias("role"), template.unescaped(said).alias("text"))
            found = F.when(F.startswith(turn, F.lit(before)), own).otherwise(found)
        return found

    return F.transform(F.regexp_extract_all(text, F.lit(f"(?s){pattern}"), F.lit(0)), parsed)


def conversation_digests(turns: DataFrame, template: ChatTemplate = CHAT) -> DataFrame:
    """Format conversations and read them back: one row each, with digests of all turns and of the learned text."""
    made = format_conversations(turns, template)
    made = with_column_once(made, "formatted", joined_text(F.col("segments")))
    made = with_column_once(made, "learned", learned_text(F.col("segments"), template))
    made = with_column_once(made, "read", read_turns(F.col("formatted"), template))
    return made.select(
        "conv_id",
        F.size("read").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "in_order", "turns_in_order",
    )
