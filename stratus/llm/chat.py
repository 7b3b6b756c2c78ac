"""Chat formatting: turns become one training text with a loss flag on every segment.

A template declares, as data, the marks around each role's text, which roles are trained on, and
which role may follow which.  A finite-state machine walks the turns in order: the state is the
last role, and a step that the template doesn't list is reported, not dropped.  Texts may hold
the template's own marks; these are escaped so that the formatted text can be read back exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Marks, loss flags and turn order of a chat format.

    ``marks`` gives the opening and closing mark of each role; any other role is written between
    ``other`` marks with its name.  ``follows`` lists the roles allowed after a role, "" standing
    for the start of the conversation.  ``ends`` lists the roles a conversation may end on.
    """

    marks: dict = field(default_factory=lambda: {
        "system": ("<<SYS>>", "<</SYS>>"), "user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>")})
    other: tuple = ("<role>", "<text>", "</text>")
    trained: frozenset = frozenset({"assistant"})
    follows: dict = field(default_factory=lambda: {
        "": {"system", "user"}, "system": {"user"}, "user": {"assistant"}, "assistant": {"user"}})
    ends: frozenset = frozenset({"assistant"})
    escape: str = "\\"

    @cached_property
    def controls(self) -> list[str]:
        """Every string that has a meaning in the formatted text, longest first."""
        found = {mark for pair in self.marks.values() for mark in pair} | set(self.other)
        return sorted(found, key=lambda mark: (-len(mark), mark))

    @cached_property
    def _special(self) -> re.Pattern:
        return re.compile("|".join(map(re.escape, [self.escape, *self.controls])))

    @cached_property
    def _token(self) -> re.Pattern:
        """An escaped character, or a mark (group 1)."""
        return re.compile(re.escape(self.escape) + "(?s:.)|(" + "|".join(map(re.escape, self.controls)) + ")")

    def quote(self, text: str) -> str:
        """Break up every mark in a text: the escape goes before its last character, so no mark stays whole."""
        return self._special.sub(lambda m: m[0][:-1] + self.escape + m[0][-1], text)

    def unquote(self, text: str) -> str:
        return re.sub(re.escape(self.escape) + "(?s:(.))", r"\1", text)

    def segments(self, role: str, text: str) -> list[tuple[str, bool]]:
        """The turn as (text, counts for the loss) segments."""
        if role in self.marks:
            before, after = self.marks[role]
        else:
            before, after = self.other[0] + self.quote(role) + self.other[1], self.other[2]
        return [(before, False), (self.quote(text), role in self.trained), (after, False)]

    def read_back(self, formatted: str) -> Iterator[tuple[str, str]]:
        """(role, text) of every turn in a formatted text."""
        opening = {before: role for role, (before, _) in self.marks.items()}
        role, start = "", 0
        for token in self._token.finditer(formatted):
            mark = token[1]
            if mark is None:
                continue
            if mark in opening:
                role = opening[mark]
            elif mark == self.other[1]:
                role = self.unquote(formatted[start:token.start()])
            elif mark != self.other[0]:
                yield role, self.unquote(formatted[start:token.start()])
            start = token.end()

    def step(self, state: str, role: str) -> bool:
        """Whether ``role`` may speak when ``state`` spoke last."""
        return role in self.follows.get(state, ())


# Ids travel as text: pandas would turn whole numbers beside a null into floats.
SEGMENTS = "conv_id string, part long, role string, segment string, in_loss boolean, turn_ok boolean"


def format_turns(conversations: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Format every turn; returns the segments in order with their loss flags.

    Needs columns ``conv_id``, ``turn``, ``role`` and ``text``; others are ignored.  Columns out:
    ``conv_id``, ``part`` (position of the segment in its conversation), ``role``, ``segment``,
    ``in_loss`` and ``turn_ok`` (the role was allowed to speak there).  Null texts and roles count
    as empty, and turns without ``conv_id`` as one conversation; repeated turns stay, in a fixed order.  Rows are sorted by conversation within
    partitions and streamed, so memory does not depend on the length of a conversation.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conv, part, state = "", 0, ""
        for batch in batches:
            out = []
            for conv_id, role, text in zip(batch.conv_id, batch.role, batch.text, strict=True):
                if conv_id != conv:
                    conv, part, state = conv_id, 0, ""
                allowed = template.step(state, role)
                for segment, in_loss in template.segments(role, text):
                    out.append((conv_id, part, role, segment, in_loss, allowed))
                    part += 1
                state = role
            yield pd.DataFrame(out, columns=["conv_id", "part", "role", "segment", "in_loss", "turn_ok"])

    ordered = conversations.select(F.col("conv_id").cast("string"), "turn", F.coalesce("role", F.lit("")).alias("role"),
                                   F.coalesce("text", F.lit("")).alias("text")) \
        .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInPandas(run, SEGMENTS).withColumn("conv_id", F.col("conv_id").cast("long"))


DIGESTS = ("conv_id string, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
           "formatted_chars long, order_ok boolean")


def digest_formatted(segments: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Read formatted segments back and digest them: one row per conversation.

    ``turns_sha256`` covers role, line feed, text, line feed of each turn; ``loss_sha256`` and
    ``loss_chars`` cover the unescaped text under the loss flags; ``formatted_chars`` counts the
    formatted text; ``order_ok`` says whether all turns came in an allowed order and the
    conversation ended on an allowed role.  Takes the frame of :func:`format_turns`, whose
    partitions hold whole conversations in order.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state: list = []
        names = [part.split()[0] for part in DIGESTS.split(", ")]

        def closed() -> list:
            conv, n, turns, loss_chars, loss, chars, ok, last, _ = state
            return [conv, n, turns.hexdigest(), loss_chars, loss.hexdigest(), chars, ok and last in template.ends]

        for batch in batches:
            out = []
            for conv, part, segment, in_loss, ok in zip(batch.conv_id, batch.part, batch.segment, batch.in_loss,
                                                        batch.turn_ok, strict=True):
                if part == 0:
                    if state:
                        out.append(closed())
                    state = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0, True, "", ""]
                state[5] += len(segment)
                state[6] = state[6] and ok
                state[8] += segment
                if in_loss:
                    trained = template.unquote(segment)
                    state[3] += len(trained)
                    state[4].update(trained.encode())
                if part % 3 == 2:  # a turn is complete: parse what has been written
                    for role, text in template.read_back(state[8]):
                        state[1] += 1
                        state[2].update(f"{role}\n{text}\n".encode())
                        state[7] = role
                    state[8] = ""
            yield pd.DataFrame(out, columns=names)
        if state:
            yield pd.DataFrame([closed()], columns=names)

    return segments.withColumn("conv_id", F.col("conv_id").cast("string")).mapInPandas(run, DIGESTS) \
        .withColumn("conv_id", F.col("conv_id").cast("long"))


def conversation_digests(conversations: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Format all conversations and return what reading the formatted text back gives."""
    return digest_formatted(format_turns(conversations, template), template)
