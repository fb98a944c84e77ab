"""Chat formatting from an event log.

A conversation's log is partitioned by conversation, sorted by sequence and folded
into its final messages, which are then rendered with a chat template. Events:

- ``message``: a whole message
- ``delta``: text that continues a message while it is streamed
- ``edit``: new text for a message
- ``regenerate``: drops a message's text and every later message; deltas follow

``message`` names the message an event belongs to. An event without a name, or
with one not seen yet, opens a new message. Events with equal sequence numbers
are taken in order of kind, role and text, a null number comes first, and
repeated events all count. Null texts and roles count as empty. Events without a
conversation id form one conversation.

The template marks each turn. Inside texts, its control strings get a backslash
after their first character, one more than they had, so texts read back exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARKS = {"system": ("[SYS]", "[/SYS]"), "user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>")}
#: Turns of any other role carry its name in a line of their own.
OTHER = ("[TURN]", "[/TURN]")

_WORDS = r"(/?(?:SYS\]|INST\]|TURN\]|s>))"
_TO_ESCAPE = re.compile(r"([<\[])(\\*)" + _WORDS)
_ESCAPED = re.compile(r"([<\[])\\(\\*)" + _WORDS)
_MARK = re.compile(r"[<\[]" + _WORDS)


def escape(text: str) -> str:
    return _TO_ESCAPE.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def _one_line(role: str) -> str:
    return role.replace("\\", "\\\\").replace("\n", "\\n")


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation, and the spans in it that a model learns from:
    the assistant's texts."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        opening, closing = MARKS.get(role, OTHER)
        body = escape(text) if role in MARKS else escape(_one_line(role)) + "\n" + escape(text)
        if role == "assistant":
            spans.append((at + len(opening), at + len(opening) + len(body)))
        parts += [opening, body, closing]
        at += len(opening) + len(body) + len(closing)
    return "".join(parts), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns of a formatted conversation, as role and text."""
    roles = {opening: role for role, (opening, _) in MARKS.items()}
    marks = list(_MARK.finditer(formatted))
    turns = []
    for opening, closing in zip(marks[::2], marks[1::2]):
        body = formatted[opening.end() : closing.start()]
        role = roles.get(opening.group())
        if role is None:
            role, _, body = body.partition("\n")
            role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))
        turns.append((role, unescape(body)))
    return turns


class _Fold:
    """The messages of one conversation as far as its events have been read."""

    def __init__(self) -> None:
        self.messages: list[list] = []  # name, role, pieces of text

    def add(self, kind: str, name: str | None, role: str, text: str) -> None:
        at = next((i for i in range(len(self.messages) - 1, -1, -1) if self.messages[i][0] == name), None) if name is not None else None
        if at is None:
            self.messages.append([name, role, [text]])
        elif kind == "delta":
            self.messages[at][2].append(text)
        else:
            if kind == "regenerate":
                del self.messages[at + 1 :]
            self.messages[at][2] = [text]

    def turns(self) -> list[tuple[str, str]]:
        return [(role, "".join(pieces)) for _, role, pieces in self.messages]


def format_conversations(events: DataFrame) -> DataFrame:
    """``(conv_id, formatted, loss_spans)`` from events with ``conv_id``, ``seq``,
    ``kind``, ``message``, ``role`` and ``text``. Spans count code points and
    exclude their end."""

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state = None, None
        for frame in batches:
            done = []
            for conv_id, kind, name, role, text in frame.itertuples(index=False):
                if state is None or conv_id != current:
                    if state is not None:
                        done.append((current, *render(state.turns())))
                    current, state = conv_id, _Fold()
                state.add(kind, name, role, text)
            yield pd.DataFrame(done, columns=["conv_id", "formatted", "loss_spans"])
        if state is not None:
            yield pd.DataFrame([(current, *render(state.turns()))], columns=["conv_id", "formatted", "loss_spans"])

    # Ids pass through pandas as text, so that a missing one doesn't turn them into fractions.
    rows = events.select(
        F.col("conv_id").cast("string"), "seq", "kind", "message", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    logs = rows.repartition("conv_id").sortWithinPartitions("conv_id", "seq", "kind", "role", "text")
    folded = logs.select("conv_id", "kind", "message", "role", "text").mapInPandas(
        fold, "conv_id string, formatted string, loss_spans array<struct<start:long,end:long>>"
    )
    return folded.withColumn("conv_id", F.col("conv_id").cast("long"))


def message_events(conversations: DataFrame) -> DataFrame:
    """Events from a table with one row per finished turn."""
    nothing = F.lit(None).cast("string")
    return conversations.select("conv_id", F.col("turn").alias("seq"), F.lit("message").alias("kind"), nothing.alias("message"), "role", "text")


def read_back(formatted: DataFrame) -> DataFrame:
    """What formatted conversations say: number of turns, a digest of all roles
    and texts, and the length and digest of the text under the loss spans."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            rows = []
            for conv_id, whole, spans in frame.itertuples(index=False):
                turns = read_turns(whole)
                said = "".join(f"{role}\n{text}\n" for role, text in turns)
                learned = "".join(unescape(whole[span["start"] : span["end"]]) for span in spans)
                rows.append((conv_id, len(turns), _digest(said), len(learned), _digest(learned), len(whole)))
            yield pd.DataFrame(rows, columns=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    found = formatted.select(F.col("conv_id").cast("string"), "formatted", "loss_spans").mapInPandas(
        read, "conv_id string, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
    return found.withColumn("conv_id", F.col("conv_id").cast("long"))


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8", errors="surrogatepass")).hexdigest()
