"""Conversations as training windows of a bounded number of tokens, with a loss mask.

A turn is written as ``<|im_start|>role``, a line break, the text,
``<|im_end|>`` and a line break.  Inside roles and texts a backslash goes
before the bar of every ``<|``, and one more where backslashes stand there
already, so nobody can write a turn mark into a text, and reading back is exact.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.packing import byte_level_encoder, token_ids

START, END = "<|im_start|>", "<|im_end|>"
_ESCAPE, _UNESCAPE = re.compile(r"<(\\*)\|"), re.compile(r"<\\(\\*)\|")
_TURN = re.compile(r"<\|im_start\|>(.*?)<\|im_end\|>\n", re.S)
WINDOW_SCHEMA = ("conversation string, window int, formatted string, first_turn int, n_repeated int, n_tokens int, "
                 "loss_spans array<struct<start:int,end:int>>")


def escape(text: str) -> str:
    return _ESCAPE.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return _UNESCAPE.sub(r"<\1|", text)


def write_turn(role: str, text: str) -> tuple[str, int]:
    """A turn as text, and where its content starts.  Line breaks in a role are written as ``<\\|br|>``."""
    head = f"{START}{escape(role).replace(chr(10), chr(60) + '|br|>')}\n"
    return f"{head}{escape(text)}{END}\n", len(head)


def read_turns(formatted: str) -> list:
    """The role and text of every turn of a window."""
    out = []
    for turn in _TURN.findall(formatted):
        role, _, text = turn.partition("\n")
        out.append((unescape(role.replace("<|br|>", "\n")), unescape(text)))
    return out


class _Window:
    """The turns of one window: a system turn, repeated history and new turns."""

    def __init__(self, conversation, number: int, first: int, repeated: list):
        self.conversation, self.number, self.first = conversation, number, first
        self.repeated, self.parts, self.spans, self.length, self.tokens = len(repeated), [], [], 0, 0
        for turn in repeated:
            self.add(turn, False)

    def add(self, turn: tuple, new: bool) -> None:
        text, head, target, tokens = turn
        if new and target:
            self.spans.append({"start": self.length + head, "end": self.length + len(text) - len(END) - 1})
        self.parts.append(text)
        self.length += len(text)
        self.tokens += tokens

    def row(self) -> tuple:
        return (self.conversation, self.number, "".join(self.parts), self.first, self.repeated, self.tokens, self.spans)


def format_conversations(turns: DataFrame, vocabulary: str, conversation: str = "conv_id", turn: str = "turn",
                         role: str = "role", text: str = "text", budget: int = 2048, history: int = 512,
                         target: str = "assistant") -> DataFrame:
    """Conversations as windows of whole turns with at most ``budget`` tokens.

    ``turns`` has a row for each turn.  They are taken in the order of
    ``turn`` (null first, ties by role and text); null roles and texts count as
    empty.  A window begins with the conversation's system turn, if its first
    turn is one, and with as many of the turns before it as fit into
    ``history`` tokens; then come new turns.  Prefix sums of the turns' tokens
    say where each window ends.  The history goes first if a new turn would
    not fit; a turn that is longer than the budget gets a window of its own,
    uncut.

    Returns ``conversation``, ``window`` (from 0), ``formatted``,
    ``first_turn`` (position of the first new turn), ``n_repeated`` (turns at
    the start that earlier windows had), ``n_tokens`` and ``loss_spans``: the
    characters of ``formatted`` to learn from.  They hold the text of every
    ``target`` turn once, since repeated turns are masked.

    A task reads conversations turn by turn and keeps one window in memory, so
    the length of a conversation doesn't matter.  The windows of a conversation
    leave that task together and in order.
    """
    kind = turns.schema[conversation].dataType.simpleString()
    # Keys travel as text: pandas would round large numbers beside nulls.
    rows = turns.select(F.col(conversation).cast("string").alias("conversation"), F.col(turn).alias("turn"),
                        F.coalesce(F.col(role).cast("string"), F.lit("")).alias("role"),
                        F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = byte_level_encoder(vocabulary)
        window, done = None, []
        for batch in batches:
            keys = batch["conversation"].astype(object)
            for key, name, value in zip(keys.where(keys.notna(), None), batch["role"], batch["text"]):
                written, head = write_turn(name, value)
                tokens = len(token_ids(encoder, written, special=False))
                new = (written, head, name == target, tokens)
                if window is None or key != window.conversation:
                    if window is not None:
                        done.append(window.row())
                    window, system, recent, count = _Window(key, 0, 0, []), None, deque(), 0
                    prefix, limit = 0, budget  # the conversation's tokens before this turn, and where the window is full
                elif prefix + tokens > limit:
                    done.append(window.row())
                    room = budget - tokens - (system[3] if system else 0)
                    repeated = [system] if system and room >= 0 else []
                    repeated += [t for end, t in recent if prefix - end + t[3] <= min(history, room)]
                    window = _Window(key, window.number + 1, count, repeated)
                    limit = prefix + budget - sum(t[3] for t in repeated)
                window.add(new, True)
                prefix += tokens
                if count == 0 and name == "system":
                    system = new
                else:
                    recent.append((prefix, new))
                    while recent and prefix - recent[0][0] + recent[0][1][3] > history:
                        recent.popleft()
                count += 1
            if len(done) >= 500:
                yield pd.DataFrame(done, columns=names)
                done = []
        if window is not None:
            done.append(window.row())
        yield pd.DataFrame(done, columns=names)

    names = ["conversation", "window", "formatted", "first_turn", "n_repeated", "n_tokens", "loss_spans"]
    ordered = rows.repartition("conversation").sortWithinPartitions("conversation", "turn", "role", "text")
    return ordered.mapInPandas(write, WINDOW_SCHEMA).withColumn("conversation", F.col("conversation").cast(kind))
