"""Conversations as training windows of whole turns within a token budget.

A long conversation becomes several windows. Each starts with the system turn and
repeats the last few turns of the window before, so that every answer is learnt
in context, but only answers that no earlier window held count for the loss.

A turn is written as ``<|turn|>role``, a line break, the text and ``<|end|>``.
Wherever a text holds ``<|`` itself, a backslash goes between the two characters
(one more if there are some already), which reading takes out again.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetflow.llm.token_counts import counter, model_path

BUDGET = 2048
HISTORY = 512
TURN, END = "<|turn|>", "<|end|>"
_WRITTEN = re.compile(re.escape(TURN) + r"([^\n]*)\n(.*?)" + re.escape(END), re.DOTALL)

WINDOW = "conv_id long, window int, text string, repeated int, n_tokens long, loss array<struct<start: int, stop: int>>"
WINDOW_ARROW = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("window", pa.int32()),
        ("text", pa.string()),
        ("repeated", pa.int32()),
        ("n_tokens", pa.int64()),
        ("loss", pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))),
    ]
)


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _role_line(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _role(line: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(line))


class Span(NamedTuple):
    """One window: new turns ``start`` to ``stop``, after turns repeated from ``history``."""

    history: int
    start: int
    stop: int


def spans(tokens: list[int], has_system: bool, budget: int = BUDGET, history: int = HISTORY) -> list[Span]:
    """Turn-aligned windows over turns of so many tokens each.

    A window takes new turns while it stays within ``budget``, the system turn
    and repeated turns included; a single turn beyond it has a window to itself.
    At most ``history`` tokens are repeated, less where the next turn needs room.
    """
    upto = np.concatenate([[0], np.cumsum(tokens)])
    first = int(has_system)
    out, start = [], 0
    while start < len(tokens):
        room = budget - (upto[first] if start else 0)
        reach = max(upto[start] - history, upto[min(start + 1, len(tokens))] - room)
        back = min(start, max(first, int(np.searchsorted(upto, reach)))) if start else 0
        stop = max(start + 1, int(np.searchsorted(upto, upto[back] + room, "right")) - 1)
        out.append(Span(back, start, stop))
        start = stop
    return out


def format_conversation(turns: list[tuple[str, str]], count: Callable[[str], int]) -> Iterator[dict]:
    """The windows of one conversation of ``(role, text)`` turns; ``count`` gives the tokens of a text."""
    has_system = turns[0][0] == "system"
    written = [(f"{TURN}{_role_line(role)}\n", escape(said)) for role, said in turns]
    # Where two turns meet, their marks may merge into other tokens than at the ends of a text.
    meeting = count(f"{TURN}a\n{END}{TURN}a\n{END}") - 2 * count(f"{TURN}a\n{END}")
    tokens = [count(f"{head}{body}{END}") + meeting for head, body in written]
    for number, span in enumerate(spans(tokens, has_system, BUDGET + meeting)):
        shown = [*([0] if has_system and span.start else []), *range(span.history, span.stop)]
        parts, loss, length = [], [], 0
        for i in shown:
            head, body = written[i]
            if turns[i][0] == "assistant" and i >= span.start:
                loss.append({"start": length + len(head), "stop": length + len(head) + len(body)})
            parts += [head, body, END]
            length += len(head) + len(body) + len(END)
        yield {
            "window": number,
            "text": "".join(parts),
            "repeated": len(shown) - (span.stop - span.start),
            "n_tokens": int(sum(tokens[i] for i in shown)) - meeting,
            "loss": loss,
        }


def read_window(text: str, repeated: int, loss: list[dict]) -> tuple[list[tuple[str, str]], list[str]]:
    """The new turns of a window and the texts that its loss mask covers."""
    turns = [(_role(role), unescape(said)) for role, said in _WRITTEN.findall(text)]
    return turns[repeated:], [unescape(text[x["start"] : x["stop"]]) for x in loss]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(0, batch.num_rows, 1000):
            yield from batch.slice(i, 1000).to_pylist()


def chat_windows(conversations: DataFrame, model_file: str | None = None) -> DataFrame:
    """Windows of every conversation: text, repeated turns, tokens and loss spans (in characters).

    ``conversations(conv_id, turn, role, text)`` has a row per turn. Turns of a
    conversation come in order of ``turn``, null first, then role and text;
    repeated rows stay. Null roles and texts are empty. Rows without conv_id form
    one conversation. Tokens are those of the written window, marks included, counted with ``model_file`` (by default as in
    ``count_tokens``). One task reads a conversation in turn order and holds no
    other at the same time.
    """
    path = model_path(model_file)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = counter(path).count
        for conv_id, rows in groupby(_rows(batches), lambda r: r["conv_id"]):
            turns = [(r["role"] or "", r["text"] or "") for r in rows]
            windows = format_conversation(turns, count)
            yield pa.RecordBatch.from_pylist([{"conv_id": conv_id} | w for w in windows], schema=WINDOW_ARROW)

    ordered = (
        conversations.select("conv_id", "turn", "role", "text")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
    )
    return ordered.mapInArrow(write, WINDOW)
