"""Conversations as training windows of bounded length.

A conversation is cut between turns: prefix sums of turn tokens tell how many turns fit the budget. Every window begins with
the system turn and a limited stretch of the turns before it, for context. Only the assistant turns that are new in a
window are targets, so each is learned once. Turns are marked by control strings; where a text holds such a string itself,
it gets a backslash that reading takes out again.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import groupby
from urllib.parse import quote, unquote

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW_TOKENS, HISTORY_TOKENS = 1024, 256
_TOKENS = re.compile(r"\w+|[^\w\s]")
#: Strings that chat templates use as marks. Between the first two characters there may be backslashes.
_CONTROL = r"(\\*)(?=\||s>|/s>|INST\]|/INST\]|<SYS>>|</SYS>>)"
_PLAIN, _ESCAPED = re.compile(r"([<\[])" + _CONTROL), re.compile(r"([<\[])\\" + _CONTROL)
_TURN = re.compile(r"<\|([^|]*)\|>\n(.*?)<\|end\|>\n", re.S)


def escaped(text: str) -> str:
    """Break up every control string in a text with one more backslash."""
    return _PLAIN.sub(r"\1\\\2", text)


def unescaped(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def formatted_turn(role: str, text: str) -> tuple[str, int, int]:
    """A turn as it stands in a window, and where its text begins and ends there."""
    head, body = f"<|{quote(role, safe='')}|>\n", escaped(text)
    return f"{head}{body}<|end|>\n", len(head), len(head) + len(body)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a window."""
    return [(unquote(role), unescaped(text)) for role, text in _TURN.findall(formatted)]


def windows(turns: Iterator[tuple[str, str]], budget: int, history: int) -> Iterator[tuple[str, int, list]]:
    """Formatted text, number of leading repeated turns, and target spans of each window of a conversation.

    Holds no more than one window. A turn longer than the budget gets a window of its own; nothing is cut.
    """
    system, held, sums, repeated = None, [], [0], 0  # sums[i]: tokens of the first i turns held

    def window() -> tuple[str, int, list]:
        parts, targets, at = [], [], 0
        for number, (role, text) in enumerate(held):
            part, begin, end = formatted_turn(role, text)
            if role == "assistant" and number >= repeated:
                targets.append({"start": at + begin, "end": at + end})
            parts.append(part)
            at += len(part)
        return "".join(parts), repeated, targets

    for number, (role, text) in enumerate(turns):
        size = len(_TOKENS.findall(text)) + 4  # with its marks
        if number == 0 and role == "system":
            system = (role, text, size)
        if sums[-1] + size > budget and len(held) > repeated:
            yield window()
            first = 1 if system and held[0] == system[:2] else 0
            room = min(history, budget - size - (system[2] if system else 0))
            start = max(first, bisect_left(sums, sums[-1] - max(room, 0)))
            kept = list(zip(held[start:], (b - a for a, b in zip(sums[start:], sums[start + 1 :]))))
            if system:
                kept.insert(0, (system[:2], system[2]))
            held, sums, repeated = [turn for turn, _ in kept], [0], len(kept)
            for _, tokens in kept:
                sums.append(sums[-1] + tokens)
        held.append((role, text))
        sums.append(sums[-1] + size)
    if len(held) > repeated:
        yield window()


def _rows(batches: Iterator[pd.DataFrame], *columns: str) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(batch[c] for c in columns))


def _frames(rows: Iterator[tuple], columns: list[str], size: int = 1000) -> Iterator[pd.DataFrame]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pd.DataFrame(held, columns=columns)
            held = []
    if held:
        yield pd.DataFrame(held, columns=columns)


def chat_windows(conversations: DataFrame, budget: int = WINDOW_TOKENS, history: int = HISTORY_TOKENS) -> DataFrame:
    """Format (conv_id, turn, role, text) as windows of at most `budget` tokens; other columns are ignored.

    Returns conv_id, window (0, 1, ...), formatted, n_repeated (leading turns that an earlier window has) and targets
    (spans of `formatted` to learn from). Null roles and texts count as empty, as does a null conv_id as a conversation of its own.
    Turns with equal numbers, repeated rows included, all stay, ordered by role and text. Turns stream through
    in order, so a very long conversation is never held as a whole.
    """
    def run(batches):
        def found():
            for conv_id, turns in groupby(_rows(batches, "conv_id", "role", "text"), key=lambda r: r[0]):
                for number, (text, repeated, targets) in enumerate(windows((r[1:] for r in turns), budget, history)):
                    yield conv_id, number, text, repeated, targets

        yield from _frames(found(), ["conv_id", "window", "formatted", "n_repeated", "targets"])

    empty = F.lit("")
    ordered = (conversations.select(F.coalesce(F.col("conv_id").cast("long"), F.lit(_NO_ID)).alias("conv_id"), "turn",
                                    F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
               .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text"))
    return _with_nulls(ordered.mapInPandas(run, "conv_id long, window long, formatted string, n_repeated int, "
                                                "targets array<struct<start: long, end: long>>"))


#: Stands for a null conv_id in pandas, which would hold all ids beside a null as doubles.
_NO_ID = -(1 << 63)


def _with_nulls(found: DataFrame) -> DataFrame:
    return found.withColumn("conv_id", F.nullif("conv_id", F.lit(_NO_ID)))


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def found():
        rows = _rows(batches, "conv_id", "formatted", "n_repeated", "targets")
        for conv_id, own in groupby(rows, key=lambda r: r[0]):
            turns, loss, n_turns, loss_chars, chars = hashlib.sha256(), hashlib.sha256(), 0, 0, 0
            for _, text, repeated, targets in own:
                for role, said in read_turns(text)[repeated:]:
                    turns.update(f"{role}\n{said}\n".encode("utf-8", "surrogatepass"))
                    n_turns += 1
                for span in targets:
                    said = unescaped(text[span["start"] : span["end"]])
                    loss.update(said.encode("utf-8", "surrogatepass"))
                    loss_chars += len(said)
                chars += len(text)
            yield conv_id, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars

    yield from _frames(found(), ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])


def window_digests(found: DataFrame) -> DataFrame:
    """What reading the windows gives back for each conversation: its turns, and the text to learn from."""
    ordered = (found.withColumn("conv_id", F.coalesce("conv_id", F.lit(_NO_ID)))
               .repartition("conv_id").sortWithinPartitions("conv_id", "window"))
    return _with_nulls(ordered.mapInPandas(
        _digests, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"))
