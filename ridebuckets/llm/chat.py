"""Conversations rendered as training text, with a loss mask aligned to tokens.

A conversation becomes one text: every turn is ``<turn role>``, a line break, its text and
``</turn>``. Where a turn's own text holds such a mark, a backslash is put after the mark's ``<``,
before any that stand there already; taking one away again restores the text.

The whole text is encoded once, with each token's place in it. The spans of the turns to learn from
and those of the tokens both ascend, so the tokens of each span are found by binary search. A token
that reaches over a span's end is cut to it, so the mask covers exactly the turns' texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridebuckets.llm.bpe import TextEncoder, ranks_of_json
from ridebuckets.llm.common import record_batch

RESULT = (
    "conv_id long, formatted string, ids array<int>, token_starts array<int>, token_ends array<int>, "
    "loss_tokens array<int>, loss_starts array<int>, loss_ends array<int>"
)
#: Conversations are handed back together once they hold so many characters.
CHARS_TOGETHER = 500_000
MARK = re.compile(r"<(\\*)(?=/?turn)")
ESCAPED_MARK = re.compile(r"<\\(\\*)(?=/?turn)")
TURN = re.compile(r"<turn ([^ >]*)>\n(.*?)</turn>\n", re.DOTALL)


def escape(text: str) -> str:
    """``text`` without a mark of the template."""
    return MARK.sub(r"<\\\1", text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return ESCAPED_MARK.sub(r"<\1", text)


def render(turns: Iterable[tuple[str, str]], learn_from: str) -> tuple[str, np.ndarray]:
    """The conversation's text, and the (start, end) of each text said by the role ``learn_from``."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body, tail = f"<turn {quote(role, safe='')}>\n", escape(text), "</turn>\n"
        if role == learn_from:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += head, body, tail
        at += len(head) + len(body) + len(tail)
    return "".join(parts), np.array(spans, np.int64).reshape(-1, 2)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts that a rendered conversation was made from."""
    return [(unquote(role), unescape(text)) for role, text in TURN.findall(formatted)]


class PlacedEncoder:
    """Token ids of a text, with the characters that each token covers."""

    def __init__(self, vocabulary: str):
        ranks = ranks_of_json(vocabulary)
        self.encoder = TextEncoder(ranks)
        self.lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, n in ranks.items():
            self.lengths[n] = len(token)

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids, first characters and ends; a token of part of a character covers all of it."""
        ids = self.encoder.encode(text)
        ends = np.cumsum(self.lengths[ids])
        starts = ends - self.lengths[ids]
        if not text.isascii():
            # Every byte but those that continue a character begins one.
            character = np.cumsum(np.frombuffer(text.encode(), np.int8) >= -64) - 1
            starts, ends = character[starts], character[ends - 1] + 1
        return ids, starts, ends


def loss_mask(starts: np.ndarray, ends: np.ndarray, spans: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The tokens that lie in ``spans``, and the part of the text each of them answers for.

    Tokens and spans are sorted. Tokens that share one character each answer for it.
    """
    first = np.searchsorted(ends, spans[:, 0], side="right")
    last = np.searchsorted(starts, spans[:, 1], side="left")
    tokens = [np.arange(a, max(a, b)) for a, b in zip(first, last)]
    owner = np.repeat(np.arange(len(spans)), [len(t) for t in tokens])
    chosen = np.concatenate([np.empty(0, np.int64), *tokens])
    return chosen, np.maximum(starts[chosen], spans[owner, 0]), np.minimum(ends[chosen], spans[owner, 1])


def text_under_mask(formatted: str, starts: np.ndarray, ends: np.ndarray) -> str:
    """The unescaped text that masked tokens answer for, characters of several tokens taken once."""
    if not len(starts):
        return ""
    starts, reached = np.asarray(starts), np.maximum.accumulate(ends)
    first = np.flatnonzero(np.append(True, starts[1:] > reached[:-1]))
    runs = zip(starts[first].tolist(), reached[np.append(first[1:] - 1, len(starts) - 1)].tolist())
    return "".join(unescape(formatted[a:b]) for a, b in runs)


def format_conversations(
    turns: DataFrame,
    vocabulary: str,
    *,
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    learn_from: str = "assistant",
) -> DataFrame:
    """One row per conversation: its text, token ids with their places, and the loss mask.

    ``loss_tokens`` are the positions of the masked tokens in ``ids``, ``loss_starts`` and
    ``loss_ends`` the characters each answers for. Rows go by turn, then role, then text; null turns
    come first, null roles and texts count as empty, and repeated rows are repeated turns. Rows with
    a null conversation form one conversation. Turns are sorted by Spark and read as a stream, so only
    a few conversations have to fit in memory.
    """
    shared = turns.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PlacedEncoder(shared.value)

        def formatted(conv_id: int | None, own: list[tuple[str, str]]) -> tuple:
            text, spans = render(own, learn_from)
            ids, starts, ends = encoder.encode(text)
            return conv_id, text, ids, starts, ends, *loss_mask(starts, ends, spans)

        last, own, done, size = None, [], [], 0
        for batch in batches:
            for conv_id, begins, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if begins and own:
                    done.append(formatted(last, own))
                    own = []
                if done and size >= CHARS_TOGETHER:
                    yield record_batch(RESULT, *zip(*done))
                    done, size = [], 0
                last = conv_id
                own.append((role, text))
                size += len(text)
        if own:
            done.append(formatted(last, own))
        if done:
            yield record_batch(RESULT, *zip(*done))

    rows = turns.select(
        turns[conv_col].cast("long").alias("conv_id"),
        turns[turn_col].alias("turn"),
        F.coalesce(turns[role_col], F.lit("")).alias("role"),
        F.coalesce(turns[text_col], F.lit("")).alias("text"),
    )
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    ordered = rows.withColumn("begins", F.row_number().over(order) == 1)
    return ordered.select("conv_id", "begins", "role", "text").mapInArrow(run, RESULT)
