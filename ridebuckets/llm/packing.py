"""Documents packed in order into token sequences of bounded length.

The tokens of consecutive documents form a stream, and dynamic programming chooses where to cut it
into sequences. Cuts fall at document ends, which are free, and at sentence ends, which cost a
truncation penalty; where a sentence is longer than a sequence, it may be cut inside at a higher one.
The sum of penalties and padding is made as small as possible.

The padding of a sequence from i to j is what it lacks of the full length, so the best start i is the
one with the least cost plus position within reach, which a monotone queue keeps at its front.
Sequences whose length is a power of two are not padded; those starts are looked up beside the queue.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from ridebuckets.llm.bpe import TextEncoder, ranks_of_json
from ridebuckets.llm.common import record_batch, text_or_empty, text_slices

RESULT = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, "
    "padded_length long"
)
SENTENCE_ENDS = (".", "!", "?", "\n", "。", "！", "？")


class Encoder:
    """Token ids as the tokenizer of ``vocabulary`` gives them."""

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        ranks = ranks_of_json(vocabulary)
        self.encoder = TextEncoder(ranks)
        self.ends_sentence = np.zeros(self.tokenizer.get_vocab_size(), bool)
        ends = tuple(e.encode() for e in SENTENCE_ENDS)
        self.ends_sentence[[n for token, n in ranks.items() if token.endswith(ends)]] = True

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text, without special tokens before or after it."""
        if any(s in text for s in self.special):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")
        return self.encoder.encode(text)


def cut_places(ends: np.ndarray, sentences: np.ndarray, size: int, penalties: tuple[float, float]):
    """Where the stream may be cut, ascending from 0, and what each cut costs.

    ``ends`` are the places after documents, ``sentences`` those after sentences.
    """
    places = np.union1d(np.append(0, ends), sentences)
    gaps = np.flatnonzero(np.diff(places) > size)
    inner = [np.arange(places[g] + size // 8, places[g + 1], size // 8) for g in gaps]
    hard = np.concatenate([np.empty(0, np.int64), *inner])
    costs = np.where(np.isin(places, ends), 0.0, penalties[0])
    places, costs = np.append(places, hard), np.append(costs, np.full(len(hard), penalties[1]))
    order = np.argsort(places)
    return places[order], costs[order]


def unpadded_sequences(places: np.ndarray, size: int) -> tuple[list[int], list[int]]:
    """Ends and starts, as positions in ``places``, of all sequences whose length is a power of two; ends ascend."""
    ends, starts = [], []
    for power in (1 << n for n in range(size.bit_length())):
        at = np.searchsorted(places, places - power)
        found = np.flatnonzero(places[at] == places - power)
        ends.append(found)
        starts.append(at[found])
    ends, starts = np.concatenate(ends), np.concatenate(starts)
    order = np.argsort(ends, kind="stable")
    return ends[order].tolist(), starts[order].tolist()


def best_cuts(places: np.ndarray, costs: np.ndarray, size: int) -> list[int]:
    """The places at which sequences end, so that padding and penalties are least in sum."""
    at, cost = places.tolist(), costs.tolist()
    unpadded = iter(zip(*unpadded_sequences(places, size)))
    end, begin = next(unpadded, (0, 0))
    total, came_from = [0.0] * len(at), [0] * len(at)
    queue: deque[tuple[float, int]] = deque([(0.0, 0)])  # (cost so far plus position, index), ascending
    for j in range(1, len(at)):
        here = at[j]
        while at[queue[0][1]] < here - size:
            queue.popleft()
        best, start = queue[0][0] + size - here, queue[0][1]
        while end == j:
            if total[begin] < best:
                best, start = total[begin], begin
            end, begin = next(unpadded, (0, 0))
        total[j], came_from[j] = best + cost[j], start
        key = total[j] + here
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, j))
    cuts, j = [], len(at) - 1
    while j:
        cuts.append(at[j])
        j = came_from[j]
    return cuts[::-1]


def pack_documents(
    docs: DataFrame,
    vocabulary: str,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    size: int = 1024,
    end_id: int = 0,
    sentence_penalty: float = 2.0,
    inner_penalty: float = 16.0,
) -> DataFrame:
    """One row per piece of a document: its ids and where they lie in which sequence.

    A document's tokens are those of its text and then ``end_id``. ``start`` counts the document's
    tokens before the piece, ``doc_tokens`` all of them, ``offset`` the tokens before it in its
    sequence. Documents keep the order in which they are read within each partition, and sequences
    don't cross partitions. They are packed in runs of a million characters or two, so memory is bounded.
    A null or empty text is its end token alone; repeated rows are packed each; an empty table gives
    no piece.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)
        sequence = TaskContext.get().partitionId() << 33
        end = np.array([end_id], "<u4")
        for rows, texts in text_slices(batches):
            own = [part for text in texts for part in (encoder.encode(text), end)]
            stream = np.concatenate(own)
            lengths = np.fromiter(map(len, own), np.int64).reshape(-1, 2).sum(axis=1)
            ends = np.cumsum(lengths)
            sentences = np.flatnonzero(encoder.ends_sentence[stream]) + 1
            cuts = np.array(best_cuts(*cut_places(ends, sentences, size, (sentence_penalty, inner_penalty)), size))

            stops = np.union1d(ends, cuts)
            starts = np.append(0, stops[:-1])
            doc, seq = np.searchsorted(ends, starts, side="right"), np.searchsorted(cuts, starts, side="right")
            seq_lengths = np.diff(cuts, prepend=0)
            padded = np.where(seq_lengths & (seq_lengths - 1) == 0, seq_lengths, size)
            yield record_batch(
                RESULT,
                rows.column("doc_id").take(pa.array(doc)),
                starts - (ends - lengths)[doc],
                stops - starts,
                [stream[a:b].tobytes() for a, b in zip(starts, stops)],
                lengths[doc],
                sequence + seq,
                starts - (cuts - seq_lengths)[seq],
                padded[seq],
            )
            sequence += len(cuts)

    return text_or_empty(docs, id_col, text_col).mapInArrow(run, RESULT)
