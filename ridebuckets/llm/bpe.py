"""Byte-level BPE encoding and decoding of whole texts, long ones in overlapping chunks.

Merges never cross the pre-tokens that the split pattern finds, so a text may be cut between any two
of them. A long text is cut into chunks that overlap, and these are pre-tokenised in parallel. A chunk
may begin inside a pre-token, but where its boundaries and the previous chunk's first coincide within
the overlap, both go on alike, because a match depends on nothing before it. The text is cut at these
places and the pieces are encoded. If two chunks never agree, they are joined and matched as one.
"""

from __future__ import annotations

import base64
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridebuckets.llm.common import record_batch, text_or_empty, text_slices

#: The split pattern that the byte-level vocabularies were made for.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The white space of that pattern, as the inside of a character class.
SPACES = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Runs of white space that are cut out before the pattern is searched, since its search gives up on very long ones.
LONG_SPACE = re.compile(f"[{SPACES}]{{4096,}}")
#: Characters at a chunk's end that a match may still depend on.
LOOK_AHEAD = 4

ENCODED = "doc_id long, ids binary"
DECODED = "doc_id long, ids binary, decoded binary"
CHUNKS = "doc_id long, row long, part int, base long, text string, opening array<long>, closing array<long>"


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids from a rank file: a base64 token and its rank a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary file.

    Printable ones stand for themselves; the others are numbered from U+0100 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}


def ranks_of_json(vocabulary: str) -> dict[bytes, int]:
    """Token bytes and their ids from the text of a tokenizer file, without its added tokens."""
    known, of = json.loads(vocabulary), byte_characters()
    added = {token["content"] for token in known["added_tokens"]}
    return {bytes(map(of.__getitem__, t)): n for t, n in known["model"]["vocab"].items() if t not in added}


class TextEncoder:
    """Encodes any text by the ranks, each match of the split pattern separately."""

    def __init__(self, ranks: dict[bytes, int], long_space: re.Pattern = LONG_SPACE):
        self.long_space = long_space
        self.pieces = tiktoken.Encoding("pieces", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.whole = tiktoken.Encoding("whole", pat_str="(?s:.+)", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text, without special tokens.

        Of a run of white space, all but the last character is one match if a visible character
        follows, and the whole run is one at the end of the text. Long runs are encoded as such.
        """
        ids, start = [], 0
        for run in self.long_space.finditer(text):
            stop = run.end() - (run.end() < len(text))
            ids += self.pieces.encode_to_numpy(text[start : run.start()]), self.whole.encode_to_numpy(text[run.start() : stop])
            start = stop
        ids.append(self.pieces.encode_to_numpy(text[start:]))
        return (ids[0] if len(ids) == 1 else np.concatenate(ids)).astype("<u4", copy=False)


def boundaries(matcher: regex.Pattern, text: str, low: int, high: int, final: bool) -> list[int]:
    """Where pre-tokens of ``text``, matched from its start, begin between ``low`` and ``high``.

    Places that text after the end could still move are left out, unless the end is ``final``.
    """
    high = high if final else min(high, len(text) - LOOK_AHEAD)
    found = []
    for match in matcher.finditer(text):
        if match.start() > high:
            break
        if match.start() >= low:
            found.append(match.start())
    return found


def cut_texts(chunk: int, overlap: int):
    """The function that cuts long texts into overlapping chunks and notes their pre-token boundaries."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = regex.compile(PATTERN)
        for rows, texts in text_slices(batches, chars=chunk):
            for doc_id, row, text in zip(rows.column("doc_id").to_pylist(), rows.column("row").to_pylist(), texts):
                for part, base in enumerate(range(0, len(text), chunk)):
                    own = text[base : base + chunk + overlap]
                    final = base + len(own) == len(text)
                    opening = [base + b for b in boundaries(matcher, own, 0, overlap, final)]
                    closing = [base + b for b in boundaries(matcher, own, chunk, chunk + overlap, final)]
                    yield record_batch(CHUNKS, [doc_id], [row], [part], [base], [own], [opening], [closing])

    return run


def stitch(chunks: Iterator[dict], matcher: regex.Pattern, size: int) -> Iterator[tuple[dict, str]]:
    """The pieces of texts, given their chunks of ``size`` in order; each comes with a chunk of its text."""
    last: dict | None = None
    for chunk in chunks:
        if last is not None and chunk["row"] != last["row"]:
            yield last, last["text"]
            last = None
        if last is None:
            last = chunk
            continue
        shared = set(last["closing"]).intersection(chunk["opening"])
        if shared:
            cut = min(shared)
            yield last, last["text"][: cut - last["base"]]
            last = chunk | {"text": chunk["text"][cut - chunk["base"] :], "base": cut}
        else:
            joined = last["text"][: chunk["base"] - last["base"]] + chunk["text"]
            low = (chunk["part"] + 1) * size - last["base"]
            closing = [last["base"] + b for b in boundaries(matcher, joined, low, len(joined), False)]
            last = last | {"text": joined, "closing": closing}
    if last is not None:
        yield last, last["text"]


def encode_whole(ranks):
    """The function that encodes each text in one go; ``ranks`` is a broadcast."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(ranks.value)
        for rows, texts in text_slices(batches):
            ids = [encoder.encode(text).tobytes() for text in texts]
            yield record_batch(ENCODED, rows.column("doc_id"), ids)

    return run


def encode_chunks(ranks, size: int):
    """The function that stitches sorted chunks and encodes the pieces; one row a text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, matcher = TextEncoder(ranks.value), regex.compile(PATTERN)
        chunks = (row for batch in batches for at in range(len(batch)) for row in batch.slice(at, 1).to_pylist())
        row, doc_id, ids = None, None, []
        for chunk, piece in stitch(chunks, matcher, size):
            if row is not None and chunk["row"] != row:
                yield record_batch(ENCODED, [doc_id], [b"".join(ids)])
                ids = []
            row, doc_id = chunk["row"], chunk["doc_id"]
            ids.append(encoder.encode(piece).tobytes())
        if row is not None:
            yield record_batch(ENCODED, [doc_id], [b"".join(ids)])

    return run


def encode_texts(
    docs: DataFrame,
    ranks: dict[bytes, int],
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    chunk_chars: int = 32_768,
    overlap_chars: int = 512,
) -> DataFrame:
    """doc_id and token ids of every text; ids are little-endian unsigned 32-bit integers.

    Texts of up to ``chunk_chars`` characters are encoded where they are read; only longer ones are
    moved, in chunks. A null or empty text has no ids. Repeated rows each get their result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    rows = text_or_empty(docs, id_col, text_col).withColumn("row", F.monotonically_increasing_id())
    short = rows.where(F.length("text") <= chunk_chars).select("doc_id", "text")
    chunks = (
        rows.where(F.length("text") > chunk_chars)
        .mapInArrow(cut_texts(chunk_chars, overlap_chars), CHUNKS)
        .repartition("row")
        .sortWithinPartitions("row", "part")
    )
    return short.mapInArrow(encode_whole(shared), ENCODED).unionByName(
        chunks.mapInArrow(encode_chunks(shared, chunk_chars), ENCODED)
    )


def decode_ids(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``encoded`` (doc_id, ids) with the bytes its ids stand for, in order, as ``decoded``."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = {rank: piece for piece, rank in shared.value.items()}.__getitem__
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                decoded = [b"".join(map(token, memoryview(ids).cast("I"))) for ids in part.column("ids").to_pylist()]
                yield record_batch(DECODED, part.column("doc_id"), part.column("ids"), decoded)

    return encoded.select("doc_id", "ids").mapInArrow(run, DECODED)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
