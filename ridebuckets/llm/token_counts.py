"""Token counts of whole texts, with most words counted by a lookup.

Every vocabulary string is encoded once beforehand. Those that give one token are proven whole: a
pre-token equal to one of them counts as one token without merging. Only other pre-tokens are merged,
once each while remembered.

A text is cut into units at places where a pre-token must begin: before a single space, around a single
line break, and before a longer run of white space, which stays together with the word after it. Units
are counted alone and added up. Only texts that hold the string of a special token are counted by the
tokenizer itself, and texts that hold NUL are encoded whole.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ridebuckets.llm.bpe import SPACES, TextEncoder, ranks_of_json
from ridebuckets.llm.common import record_batch, text_slices

RESULT = "doc_id long, n_bytes long, n_tokens long"
#: A run of white space with the word after it.
SPACED = re.compile(f"([{SPACES}]{{2,}}[^{SPACES}]*)")
#: Remembered units a task, beyond which it starts anew, and the longest of them.
REMEMBERED = 250_000
LONGEST = 100


def units(text: str) -> list[str]:
    """A text without NUL, cut where pre-tokens begin; some units are empty."""
    if not SPACED.search(text):
        return text.replace("\n", "\0\n\0").replace(" ", "\0 ").split("\0")
    parts = SPACED.split(text)
    parts[::2] = (part.replace("\n", "\0\n\0").replace(" ", "\0 ") for part in parts[::2])
    return "\0".join(parts).split("\0")


def whole_tokens(vocabulary: str) -> frozenset[str]:
    """The vocabulary strings that the tokenizer encodes as exactly one token when they stand alone."""
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.encode_special_tokens = True
    ranks = ranks_of_json(vocabulary)
    strings = []
    for token in ranks:
        try:
            strings.append(token.decode())
        except UnicodeDecodeError:  # part of a character, so never a pre-token
            continue
    encoded = tokenizer.encode_batch(strings, add_special_tokens=False)
    return frozenset(text for text, e in zip(strings, encoded) if len(e.ids) == 1)


class Remembered(dict):
    """Results of a function of one unit, kept for short units and up to a number of them."""

    def __init__(self, compute: Callable[[str], object]):
        super().__init__()
        self.compute = compute

    def __missing__(self, unit: str):
        if len(unit) > LONGEST:
            return self.compute(unit)
        if len(self) >= REMEMBERED:
            self.clear()
        value = self[unit] = self.compute(unit)
        return value


class Counter:
    """Counts tokens as the tokenizer of ``vocabulary`` gives them."""

    def __init__(self, vocabulary: str, whole: frozenset[str]):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.encoder = TextEncoder(ranks_of_json(vocabulary))
        self.remembered = Remembered(lambda unit: 1 if unit in whole else len(self.encoder.encode(unit)))

    def count(self, text: str) -> int:
        """The number of tokens; added tokens' strings count as the tokenizer's default has them."""
        if any(s in text for s in self.special):
            return len(self.tokenizer.encode(text, add_special_tokens=False).ids)
        if "\0" in text:  # it separates the units
            return len(self.encoder.encode(text))
        return sum(map(self.remembered.__getitem__, units(text)))


def count_tokens(
    docs: DataFrame, vocabulary: str, *, id_col: str = "doc_id", text_col: str = "text", limit: int = 512
) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit (more than ``limit`` tokens) for every row.

    ``vocabulary`` is the text of a byte-level BPE tokenizer file. A null or empty text has no bytes
    and no tokens. Repeated rows each get their result.
    """
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, whole_tokens(vocabulary)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = Counter(*shared.value)
        for rows, texts in text_slices(batches):
            yield record_batch(
                RESULT, rows.column("doc_id"), rows.column("n_bytes"), [counter.count(text) for text in texts]
            )

    text = F.coalesce(docs[text_col], F.lit(""))
    rows = docs.select(
        docs[id_col].cast("long").alias("doc_id"), text.alias("text"), F.octet_length(text).cast("long").alias("n_bytes")
    )
    return rows.mapInArrow(run, RESULT).withColumn("over_limit", F.col("n_tokens") > limit)
