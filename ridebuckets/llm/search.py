"""Ranked lexical search by dense matrix multiplication.

The texts to search for are fixed beforehand, so only their own terms matter. They are dealt into
tiles, each with a compact vocabulary. For a tile and a block of documents, one matrix holds the
weights of the tile's terms per item, the other the impact of each term per document, and their
product holds the scores. All entries are whole numbers. The terms of a tile are split so that no sum
in a product reaches 2^53, and the products are added as 64-bit integers, so every score is exact.

Each task keeps the best documents per item, ties decided by the document's id, and the best of all
tasks are ranked at the end.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridebuckets.llm.common import record_batch, text_or_empty, text_slices

STATISTICS = "term long, n long"
FOUND = "item long, doc_id long, score long"
#: Scores below this are whole numbers in a double, whatever the order of adding up.
EXACT = 1 << 53
#: The greatest impact that a term can have on a document.
GREATEST_IMPACT = 1_000_000
#: Documents scored at once.
BLOCK = 512

#: Bytes of a text: ASCII letters in lower case, digits and all bytes beyond ASCII stay, the rest are spaces.
TERM_BYTES = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b >= 128 else 32 for b in range(256))


def terms(text: str) -> list[bytes]:
    """The runs of ASCII letters and digits and of all characters beyond ASCII, A to Z in lower case."""
    return text.encode().translate(TERM_BYTES).split()


class Vocabulary:
    """The terms of some items, numbered."""

    def __init__(self, items: Iterable[str]):
        self.counts = [Counter(terms(text)) for text in items]
        self.number = {term: n for n, term in enumerate(sorted({t for c in self.counts for t in c}))}

    def tiles(self, weights: np.ndarray, items: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """First item, terms, and the matrix of weights (terms, items) of every tile."""
        for first in range(0, len(self.counts), items):
            own = self.counts[first : first + items]
            used = np.array(sorted({self.number[t] for c in own for t in c}), np.int64)
            if not len(used):
                continue
            matrix = np.zeros((len(used), len(own)))
            for n, counts in enumerate(own):
                at = np.searchsorted(used, [self.number[t] for t in counts])
                matrix[at, n] = list(counts.values())
            matrix *= weights[used][:, None]
            # As many terms as can't reach 2^53 in sum, even if each has its greatest impact.
            start, total = 0, np.zeros(len(own))
            for at, row in enumerate(matrix * GREATEST_IMPACT):
                if at > start and (total + row).max() >= EXACT:
                    yield first, used[start:at], matrix[start:at]
                    start, total = at, np.zeros(len(own))
                total += row
            yield first, used[start:], matrix[start:]


def impacts(counts: np.ndarray, length_costs: np.ndarray) -> np.ndarray:
    """What each term adds to a document's scores, for its occurrences and the document's length cost."""
    return 1_000_000_000 * counts // (1000 * counts + 12 * length_costs)


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` greatest scores above 0 and their ids, greatest first, ties by the smaller id."""
    # All that tie with the last place stay until ids decide.
    last = np.partition(scores, len(scores) - k)[len(scores) - k] if len(scores) > k else 1
    near = np.flatnonzero(scores >= max(last, 1))
    near = near[np.lexsort((ids[near], -scores[near]))][:k]
    return scores[near], ids[near]


def search(
    docs: DataFrame,
    items: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    k: int = 20,
    round_items: int = 4096,
    tile_items: int = 256,
) -> DataFrame:
    """The ``k`` documents that score highest for every item: item_id, rank (from 1), doc_id and score.

    A term's weight falls with the number of documents that hold it; its impact grows with its
    occurrences in a document and falls with the document's length. Documents that share no term with
    an item are not listed, nor are items without any such document. Equal scores go to the smaller
    id. Null texts have no terms. Rows without an id take no part; repeated documents and items are
    each listed. An empty table gives an empty result.

    Items are taken in rounds of about ``round_items``, chosen by a hash of their text and id, and all
    documents are read once for each round, so what tasks are sent does not grow with the items.
    """
    rows = text_or_empty(docs, id_col, text_col).where("doc_id IS NOT NULL")
    asked = items.select(items[item_id_col].alias("item_id"), F.coalesce(items[item_text_col], F.lit("")).alias("item_text"))
    asked = asked.where("item_id IS NOT NULL")
    rounds = max(1, math.ceil(asked.count() / round_items))
    chosen = F.pmod(F.xxhash64("item_id", "item_text"), F.lit(rounds))
    names = f"item long, item_id {asked.schema['item_id'].dataType.simpleString()}"
    found = []
    for n in range(rounds):
        own = asked.where(chosen == n).orderBy("item_id", "item_text").collect()
        vocabulary = Vocabulary(r["item_text"] for r in own)
        ranked = score_documents(rows, vocabulary, *corpus_statistics(rows, vocabulary), k, tile_items)
        ids = docs.sparkSession.createDataFrame([(at, r["item_id"]) for at, r in enumerate(own)], names)
        found.append(ranked.join(F.broadcast(ids), "item").select("item_id", "rank", "doc_id", "score"))
    return reduce(DataFrame.unionByName, found)


def corpus_statistics(rows: DataFrame, vocabulary: Vocabulary) -> tuple[np.ndarray, int, int]:
    """How many documents hold each term of the vocabulary, how many hold any term, and all terms in sum."""
    number, size = rows.sparkSession.sparkContext.broadcast(vocabulary.number), len(vocabulary.number)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, counts = number.value.get, np.zeros(size + 2, np.int64)
        for _, texts in text_slices(batches):
            for text in texts:
                own = terms(text)
                known = set(map(find, set(own))) - {None}
                counts[list(known)] += 1
                counts[size:] += bool(own), len(own)
        yield record_batch(STATISTICS, np.arange(size + 2), counts)

    summed = np.zeros(size + 2, np.int64)
    for row in rows.select("text").mapInArrow(run, STATISTICS).groupBy("term").agg(F.sum("n").alias("n")).collect():
        summed[row["term"]] = row["n"]
    return summed[:size], int(summed[size]), int(summed[size + 1])


def score_documents(
    rows: DataFrame, vocabulary: Vocabulary, held: np.ndarray, n_docs: int, n_terms: int, k: int, tile_items: int
) -> DataFrame:
    """item (its place in the vocabulary), rank, doc_id and score of the best documents."""
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in held], np.float64)
    sent = (vocabulary.number, list(vocabulary.tiles(weights, tile_items)), len(vocabulary.counts))
    shared = rows.sparkSession.sparkContext.broadcast(sent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, tiles, n_items = shared.value
        kept = [(np.empty(0, np.int64), np.empty(0, np.int64))] * n_items

        def block(ids: np.ndarray, texts: list[str]) -> None:
            counts, costs = np.zeros((len(texts), len(number)), np.int64), np.ones(len(texts), np.int64)
            for at, text in enumerate(texts):
                own = terms(text)
                if own:
                    costs[at] = 75 + 25 * len(own) * n_docs // n_terms
                    for term, n in Counter(t for t in map(number.get, own) if t is not None).items():
                        counts[at, term] = n
            impact = impacts(counts, costs[:, None]).astype(np.float64)
            scores: dict[int, np.ndarray] = {}
            for first, used, matrix in tiles:
                part = (impact[:, used] @ matrix).astype(np.int64).T
                scores[first] = scores[first] + part if first in scores else part
            for first, own_scores in scores.items():
                for item, row in enumerate(own_scores, first):
                    old_scores, old_ids = kept[item]
                    if len(old_scores) == k and row.max() < old_scores[-1]:
                        continue
                    kept[item] = best(np.append(old_scores, row), np.append(old_ids, ids), k)

        for batch, texts in text_slices(batches):
            ids = batch.column("doc_id").to_numpy()
            for start in range(0, len(texts), BLOCK):
                block(ids[start : start + BLOCK], texts[start : start + BLOCK])
        owner = np.repeat(np.arange(n_items), [len(s) for s, _ in kept])
        scores, ids = (np.concatenate([np.empty(0, np.int64), *part]) for part in zip(*kept)) if kept else ([], [])
        yield record_batch(FOUND, owner, ids, scores)

    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    found = rows.mapInArrow(run, FOUND)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
