"""Approximate nearest neighbours through a forest of sorted hash strings.

The vectors are dealt into shards of a bounded number of rows. Each shard keeps, for each tree, its
vectors' long hash strings as one sorted array; a string's bits say on which side of a random
hyperplane through the shard's middle a vector lies. A query descends every tree to its longest
prefix matches, then all trees ascend together, one prefix length at a time, and measure the new
candidates exactly. The nearest of all shards are kept.

How far to ascend follows from what was found: the share of hyperplanes that have a neighbour and the
query on one side gives the chance that some tree meets such a neighbour at this prefix length. The
ascent ends once that chance, on average over the nearest found, reaches the recall asked for. Vectors
with close neighbours are thus searched in a small part of a shard, evenly spread ones in a larger.

Shards are formed by a hash of the id and queries come in blocks, so a task holds one shard and one
block whatever the data are. Equal vectors are indexed once, with their ids beside them, so a vector
that a third of all rows share fills neither a bucket nor a candidate list.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RESULT = "query_id long, vec_id long, score double"

#: Length of a tree's hash strings.
HASH_BITS = 32


def usable(vec: Column) -> Column:
    """Whether a vector takes part: not null, not all zero, every component present and finite."""
    values = F.coalesce(vec, F.array().cast("array<double>"))
    finite = F.forall(values, lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    return finite & F.exists(values, lambda x: x != 0)


def hash_strings(sides: np.ndarray, picks: np.ndarray) -> np.ndarray:
    """One hash string per tree (rows) and vector (columns) as an integer, first bit highest.

    ``sides`` holds a row per hyperplane and ``picks`` the 32 hyperplanes of each tree.
    """
    packed = np.packbits(sides[picks], axis=1)  # (trees, 4 bytes, vectors)
    return np.ascontiguousarray(packed.transpose(0, 2, 1)).view(">u4")[:, :, 0].astype(np.uint32)


class Forest:
    """The trees over one shard's distinct vectors."""

    def __init__(self, vectors: np.ndarray, trees: int):
        random = np.random.default_rng(20)
        self.vectors, self.trees = vectors, trees
        self.planes = random.standard_normal((2 * trees, vectors.shape[1]))
        self.picks = np.stack([random.permutation(2 * trees)[:HASH_BITS] for _ in range(trees)])
        sides = self.planes @ vectors.T
        self.middle = np.median(sides, axis=1, keepdims=True)
        sides = sides > self.middle
        self.sides = np.ascontiguousarray(sides.T)
        self.order = np.empty((trees, len(vectors)), np.int32)
        self.keys = np.empty((trees, len(vectors)), np.uint32)
        for tree in range(trees):
            keys = hash_strings(sides, self.picks[tree : tree + 1])[0]
            self.order[tree] = np.argsort(keys)
            self.keys[tree] = keys[self.order[tree]]

    def search(self, queries: np.ndarray, wanted: int, recall: float) -> list[tuple[np.ndarray, np.ndarray, int]]:
        """Per query the ``wanted`` nearest vectors found and all that tie with the last, their distances,
        and how many vectors were measured."""
        sides = self.planes @ queries.T > self.middle
        strings = hash_strings(sides, self.picks)
        met = np.zeros((len(queries), len(self.vectors)), bool)
        found = [(np.empty(0, int), np.empty(0)) for _ in queries]
        alike = [np.empty(0)] * len(queries)
        matches = np.zeros(len(queries), int)
        order, first = self.order.ravel(), np.arange(self.trees) * len(self.vectors)
        open_ = np.arange(len(queries))
        for depth in range(HASH_BITS, -1, -1):
            rest = np.uint32((1 << (HASH_BITS - depth)) - 1)
            asked = strings[:, open_]
            low = np.stack([np.searchsorted(k, q) for k, q in zip(self.keys, asked & ~rest)])
            high = np.stack([np.searchsorted(k, q, side="right") for k, q in zip(self.keys, asked | rest)])
            count = high - low
            more = count.sum(axis=0) > matches[open_]
            matches[open_] = count.sum(axis=0)
            left = []
            for at, query in enumerate(open_):
                if more[at]:
                    new = np.zeros(len(self.vectors), bool)
                    ends = np.cumsum(count[:, at])
                    places = np.arange(ends[-1]) + np.repeat(low[:, at] + first - ends + count[:, at], count[:, at])
                    new[order[places]] = True
                    new = np.flatnonzero(new & ~met[query])
                    met[query, new] = True
                    apart = self.vectors[new] - queries[query]
                    near = np.append(found[query][0], new)
                    distance = np.append(found[query][1], np.sqrt(np.einsum("ij,ij->i", apart, apart)))
                    if len(near) > wanted:
                        keep = distance <= np.partition(distance, wanted - 1)[wanted - 1]
                        near, distance = near[keep], distance[keep]
                    found[query] = near, distance
                    # The nearest may be the query itself, which tells nothing about the others.
                    alike[query] = np.sort((self.sides[near] == sides[:, query]).mean(axis=1))[: wanted - 1]
                if len(found[query][0]) < wanted or np.mean(1 - (1 - alike[query] ** depth) ** self.trees) < recall:
                    left.append(query)
            open_ = np.array(left, dtype=int)
            if not len(open_):
                break
        return [(*pair, int(n)) for pair, n in zip(found, met.sum(axis=1))]


def search_shard(k: int, trees: int, recall: float):
    """The function that searches one shard for one block of queries."""

    def one_row_per_id(frame: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        ids = frame["vec_id"].to_numpy()
        vectors = np.stack(frame["vec"].to_numpy()).astype(np.float64)
        order = np.lexsort((*vectors.T[::-1], ids))
        ids, vectors = ids[order], vectors[order]
        first = np.append(True, ids[1:] != ids[:-1])
        return ids[first], vectors[first]

    def run(frame: pd.DataFrame) -> pd.DataFrame:
        asked = frame["is_query"].to_numpy()
        if asked.all() or not asked.any():
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        query_ids, queries = one_row_per_id(frame[asked])
        ids, vectors = one_row_per_id(frame[~asked])
        distinct, owner = np.unique(vectors, axis=0, return_inverse=True)
        by_owner = np.argsort(owner.ravel(), kind="stable")  # ids ascend within each distinct vector
        starts = np.searchsorted(owner.ravel()[by_owner], np.arange(len(distinct) + 1))

        forest, found = Forest(distinct, trees), []
        # One more than asked for, since the query itself may be among them. A search keeps a mark per query and vector.
        parts = (forest.search(queries[at : at + 256], k + 1, recall) for at in range(0, len(queries), 256))
        for query_id, (near, distance, _) in zip(query_ids, chain.from_iterable(parts)):
            rows = [by_owner[starts[n] : starts[n + 1]][: k + 1] for n in near]
            found_ids = ids[np.concatenate(rows)]
            score = np.repeat(distance, [len(r) for r in rows])
            other = found_ids != query_id
            found_ids, score = found_ids[other], score[other]
            best = np.lexsort((found_ids, score))[:k]
            found.append(pd.DataFrame({"query_id": query_id, "vec_id": found_ids[best], "score": score[best]}))
        return pd.concat(found)

    return run


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    *,
    id_col: str = "vec_id",
    vec_col: str = "embedding",
    k: int = 10,
    trees: int = 256,
    recall: float = 0.93,
    shard_rows: int = 32768,
    block_rows: int = 8192,
) -> DataFrame:
    """The ``k`` nearest found for every query row, by Euclidean distance: query_id, rank, vec_id, score.

    ``is_query`` marks the query rows; all rows but the query's own are candidates. Ties go to the
    smaller id. ``recall`` is the share of true neighbours that a search aims to find (see the module's
    text); more ``trees`` reach it with fewer vectors measured, for a larger index. A shard's index takes
    about 10 bytes a row and tree. The index rows are sent once for every ``block_rows`` queries, and the
    queries once for every ``shard_rows`` vectors.

    Rows whose id is null or whose vector is null, zero, or holds null or non-finite components take
    no part. Of several rows with one id, the one with the smallest vector counts. Vectors are
    compared with those of their own length. No usable vector: an empty result.
    """
    rows = vectors.select(vectors[id_col].cast("long").alias("vec_id"), vectors[vec_col].alias("vec"), is_query.alias("is_query"))
    rows = rows.where(F.col("vec_id").isNotNull() & usable(F.col("vec")))
    total, asked = rows.agg(F.count("*"), F.count_if("is_query")).first()
    shards = max(1, round(total / shard_rows))
    blocks = max(1, -(-asked // block_rows))

    shard = F.pmod(F.xxhash64("vec_id"), F.lit(shards))
    block = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<long>"))
    index = rows.select("vec_id", "vec", F.lit(False).alias("is_query"), shard.alias("shard"), every(blocks).alias("block"))
    queries = rows.where("is_query").select("vec_id", "vec", "is_query", every(shards).alias("shard"), block.alias("block"))
    found = (
        index.unionByName(queries)
        # A group is small in bytes but takes long, so groups get partitions of their own.
        .repartition(min(4 * shards * blocks, 10_000), "shard", "block")
        .groupBy("shard", "block", F.size("vec").alias("length"))
        .applyInPandas(search_shard(k, trees, recall), RESULT)
    )
    nearest = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(nearest))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
