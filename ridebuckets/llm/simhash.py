"""Groups of near-duplicate documents by SimHash fingerprints.

A document's fingerprint has a bit set if more than half of its word shingles' hashes have it set.
Documents whose fingerprints differ in few bits are linked, and linked ones form a group.

Near fingerprints are found through segment bit counts. A fingerprint is 32 segments of two bits, and
the numbers of set bits in them are its coordinates. The Manhattan distance of two coordinate vectors
is never more than the number of differing bits. The axes are split into groups, so many that vectors
within the distance agree exactly on all axes of three groups at least. The cells that fix the
coordinates of three groups are thus a grid in which each near pair shares a cell. Pairs from a cell
are held against the Manhattan distance first and then against the exact number of differing bits.

Only different fingerprints take part, so exact copies cost one row. A cell with very many
fingerprints is not paired within itself: each of its fingerprints is listed under all values near it,
and everything listed under one value is linked to the smallest of the list. That takes a fixed number
of rows a fingerprint and yields the same groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridebuckets.llm.common import checkpointed, record_batch, text_or_empty, text_slices

FINGERPRINTS = "doc_id long, text_hash long, fingerprint long"
#: The lower bit of each two-bit segment.
LOW_BITS = 0x5555555555555555
SEGMENTS = 32
#: Hashes whose bits are counted at once.
CHUNK = 1 << 15


def fingerprint(text: str, shingle: int) -> int:
    """The SimHash of a text as a signed 64-bit integer; zero if it has no word."""
    tokens = text.encode().lower().split()
    if not tokens:
        return 0
    if len(tokens) < shingle:
        grams = [b" ".join(tokens)]
    else:
        grams = map(b" ".join, zip(*(tokens[n:] for n in range(shingle))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(g, 42) for g in grams), "<u8")
    counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), CHUNK):
        part = hashes[start : start + CHUNK]
        counts += np.unpackbits(part.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def text_hash(text: Column) -> Column:
    """A hash by which rows of one id but different texts are told apart; a null text counts as empty."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def fingerprints(docs: DataFrame, shingle: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, text_hash and fingerprint of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            prints = [fingerprint(t, shingle) for t in texts]
            yield record_batch(FINGERPRINTS, rows.column("doc_id"), rows.column("text_hash"), prints)

    rows = text_or_empty(docs, id_col, text_col)
    return rows.withColumn("text_hash", text_hash(rows["text"])).mapInArrow(run, FINGERPRINTS)


def segment_counts(value: Column) -> Column:
    """The number of set bits of every two-bit segment, written as 00, 01 or 11 in its place.

    In that form the Manhattan distance of two vectors is the number of differing bits.
    """
    half = F.shiftrightunsigned(value, 1)
    both = value.bitwiseAND(half).bitwiseAND(F.lit(LOW_BITS))
    either = value.bitwiseOR(half).bitwiseAND(F.lit(LOW_BITS))
    return F.shiftleft(both, 1).bitwiseOR(either)


def cell_masks(max_bits: int) -> list[int]:
    """Masks that keep three of ``max_bits + 3`` groups of segments, as signed 64-bit integers."""
    groups = np.array_split(np.arange(SEGMENTS), max_bits + 3)
    masks = [sum(3 << int(2 * s) for g in chosen for s in g) for chosen in combinations(groups, 3)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def near_pairs(values: DataFrame, max_bits: int, crowded: int = 64) -> DataFrame:
    """Links (a, b), a < b, that connect all fingerprints at ``max_bits`` or fewer differing bits.

    ``values`` holds distinct fingerprints. Cells with more than ``crowded`` of them are linked
    through shared near values instead of pair by pair (for up to two bits; beyond that, pair by pair).
    """
    cells = values.select(
        "fingerprint",
        segment_counts(F.col("fingerprint")).alias("counts"),
    ).select(
        "fingerprint",
        "counts",
        F.posexplode(F.array(*[F.col("counts").bitwiseAND(F.lit(m)) for m in cell_masks(max_bits)])).alias("grid", "cell"),
    )
    cells = cells.withColumn("held", F.count("*").over(Window.partitionBy("grid", "cell")))
    sparse = cells.where(F.col("held") <= crowded) if max_bits <= 2 else cells
    a, b = sparse.where("held > 1").alias("a"), sparse.where("held > 1").alias("b")
    differing = lambda column: F.bit_count(F.col(f"a.{column}").bitwiseXOR(F.col(f"b.{column}")))
    pairs = (
        a.join(b, ["grid", "cell"])
        .where(F.col("a.fingerprint") < F.col("b.fingerprint"))
        .where((differing("counts") <= max_bits) & (differing("fingerprint") <= max_bits))
        .select(F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b"))
    )
    if max_bits <= 2:
        pairs = pairs.unionByName(links_through_near_values(cells.where(F.col("held") > crowded), max_bits))
    return pairs.distinct()


def links_through_near_values(crowd: DataFrame, max_bits: int) -> DataFrame:
    """Links that connect the same fingerprints as all their pairs at one or two bits would.

    Two fingerprints at two bits have a value at one bit from both. At most one bit is allowed
    between them if ``max_bits`` is one: then only one side is listed under its neighbours.
    """
    own = F.array(F.col("fingerprint"))
    flips = [F.col("fingerprint").bitwiseXOR(F.shiftleft(F.lit(1).cast("long"), n)) for n in range(64)]
    crowd = crowd.select("fingerprint").distinct()
    near = F.array(F.col("fingerprint"), *flips) if max_bits else own
    listed = crowd.select("fingerprint", F.explode(near).alias("value"))
    if max_bits == 1:
        return (
            listed.join(crowd.select(F.col("fingerprint").alias("value")), "value")
            .where("fingerprint < value")
            .select(F.col("fingerprint").alias("a"), F.col("value").alias("b"))
        )
    least = F.min("fingerprint").over(Window.partitionBy("value"))
    return listed.select(least.alias("a"), F.col("fingerprint").alias("b")).where("a < b")


def components(links: DataFrame) -> DataFrame:
    """Node and root of every node in ``links`` (a, b): the root is the smallest node it connects to.

    Stars grow until nothing changes: every node's larger neighbours move to its smallest neighbour,
    then its smaller ones do. Each turn is aggregations and joins over the links, written to the
    checkpoint folder; the number of turns grows with the logarithm of the longest chain.
    """
    links, before = checkpointed(links.select("a", "b")), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("b").alias("node"), F.col("a").alias("root")).unionByName(
                links.select(F.col("a").alias("node"), F.col("a").alias("root")).distinct()
            )
        before = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("m").alias("a"), "b").distinct()
        least = larger.groupBy("b").agg(F.min("a").alias("m"))
        smaller = larger.join(least, "b").where("a <> m").select(F.col("m").alias("a"), F.col("a").alias("b"))
        links = checkpointed(smaller.unionByName(least.select(F.col("m").alias("a"), "b")).distinct())


def near_duplicates(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle: int = 3,
    max_bits: int = 2,
    common_share: float = 1e-4,
) -> DataFrame:
    """doc_id, fingerprint and component_id, the smallest doc_id of the group, for every row.

    ``text_hash`` and ``is_first`` follow. The latter marks the one text that stands for its group: that
    of the smallest id, or any text of that id if it has several in the group. Its repeated rows are
    all marked.

    A null text counts as empty. Texts without a word have fingerprint zero and are linked like any
    others. Rows without an id are grouped too, but give a group its id, null, only if no other row
    does. Repeated rows each get their result. An empty table gives an empty result.

    Fingerprints that more than ``common_share`` of all rows have are broadcast to their rows, so a
    large group of copies doesn't meet in one task. There are fewer than 1 / ``common_share`` of them.
    """
    # The text of the smallest id; of rows that all lack an id, the smallest hash.
    first_hash = lambda doc_id, text: F.coalesce(F.min_by(text, doc_id), F.min(text)).alias("first_hash")
    prints = checkpointed(fingerprints(docs, shingle, id_col, text_col))
    values = checkpointed(
        prints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first_doc"), first_hash("doc_id", "text_hash"), F.count("*").alias("copies")
        )
    )
    most = common_share * (values.agg(F.sum("copies")).first()[0] or 0)
    common = F.broadcast(checkpointed(values.where(F.col("copies") > most).select("fingerprint")))
    values = values.drop("copies")
    roots = checkpointed(components(near_pairs(values, max_bits)))
    rooted = values.join(roots, values["fingerprint"] == roots["node"])
    linked = rooted.groupBy("root").agg(F.min("first_doc").alias("first_doc"), first_hash("first_doc", "first_hash"))
    alone = values.join(roots, values["fingerprint"] == roots["node"], "left_anti")
    groups = alone.unionByName(roots.join(linked, "root").select(F.col("node").alias("fingerprint"), "first_doc", "first_hash"))
    is_first = F.col("doc_id").eqNullSafe(F.col("first_doc")) & (F.col("text_hash") == F.col("first_hash"))
    groups = checkpointed(groups)
    rows = prints.join(common, "fingerprint", "left_anti").join(groups, "fingerprint")
    rows = rows.unionByName(prints.join(F.broadcast(groups.join(common, "fingerprint", "left_semi")), "fingerprint"))
    return rows.select(
        "doc_id", "fingerprint", F.col("first_doc").alias("component_id"), "text_hash", is_first.alias("is_first")
    )
