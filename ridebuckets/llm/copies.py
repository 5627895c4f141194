"""Exact copies among texts, found by combining equal texts step by step.

Each task first combines the equal texts it reads. What is left of a text is merged in several salted
groups, and the winners of these groups are combined into one. A text that a third of all rows share
thus reaches no task more often than there are tasks for one salt, or salts.

Digests only say where a text is sent. Every step compares the texts in full, and a digest that turns
out to stand for two texts is resolved by them.
"""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridebuckets.llm.common import checkpointed, text_or_empty


def ascii_lower(text: Column) -> Column:
    """``text`` with A to Z in lower case and every other character as it is."""
    only_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))


def sha256(text: Column) -> Column:
    """The 32 bytes of a text's SHA-256 digest."""
    return F.unhex(F.sha2(text, 256))


def distinct_texts(rows: DataFrame, salts: int) -> DataFrame:
    """digest, text, keep_id and group_size of every different text in ``rows`` (doc_id, digest, text)."""
    best = lambda doc_id: F.max(doc_id).alias("keep_id")
    # All rows of a task have one salt, so the task sends each of its texts on once.
    salted = rows.withColumn("salt", F.spark_partition_id() % salts)
    merged = salted.groupBy("digest", "salt", "text").agg(best("doc_id"), F.count("*").alias("group_size"))
    together = merged.repartition("digest")
    return together.groupBy("digest", "text").agg(best("keep_id"), F.sum("group_size").alias("group_size"))


def joined_by_size(rows: DataFrame, groups: DataFrame, keys: list[str], common_share: float) -> DataFrame:
    """``rows`` with the columns of their group, if they have one.

    Groups of more than ``common_share`` of all rows are broadcast, fewer than 1 / ``common_share``;
    the others are small enough to be joined by their keys.
    """
    most = common_share * rows.count()
    common = F.broadcast(groups.where(F.col("group_size") > most))
    rest = rows.join(common.select(keys), keys, "left_anti").join(groups.where(F.col("group_size") <= most), keys, "left")
    return rows.join(common, keys).unionByName(rest)


def find_copies(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    digest: Callable[[Column], Column] = sha256,
    salts: int = 16,
    common_share: float = 1e-4,
) -> DataFrame:
    """doc_id, keep_id, group_size, kept and digest of every row; ``digest`` is that of the compared text.

    Texts are equal if they are the same after A to Z are put in lower case. Of equal texts the row
    with the largest id, ``keep_id``, is kept. A null text counts as empty, and empty texts are copies
    of each other. Rows without an id are kept only if no equal text has one. Repeated rows count in
    ``group_size`` and each get the same result. An empty table gives an empty result.
    """
    rows = text_or_empty(docs, id_col, text_col)
    rows = rows.select("doc_id", ascii_lower(F.col("text")).alias("text")).withColumn("digest", digest(F.col("text")))
    groups = checkpointed(
        distinct_texts(rows, salts)
        .groupBy("digest")
        .agg(F.count("*").alias("texts"), F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
        .where("group_size > 1")
    )
    prints = checkpointed(rows.select("doc_id", "digest"))
    shared = groups.where("texts > 1").select("digest")
    found = []
    if not shared.isEmpty():
        # Different texts under one digest: their rows are told apart by the text itself.
        unclear = rows.join(shared, "digest", "left_semi")
        found = [joined_by_size(unclear, distinct_texts(unclear, salts), ["digest", "text"], common_share).drop("text")]
        prints = prints.join(shared, "digest", "left_anti")
    found.append(joined_by_size(prints, groups.where("texts = 1").drop("texts"), ["digest"], common_share))
    joined = found[0] if len(found) == 1 else found[0].unionByName(found[1])
    size = F.coalesce("group_size", F.lit(1).cast("long"))
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return joined.select(
        "doc_id",
        keep_id.alias("keep_id"),
        size.alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        "digest",
    )
