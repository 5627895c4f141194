"""A corpus of documents turned into packed training sequences, in five stages.

Documents of poor quality go, then those in no known language; of near duplicates one stays;
credentials are blanked; and what is left is packed into token sequences.

``run`` applies the stages one after the other. Each stage's result is written as Parquet to the
session's shared folder and read again, so a lost executor costs no more than a part of one stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridebuckets.llm import credentials, language, packing, quality, simhash
from ridebuckets.llm.common import broadcast_if_small, checkpointed, shared_folder
from ridebuckets.llm.queries import trusted_documents, vocabulary
from ridebuckets.sources.tables import load_table

#: A document is taken to be in no known language if it scores less than this part of the median of
#: labelled documents of its best language and length.
LEAST_OF_USUAL_SCORE = 0.65
#: Labelled documents of one length that give a median of their own; fewer go by their whole language.
LEAST_LABELLED = 20


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the quality rules keep; null and empty texts go, and repeated rows are judged alike."""
    return quality.score_quality(docs, trusted_documents(spark, folder), whole_rows=True).where("kept").select("row.*")


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents written in one of the languages that the corpus names.

    If it names none, there is nothing to judge by and all stay. Otherwise null and empty texts go, and
    repeated rows are judged alike.
    """
    profiles = language.learn_profiles(docs)
    if not profiles:
        return docs
    found = language.predictor(profiles)(docs["text"]).alias("found")
    size = F.floor(F.log2(F.length(docs["text"]) + 1)).alias("size")
    row = F.struct(*[docs[f"`{name}`"] for name in docs.columns]).alias("row")
    # Written, so that the limits and the choice come from one prediction.
    path = f"{shared_folder(spark)}/languages-{uuid.uuid4().hex[:16]}"
    docs.select(row, found, size).write.parquet(path)
    scored = spark.read.parquet(path).withColumn("lang", F.col("found.lang_pred")).where(F.col("lang") != language.UNKNOWN)

    labelled = scored.where(F.col("row.lang") == F.col("lang"))
    usual = F.percentile_approx("found.score", 0.5, 1000)
    by_size = labelled.groupBy("lang", "size").agg(usual.alias("of_size"), F.count("*").alias("n")).where(F.col("n") >= LEAST_LABELLED)
    by_language = labelled.groupBy("lang").agg(usual.alias("of_language"))
    limited = scored.join(F.broadcast(by_size), ["lang", "size"], "left").join(F.broadcast(by_language), "lang", "left")
    limit = LEAST_OF_USUAL_SCORE * F.coalesce("of_size", "of_language", F.lit(0))
    return limited.where(F.col("found.score") >= limit).select("row.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of near duplicates: that with the smallest id, once if it is repeated.

    Rows are told apart by id and text, so different texts under one id are judged each for itself.
    """
    groups = simhash.near_duplicates(docs, shingle=3, max_bits=2)

    def listed(rows: DataFrame) -> tuple[DataFrame, Column]:
        """``rows`` of the groups, written, and the condition that a document is among them."""
        rows = checkpointed(rows.select(F.col("doc_id").alias("listed_id"), F.col("text_hash").alias("listed_hash")))
        same_id = docs["doc_id"].cast("long").eqNullSafe(rows["listed_id"])
        return broadcast_if_small(rows), same_id & (simhash.text_hash(docs["text"]) == rows["listed_hash"])

    kept = docs.join(*listed(groups.where("not is_first").distinct()), "left_anti")
    repeated, is_repeated = listed(groups.where("is_first").groupBy("doc_id", "text_hash").count().where("count > 1"))
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, is_repeated, "left_semi").select(
        F.struct(*[docs[f"`{name}`"] for name in docs.columns]).alias("row"),
        docs["doc_id"].alias("id"),
        simhash.text_hash(docs["text"]).alias("hash"),
    )
    return kept.join(repeated, is_repeated, "left_anti").unionByName(once.dropDuplicates(["id", "hash"]).select("row.*"))


def blank_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with ``[secret]`` in place of every credential and their length counted anew."""
    found = credentials.find_secrets(docs, whole_rows=True)
    blanked = F.when(F.size("spans") > 0, credentials.redact(F.col("text"), F.col("spans")))
    rows = found.select("row", blanked.alias("blanked"))
    new = {"text": F.col("blanked"), "n_chars": F.length("blanked").cast("long")}
    old = lambda name: F.col("row")[name]
    return rows.select(*[F.coalesce(new[n], old(n)).alias(n) if n in new else old(n).alias(n) for n in docs.columns])


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of all documents in sequences of up to 1024 tokens.

    A null or empty text is one end token, and repeated rows are packed each.
    """
    return packing.pack_documents(docs, vocabulary())


STAGES = [
    ("quality_rules", keep_good),
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("secret_scan", blank_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed sequences of the folder's documents.

    The written tables stay in the session's shared folder, under ``corpus-<id>``, one for each stage.
    """
    docs = load_table(spark, folder, "documents")
    out = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex[:16]}"
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
