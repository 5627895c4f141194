"""The operators over the tables of a folder: documents, embeddings, labels and conversations."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridebuckets.llm import bpe, chat, copies, credentials, forest, language, licences, packing, phrases, quality, search, simhash, token_counts
from ridebuckets.llm.common import record_batch
from ridebuckets.sources.tables import load_table

BPE_FILE = "byte_bpe_50k.json"
READ_BACK = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def vocabulary(folder: str | None = None) -> str:
    """The text of the byte-level BPE tokenizer file."""
    with open(bpe.tokenizer_file(BPE_FILE, folder), encoding="utf-8") as file:
        return file.read()


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one: query_id, rank, vec_id, score (Euclidean)."""
    return forest.nearest_neighbours(load_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document carries notices of."""
    return licences.scan_licences(load_table(spark, folder, "documents"))


def joined_spans(spans: Column) -> Column:
    """Spans written as kind:start:end, comma-joined in their order."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's secrets: counts by basic kind, a digest of the basic spans, and all spans."""
    found = credentials.find_secrets(load_table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    basic = F.filter("spans", lambda s: s["kind_order"] < len(credentials.BASE_RULES))
    return found.select(
        "doc_id",
        *[count(rule.kind).alias(f"n_{rule.kind}") for rule in credentials.BASE_RULES],
        F.sha2(joined_spans(basic), 256).alias("base_sha256"),
        joined_spans(F.col("spans")).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest id of its group of near duplicates."""
    found = simhash.near_duplicates(load_table(spark, folder, "documents"))
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's predicted language; a quarter of the documents is held out from learning."""
    docs = load_table(spark, folder, "documents")
    held_out = lambda doc_id: F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2
    found = language.identify_language(docs, ~held_out(F.col("doc_id")))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's token count, a digest of its token ids, and one of the bytes they decode to."""
    ranks = bpe.read_ranks(bpe.tokenizer_file("byte_bpe_50k.tiktoken"))
    decoded = bpe.decode_ids(bpe.encode_texts(load_table(spark, folder, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's bytes and tokens, and whether it has more than 512 tokens."""
    return token_counts.count_tokens(load_table(spark, folder, "documents"), vocabulary())


def conversation_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the rendered text and the loss mask of each conversation give back."""
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for batch in batches:
        read = []
        ids, texts, starts, ends = batch.columns
        for n, (conv_id, text) in enumerate(zip(ids.to_pylist(), texts.to_pylist())):
            turns = chat.read_turns(text)
            learned = chat.text_under_mask(text, starts[n].values.to_numpy(), ends[n].values.to_numpy())
            said = "".join(f"{role}\n{words}\n" for role, words in turns)
            read.append((conv_id, len(turns), sha(said), len(learned), sha(learned), len(text)))
        yield record_batch(READ_BACK, *zip(*read))


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Every conversation rendered and read back: its turns, and the text under the loss mask."""
    formatted = chat.format_conversations(turns, vocabulary())
    return formatted.select("conv_id", "formatted", "loss_starts", "loss_ends").mapInArrow(conversation_digests, READ_BACK)


def trusted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ids of documents marked as good."""
    return load_table(spark, folder, "labels").where("quality = 1").select("doc_id")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality measures and whether it is kept."""
    return quality.score_quality(load_table(spark, folder, "documents"), trusted_documents(spark, folder))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The pieces of all documents, packed into sequences of up to 1024 tokens."""
    pieces = packing.pack_documents(load_table(spark, folder, "documents"), vocabulary())
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with the copy of its text that stays, and a digest of the text in lower case."""
    found = copies.find_copies(load_table(spark, folder, "documents"))
    return found.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty documents that score highest for every benchmark item."""
    return search.search(load_table(spark, folder, "documents"), load_table(spark, folder, "benchmark"))


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return phrases.mine_phrases(load_table(spark, folder, "documents"))
