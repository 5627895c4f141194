"""Quality rules: repetition and symbol measures, and an n-gram likelihood ratio for what they let pass.

The ratio compares two models of hashed words and word pairs: one learned from documents that people
marked as good, the other from the whole corpus. A document's score is the logarithm of how much more
likely its n-grams are under the first, divided by their number. Documents below a fixed score go.
Each language has the same share in both models, so that a score tells nothing of how many documents
of its language are marked.

Everything is built from Spark's own functions. Word hashes are combined in pairs to hashes of two,
four and eight words, so a window of eight costs three hashes a word.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridebuckets.llm.common import broadcast_if_small, checkpointed, text_or_empty, words

#: Hash buckets of the n-gram models; their counts are what comes to the driver.
BUCKETS = 1 << 14
#: Words in a window that counts as repeated.
WINDOW = 8


def joined_hashes(hashes: Column, count: Column, span: int) -> Column:
    """Hashes of 2 x ``span`` words at each place, from those of ``span``; ``count`` is the words' number."""
    left = F.greatest(count - (2 * span - 1), F.lit(0))
    return F.zip_with(F.slice(hashes, 1, left), F.slice(hashes, span + 1, left), lambda a, b: F.xxhash64(a, b))


def with_hashes(docs: DataFrame) -> DataFrame:
    """``docs`` with its words, their number, and the hashes of single words and of pairs."""
    return (
        docs.withColumn("words", words(F.col("text")))
        .withColumns({"n": F.size("words"), "one": F.transform("words", lambda w: F.xxhash64(w))})
        .withColumn("two", joined_hashes(F.col("one"), F.col("n"), 1))
    )


def repeated_words(rows: DataFrame) -> DataFrame:
    """``rows`` with n_repeat_words: the words in windows of eight that the text holds twice or more."""
    pairs = lambda column, join: F.zip_with(
        F.slice(column, 1, F.size(column) - 1), F.slice(column, 2, F.size(column) - 1), join
    )
    placed = F.transform("eight", lambda h, at: F.struct(h.alias("hash"), at.alias("at")))
    none = F.array().cast("array<int>")
    same = lambda a, b: F.when(a["hash"] == b["hash"], F.array(a["at"], b["at"])).otherwise(none)
    gaps = pairs("places", lambda a, b: F.least(b - a, F.lit(WINDOW)))
    covered = F.aggregate(gaps, F.lit(WINDOW), lambda total, gap: total + gap)
    return (
        rows.withColumn("four", joined_hashes(F.col("two"), F.col("n"), 2))
        .withColumn("eight", joined_hashes(F.col("four"), F.col("n"), 4))
        # Few texts repeat a window; only theirs are sorted, so that equal ones lie side by side.
        .withColumn("sorted", F.when(F.size(F.array_distinct("eight")) < F.size("eight"), F.sort_array(placed)))
        .withColumn("places", F.sort_array(F.array_distinct(F.flatten(pairs("sorted", same)))))
        .withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))
        .drop("four", "eight", "sorted", "places")
    )


def log_ratios(docs: DataFrame, trusted: DataFrame, buckets: int) -> np.ndarray:
    """For every bucket, the logarithm of its share among trusted documents over that in the corpus.

    ``docs`` has doc_id, text and lang. A language's trusted n-grams are weighted to its share of the
    corpus. They are joined by ``buckets`` n-grams dealt as in all its documents, so one with few
    trusted documents is judged by little more than the corpus, and one with none not at all.
    """
    marked = docs.join(F.broadcast(trusted), "doc_id", "left").select("lang", "text", F.col("trusted").isNotNull().alias("trusted"))
    grams = with_hashes(marked).select("lang", "trusted", F.explode(F.concat("one", "two")).alias("gram"))
    counted = checkpointed(
        grams.groupBy("lang", F.pmod("gram", F.lit(buckets)).alias("bucket")).agg(
            F.count("*").alias("all"), F.count_if("trusted").alias("trusted")
        )
    )
    totals = checkpointed(counted.groupBy("lang").agg(F.sum("all").alias("lang_all"), F.sum("trusted").alias("lang_trusted")))
    weighted = (F.col("trusted") * F.col("lang_all").cast("double") + F.col("all") * buckets) / (F.col("lang_trusted") + buckets)
    summed = counted.join(broadcast_if_small(totals), "lang").groupBy("bucket").agg(F.sum(weighted).alias("good"), F.sum("all").alias("all"))
    counts = np.ones((2, buckets))
    for row in summed.collect():
        counts[:, row["bucket"]] += row["good"], row["all"]
    shares = np.log(counts / counts.sum(axis=1, keepdims=True))
    return shares[0] - shares[1]


def score_quality(
    docs: DataFrame,
    trusted: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    trusted_rows: int = 20_000,
    least_score: float = -0.08,
    buckets: int = BUCKETS,
    whole_rows: bool = False,
) -> DataFrame:
    """The measures of every row, whether the base rules fail it, its score, and whether it is kept.

    ``trusted`` holds the doc_id of documents marked as good; of more than ``trusted_rows``, those
    with the smallest hashes are used. The corpus model counts every document. Without any trusted
    document all scores are 0. Rows without a language count as one language of their own. A null text counts as empty, has no words and fails the base rules, as
    do texts of under 20 words and those with over 30 % of their words in repeated windows. Repeated
    rows each get their result. ``whole_rows`` adds the input's columns as one struct, ``row``.
    """
    lang = F.coalesce(F.col("row")[lang_col].cast("string"), F.lit("")).alias("lang")
    rows = text_or_empty(docs, id_col, text_col, whole_rows=True).select("doc_id", "text", lang)
    ids = trusted.select(trusted["doc_id"].cast("long").alias("doc_id"), F.lit(True).alias("trusted")).distinct()
    ids = ids.where("doc_id is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(trusted_rows)
    ratios = ",".join(f"{x:.5f}" for x in log_ratios(rows, ids, buckets))
    known = F.split(F.lit(ratios), ",").cast("array<double>")

    rows = text_or_empty(docs, id_col, text_col, whole_rows)
    measured = repeated_words(with_hashes(rows))
    likelihood = F.aggregate(
        F.concat("one", "two"), F.lit(0.0), lambda total, gram: total + F.get(known, F.pmod(gram, F.lit(buckets)).cast("int"))
    )
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    # Given as one generated row, the measures are computed once a document. A filter on a plain
    # column would be moved below the steps above, each copied into it as often as it is named.
    measures = F.struct(
        F.col("n").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.col("n_repeat_words"),
        (likelihood / F.greatest(2 * F.col("n") - 1, F.lit(1))).alias("score"),
    )
    kept_row = ["row"] if whole_rows else []
    measured = measured.withColumn("lines", lines).select("doc_id", *kept_row, F.inline(F.array(measures)))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return measured.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("score") >= least_score))
