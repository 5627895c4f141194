"""Phrases whose words occur together more often than apart, mined by relational steps.

The occurrences of frequent words are a relation of place and word, sorted by place. Words of one piece
of text have neighbouring places, and between two pieces a place is left out. Phrases grow a word at a
time: the relation of phrases of one length is merge-joined with itself at the next place, the longer
phrases are counted in groups, and only occurrences of frequent groups take part in the next join.

The relation is written in blocks that each hold whole texts, so a join needs no shuffle; only counts
are shuffled, added up within each block before. Words are known by a 63-bit hash while they are
counted. If two words should share one, all is done again with other hashes.

Tasks ask a bit table of fixed size whether a group is frequent. The few infrequent groups that pass it
cost some work, but no result: every group is judged by its own count.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridebuckets.llm.common import checkpointed, record_batch, text_slices, written
from ridebuckets.llm.token_counts import REMEMBERED, Remembered

WORDS = "lang string, word string, code long, n long"
#: A block, each column the bytes of a numpy array: the codes of its words, the steps from place to place,
#: each place's word as a position in ``codes``, and whether a phrase begins there.
BLOCKS = "codes binary, gaps binary, words binary, begins binary"
BLOCK_TYPES = (np.int64, np.int32, np.int32, bool)
#: Bytes that are split into words at once.
RUN_BYTES = 1_000_000
#: Bits of the table of frequent groups, and of each of the bitmaps that Spark builds it from.
TABLE_BITS = 1 << 26
BITMAP_BITS = 1 << 15

#: A byte that no text holds stands for the marks and line breaks that end a piece.
PIECE_END = b"\xff"
LOWERED = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz " + PIECE_END * 10)


def word_runs(text: str) -> Iterator[list[bytes]]:
    """The words of a text in order, in lists of bounded size, with ``PIECE_END`` where a piece ends."""
    data = text.encode().translate(LOWERED).replace(PIECE_END, b" \xff ")
    start = 0
    while start < len(data):
        stop = data.find(b" ", start + RUN_BYTES)
        stop = len(data) if stop < 0 else stop
        yield data[start:stop].split()
        start = stop


def coder(lang: str, seed: int, bits: int) -> Callable[[bytes], int]:
    """The function that gives a language's word its code, a positive number of up to ``bits`` bits."""
    prefix = f"{lang}\0".encode()
    return lambda word: xxhash.xxh64_intdigest(prefix + word, seed) >> 64 - bits or 1


def count_words(seed: int, bits: int):
    """The function that counts the words of each language, handing counts on when they are many."""

    def counted(lang: str, own: Counter) -> pa.RecordBatch:
        del own[PIECE_END]
        codes = list(map(coder(lang, seed, bits), own))
        return record_batch(WORDS, [lang] * len(own), [w.decode() for w in own], codes, list(own.values()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter] = {}
        for rows, texts in text_slices(batches):
            for lang, text in zip(rows.column("lang").to_pylist(), texts):
                own = counts.setdefault(lang, Counter())
                for words in word_runs(text):
                    own.update(words)
                if len(own) > REMEMBERED:
                    yield counted(lang, counts.pop(lang))
        for lang, own in counts.items():
            yield counted(lang, own)

    return run


def group_number(codes: list, shifted: Callable):
    """One number for the codes of a phrase, in their order; works on columns and on arrays."""
    return reduce(lambda number, at: number ^ shifted(codes[at], 7 * at), range(1, len(codes)), codes[0])


def frequent_table(groups: DataFrame, length: int) -> np.ndarray:
    """The bit table of the phrases in ``groups``, whose codes are the columns c0, c1 and so on."""
    columns = [F.col(f"c{at}") for at in range(length)]
    number = reduce(lambda a, at: a.bitwiseXOR(F.shiftright(columns[at], 7 * at)), range(1, length), columns[0])
    place = number.bitwiseAND(F.lit(TABLE_BITS - 1)) + 1
    bitmaps = groups.groupBy(F.bitmap_bucket_number(place).alias("at")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")
    )
    table = np.zeros((TABLE_BITS // BITMAP_BITS, BITMAP_BITS // 8), np.uint8)
    for row in bitmaps.collect():
        table[row["at"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return table.ravel()


def in_table(table: np.ndarray, codes: list[np.ndarray]) -> np.ndarray:
    """Which phrases are in the table: all frequent ones, and by chance a few others."""
    place = group_number(codes, np.right_shift) & (TABLE_BITS - 1)
    return (table[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)


def block(codes: np.ndarray, places: np.ndarray, begins: np.ndarray) -> pa.RecordBatch:
    """A block of the relation: the code of the word at each place, places ascending."""
    distinct, words = np.unique(codes, return_inverse=True)
    columns = distinct, np.diff(places, prepend=0), words, begins
    return record_batch(BLOCKS, *([c.astype(kind).tobytes()] for c, kind in zip(columns, BLOCK_TYPES)))


def occurrences(table, seed: int, bits: int):
    """The function that turns texts into the relation of their frequent words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = memoryview(table.value)
        known: dict[str, Remembered] = {}

        def remembered(lang: str) -> Remembered:
            code = coder(lang, seed, bits)

            def frequent_code(word: bytes) -> int:
                own = 0 if word == PIECE_END else code(word)
                place = own & (TABLE_BITS - 1)
                return own if frequent[place >> 3] >> (place & 7) & 1 else 0

            return Remembered(frequent_code)

        for rows, texts in text_slices(batches):
            found = []
            for lang, text in zip(rows.column("lang").to_pylist(), texts):
                if lang not in known:
                    known[lang] = remembered(lang)
                found += [np.fromiter(map(known[lang].__getitem__, words), np.int64) for words in word_runs(text)]
                found.append(np.zeros(1, np.int64))
            codes = np.concatenate(found)
            places = np.flatnonzero(codes)
            yield block(codes[places], places, np.ones(len(places), bool))

    return run


def joined_blocks(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Each block's codes, words and places, and where its phrases of ``length`` words begin.

    The relation of shorter phrases is merge-joined with itself: one phrase must begin at the place
    after the other's.
    """
    for batch in batches:
        for row in range(len(batch)):
            codes, gaps, words, begins = (np.frombuffer(c[row].as_buffer(), kind) for c, kind in zip(batch.columns, BLOCK_TYPES))
            places, starts = np.cumsum(gaps, dtype=np.int64), np.flatnonzero(begins)
            follows = places[starts[1:]] == places[starts[:-1]] + 1
            yield codes, words, places, starts[:-1][follows]


def phrase_schema(length: int) -> str:
    """The columns of counted phrases: a code a word, and the count."""
    return ", ".join([*(f"c{at} long" for at in range(length)), "n long"])


def count_phrases(length: int):
    """The function that counts the phrases of ``length`` words in each block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for codes, words, _, starts in joined_blocks(batches, length):
            group = words[starts].astype(np.int64)
            for at in range(1, length):
                if at > 1:
                    group = np.unique(group, return_inverse=True)[1]
                group = group << 32 | words[starts + at]
            _, first, n = np.unique(group, return_index=True, return_counts=True)
            example = starts[first]
            yield record_batch(phrase_schema(length), *(codes[words[example + at]] for at in range(length)), n)

    return run


def keep_frequent(table, length: int):
    """The function that keeps the occurrences of frequent phrases of ``length`` words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for codes, words, places, starts in joined_blocks(batches, length):
            starts = starts[in_table(table.value, [codes[words[starts + at]] for at in range(length)])]
            begins, covered = np.zeros(len(words), bool), np.zeros(len(words), bool)
            begins[starts] = True
            for at in range(length):
                covered[starts + at] = True
            yield block(codes[words[covered]], places[covered], begins[covered])

    return run


def count_all_words(rows: DataFrame, bits: int) -> tuple[DataFrame, int]:
    """lang, word, code and n of every word, and the first seed by which all words' codes differ."""
    for seed in count():
        partial = rows.mapInArrow(count_words(seed, bits), WORDS)
        words = checkpointed(partial.groupBy("lang", "word", "code").agg(F.sum("n").alias("n")))
        if words.groupBy("code").count().where("count > 1").isEmpty():
            return words, seed


def frequent_phrases(rows: DataFrame, words: DataFrame, seed: int, bits: int, least: int, longest: int) -> DataFrame:
    """codes and n of all phrases of up to ``longest`` words that occur ``least`` times or more."""
    send = rows.sparkSession.sparkContext.broadcast
    groups = words.where(F.col("n") >= least).select(F.col("code").alias("c0"), "n")
    found = [groups]
    with ExitStack() as last:
        relation = rows.mapInArrow(occurrences(send(frequent_table(groups, 1)), seed, bits), BLOCKS)
        relation = last.enter_context(written(relation, large_rows=True))
        for length in range(2, longest + 1):
            counted = relation.mapInArrow(count_phrases(length), phrase_schema(length))
            groups = counted.groupBy(*[f"c{at}" for at in range(length)]).agg(F.sum("n").alias("n"))
            groups = checkpointed(groups.where(F.col("n") >= least))
            found.append(groups)
            if length < longest:
                relation = relation.mapInArrow(keep_frequent(send(frequent_table(groups, length)), length), BLOCKS)
                # The relation of shorter phrases is removed once the next one is written.
                with last.pop_all():
                    relation = last.enter_context(written(relation, large_rows=True))
    as_array = lambda df: df.select(F.array(*df.columns[:-1]).alias("codes"), "n")
    return reduce(DataFrame.unionByName, map(as_array, found))


def parts(codes: Column, least: int, longest: Column) -> Column:
    """All runs of ``least`` to ``longest`` neighbouring words of a phrase."""
    starts = lambda length: F.transform(F.sequence(F.lit(1), F.size(codes) - length + 1), lambda at: F.slice(codes, at, length))
    return F.flatten(F.transform(F.sequence(F.lit(least), longest), starts))


def score_cuts(phrases: DataFrame) -> DataFrame:
    """codes, a, l, r and score of every phrase of two words or more, at its weakest cut.

    Whole numbers of up to 38 digits keep the arithmetic exact, for counts of up to 10^16.
    """
    side = lambda name, n: phrases.select(F.col("codes").alias(name), F.col("n").alias(n))
    cuts = phrases.where(F.size("codes") > 1).select("codes", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.size("codes") - 1)).alias("k"))
    cuts = cuts.withColumns({"first": F.slice("codes", 1, F.col("k")), "rest": F.slice("codes", F.col("k") + 1, F.size("codes"))})
    score = F.expr("(CAST(1000000 AS DECIMAL(38, 0)) * a * a) DIV (CAST(l AS DECIMAL(38, 0)) * r)")
    scored = cuts.join(side("first", "l"), "first").join(side("rest", "r"), "rest").withColumn("score", score)
    weakest = F.min(F.struct("score", "k", "l", "r")).alias("cut")
    return scored.groupBy("codes", "a").agg(weakest).select("codes", "a", "cut.l", "cut.r", "cut.score")


def mine_phrases(
    docs: DataFrame,
    *,
    text_col: str = "text",
    lang_col: str = "lang",
    least: int = 10,
    longest: int = 3,
    longer_percent: int = 50,
    top: int = 2000,
    code_bits: int = 63,
) -> DataFrame:
    """Each language's ``top`` phrases: lang, rank (from 1), phrase, a, l, r, n and score.

    ``a`` counts the phrase, ``l`` and ``r`` the two parts into which it is cut where it holds together
    least, and ``n`` all words of the language. The score is a million times a² / (l r), rounded down. A
    phrase has two to ``longest`` words of one piece of text and occurs ``least`` times or more. It is
    left out if a longer such phrase holds it in ``longer_percent`` of its occurrences or more.

    Equal scores go by the greater ``a``, then by the phrase. Null texts are empty, a null language is
    ``und``, and repeated rows count each. An empty table gives an empty result.
    """
    text, lang = F.coalesce(docs[text_col], F.lit("")), F.coalesce(docs[lang_col].cast("string"), F.lit("und"))
    rows = docs.select(text.alias("text"), lang.alias("lang"))
    words, seed = count_all_words(rows, code_bits)
    phrases = frequent_phrases(rows, words, seed, code_bits, least, longest)

    held = phrases.where(F.size("codes") > 2).select(F.explode(parts(F.col("codes"), 2, F.size("codes") - 1)).alias("codes"), "n")
    longer = held.groupBy("codes").agg(F.max("n").alias("longer"))
    own = score_cuts(phrases).join(longer, "codes", "left")
    own = own.where(F.col("longer").isNull() | (100 * F.col("longer") < longer_percent * F.col("a"))).drop("longer")

    named = own.select("*", F.posexplode("codes").alias("at", "code")).join(words.where(F.col("n") >= least).select("code", "lang", "word"), "code")
    in_order = F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda w: w["word"])
    named = named.groupBy("codes", "lang", "a", "l", "r", "score").agg(F.array_join(in_order, " ").alias("phrase"))
    # The best of every partition first, so that no language has to be ranked in one task.
    best = named.withColumn("part", F.spark_partition_id())
    for groups in (["lang", "part"], ["lang"]):
        order = Window.partitionBy(*groups).orderBy(F.desc("score"), F.desc("a"), "phrase")
        best = best.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
