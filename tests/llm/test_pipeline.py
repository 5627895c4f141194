"""The stages of the corpus pipeline over odd rows made up for the tests, and all of them in a row."""

from __future__ import annotations

from collections import defaultdict

import corpus_pipeline as pipeline
import numpy as np
import pytest
from conftest import data_dir
from pyspark.sql import functions as F

#: Columns beyond those of documents carry names that the stages use themselves.
DOCS = "doc_id long, text string, lang string, source string, n_chars long, row int, text_hash long, blanked string, kept int"
FIRST = "the river rose over the old stone bridge while people carried their things up the hill to the church before night came"
SECOND = "a small engine shop sells used parts and the owner writes every order into a thick green book that nobody else may read"
#: A made-up credential that was never in use.
SECRET = "password = hunter2222"


def table(spark, rows):
    return spark.createDataFrame([(i, t, "en", "s", len(t or ""), 1, 2, "x", 3) for i, t in rows], DOCS).repartition(3)


def kept(stage, spark, rows, folder=None):
    docs = table(spark, rows)
    found = stage(spark, docs, folder or data_dir("odd"))
    assert found.columns == docs.columns
    return sorted(((r["doc_id"], r["text"]) for r in found.collect()), key=str)


def test_one_near_duplicate_stays(spark):
    rows = [(7, FIRST), (3, FIRST.upper()), (5, FIRST), (5, SECOND), (5, SECOND), (9, SECOND), (None, FIRST), (8, None), (2, "")]
    assert kept(pipeline.keep_one_of_near_duplicates, spark, rows) == [(2, ""), (3, FIRST.upper()), (5, SECOND)]
    assert kept(pipeline.keep_one_of_near_duplicates, spark, [(None, FIRST), (None, FIRST)]) == [(None, FIRST)]
    # One id, two different texts: neither is a copy of the other.
    assert kept(pipeline.keep_one_of_near_duplicates, spark, [(1, FIRST), (1, SECOND)]) == [(1, SECOND), (1, FIRST)]


def test_secrets_are_blanked(spark):
    rows = [(1, f"é {SECRET} end"), (1, FIRST), (None, SECRET), (2, None), (3, "")]
    want = [(1, "é [secret] end"), (1, FIRST), (None, "[secret]"), (2, None), (3, "")]
    assert kept(pipeline.blank_secrets, spark, rows) == sorted(want, key=str)
    found = pipeline.blank_secrets(spark, table(spark, rows), data_dir("odd")).collect()
    assert all(r["n_chars"] == len(r["text"] or "") and r["blanked"] == "x" for r in found)


def test_private_keys_are_blanked_whole(spark):
    # Made-up keys: repeated letters between the lines that mark a key.
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    lines = ["MIIEabcd" * 8] * 50 + ["Zm9v+/=="]
    key, headers = "\n".join(lines), "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00FF\n\n"
    texts = [f"{begin}\n{key}\n{end}", f"{begin}\n{headers}{key}\n{end}", f"{begin}\n{key}", f"{begin}\n{headers}{key}"]
    texts += ["\\n".join([begin, *lines, end]), "\n-".join([begin, *lines, end])]
    texts += ["\\n".join([begin, "Proc-Type: 4,ENCRYPTED", "", *lines, end]), f"{begin}\nshort\n{end}"]
    texts += [("\n" + " " * 60).join([begin, *lines[:-1] * 100, lines[-1], end]), ("\n" + " " * 60).join([begin, *lines[:-1] * 100])]
    rows = [(n, f"before {text}\nand after") for n, text in enumerate(texts)]
    rows += [(99, f"a {begin} b\n----- c {begin}\n{key}\n{end} d")]
    want = [(n, "before [secret]\nand after") for n in range(len(texts))] + [(99, "a [secret] b\n----- c [secret] d")]
    assert kept(pipeline.blank_secrets, spark, rows) == sorted(want, key=str)


def test_prose_between_key_marks_stays(spark):
    # Made-up prose about the marks; it holds no key.
    begin, end = "-----BEGIN PRIVATE KEY-----", "-----END PRIVATE KEY-----"
    prose = "Such a file is read line by line. " * 40
    want = [(1, f"It begins with [secret]. {prose} It ends with {end}, they say."), (2, f"[secret]\nNote: {prose}")]
    rows = [(1, want[0][1].replace("[secret]", begin)), (2, want[1][1].replace("[secret]", begin))]
    assert kept(pipeline.blank_secrets, spark, rows) == want


def test_documents_without_a_language_go(spark):
    rows = [(1, FIRST), (1, FIRST), (None, SECOND), (2, None), (3, ""), (4, "12 34 ...")]
    assert kept(pipeline.keep_known_languages, spark, rows) == sorted([(1, FIRST), (1, FIRST), (None, SECOND)], key=str)


def test_without_language_labels_all_documents_stay(spark):
    docs = table(spark, [(1, FIRST), (2, "12 34"), (3, None)]).withColumn("lang", F.lit(None).cast("string"))
    found = pipeline.keep_known_languages(spark, docs, data_dir("odd"))
    assert sorted(r["doc_id"] for r in found.collect()) == [1, 2, 3]


def test_documents_in_an_unknown_language_go(spark):
    known = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet").where("length(text) > 0 and lang is not null")
    # Polish, Finnish, and made-up words of random letters.
    texts = [
        "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw. Są oni obdarzeni rozumem i sumieniem.",
        "Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan. Heille on annettu järki ja omatunto.",
        "qwpz xkvj ufhg zzqo bnwk yxcv plmq jhgf wqtz vkxu gbyn rkzp fjdq mwxv cuzh tqpb xovk",
    ]
    rows = [(-1 - n, text, None, "s", len(text)) for n, text in enumerate(texts)]
    unknown = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    found = pipeline.keep_known_languages(spark, known.select(unknown.columns).unionByName(unknown), data_dir("sf0.01"))
    ids = [r["doc_id"] for r in found.select("doc_id").collect()]
    assert min(ids) >= 0 and len(ids) == known.count()


def test_poor_documents_go(spark):
    rows = [(1, FIRST), (1, FIRST), (None, SECOND), (2, None), (3, "too short"), (4, "again and " * 40)]
    found = kept(pipeline.keep_good, spark, rows, data_dir("odd"))
    assert {t for _, t in found} <= {FIRST, SECOND}


@pytest.mark.parametrize("stage", [stage for _, stage in pipeline.STAGES])
def test_an_empty_table_stays_empty(spark, stage):
    assert stage(spark, table(spark, [(1, FIRST)]).limit(0), data_dir("odd")).collect() == []


def test_all_stages(spark):
    """The sequences hold whole documents of the table, each once, and most good ones are among them."""
    folder = data_dir("sf0.01")
    tokens = defaultdict(int)
    want = {}
    for piece in pipeline.run(spark, folder).collect():
        assert len(np.frombuffer(piece["ids"], "<u4")) == piece["length"]
        tokens[piece["doc_id"]] += piece["length"]
        want[piece["doc_id"]] = piece["doc_tokens"]
    assert tokens == want
    good = spark.read.parquet(f"{folder}/labels.parquet").where(F.col("quality") == 1)
    ids = {r["doc_id"] for r in good.collect()}
    assert len(ids & set(tokens)) >= 0.8 * len(ids)
