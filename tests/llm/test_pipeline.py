"""The corpus pipeline on small tables with planted cases. All texts are made up."""

import random

import pytest

import corpus_pipeline
from rxledger.llm import quality, tables
from tests.llm.test_corpus import SCHEMA, words

LABELS = "doc_id long, quality int, toxic int"


def write(spark, folder, docs, labels, items):
    spark.createDataFrame(docs, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, LABELS).write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(11)
    good = lambda n=60: " ".join(words(rng, n)).capitalize() + "."
    texts = {i: good() for i in range(300)}
    junk = {i: " ".join(w + "#$%" for w in words(rng, 60)) for i in range(300, 400)}
    rude = {i: f"{good(30)} You fool, what rot. {good(20)}" for i in range(400, 500)}
    item = " ".join(words(rng, 40))
    odd = {600: texts[3], 601: texts[4] + " more", 602: good(20) + " " + item + " " + good(20)}
    return texts, junk, rude, odd, item


def test_each_stage_removes_what_it_should(spark, scratch, corpus):
    texts, junk, rude, odd, item = corpus
    rows = [(i, t, "en", f"s{i % 3}", len(t)) for i, t in (texts | junk | rude | odd).items()]
    rows += [rows[7], rows[7], (None, texts[8][:150], None, None, None)]
    labels = [(i, int(i not in junk), int(i in rude)) for i in (*texts, *junk, *rude)]
    folder = write(spark, scratch, rows, labels, [(1, item)])
    docs, left = tables.read(spark, folder, "documents"), []
    for name, stage in corpus_pipeline.STAGES:
        docs = tables.saved(stage(spark, docs, folder), name.replace(" ", "-"))
        left.append([r.doc_id for r in docs.select("doc_id").collect()])
    assert set(left[0]) == {*texts, *odd, None}
    assert set(left[1]) == {*texts, 602, None} and len(left[1]) == 302
    assert set(left[2]) == {*texts, None}
    assert sorted(map(str, left[3])) == sorted(map(str, left[2])) == sorted(map(str, left[4]))
    assert docs.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]


def test_empty_tables(spark, scratch):
    assert corpus_pipeline.run(spark, write(spark, scratch, [], [], [])).count() == 0


def test_toxic_texts_are_told_apart_by_their_words(spark, corpus):
    texts, _, rude, _, _ = corpus
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in (texts | rude).items()] + [(900, None, None, None, None)], SCHEMA)
    labels = spark.createDataFrame([(i, 1, int(i in rude)) for i in (*texts, *rude)], LABELS)
    kept = quality.good_documents(docs, quality.fit_quality(docs, labels), quality.fit_toxicity(docs, labels))
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {*texts, 900}
