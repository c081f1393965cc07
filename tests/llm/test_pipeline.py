"""The pipeline's stages on small made-up tables, empty ones and rows without an id included."""

import random

import pytest

from corpus_pipeline import STAGES

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A corpus in which every fifth document holds made-up toxic words and is labelled so."""
    r, words = random.Random(8), [a + b for a in ("ka", "lo", "mi", "ru", "te") for b in ("n", "st", "rum", "lia", "do")]
    texts = [" ".join(r.choice(words) + r.choice(["", "", "", "."]) for _ in range(60)) for _ in range(200)]
    texts = [t + " vlorgh zzkrat vlorgh" * 3 if i % 5 == 0 else t for i, t in enumerate(texts)]
    texts[11] = texts[1]  # a copy
    rows = [(i, t, "en", f"s{i % 3}", len(t)) for i, t in enumerate(texts)]
    rows += [(None, texts[2] + " more", "en", None, None), (900, None, None, "s1", None), (901, "", "en", "s2", 0)]
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(200)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_each_stage_keeps_what_it_should(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    stages, everything = dict(STAGES), {r.doc_id for r in docs.collect()}
    clean = stages["toxicity"](spark, docs, folder)
    kept = {r.doc_id for r in clean.collect()}
    assert clean.columns == docs.columns
    assert kept == {i for i in everything if i is None or i % 5 or i >= 200}
    single = stages["near copies"](spark, docs, folder)
    assert single.columns == docs.columns and everything - {r.doc_id for r in single.collect()} == {11}
    cut = {r.doc_id: r for r in stages["repeated lines"](spark, docs, folder).collect()}
    assert set(cut) == everything and len(cut[11].text) < len(cut[1].text) and cut[11].n_chars == len(cut[11].text)
    pieces = stages["packing"](spark, docs, folder).collect()
    assert {p.doc_id for p in pieces} == everything


def test_toxic_rows_go_alone_when_ids_repeat_or_are_missing(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").filter("doc_id < 20")
    docs = docs.selectExpr("if(doc_id < 10, 7, null) as doc_id", "text", "lang", "source", "n_chars")
    clean = dict(STAGES)["toxicity"](spark, docs, folder)
    assert sorted(r.text for r in clean.collect()) == sorted(r.text for r in docs.collect() if "zzkrat" not in r.text)


@pytest.mark.parametrize("name,stage", STAGES)
def test_stages_take_an_empty_table(spark, folder, name, stage):
    docs = spark.createDataFrame([], SCHEMA)
    assert stage(spark, docs, folder).collect() == []
