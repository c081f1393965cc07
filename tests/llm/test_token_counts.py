"""Token counts against the tokenizers' own libraries over whole texts."""

import os

import pytest

from lakecheck.llm import token_counts
from lakecheck.llm.token_counts import count_tokens, document_tokens

TEXTS = [
    None, "", " ", "a", "a  b   c\n\nd\ne", "x <|endoftext|> y<|endoftext|>", "can't 's it's", "漢字。漢字 漢字", "é ́e",
    "holds a\x1eb mark c d", "a\x0b next \n x  y", "I İSTANBUL ΑΣ Σ Α", "▁ a ▁b", "  lead trail  ", "123 456,7 8", "🎉 🎉a b", "one two", "one two",
    "word " * 30_000, "漢" * 5_000,
]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_counts_equal_those_of_whole_texts(spark, name, monkeypatch):
    monkeypatch.setattr(token_counts, "PART", 1000)
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    rows = [(i if i else None, t, "extra") for i, t in enumerate(TEXTS)]
    got = count_tokens(spark.createDataFrame(rows, "doc_id long, text string, n_tokens string").repartition(3), path).collect()
    want = token_counts.encoder(name, path)([t or "" for t in TEXTS])
    assert sorted((r.doc_id or 0, r.n_bytes, r.n_tokens) for r in got) == [(i, len((t or "").encode()), n) for i, (t, n) in enumerate(zip(TEXTS, want))]


def test_every_document_is_counted(spark, sf0001):
    got = document_tokens(spark, sf0001)
    assert got.columns == ["doc_id", "n_bytes", "n_tokens", "over_limit"]
    docs = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    want = dict(zip(docs, token_counts.encoder(path, path)(list(docs.values()))))
    rows = got.collect()
    assert {r.doc_id: r.n_tokens for r in rows} == want and len(rows) == len(want)
    assert all(r.over_limit == (r.n_tokens > 2048) for r in rows)


def test_an_empty_table_and_broken_bytes(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert count_tokens(spark.createDataFrame([], "doc_id string, text string"), path).collect() == []
    broken = spark.sql("SELECT 'k' AS doc_id, cast(unhex('61FF62') AS string) AS text")
    assert [tuple(r) for r in count_tokens(broken, path).collect()] == [("k", 3, token_counts.encoder(path, path)(["a�b"])[0])]
