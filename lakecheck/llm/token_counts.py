"""Counts the tokens of documents without keeping a single token.

Texts are cut where no token can lie across the cut, and each different piece of a slice is encoded
once. Slices hold about the same number of bytes, so a very long text is spread over several slices'
worth of work rather than making one huge encoding.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecheck.llm.tables import documents
from lakecheck.llm.words import slices

LIMIT = 2048
#: Bytes of text that are cut into pieces at a time, and pieces whose counts a Python process remembers.
PART, REMEMBERED = 8 << 20, 1 << 19
#: Marks cuts. Texts that hold it themselves are encoded whole.
CUT = "\x1e"

_known: dict[str, dict[str, int]] = {}


def encoder(name: str, path: str) -> Callable[[list[str]], list[int]]:
    """Token counts of several strings: ``.json`` is read by tokenizers, ``.model`` by sentencepiece."""
    if name.endswith(".model"):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        return lambda texts: [len(ids) for ids in model.encode(texts, num_threads=1)]
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task for each core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [len(e) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def pieces(texts: pa.Array, sentencepiece: bool = False) -> pa.Array:
    """Each text as a list of pieces, cut before single spaces and line ends that a letter or digit follows.

    No token lies across such a place: words begin with the space, or it is dropped. Sentencepiece adds the
    space to every text itself, so there pieces go without it, and line ends are no cuts.
    """
    if sentencepiece:
        marked = pc.replace_substring_regex(texts, r"([^\s▁]) ([\pL\pN])", rf"\1{CUT}\2")
    else:
        marked = pc.replace_substring_regex(texts, r"(\S)([ \n])([\pL\pN])", rf"\1{CUT}\2\3")
    return pc.split_pattern(pc.if_else(pc.match_substring(texts, CUT), "", marked), CUT)


def lengths(texts: pa.Array, count: Callable[[list[str]], list[int]], known: dict[str, int], sentencepiece: bool = False) -> np.ndarray:
    """Tokens of each text; ``known`` remembers the counts of pieces."""
    lists = pieces(texts, sentencepiece)
    coded = pc.dictionary_encode(lists.flatten())
    words = coded.dictionary.to_pylist()
    new = [w for w in words if w not in known]
    fresh = dict(zip(new, count(new)))
    sizes = np.array([known[w] if w in known else fresh[w] for w in words] or [0], np.int64)
    if len(known) < REMEMBERED:
        known |= fresh
    sums = np.r_[0, np.cumsum(sizes[coded.indices.to_numpy()])]
    bounds = lists.offsets.to_numpy()
    out = sums[bounds[1:] - bounds[0]] - sums[bounds[:-1] - bounds[0]]
    whole = np.flatnonzero(pc.match_substring(texts, CUT).to_numpy(zero_copy_only=False))
    out[whole] = count(texts.take(pa.array(whole)).to_pylist())
    return out


def count_tokens(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's id with ``n_bytes``, the UTF-8 length of its text, and ``n_tokens``.

    Counts are those of the tokenizer's own library over the whole text, without tokens for begin or end.
    Special tokens written in a text are treated as that library does by default. Null and empty texts
    have no tokens; bytes that aren't UTF-8 count as replacement characters. Every row is counted, also
    those that repeat an id or have none. ``tokenizer_file`` is read where Spark's driver runs.
    """
    spark, name = docs.sparkSession, os.path.basename(tokenizer_file)
    spark.sparkContext.addFile(tokenizer_file)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, known = encoder(name, SparkFiles.get(name)), _known.setdefault(tokenizer_file, {})
        for batch in batches:
            for part in slices(batch, PART):
                n = lengths(part["text"], count, known, name.endswith(".model"))
                yield pa.RecordBatch.from_arrays([part["id"], part["n_bytes"], pa.array(n)], [id_col, "n_bytes", "n_tokens"])

    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.octet_length(text).cast("long").alias("n_bytes"), F.make_valid_utf8(text).alias("text"))
    return rows.mapInArrow(measure, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, n_bytes long, n_tokens long")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed one training sequence."""
    counts = count_tokens(documents(spark, data_dir), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > LIMIT)
