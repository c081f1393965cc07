"""From raw documents to packed training sequences.

Each stage reads the documents that the one before it kept. All but the last return the columns of
documents; ``run`` stores every stage's result and reads it back, so a lost executor costs one stage.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecheck.llm.line_windows import without_repeated_lines
from lakecheck.llm.mixing import mix
from lakecheck.llm.packing import pack
from lakecheck.llm.set_join import alike_documents
from lakecheck.llm.tables import documents
from lakecheck.llm.toxicity import fit_tagger, tag_toxicity
from lakecheck.session import checkpoint_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that aren't more likely toxic than not, judged row by row, also where ids repeat or are missing."""
    tagger = fit_tagger(documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/labels.parquet"))
    # Equal texts have equal scores, so a hash of the text tells which rows go.
    texts = docs.select(F.xxhash64("text").alias("text_hash"), "text")
    toxic = tag_toxicity(texts, tagger, "text_hash").filter("score >= 0.5").select(F.col("doc_id").alias("toxic_hash")).distinct()
    return docs.join(toxic, F.xxhash64(docs["text"]) == F.col("toxic_hash"), "left_anti")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of earlier ones; a text that is all repetition becomes empty."""
    return without_repeated_lines(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of alike ones; those without an id stay."""
    others = alike_documents(docs).filter("doc_id <> component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix takes it, to the nearest whole number; empty ones aren't taken."""
    copies = mix(docs).filter("taken > 0").select("doc_id", F.round(F.col("taken") / F.col("size")).cast("int").alias("copies"))
    copies = copies.groupBy("doc_id").agg(F.max("copies").alias("copies")).filter("copies > 0")
    taken = docs.alias("d").join(copies.alias("c"), F.expr("d.doc_id <=> c.doc_id")).select("d.*", "c.copies")
    return taken.withColumn("copies", F.explode(F.sequence(F.lit(1), "copies"))).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces with their places in the training sequences."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("repeated lines", drop_repeated_lines),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of ``documents``; each stage is stored under the shared checkpoint folder."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = documents(spark, sf_dir)
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
