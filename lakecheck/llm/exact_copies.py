"""Exact duplicates found by content-defined chunk recipes.

A text is cut where its own content says so, each chunk gets an identifier, and documents are
compared by their ordered identifier lists. Long texts therefore travel as short lists of numbers.
Only documents whose list occurs more than once send chunk texts over the network: there, chunks
with one fingerprint are compared byte for byte, and where a fingerprint stands for different
chunks, the chunk texts themselves join the comparison.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecheck.llm.tables import documents, settled

#: From 400 to 4,000 characters, up to the end of a line or of a clause; what is left ends the text.
CHUNK = r"(?s).{400,4000}?(?:\n|[.,;:!?]\x20)|.{1,4000}"


def _unlike_chunks(rows: DataFrame, recipes: DataFrame, fingerprint: Callable[[Column], Column]) -> DataFrame:
    """Chunk texts, by document, of the fingerprints that stand for more than one text."""
    repeated = recipes.groupBy("recipe").agg(F.count("*").alias("n")).filter("n > 1 and size(recipe) > 0")
    suspects = recipes.join(repeated, "recipe", "left_semi").select("doc_id", "text_sha256").distinct()
    chunks = (
        rows.alias("r")
        .join(suspects.alias("s"), F.expr("r.doc_id <=> s.doc_id and r.text_sha256 = s.text_sha256"), "left_semi")
        .select("doc_id", "text_sha256", F.posexplode(F.regexp_extract_all("text", F.lit(CHUNK), F.lit(0))).alias("pos", "chunk"))
        .withColumn("print", fingerprint(F.col("chunk")))
    )
    texts = chunks.groupBy("print", "chunk").agg(F.count("*").alias("n"))
    unlike = settled(texts.groupBy("print").agg(F.count("*").alias("texts")).filter("texts > 1").select("print"))
    if unlike.isEmpty():
        return unlike
    return (
        chunks.join(unlike, "print", "left_semi")
        .groupBy("doc_id", "text_sha256")
        .agg(F.array_sort(F.collect_set(F.struct("pos", "chunk"))).alias("texts"))
    )


def exact_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    fingerprint: Callable[[Column], Column] = F.xxhash64,
) -> DataFrame:
    """Groups documents whose texts are identical, byte for byte.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``, one row per row of ``docs``; the
    largest id of a group is kept. A null text counts as empty, and all empty texts are one group.
    A group without any id has no ``keep_id``, and its rows are kept. Rows that repeat an id each
    count towards their group. Other columns of ``docs`` are ignored.
    """
    rows = docs.select(
        F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
    ).withColumn("text_sha256", F.sha2("text", 256))
    chunks = F.regexp_extract_all("text", F.lit(CHUNK), F.lit(0))
    recipes = settled(rows.select("doc_id", "text_sha256", F.transform(chunks, lambda c: fingerprint(c)).alias("recipe")))

    unlike = _unlike_chunks(rows, recipes, fingerprint)
    if "texts" in unlike.columns:
        recipes = recipes.alias("r").join(
            unlike.alias("u"), F.expr("r.doc_id <=> u.doc_id and r.text_sha256 = u.text_sha256"), "left"
        ).select("r.*", F.coalesce("texts", F.array()).alias("texts"))
    same = [c for c in recipes.columns if c in ("recipe", "texts")]
    groups = recipes.groupBy(*same).agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return recipes.join(groups, same).select(
        "doc_id", "keep_id", "group_size", F.expr("doc_id <=> keep_id").alias("kept"), "text_sha256"
    )


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are exact copies, and which copy stays."""
    return exact_copies(documents(spark, data_dir))


#: The same groups by comparing whole texts.
DOCUMENT_COPIES_SQL = """
select doc_id, max(doc_id) over w as keep_id, count(*) over w as group_size,
       doc_id = max(doc_id) over w as kept, sha256(coalesce(text, '')) as text_sha256
from documents
window w as (partition by coalesce(text, ''))
"""
