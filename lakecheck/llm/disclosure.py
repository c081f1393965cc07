"""Finds personal data, and the words that give it away.

Email addresses, IP addresses, card numbers and phone numbers are found by their form. Words can reveal
such data too: if most uses of a word stand right next to personal data, whoever reads the word knows
what is, or was, there. The corpus shows how much: a word's pointwise mutual information with personal
data, as a part of the information that its presence carries at all. Words beyond ``THRESHOLD`` are
reported where they stand next to personal data, and redaction replaces them by a general term.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecheck.llm.tables import WORD, documents, settled
from lakecheck.llm.words import U64, counted, words

KINDS = ["email", "ip", "card", "phone"]
#: A word is next to personal data if it is among so many before or after it, within so many characters.
NEAR, REACH = 3, 200
#: Revealing words stand next to personal data so often at least, and disclose this part of its information.
LEAST, THRESHOLD = 5, 0.8

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_WORD = re.compile(WORD)
_NO_DIGITS = re.compile(r"[^0-9]+")

#: Stands for all words in a table of counts.
ALL = np.int64(0)

Span = tuple[int, int, str]


def emails(text: str) -> Iterator[Span]:
    """Goes from one @ to the next, so that long runs of letters are read once."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done, "email"
        at = text.find("@", max(done, at + 1))


def luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def personal_data(text: str) -> list[Span]:
    """``(start, end, kind)`` by kind, in the order of ``KINDS``, and then by start."""
    found = list(emails(text))
    found += [(*m.span(), "ip") for m in _IP.finditer(text) if all(len(g) <= 3 and int(g or 0) <= 255 for g in (part.lstrip("0") for part in m.groups()))]
    for m in _CARD.finditer(text):
        digits = _NO_DIGITS.sub("", m[0]) if m.end() - m.start() >= 16 else ""
        if 16 <= len(digits) <= 19 and luhn(digits):
            found.append((*m.span(), "card"))
    found += [(*m.span(), "phone") for m in _PHONE.finditer(text) if 8 <= len(_NO_DIGITS.sub("", m[0])) <= 15]
    return found


def neighbours(text: str, found: list[Span]) -> list[tuple[int, int]]:
    """The words next to personal data that aren't part of any."""
    out = set()
    for start, end, _ in found:
        low = max(0, start - REACH)
        before = [m.span() for m in _WORD.finditer(text, low, start)]
        if before and before[0][0] == low > 0:
            before = before[1:]  # may be the rest of a longer word
        after = [m.span() for m in _WORD.finditer(text, end, end + REACH)]
        if after and after[-1][1] == end + REACH < len(text):
            after = after[:-1]
        out.update(before[-NEAR:] + after[:NEAR])
    spans = sorted(found)
    return sorted(w for w in out if not any(a < w[1] and w[0] < b for a, b, _ in spans))


SPAN = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())])
TERM = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("word", pa.int64())])


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found, terms = [], []
        for text in batch["text"]:
            text = text.as_py()
            own = personal_data(text)
            near = neighbours(text, own) if own else []
            hashes = words(pa.array([text[a:b] for a, b in near], pa.string())).hash.view(np.int64).tolist()
            found.append([dict(zip(("start", "end", "kind"), s)) for s in own])
            terms.append([{"start": a, "end": b, "word": h} for (a, b), h in zip(near, hashes)])
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["row"], pa.array(found, pa.list_(SPAN)), pa.array(terms, pa.list_(TERM))], ["doc_id", "row", "found", "terms"]
        )


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        word, n = counted(words(batch["text"]).hash)
        word, n = np.r_[word, ALL.view(U64)], np.r_[n, n.sum()]
        yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n.astype(np.int64))], ["word", "n"])


def revealing_words(rows: DataFrame, near: DataFrame) -> DataFrame:
    """``word`` for the words of ``near`` (a row for each use next to personal data) that disclose too much."""
    uses = near.groupBy("word").agg(F.count("*").alias("near")).filter(F.col("near") >= LEAST)
    corpus = rows.select("text").mapInArrow(_count, "word long, n long")
    wanted = uses.select("word").union(rows.sparkSession.range(1).select(F.lit(int(ALL)).alias("word")))
    everywhere = settled(corpus.join(wanted, "word", "left_semi").groupBy("word").agg(F.sum("n").alias("n")))
    all_words = everywhere.filter(F.col("word") == int(ALL)).agg(F.sum("n")).first()[0] or 1
    information = math.log(all_words / min(all_words, max(1, near.count())))
    gained = F.log(F.col("near") / F.col("n")) + information
    return uses.join(everywhere, "word").filter(gained >= THRESHOLD * information).select("word")


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, found``, one row per row of ``docs``.

    ``found`` lists ``(start, end, kind)`` in characters, ``end`` exclusive: personal data by kind and
    start, then revealing words, of kind ``term``. Null and empty texts have none. Rows that repeat an id
    are searched one by one.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    found = settled(rows.withColumn("row", F.xxhash64("doc_id", "text")).mapInArrow(
        _search, "doc_id long, row long, found array<struct<start:int,end:int,kind:string>>, terms array<struct<start:int,end:int,word:long>>"
    ))
    near = found.select("row", F.explode("terms").alias("t")).select("row", "t.*")
    spans = (
        near.join(revealing_words(rows, near), "word")
        .groupBy("row").agg(F.array_sort(F.collect_set(F.struct("start", "end", F.lit("term").alias("kind")))).alias("revealing"))
    )
    return found.join(spans, "row", "left").select("doc_id", F.concat("found", F.coalesce("revealing", F.expr("array()"))).alias("found"))


def redact(text: str, found: list[Span]) -> str:
    """``text`` with each span replaced by its kind; where spans overlap, the first one counts."""
    out, at = [], 0
    for start, end, kind in sorted(found):
        if start >= at:
            out += [text[at:start], f"[{kind}]"]
            at = end
    return "".join([*out, text[at:]])


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of each document, counted by kind and listed as ``kind:start:end``."""
    def listed(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat(s.kind, ':', s.start, ':', s.end)), ',')"

    return find_personal_data(documents(spark, data_dir)).select(
        "doc_id",
        *[F.expr(f"bigint(size(filter(found, s -> s.kind = '{k}')))").alias(f"n_{k}") for k in KINDS],
        F.sha2(F.expr(listed("filter(found, s -> s.kind <> 'term')")), 256).alias("base_sha256"),
        F.expr(listed("found")).alias("spans"),
    )
