"""Links documents whose sets of five-word shingles are alike, exactly, without comparing all pairs.

Two sets with a Jaccard similarity of 0.8 have few different members, so these filters leave little work.

1. Sorted by hash, at least part of a set's first members must occur in other documents too. Most
   documents fail this and are done.
2. Of the rest, alike sets share one of their rarest members. Where few sets hold such a member, those that
   can be alike are compared in pairs.
3. Where many do, only the most typical one, its leader, is compared with the others. Sets that are both like the
   leader are linked through it. If one of two sets isn't, they can only be alike if they differ from the leader in
   common members, and so share one of the rarest of these. Sets that have little in common with the leader stay for
   the next one.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakecheck.llm.components import components
from lakecheck.llm.tables import documents, only_ids, partitions, settled
from lakecheck.llm.words import U64, Words, counted, scramble, slices, words

SHINGLE = 5
#: Sets that hold a common member are compared in pairs if there are no more of them, and after so many leaders.
PAIRED, ROUNDS = 24, 6
#: Tenths of a set's members, the smallest hashes, that decide whether the rest is looked at.
FIRST = 3
#: Text whose words are held at a time.
TEXT_BYTES = 2**21
#: Stands for a missing id.
NO_ID = -(2**63)
#: Stands for "more than one row of the batch".
MANY = 2**32 - 1

_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], U64)


def shingle_sets(w: Words) -> list[np.ndarray]:
    """The sorted hashes of each text's different shingles; a shorter text is one shingle."""
    n = len(w.hash)
    sums = np.zeros(n, U64)
    for i, factor in enumerate(_FACTORS):
        sums[: max(0, n - i)] += w.hash[i:] * factor
    whole = scramble(sums)
    out = []
    for a, b in zip(w.bounds[:-1].tolist(), w.bounds[1:].tolist()):
        if b - a >= SHINGLE:
            s = np.sort(whole[a : b - SHINGLE + 1])
            out.append(s[np.r_[True, s[1:] != s[:-1]]])
        elif b > a:
            out.append(scramble((w.hash[a:b] * _FACTORS[: b - a]).sum(keepdims=True) + U64(b - a)))
        else:
            out.append(np.zeros(0, U64))
    return out


#: Members of a batch's sets that fall in a bucket, with the rows that hold them; or, without members, the batch's ids and sizes.
BLOCK = pa.schema([("bucket", pa.int32()), ("batch", pa.int64()), ("members", pa.binary()), ("rows", pa.binary()), ("sizes", pa.binary())])


def _from_text(batch: pa.RecordBatch) -> list[np.ndarray]:
    """A few texts at a time: their words take far more memory than their sets."""
    return [s for part in slices(batch, TEXT_BYTES) for s in shingle_sets(words(part["text"]))]


def _from_members(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [np.frombuffer(m.as_py(), U64) for m in batch["members"]]


def members_elsewhere(docs: DataFrame, sets_of: Callable[[pa.RecordBatch], list[np.ndarray]], tenths: int) -> DataFrame:
    """``doc_id, n, sum, mix, found, rows``: how many of a set's first members occur in other sets.

    Of ``n`` members, so many tenths count, and one at least. If several ``rows`` share the id, ``n`` is that of the
    largest set, and ``found`` is the sum. With ``n``, ``sum`` and ``mix`` are the same
    for equal sets only. Members travel in blocks, by hash, and their counts return to the batch that sent them;
    a member that a batch of sets holds more than once travels without its row.
    """
    buckets = 4 * partitions(docs.sparkSession)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            sets, ids = sets_of(batch), batch["doc_id"].to_numpy()
            size = np.array([len(s) for s in sets])
            first = -(-size * tenths // 10)
            member = np.concatenate([s[:n] for s, n in zip(sets, first)])
            row = np.repeat(np.arange(len(sets)), first)
            order = np.argsort(member)
            member, row = member[order], row[order]
            new = np.r_[True, member[1:] != member[:-1]][: len(member)]
            once = new & np.r_[new[1:], True][: len(new)]
            known = np.bincount(row[~once], minlength=len(sets))
            member, row = member[new], np.where(once, row, MANY)[new].astype(np.uint32)
            bucket = (member % U64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            member, row, cut = member[order], row[order], np.searchsorted(bucket[order], np.arange(buckets + 1))
            name = uuid.uuid4().int >> 65
            rows = [(i, name, member[a:b].tobytes(), row[a:b].tobytes(), None) for i, (a, b) in enumerate(zip(cut[:-1], cut[1:])) if b > a]
            rows.append((name % buckets, name, None, ids.tobytes(), np.stack([known, size, *signatures(sets)]).astype(np.int64).tobytes()))
            yield pa.RecordBatch.from_pylist([dict(zip(BLOCK.names, r)) for r in rows], BLOCK)

    def count(blocks: pa.Table) -> pa.Table:
        own = blocks.filter(pc.is_null(blocks["members"])).drop_columns(["bucket", "members"])
        blocks = blocks.filter(pc.is_valid(blocks["members"]))
        members, rows = ([np.frombuffer(v, t) for v in blocks[c].to_pylist()] for c, t in (("members", U64), ("rows", np.uint32)))
        member, row = np.concatenate([np.zeros(0, U64), *members]), np.concatenate([np.zeros(0, np.uint32), *rows]).astype(np.int64)
        row |= np.repeat(np.arange(len(rows)), [len(r) for r in rows]).astype(np.int64) << 32
        order = np.argsort(member)
        member, row = member[order], row[order]
        new = np.r_[True, member[1:] != member[:-1]][: len(member)]
        again = ~(new & np.r_[new[1:], True][: len(new)]) & (row & MANY != MANY)
        row, n = counted(row[again])
        cut = np.searchsorted(row >> 32, np.arange(len(rows) + 1))
        found = [np.stack([row[a:b] & MANY, n[a:b]]).astype(np.uint32).tobytes() for a, b in zip(cut[:-1], cut[1:])]
        some = pa.array(np.diff(cut) > 0)
        found = pa.table({"batch": blocks["batch"], "rows": pa.array(found, pa.binary()), "sizes": pa.nulls(len(found), pa.binary())}).filter(some)
        return pa.concat_tables([found, own.cast(found.schema)])

    def total(parts: pa.Table) -> pa.Table:
        own = parts.filter(pc.is_valid(parts["sizes"])).to_pylist()[0]
        found, n, total, mix = np.frombuffer(own["sizes"], np.int64).reshape(4, -1).copy()
        for part in parts.filter(pc.is_null(parts["sizes"]))["rows"].to_pylist():
            row, more = np.frombuffer(part, np.uint32).reshape(2, -1)
            found[row] += more
        return pa.table({"doc_id": np.frombuffer(own["rows"], np.int64), "found": found, "n": n, "sum": total, "mix": mix})

    blocks = docs.mapInArrow(emit, "bucket int, batch long, members binary, rows binary, sizes binary")
    counts = blocks.groupBy("bucket").applyInArrow(count, "batch long, rows binary, sizes binary")
    counts = counts.groupBy("batch").applyInArrow(total, "doc_id long, found long, n long, sum long, mix long")
    return counts.groupBy("doc_id").agg(
        F.max("n").alias("n"), F.max_by("sum", "n").alias("sum"), F.max_by("mix", "n").alias("mix"), F.sum("found").alias("found"),
        F.count("*").alias("rows"),
    )


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """Two numbers for each set that don't depend on the order of its members."""
    return np.array([[s.sum() for s in sets], [np.bitwise_xor.reduce(scramble(s)) if len(s) else 0 for s in sets]], U64).view(np.int64)


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = _from_text(batch)
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array([len(s) for s in sets], pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())], ["id", "n", "members"]
        )


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each member of each set."""
    for batch in batches:
        size = pc.binary_length(batch["members"]).to_numpy(zero_copy_only=False) // 8
        members = np.frombuffer(b"".join(batch["members"].to_pylist()), np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(members), *(pa.array(np.repeat(batch[c].to_numpy(), size)) for c in ("id", "n"))], ["member", "id", "n"]
        )


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``common`` members of each pair, and for pairs that aren't far apart the members of only one."""
    for batch in batches:
        common, only = [], []
        for a, b, wanted in zip(batch["members"], batch["other_members"], batch["led"].to_pylist()):
            a, b = np.frombuffer(a.as_py(), U64), np.frombuffer(b.as_py(), U64)
            both = np.sort(np.r_[a, b])
            same = both[1:] == both[:-1]
            common.append(int(same.sum()))
            one = None
            if wanted and 10 * common[-1] >= 4 * (len(both) - common[-1]):
                single = ~(np.r_[same, False] | np.r_[False, same])
                one = both[single].view(np.int64)
            only.append(one)
        yield pa.RecordBatch.from_arrays(
            [*batch.select(["id", "other", "n", "other_n"]).columns, pa.array(common, pa.int64()), pa.array(only, pa.list_(pa.int64()))],
            ["id", "other", "n", "other_n", "common", "only"],
        )


ALIKE = "100 * common >= 80 * (n + other_n - common)"
#: Sets that are 0.8 alike differ by 0.2 at most in how like they are to a third one. If one of them is ``NEAR`` a
#: leader, the other one's differences from it are thus known too: those of sets that are 0.4 alike.
NEAR = "10 * common >= 6 * (n + other_n - common)"


def compared(pairs: DataFrame, sets: DataFrame, led: bool) -> DataFrame:
    """Pairs ``id, other`` with their sizes and ``common`` members; if ``led``, with ``only``, those of one set alone."""
    # Both joins read the sets by their own id, so one exchange serves both.
    both = pairs.alias("p").join(sets.alias("a"), F.expr("p.id = a.id")).join(sets.alias("b"), F.expr("p.other = b.id"))
    return both.select("p.id", "p.other", "a.n", F.col("b.n").alias("other_n"), "a.members", F.col("b.members").alias("other_members"), F.lit(led).alias("led")).mapInArrow(
        _compare, "id long, other long, n long, other_n long, common long, only array<long>"
    )


def rarest_members(sets: DataFrame) -> DataFrame:
    """``member, id, n, place, typical`` for each set's rarest members, one of which every alike set has among its own.

    ``place`` counts the set's members before this one, from the rarest. Those that no other set has are left out.
    """
    members = sets.select("id", "n", "members").mapInArrow(_members, "member long, id long, n long")
    members = members.withColumn("sets", F.count("*").over(Window.partitionBy("member"))).filter("sets > 1")
    own = Window.partitionBy("id")
    placed = members.select(
        "member", "id", "n", (F.col("n") - F.count("*").over(own) + F.row_number().over(own.orderBy("sets", "member")) - 1).alias("place"),
        (F.sum(F.log("sets")).over(own) / F.col("n")).alias("typical"),
    )
    return placed.filter("place <= n div 5")


def alike_sets(sets: DataFrame) -> DataFrame:
    """Links ``a, b`` that connect all of ``sets`` (``id, n, members``) that are alike, directly or through others."""
    lists = settled(rarest_members(sets))
    links, pairs = [], []
    for _ in range(ROUNDS):
        long = lists.groupBy("member").agg(F.count("*").alias("sets"), F.max(F.struct("typical", "id")).alias("leader")).filter(f"sets > {PAIRED}")
        long = settled(long.select("member", F.col("leader.id").alias("other")))
        if long.isEmpty():
            break
        led = lists.join(long, "member")
        found = settled(compared(led.filter("id <> other").select("id", "other").distinct(), sets, True))
        links.append(found.filter(ALIKE).select("id", "other"))
        pairs.append(_pairs_near_leader(found))
        done = found.filter(NEAR).select("id", "other").union(long.select(F.col("other").alias("id"), "other").distinct())
        lists = settled(lists.join(long, "member", "left_anti").union(led.join(done, ["id", "other"], "left_anti").select(*lists.columns)))
    # The first common member in order of rarity leaves no more common ones than come after it in either set.
    theirs = lists.select("member", F.col("id").alias("other"), F.col("n").alias("other_n"), F.col("place").alias("other_place"))
    pairs.append(lists.join(theirs, "member").filter(
        "id < other and 9 * least(n - place, other_n - other_place) >= 4 * (n + other_n)").select("id", "other"))
    links.append(compared(reduce(DataFrame.union, pairs).distinct(), sets, False).filter(ALIKE).select("id", "other"))
    return reduce(DataFrame.union, links).toDF("a", "b")


def _pairs_near_leader(found: DataFrame) -> DataFrame:
    """Pairs ``id, other`` that may be alike though one at least isn't like their leader.

    What both lack or both add brings two sets closer to each other than to the leader. Alike sets differ in a ninth of
    the sum of their sizes at most, which tells how many such members they need.
    """
    only = found.filter("only is not null").select(
        F.col("other").alias("leader"), "id", "n", F.expr(ALIKE).alias("like"), F.size("only").alias("differ"),
        # The least number of common differences from the leader that an alike set can have, if one of both is unlike the leader.
        F.expr(f"if({ALIKE}, (size(only) + (other_n - n) / 9D) / 2, 0.9D * (size(only) - (n + other_n) / 9D))").alias("least"), F.explode("only").alias("member"),
    )
    only = only.withColumn("sets", F.count("*").over(Window.partitionBy("leader", "member")))
    only = only.withColumn("place", F.row_number().over(Window.partitionBy("leader", "id").orderBy("sets", "member")) - 1)
    only = settled(only.filter("sets > 1 and differ - place >= least - 0.001").select("leader", "member", "id", "n", "like", "differ", "place"))
    unlike = only.filter("not like").drop("like").toDF("leader", "member", "other", "other_n", "other_differ", "other_place")
    return only.join(unlike, ["leader", "member"]).filter(
        "(like or id < other) and 18 * least(differ - place, other_differ - other_place) >= 9 * (differ + other_differ) - n - other_n"
    ).select("id", "other")


def alike_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups documents that are linked by shingle sets with a Jaccard similarity of 0.8 or more.

    Returns ``doc_id, n_shingles, component_id``, one row for each id; ``component_id`` is the smallest id
    that links reach. Documents without words are linked with nothing. Rows that share an id count as one
    document, linked with whatever one of them is linked with, and ``n_shingles`` is that of the largest.
    Rows without an id are taken together likewise, and have no ``component_id``.
    """
    rows = docs.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
    )
    sized = settled(members_elsewhere(rows, _from_text, FIRST))
    # Of a set's first members, an alike one lacks a fifth of all at most. Its own first members may leave out
    # some of the rest, if others that only it has come before them; a tenth of the set is always in both.
    active = sized.filter("n > 0 and (10 * found >= n or rows > 1)")
    equal = active.groupBy("n", "sum", "mix").agg(F.min("doc_id").alias("id"))
    same = settled(active.join(equal, ["n", "sum", "mix"]).select("doc_id", "id", "rows"))
    different = settled(
        only_ids(rows, same.filter("doc_id = id or rows > 1").select("doc_id"), "doc_id").mapInArrow(_sets, "id long, n long, members binary").filter("n > 0")
    )
    shared = members_elsewhere(different.withColumnRenamed("id", "doc_id"), _from_members, 10)
    near = different.join(shared.filter("5 * found >= 4 * n or rows > 1").select(F.col("doc_id").alias("id"), "rows"), "id")
    # Different sets with the same id get names of their own until they are linked.
    several = settled(near.filter("rows > 1").select(F.xxhash64("id", "members").alias("set"), "id", "n", "members").dropDuplicates(["set"]))
    sets = settled(near.filter("rows = 1").select("id", "n", "members").union(several.select("set", "n", "members")))
    links = alike_sets(sets)
    for end in ("a", "b"):
        names = several.select(F.col("set").alias(end), "id")
        links = links.join(names, end, "left").withColumn(end, F.coalesce("id", end)).select("a", "b")
    links = links.union(same.filter("doc_id <> id").select(F.col("doc_id").alias("a"), F.col("id").alias("b")))
    groups = components(links)
    return sized.join(groups, F.col("doc_id") == F.col("id"), "left").select(
        F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), F.col("n").alias("n_shingles"),
        F.nullif(F.coalesce("component", "doc_id"), F.lit(NO_ID)).alias("component_id"),
    )


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with the near copies they are linked with."""
    return alike_documents(documents(spark, data_dir))
