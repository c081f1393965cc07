"""Reading corpus tables and cutting lineage, shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecheck.session import reliable_checkpoint

#: What separates words: the ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the cluster's shared checkpoint folder."""
    return reliable_checkpoint(df)


#: Rows of 64 bits in the table that ``only_ids`` broadcasts.
ID_WORDS = 2**18


def only_ids(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` is in ``ids``; most others are dropped before the rest is shuffled.

    A bit for each hash of an id does that. The bits take ``ID_WORDS`` rows at most, so they may be broadcast.
    """
    place = F.pmod(F.xxhash64(key), F.lit(64 * ID_WORDS))
    bits = ids.groupBy(F.shiftright(place, 6).cast("int").alias("id_word")).agg(F.bit_or(F.expr(f"shiftleft(1L, int(pmod(xxhash64({key}), 64)))")).alias("id_bits"))
    near = rows.withColumn("id_word", F.shiftright(place, 6).cast("int")).join(F.broadcast(bits), "id_word")
    near = near.filter(F.expr(f"shiftright(id_bits, int(pmod(xxhash64({key}), 64))) & 1 = 1"))
    # An inner join stays where it is; a semi-join would be moved ahead of the filter and shuffle all rows.
    return near.select(*rows.columns).join(ids.distinct(), key).select(*rows.columns)


def with_hashes(rows: DataFrame, value: Column, hashes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows whose ``value``, a hash, may be in the one column of ``hashes``, and those where it surely isn't.

    Only the first ones need to meet what belongs to the hashes. As in ``only_ids``, a bit for each hash tells them apart.
    """
    def word(x: Column) -> Column:
        return F.shiftright(F.pmod(x, F.lit(64 * ID_WORDS)), 6).cast("int")

    def bit(x: Column) -> Column:
        return F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(x, F.lit(64)).cast("int"))

    known = F.col(hashes.columns[0])
    bits = hashes.groupBy(word(known).alias("__word")).agg(F.bit_or(bit(known)).alias("__bits"))
    marked = rows.join(F.broadcast(bits), word(value) == F.col("__word"), "left")
    may = F.coalesce(F.col("__bits").bitwiseAND(bit(value)) != 0, F.lit(False))
    return marked.filter(may).drop("__word", "__bits"), marked.filter(~may).drop("__word", "__bits")


def partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def fold(text: Column, key: int, modulus: int) -> Column:
    """``text``'s CRC-32 modulo ``modulus`` equals ``key``: a split that any engine can repeat."""
    return F.crc32(text.cast("string").cast("binary")) % modulus == key
