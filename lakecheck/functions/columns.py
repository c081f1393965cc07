"""Column-expression helpers shared by checks, repairs and profiles.

Everything here returns a ``pyspark.sql.Column`` built from built-in functions, so
it stays inside whole-stage code generation and never ships rows to Python.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FLOAT_TYPES = (T.DoubleType, T.FloatType)

# A decimal number written as text: optional sign, digits with an optional
# fraction, optional exponent, surrounding white space allowed.
DECIMAL_TEXT_PATTERN = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def col_type(df: DataFrame, column: str) -> T.DataType:
    return df.schema[column].dataType


def is_float(df: DataFrame, column: str) -> bool:
    return isinstance(col_type(df, column), FLOAT_TYPES)


def missing(df: DataFrame, column: str) -> Column:
    """True when the value is null, or NaN on a floating column. Never null."""
    c = F.col(column)
    if is_float(df, column):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def present(df: DataFrame, column: str) -> Column:
    return ~missing(df, column)


def nan_to_null(df: DataFrame, column: str) -> Column:
    """The column with NaN turned into null (floating columns only)."""
    c = F.col(column)
    if is_float(df, column):
        return F.when(F.isnan(c), F.lit(None).cast(col_type(df, column))).otherwise(c)
    return c


def truth(predicate: Column) -> Column:
    """Collapse three-valued logic: a null predicate counts as false."""
    return F.coalesce(predicate, F.lit(False))


def in_set(column: Column, allowed: Iterable) -> Column:
    """Exact membership that is false, not null, for a null value."""
    return truth(column.isin(list(allowed)))


def share(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double, null when the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def rounded_share(numerator: Column, denominator: Column, places: int = 6) -> Column:
    """Share rounded half-even, 0.0 when there is nothing to divide by."""
    return F.coalesce(F.bround(share(numerator, denominator), places), F.lit(0.0))


def norm_domain_text(column: str | Column) -> Column:
    """Domain text as the conforming layer compares it: trimmed, lower case."""
    c = F.col(column) if isinstance(column, str) else column
    return F.lower(F.trim(c))


def decimal_text_to_double(column: str | Column) -> Column:
    """Reads text as a decimal number; anything else (words, lists) gives null."""
    c = F.col(column) if isinstance(column, str) else column
    return F.when(c.rlike(DECIMAL_TEXT_PATTERN), F.trim(c).try_cast("double"))


#: Options for writing times as text to the microsecond; Spark's own formats stop at milliseconds.
EXACT_TIMES = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def row_struct(df: DataFrame, columns: Iterable[str] | None = None) -> Column:
    cols = list(columns) if columns is not None else df.columns
    return F.struct(*[F.col(c) for c in cols])


def row_digest_parts(df: DataFrame, columns: Iterable[str] | None = None) -> tuple[Column, Column]:
    """Two independent 60-bit integers derived from SHA-256 of one row.

    The row is encoded as JSON with column names, so swapping values between columns,
    or turning a value into null, changes the encoding. Summing these integers over
    all rows gives a digest of the row multiset that ignores order and partitioning.
    """
    cols = list(columns) if columns is not None else df.columns
    encoded = F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false", **EXACT_TIMES})
    digest = F.sha2(encoded, 256)
    part_a = F.conv(F.substring(digest, 1, 15), 16, 10).cast("decimal(20,0)")
    part_b = F.conv(F.substring(digest, 16, 15), 16, 10).cast("decimal(20,0)")
    return part_a, part_b


def simple_type_name(data_type: T.DataType) -> str:
    """Lower-case SQL name of a type: bigint, string, double, int, timestamp_ntz."""
    return data_type.simpleString()
