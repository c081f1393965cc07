"""Column repairs and keep-first deduplication, as DataFrame -> DataFrame functions.

All repairs are per-row expressions except :func:`keep_first`, which is one grouped
aggregate, and :func:`fill_median`, which first computes one number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakecheck.functions.columns import in_set, missing
from lakecheck.operators.quantiles import exact_median


def fill_constant(df: DataFrame, column: str, value) -> DataFrame:
    """Missing values (null, NaN) become a placeholder such as ``NA`` or ``unknown``."""
    return df.withColumn(column, F.when(missing(df, column), F.lit(value)).otherwise(F.col(column)))


def fill_median(df: DataFrame, column: str) -> DataFrame:
    """Missing values become the exact median of the present values (interpolated).

    The median is computed by a distributed job and only that one number reaches the
    driver; with no present value the column stays as it is.
    """
    median = exact_median(df, column)
    if median is None:
        return df
    data_type = df.schema[column].dataType
    return df.withColumn(column, F.when(missing(df, column), F.lit(median).cast(data_type)).otherwise(
        F.col(column)))


def coerce_domain(df: DataFrame, column: str, allowed: Sequence[str], default: str) -> DataFrame:
    """Values not exactly in ``allowed`` (null included) become ``default``."""
    return df.withColumn(column, F.when(in_set(F.col(column), allowed), F.col(column)).otherwise(F.lit(default)))


def clip_lower(df: DataFrame, column: str, lower) -> DataFrame:
    """Values below ``lower`` are raised to it; null stays null."""
    c = F.col(column)
    return df.withColumn(column, F.when(c < F.lit(lower), F.lit(lower).cast(df.schema[column].dataType)).otherwise(c))


def cap_timestamp(df: DataFrame, column: str, cutoff: str) -> DataFrame:
    """Values later than ``cutoff``, or null, become ``cutoff``."""
    end = F.lit(cutoff).cast("timestamp_ntz")
    c = F.col(column)
    return df.withColumn(column, F.when(c <= end, c).otherwise(end))


def time_columns(df: DataFrame) -> list[str]:
    """The columns that hold times by their name: it contains ``date`` or ``timestamp``."""
    return [c for c in df.columns if "date" in c.lower() or "timestamp" in c.lower()]


def read_time(column: str) -> Column:
    """A time as timestamp_ntz, to the microsecond; null when a text is no existing date or time.

    Texts begin with yyyy-mm-dd or dd/mm/yyyy.
    """
    text = f"regexp_replace(CAST(`{column}` AS STRING), '^\\\\s*([0-9]{{2}})/([0-9]{{2}})/([0-9]{{4}})', '$3-$2-$1')"
    return F.expr(f"try_cast({text} AS TIMESTAMP_NTZ)")


def normalize_temporal(df: DataFrame) -> DataFrame:
    """Turns every time column into timestamp_ntz; values that can't be read become null."""
    texts = [c for c in time_columns(df) if df.schema[c].dataType != T.TimestampNTZType()]
    return df.withColumns({c: read_time(c) for c in texts}) if texts else df


def net_amount(quantity: str, unit_price: str, discount: str, shipping: str) -> Column:
    """quantity x price x (1 - discount) + shipping, calculated exactly and rounded half-even to cents.

    Price and shipping count in cents, the discount in millionths, so all factors are whole numbers. Null when a
    part is missing or infinite, or when the product has more than 38 digits.
    """
    def whole(column: str, places: int) -> str:
        return f"try_cast(try_cast(bround(`{column}`, {places}) AS DECIMAL(38, {places})) * {10**places} AS DECIMAL(38, 0))"

    price = f"try_multiply({whole(quantity, 0)}, {whole(unit_price, 2)})"
    parts = f"try_add(try_multiply({price}, 1000000 - {whole(discount, 6)}), try_multiply({whole(shipping, 2)}, 1000000BD))"
    return F.expr(f"CAST(try_divide(bround({parts}, -6), 1000000) AS DOUBLE) / 100")


def derive_conditional(df: DataFrame, column: str, cases: Sequence[tuple[str, object]], default=None,
                       value_type: str | None = None) -> DataFrame:
    """A column whose value depends on others: the first SQL condition that holds wins.

    ``cases`` are (condition, value) pairs, e.g. ``[("channel = 'store'", 0.0)]``; a value
    may also be a Column. Rows matching no case get ``default``.
    """
    out = None
    for condition, value in cases:
        v = value if isinstance(value, Column) else F.lit(value)
        out = F.when(F.expr(condition), v) if out is None else out.when(F.expr(condition), v)
    default_col = default if isinstance(default, Column) else F.lit(default)
    expr = default_col if out is None else out.otherwise(default_col)
    return df.withColumn(column, expr.cast(value_type) if value_type else expr)


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the lowest by ``order``, ties broken by the remaining columns.

    Columns compare in the given order, nulls first. This is a grouped ``min`` of a
    struct, so each task keeps only its current best row per key and a hot key is
    reduced map-side before the shuffle; no task sorts a whole key group.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    ranked = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])
    best = df.groupBy(*keys).agg(F.min(ranked).alias("_best"))
    return best.select(*[F.col(c) for c in keys], *[F.col(f"_best.{c}").alias(c) for c in [*order, *rest]]).select(
        *df.columns)


def keep_last(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the highest by ``order``, ties to the highest other columns."""
    rest = [c for c in df.columns if c not in keys and c not in order]
    ranked = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])
    best = df.groupBy(*keys).agg(F.max(ranked).alias("_best"))
    return best.select(*[F.col(c) for c in keys], *[F.col(f"_best.{c}").alias(c) for c in [*order, *rest]]).select(
        *df.columns)
