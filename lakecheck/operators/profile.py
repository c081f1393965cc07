"""Table profiles: completeness, repeated keys, fingerprints, outliers, rare values.

Each profile of several columns reads its table once: per-column measures become
columns of one aggregate, and are turned into rows afterwards with ``inline``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakecheck.functions.columns import row_digest_parts
from lakecheck.operators.checks import missing_sql, quote, sql_text
from lakecheck.operators.quantiles import exact_percentiles


def combine_rows(parts: Sequence[DataFrame]) -> DataFrame:
    """Merge one-row DataFrames with disjoint columns into one row, without a join.

    Each part is widened with nulls for the other parts' columns; the union of the
    rows is then reduced with ``first(ignorenulls)``.
    """
    columns: list[tuple[str, str]] = []
    for part in parts:
        for f in part.schema.fields:
            columns.append((f.name, f.dataType.simpleString()))
    widened = []
    for part in parts:
        own = set(part.columns)
        widened.append(part.selectExpr(*[quote(n) if n in own else f"CAST(NULL AS {t}) AS {quote(n)}"
                                         for n, t in columns]))
    out = widened[0]
    for w in widened[1:]:
        out = out.union(w)
    return out.selectExpr(*[f"first({quote(n)}, true) AS {quote(n)}" for n, _ in columns])


def null_profile(df: DataFrame, dataset: str) -> DataFrame:
    """Per column: rows, missing values (null, NaN on floats), complete share."""
    counts = df.selectExpr("count(1) AS _rows",
                           *[f"count_if({missing_sql(df, c)}) AS _m{i}" for i, c in enumerate(df.columns)])
    rows = ", ".join(f"named_struct('column_name', {sql_text(c)}, 'missing', _m{i})" for i, c in enumerate(df.columns))
    return counts.selectExpr("_rows", f"inline(array({rows}))").selectExpr(
        f"{sql_text(dataset)} AS dataset",
        "column_name",
        "CAST(_rows AS BIGINT) AS rows",
        "CAST(missing AS BIGINT) AS missing",
        "try_divide(CAST(_rows - missing AS DOUBLE), CAST(_rows AS DOUBLE)) AS complete_share",
    )


def duplicate_keys(df: DataFrame, dataset: str, key: str) -> DataFrame:
    """Every key value on more than one row, with its copy count and distinct versions.

    Rows are first counted per distinct whole row (identical copies collapse
    map-side), then per key; a hot key therefore shuffles one row per version.
    """
    others = [c for c in df.columns if c != key]
    versions = df.groupBy(key, *others).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = versions.groupBy(key).agg(F.sum("_copies").alias("copies"), F.count(F.lit(1)).alias("versions"))
    return per_key.filter(F.col("copies") > 1).select(
        F.lit(dataset).alias("dataset"),
        F.lit(key).alias("column_name"),
        F.col(key).cast("string").alias("key_value"),
        F.col("copies").cast("bigint").alias("copies"),
        F.col("versions").cast("bigint").alias("versions"),
    )


def fingerprint(df: DataFrame, dataset: str) -> DataFrame:
    """Row count and a hex digest of the row multiset, independent of order and partitioning.

    Each row's SHA-256 (over a JSON encoding with column names and explicit nulls) is
    cut into two 60-bit integers; their sums over all rows, with the row count, are
    hashed once more. Sums commute, so partial sums combine in any order.
    """
    a, b = row_digest_parts(df)
    sums = df.agg(F.count(F.lit(1)).alias("rows"), F.sum(a).alias("_a"), F.sum(b).alias("_b"))
    digest = F.sha2(F.concat_ws(":", F.col("rows").cast("string"), F.coalesce(F.col("_a"), F.lit(0)).cast("string"),
                                F.coalesce(F.col("_b"), F.lit(0)).cast("string")), 256)
    return sums.select(F.lit(dataset).alias("dataset"), F.col("rows").cast("bigint").alias("rows"),
                       digest.alias("fingerprint"))


def stack_columns(df: DataFrame, dataset: str, columns: Sequence[str], value_type: str = "double",
                  drop_missing: bool = True) -> DataFrame:
    """(dataset, column_name, value) rows: one per row and column."""
    pairs = ", ".join(
        f"named_struct('column_name', {sql_text(c)}, 'value', "
        f"CAST(CASE WHEN NOT {missing_sql(df, c)} THEN {quote(c)} END AS {value_type}))"
        for c in columns)
    out = df.selectExpr(f"{sql_text(dataset)} AS dataset", f"inline(array({pairs}))")
    return out.where("value IS NOT NULL") if drop_missing else out


def every_column(measured: DataFrame, columns: Sequence[tuple[str, str]] | None, counts: Sequence[str]) -> DataFrame:
    """``measured`` with a row for each of ``columns``, (dataset, column) pairs; ``counts`` are 0 where it had none."""
    if columns is None:
        return measured
    rows = ", ".join(f"({sql_text(d)}, {sql_text(c)})" for d, c in columns)
    listed = measured.sparkSession.sql(f"SELECT * FROM VALUES {rows} AS t(dataset, column_name)")
    return listed.join(measured, ["dataset", "column_name"], "left").fillna(0, list(counts))


def tukey_outliers(values: DataFrame, max_rate: float = 0.05,
                   columns: Sequence[tuple[str, str]] | None = None) -> DataFrame:
    """Outlier share by Tukey fences (1.5 x IQR) per (dataset, column_name).

    ``values`` holds (dataset, column_name, value) with missing values removed. Of ``columns``, those without
    any value have no fences and no outliers.
    """
    quartiles = exact_percentiles(values, "value", [0.25, 0.75], ["dataset", "column_name"])
    fences = quartiles.groupBy("dataset", "column_name").agg(
        F.max(F.when(F.col("prob") == 0.25, F.col("percentile"))).alias("q1"),
        F.max(F.when(F.col("prob") == 0.75, F.col("percentile"))).alias("q3"),
    ).select(
        "dataset", "column_name",
        (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("lower_fence"),
        (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("upper_fence"),
    )
    # One row per measured column: a bounded broadcast.
    flagged = values.join(F.broadcast(fences), ["dataset", "column_name"], "left")
    out = flagged.groupBy("dataset", "column_name").agg(
        F.first("lower_fence").alias("lower_fence"),
        F.first("upper_fence").alias("upper_fence"),
        F.count(F.lit(1)).alias("values"),
        F.count_if((F.col("value") < F.col("lower_fence")) | (F.col("value") > F.col("upper_fence"))).alias(
            "outlier_rows"),
    )
    out = every_column(out, columns, ["values", "outlier_rows"])
    rate = F.coalesce(F.try_divide(F.col("outlier_rows").cast("double"), F.col("values").cast("double")),
                      F.lit(0.0))
    return out.select(
        "dataset", "column_name", "lower_fence", "upper_fence",
        F.col("values").cast("bigint").alias("values"),
        F.col("outlier_rows").cast("bigint").alias("outlier_rows"),
        rate.alias("outlier_rate"),
        F.when(rate <= F.lit(max_rate), F.lit("PASS")).otherwise(F.lit("FAIL")).alias("status"),
    )


def rare_values(values: DataFrame, min_share: float = 0.001, max_rate: float = 0.01,
                columns: Sequence[tuple[str, str]] | None = None) -> DataFrame:
    """Share of rows carrying rare values per (dataset, column_name).

    A value is rare when its rows are fewer than ``min_share`` x the column's non-null
    rows. ``values`` holds (dataset, column_name, value) with nulls removed. Of ``columns``, those without
    any value have no rare ones.
    """
    freq = values.groupBy("dataset", "column_name", "value").agg(F.count(F.lit(1)).alias("_n"))
    totals = freq.groupBy("dataset", "column_name").agg(F.sum("_n").alias("_total"))
    # One row per profiled column: a bounded broadcast.
    joined = freq.join(F.broadcast(totals), ["dataset", "column_name"])
    rare = F.col("_n") < F.lit(min_share) * F.col("_total")
    out = joined.groupBy("dataset", "column_name").agg(
        F.count_if(rare).alias("rare_values"),
        F.coalesce(F.sum(F.when(rare, F.col("_n"))), F.lit(0)).alias("rare_rows"),
        F.first("_total").alias("_total"),
    )
    out = every_column(out, columns, ["rare_values", "rare_rows"])
    share = F.coalesce(F.try_divide(F.col("rare_rows").cast("double"), F.col("_total").cast("double")), F.lit(0.0))
    return out.select(
        "dataset", "column_name",
        F.col("rare_values").cast("bigint").alias("rare_values"),
        F.col("rare_rows").cast("bigint").alias("rare_rows"),
        share.alias("rare_share"),
        F.when(share <= F.lit(max_rate), F.lit("PASS")).otherwise(F.lit("FAIL")).alias("status"),
    )


def key_cardinality(df: DataFrame, dataset: str, columns: Sequence[str], rsd: float = 0.01) -> DataFrame:
    """Exact rows and non-null counts, and HyperLogLog++ distinct estimates, per column.

    The estimate never exceeds the exact non-null count.
    """
    exprs = ["count(1) AS _rows"]
    for i, c in enumerate(columns):
        exprs += [f"count({quote(c)}) AS _nn{i}", f"approx_count_distinct({quote(c)}, {rsd!r}) AS _ad{i}"]
    rows = ", ".join(f"named_struct('column_name', {sql_text(c)}, 'non_null', _nn{i}, "
                     f"'approx_distinct', least(_ad{i}, _nn{i}))" for i, c in enumerate(columns))
    return df.selectExpr(*exprs).selectExpr("_rows", f"inline(array({rows}))").selectExpr(
        f"{sql_text(dataset)} AS dataset", "column_name", "CAST(_rows AS BIGINT) AS rows",
        "CAST(non_null AS BIGINT) AS non_null", "CAST(approx_distinct AS BIGINT) AS approx_distinct")


def share_where(condition: Column) -> Column:
    """Unrounded share of rows where ``condition`` holds; 0.0 for an empty table."""
    return F.coalesce(F.try_divide(F.count_if(F.coalesce(condition, F.lit(False))).cast("double"),
                                   F.count(F.lit(1)).cast("double")), F.lit(0.0))


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def by_dataset(frames: Mapping[str, DataFrame], fn) -> DataFrame:
    return union_all([fn(df, name) for name, df in frames.items()])
