"""Key relationships: orphan removal, cascades, dimension lookups, orphan listings.

Semi and anti joins shuffle the child on its key. Spark's adaptive execution splits
a skewed child partition (one hot customer, one best-selling product) into several
tasks, and turns the join into a broadcast join only when the parent side measured
at run time is below the broadcast threshold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def parent_keys(parent: DataFrame, column: str, alias: str = "_pk") -> DataFrame:
    """Distinct parent key values, so repeated parents cannot multiply child rows."""
    return parent.select(F.col(column).alias(alias)).distinct()


def drop_orphans(child: DataFrame, parent: DataFrame, column: str, parent_column: str | None = None) -> DataFrame:
    """Child rows whose key equals some parent key; a null key never matches."""
    keys = parent_keys(parent, parent_column or column)
    return child.join(keys, child[column] == keys["_pk"], "left_semi")


def cascade_orphans(tables: dict[str, DataFrame], chain: Sequence[tuple[str, str, str, str]]) -> dict[str, DataFrame]:
    """Apply :func:`drop_orphans` along relationships in dependency order.

    ``chain`` holds (child, column, parent, parent column); each step filters against
    the already cleaned parent, so removals propagate down the chain.
    """
    out = dict(tables)
    for child, column, parent, parent_column in chain:
        out[child] = drop_orphans(out[child], out[parent], column, parent_column)
    return out


def orphans(child: DataFrame, parent: DataFrame, column: str, parent_column: str | None = None,
            skip_null_keys: bool = False) -> DataFrame:
    """Child rows whose key equals no parent key (null-safe: a null key is an orphan
    unless the parent holds null)."""
    keys = parent_keys(parent, parent_column or column)
    rows = child.filter(F.col(column).isNotNull()) if skip_null_keys else child
    return rows.join(keys, rows[column].eqNullSafe(keys["_pk"]), "left_anti")


def lookup_dimension(fact: DataFrame, dimension: DataFrame, key: str, columns: Sequence[str],
                     dimension_key: str | None = None) -> DataFrame:
    """Attach dimension attributes by key; a missing key gives nulls, rows never change.

    The dimension must be unique on its key (see :func:`consistent_attributes`).
    """
    dim_key = dimension_key or key
    dim = dimension.select(F.col(dim_key).alias("_dk"), *columns)
    return fact.join(dim, fact[key] == dim["_dk"], "left").drop("_dk")


def consistent_attributes(dimension: DataFrame, key: str, columns: Sequence[str],
                          names: Sequence[str] | None = None) -> DataFrame:
    """One row per key with each attribute that all rows of the key share.

    An attribute is null when the rows disagree (including one null against a value).
    """
    out_names = list(names or columns)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in columns:
        aggs += [F.min(c).alias(f"_min_{c}"), F.max(c).alias(f"_max_{c}"), F.count(c).alias(f"_cnt_{c}")]
    grouped = dimension.groupBy(key).agg(*aggs)
    cols = []
    for c, name in zip(columns, out_names):
        same = (F.col(f"_cnt_{c}") == F.col("_rows")) & (F.col(f"_min_{c}") == F.col(f"_max_{c}"))
        cols.append(F.when(same, F.col(f"_min_{c}")).alias(name))
    return grouped.select(key, *cols)
