"""A user's own row conditions as checks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecheck.operators.checks import predicate, run_isolated, union_results
from lakecheck.sources.tables import read_raw

RESULT = ("dataset", "rule", "status", "severity", "observed_num", "failed_rows", "observed_value", "detail")


@dataclass(frozen=True)
class Condition:
    """Every row of ``dataset`` should meet ``condition``, a Spark SQL expression over its columns."""

    dataset: str
    rule: str
    condition: str
    severity: str = "error"


SHOP_CONDITIONS = (
    Condition("customers", "state_two_letters", "length(trim(state)) = 2"),
    Condition("products", "sku_is_number",
              "CASE WHEN sku = '' OR sku RLIKE '[^0-9]' THEN CAST(raise_error(concat('not a whole number: ', sku)) AS BOOLEAN) "
              "ELSE sku RLIKE '[1-9]' END"),
    Condition("orders", "unit_revenue_positive",
              "CASE WHEN quantity = 0 THEN CAST(raise_error('division by zero quantity') AS BOOLEAN) "
              "ELSE (order_amount - shipping_amount) / quantity > 0 END"),
    Condition("orders", "amount_covers_shipping", "order_amount >= shipping_amount"),
    Condition("payments", "paid_not_negative", "amount_paid >= 0"),
    Condition("events", "basket_value_positive", "basket_value > 0"),
)


def without_nan(df: DataFrame) -> DataFrame:
    """NaN becomes null, since Spark takes it for the greatest number."""
    floats = [f.name for f in df.schema.fields if f.dataType.simpleString() in ("double", "float")]
    return df.withColumns({c: F.when(~F.isnan(c), F.col(c)) for c in floats}) if floats else df


def check_conditions(tables: Mapping[str, DataFrame], conditions: Sequence[Condition]) -> DataFrame:
    """One result row for each condition; rows where it is false or can't be told fail.

    A condition that raises an error on any row, or can't be resolved, gives a failed result that names the
    error, and the others still run.
    """
    results = []
    for dataset in dict.fromkeys(c.dataset for c in conditions):
        checks = [
            predicate(c.rule, lambda df, text=c.condition: f"NOT coalesce(({text}), false)", c.severity)
            for c in conditions if c.dataset == dataset
        ]
        results.append(run_isolated(without_nan(tables[dataset]), dataset, checks))
    return union_results(results).select(*RESULT)


def custom_check_suite(spark: SparkSession, raw_dir: str, conditions: Sequence[Condition] = SHOP_CONDITIONS) -> DataFrame:
    """The given conditions on the raw tables."""
    return check_conditions({c.dataset: read_raw(spark, raw_dir, c.dataset) for c in conditions}, conditions)
