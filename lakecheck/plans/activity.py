"""Daily volumes, the purchase funnel, and customers through time."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakecheck.model import PERIOD_END, PERIOD_START
from lakecheck.operators.profile import union_all
from lakecheck.plans.gold import repair_events
from lakecheck.session import output_dir
from lakecheck.sources.sinks import write_parquet
from lakecheck.sources.tables import layer_path, read_raw, read_table

BUSINESS_TIMES = {"orders": "order_date", "payments": "payment_date", "events": "event_timestamp"}
FUNNEL = ("page_view", "add_to_cart", "checkout_started", "purchase")
TRACKED = ("customer_segment", "state", "city", "customer_status")


def daily_volumes(tables: Mapping[str, DataFrame], start: str, end: str, days: int = 28, factor: float = 2.0) -> DataFrame:
    """Rows of each day from ``start`` to ``end``, against the median of the ``days`` before.

    A day fails when it has fewer rows than the median divided by ``factor``, or more than ``factor`` times
    as many. The first days have no median and pass.
    """
    spark = next(iter(tables.values())).sparkSession
    counts = union_all([
        df.groupBy(F.to_date(BUSINESS_TIMES[name]).alias("business_date")).agg(F.count("*").alias("n")).select(F.lit(name).alias("dataset"), "business_date", "n")
        for name, df in tables.items()
    ])
    names = ", ".join(f"'{name}'" for name in tables)
    calendar = spark.sql(f"SELECT explode(array({names})) AS dataset").select(
        "dataset", F.explode(F.expr(f"sequence(DATE'{start}', DATE'{end}')")).alias("business_date"))
    # One row for each day of each table.
    before = Window.partitionBy("dataset").orderBy("business_date").rowsBetween(-days, -1)
    daily = calendar.join(counts, ["dataset", "business_date"], "left").withColumn("rows", F.coalesce("n", F.lit(0)))
    daily = daily.withColumn("recent", F.array_sort(F.collect_list("rows").over(before)))
    median = f"(recent[{(days - 1) // 2}] + recent[{days // 2}]) / 2D"
    return daily.withColumn("expected_rows", F.expr(f"IF(size(recent) = {days}, {median}, NULL)")).select(
        "dataset", "business_date", "rows", "expected_rows",
        F.expr(f"IF(rows < expected_rows / {factor}D OR rows > expected_rows * {factor}D, 'FAIL', 'PASS')").alias("status"))


def daily_volume_check(spark: SparkSession, raw_dir: str, days: int = 28, factor: float = 2.0) -> DataFrame:
    """Each day's delivered rows against the recent past."""
    return daily_volumes({n: read_raw(spark, raw_dir, n) for n in BUSINESS_TIMES}, PERIOD_START, PERIOD_END, days, factor)


def funnel(events: DataFrame) -> DataFrame:
    """Per month, how many customers reach each step of the funnel after the one before.

    A customer reaches a step at its first event of the month that isn't earlier than the step before.
    Each step is a grouped minimum, so a customer with very many events is reduced before the shuffle.
    """
    typed = events.filter("customer_id IS NOT NULL").select(
        "customer_id", F.year("event_timestamp").alias("year"), F.month("event_timestamp").alias("month"),
        F.lower(F.trim("event_type")).alias("type"), F.col("event_timestamp").alias("at"))
    customer = ["customer_id", "year", "month"]
    reached = typed.filter(F.col("type") == FUNNEL[0]).groupBy(*customer).agg(F.min("at").alias("reached"))
    steps = [reached]
    for step in FUNNEL[1:]:
        reached = typed.filter(F.col("type") == step).join(reached, customer).filter("at >= reached").groupBy(*customer).agg(F.min("at").alias("reached"))
        steps.append(reached)
    counts = union_all([
        s.groupBy("year", "month").agg(F.count("*").alias("n")).withColumn("step", F.lit(i + 1)) for i, s in enumerate(steps)
    ])
    names = F.array(*[F.lit(n) for n in FUNNEL])
    return counts.groupBy("year", "month").agg(F.map_from_entries(F.collect_list(F.struct("step", "n"))).alias("found")).select(
        "year", "month", F.posexplode(names).alias("pos", "event_type"), "found").select(
        "year", "month", (F.col("pos") + 1).alias("step"), "event_type", F.expr("coalesce(found[pos + 1], 0L)").alias("customers"))


def purchase_funnel(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The monthly funnel from page view to purchase, over gold events."""
    return funnel(repair_events(read_raw(spark, raw_dir, "events")))


def periods(changes: DataFrame) -> DataFrame:
    """One row for each period in which a customer's record stayed the same.

    Repeated deliveries count once; of changes at one moment, the one with the highest id counts. The order
    of arrival doesn't matter.
    """
    latest = changes.groupBy("customer_id", "changed_at").agg(F.max(F.struct("change_id", *TRACKED)).alias("c")).select(
        "customer_id", F.col("changed_at").alias("valid_from"), F.struct(*[F.col(f"c.{c}").alias(c) for c in TRACKED]).alias("record"))
    in_order = Window.partitionBy("customer_id").orderBy("valid_from")
    starts = latest.withColumn("before", F.lag("record").over(in_order)).filter("before IS NULL OR NOT record <=> before")
    until = F.lead("valid_from").over(in_order)
    return starts.select("customer_id", "valid_from", until.alias("valid_to"), until.isNull().alias("is_current"), "record.*")


def customer_history(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """The customer dimension with history, stored as a table of its own."""
    path = layer_path(out_dir or output_dir(spark), "gold", "customer_history")
    write_parquet(periods(read_table(spark, raw_dir, "shop_customer_changes")), path)
    return spark.read.parquet(path)
