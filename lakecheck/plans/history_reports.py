"""Questions about the stored quality runs: free SQL, durations, and incidents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakecheck.plans.history import run_time
from lakecheck.sources.tables import read_history

HISTORY_VIEW = "quality_runs"

#: Which rules fail most.
MOST_FAILING_RULES = """
SELECT dataset, rule, count(*) AS checks, count_if(coalesce(status = 'FAIL', false)) AS failed,
       count(DISTINCT run_id) AS runs,
       round(100 * count_if(coalesce(status = 'FAIL', false)) / count(*), 2) AS fail_rate
FROM quality_runs GROUP BY dataset, rule ORDER BY fail_rate DESC, dataset, rule
"""


def history_sql(spark: SparkSession, raw_dir: str, query: str = MOST_FAILING_RULES) -> DataFrame:
    """The result of a SQL query over the view ``quality_runs``, which the session keeps for further ones."""
    read_history(spark, raw_dir).createOrReplaceTempView(HISTORY_VIEW)
    return spark.sql(query)


def durations_of(history: DataFrame) -> DataFrame:
    """Per run: when it started and ended, how long its checks took, and the slowest of them.

    Checks without a duration don't count; of equally slow ones the first by dataset and rule is named.
    """
    took = F.col("duration_ms").cast("double")
    timed = took.isNotNull() & ~F.isnan(took)
    per_run = history.groupBy("run_id").agg(
        F.min(run_time(history)).alias("started_at"),
        F.max(run_time(history)).alias("finished_at"),
        F.count_if(timed).alias("timed_checks"),
        F.sum(F.when(timed, took)).alias("check_ms"),
        F.min(F.when(timed, F.struct((-took).alias("ms"), "dataset", "rule"))).alias("slowest"),
    )
    return per_run.select(
        "run_id", "started_at", "finished_at",
        (F.timestamp_diff("MICROSECOND", "started_at", "finished_at") / 1000.0).cast("double").alias("elapsed_ms"),
        "timed_checks", "check_ms",
        F.col("slowest.dataset").alias("slowest_dataset"), F.col("slowest.rule").alias("slowest_rule"),
        (-F.col("slowest.ms")).alias("slowest_ms"),
    )


def run_durations(spark: SparkSession, raw_dir: str) -> DataFrame:
    """How long each stored run took, and its slowest check."""
    return durations_of(read_history(spark, raw_dir))


def incidents_of(history: DataFrame) -> DataFrame:
    """One row for each unbroken series of runs in which a rule fails.

    A rule fails in a run when any of its rows there does. Runs without a time are left out. An incident
    closes with the next run that holds the rule; until then ``closed_at`` is null.
    """
    layer = F.col("layer") if "layer" in history.columns else F.lit(None).cast("string")
    failed = F.coalesce(F.col("status") == "FAIL", F.lit(False))
    times = history.groupBy("run_id").agg(F.min(run_time(history)).alias("at")).filter("at IS NOT NULL")
    outcomes = history.groupBy(layer.alias("layer"), "dataset", "rule", "run_id").agg(
        F.max(failed).alias("failed"), F.min(F.when(failed, F.col("severity"))).alias("severity")
    ).join(times, "run_id")
    in_order = Window.partitionBy("layer", "dataset", "rule").orderBy("at", "run_id")
    # Runs that passed so far number the series between them.
    series = outcomes.withColumn("passed", F.count_if(~F.col("failed")).over(in_order)).withColumn(
        "next_at", F.lead("at").over(in_order)).filter("failed")
    place = F.struct("at", "run_id")
    return series.groupBy("layer", "dataset", "rule", "passed").agg(
        F.min_by("run_id", place).alias("first_run_id"), F.min("at").alias("opened_at"),
        F.max("at").alias("last_failed_at"), F.max_by("next_at", place).alias("closed_at"),
        F.count("*").alias("failed_runs"), F.min("severity").alias("severity"),
    ).drop("passed")


def quality_incidents(spark: SparkSession, raw_dir: str) -> DataFrame:
    """From the run in which a rule starts to fail to the run in which it passes again."""
    return incidents_of(read_history(spark, raw_dir))
