"""Reports over the stored history of quality runs.

The history holds one row per check result. Two layouts share it: current runs carry
``executed_at`` (one per result) and ``layer``; legacy runs carry one ``run_timestamp``
per run. A run is one ``run_id`` value, and a row's run time is ``executed_at`` or,
when that is null, ``run_timestamp``. Rows saved twice count twice everywhere.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakecheck.functions.columns import decimal_text_to_double
from lakecheck.operators.scoring import score_by, weight_of
from lakecheck.session import output_dir
from lakecheck.sources.sinks import replace_partitions, write_csv, write_parquet
from lakecheck.sources.tables import read_history

UNIFIED_COLUMNS = (
    "run_id",
    "executed_at",
    "layout",
    "layer",
    "dataset",
    "rule",
    "status",
    "severity",
    "observed_value",
    "observed_num",
    "threshold",
    "failed_rows",
    "detail",
    "duration_ms",
)
UNIFIED_TYPES = {
    "run_id": "string",
    "executed_at": "timestamp_ntz",
    "layout": "string",
    "layer": "string",
    "dataset": "string",
    "rule": "string",
    "status": "string",
    "severity": "string",
    "observed_value": "string",
    "observed_num": "double",
    "threshold": "string",
    "failed_rows": "bigint",
    "detail": "string",
    "duration_ms": "double",
}


def run_time(history: DataFrame) -> Column:
    """A row's run time: executed_at, else run_timestamp (whichever columns exist)."""
    cols = [F.col(c) for c in ("executed_at", "run_timestamp") if c in history.columns]
    if not cols:
        return F.lit(None).cast("timestamp_ntz")
    return F.coalesce(*cols) if len(cols) > 1 else cols[0]


def _is(column: str, value: str) -> Column:
    return F.coalesce(F.col(column) == value, F.lit(False))


def status_counts(history: DataFrame) -> DataFrame:
    """Checks, passes and failures per dataset over the whole history."""
    return (
        history.groupBy("dataset")
        .agg(
            F.count(F.lit(1)).alias("checks"),
            F.count_if(_is("status", "PASS")).alias("passed"),
            F.count_if(_is("status", "FAIL")).alias("failed"),
        )
        .orderBy(F.col("dataset").asc_nulls_last())
    )


def failures(history: DataFrame) -> DataFrame:
    """Every FAIL row, most severe first (severity, dataset, rule ascending)."""
    layer = F.col("layer") if "layer" in history.columns else F.lit(None).cast("string")
    return (
        history.filter(_is("status", "FAIL"))
        .select(
            "run_id",
            run_time(history).alias("run_time"),
            layer.alias("layer"),
            "dataset",
            "rule",
            "severity",
            "observed_value",
            "threshold",
            "detail",
        )
        .orderBy("severity", "dataset", "rule")
    )


def pass_rate(history: DataFrame) -> DataFrame:
    """Pass percentage per run and dataset, half-up to 2 places, newest run id first."""
    return (
        history.groupBy("run_id", "dataset")
        .agg(F.round(100.0 * F.count_if(_is("status", "PASS")) / F.count(F.lit(1)), 2).alias("pass_rate"))
        .orderBy(F.col("run_id").desc(), F.col("dataset").asc_nulls_last())
    )


def unify(history: DataFrame) -> DataFrame:
    """Both stored layouts as one: columns matched by name, gaps filled with null."""
    has_exec = "executed_at" in history.columns
    exprs = {}
    for name in UNIFIED_COLUMNS:
        if name == "executed_at":
            exprs[name] = run_time(history)
        elif name == "layout":
            exprs[name] = (
                F.when(F.col("executed_at").isNull(), F.lit("legacy")).otherwise(F.lit("current"))
                if has_exec else F.lit("legacy")
            )
        elif name == "observed_num":
            exprs[name] = decimal_text_to_double(F.col("observed_value").cast("string"))
        elif name in history.columns:
            exprs[name] = F.col(name)
        else:
            exprs[name] = F.lit(None)
    return history.select(*[exprs[n].cast(UNIFIED_TYPES[n]).alias(n) for n in UNIFIED_COLUMNS])


def history_store_path(root: str) -> str:
    return f"{root.rstrip('/')}/history/quality_runs"


def append_runs(unified: DataFrame, path: str) -> None:
    """Store runs one partition per run_id; re-storing a run replaces only its partition."""
    replace_partitions(unified, path, ["run_id"])


def read_runs(spark: SparkSession, path: str, run_ids: list[str] | None = None) -> DataFrame:
    # Declared types keep run ids of digits as text.
    df = spark.read.schema(", ".join(f"{n} {UNIFIED_TYPES[n]}" for n in UNIFIED_COLUMNS)).parquet(path)
    if run_ids is not None:
        df = df.filter(F.col("run_id").isin(run_ids))
    return df.select(*UNIFIED_COLUMNS)


def history_view(spark: SparkSession, path: str, name: str = "quality_runs") -> DataFrame:
    """Expose the stored history to SQL as a temporary view and return it.

    After this, ``spark.sql("SELECT dataset, count(*) FROM quality_runs GROUP BY dataset")``
    runs on the stored runs; filters on run_id prune partitions.
    """
    df = read_runs(spark, path)
    df.createOrReplaceTempView(name)
    return df


def run_scores_of(history: DataFrame, weights: Mapping[str, float] | None = None) -> DataFrame:
    """Severity-weighted score per run and dataset, with counts."""
    return score_by(history, ["run_id", "dataset"], weights).select(
        "run_id", "dataset", "score", "checks", "passed", "failed", "critical_failures")


def latest_run(history: DataFrame) -> DataFrame:
    """One row: the run whose greatest run time is greatest (ties: greatest run_id)."""
    per_run = history.groupBy("run_id").agg(F.max(run_time(history)).alias("_t"))
    return per_run.filter(F.col("_t").isNotNull()).agg(
        F.max(F.struct("_t", "run_id"))["run_id"].alias("run_id")
    ).filter(F.col("run_id").isNotNull())


def latest_scores_of(history: DataFrame, weights: Mapping[str, float] | None = None) -> DataFrame:
    latest = latest_run(history)
    # ``latest`` is exactly one row, so broadcasting it is bounded.
    rows = history.join(F.broadcast(latest), "run_id", "left_semi")
    return run_scores_of(rows, weights)


def headline_of(history: DataFrame, weights: Mapping[str, float] | None = None) -> DataFrame:
    """Per run: start, counts, weighted global score and unweighted mean dataset score."""
    w = weight_of(F.col("severity"), weights)
    per_dataset = history.groupBy("run_id", "dataset").agg(
        F.min(run_time(history)).alias("_start"),
        F.sum(w).alias("_total"),
        F.sum(F.when(_is("status", "PASS"), w).otherwise(F.lit(0.0))).alias("_earned"),
        F.count(F.lit(1)).alias("_checks"),
        F.count_if(_is("status", "FAIL")).alias("_failed"),
        F.count_if(_is("status", "FAIL") & _is("severity", "critical")).alias("_critical"),
    ).withColumn("_score", F.coalesce(F.bround(F.try_divide(100.0 * F.col("_earned"), F.col("_total")), 2),
                                      F.lit(0.0)))
    return per_dataset.groupBy("run_id").agg(
        F.min("_start").alias("started_at"),
        F.sum("_checks").cast("bigint").alias("checks"),
        F.sum("_failed").cast("bigint").alias("failed"),
        F.sum("_critical").cast("bigint").alias("critical_failures"),
        F.coalesce(F.bround(F.try_divide(100.0 * F.sum("_earned"), F.sum("_total")), 2), F.lit(0.0)).alias(
            "global_score"),
        F.avg("_score").alias("mean_dataset_score"),
    )


def gate_of(history: DataFrame) -> DataFrame:
    """Per run: critical failures and whether the run would block delivery."""
    return history.groupBy("run_id").agg(
        F.count_if(_is("status", "FAIL") & _is("severity", "critical")).alias("critical_failures")
    ).withColumn("blocked", F.col("critical_failures") > 0)


def trend_of(history: DataFrame) -> DataFrame:
    """Per run and dataset: run start time, checks, pass rate and critical failures."""
    per_dataset = history.groupBy("run_id", "dataset").agg(
        F.min(run_time(history)).alias("_start"),
        F.count(F.lit(1)).alias("checks"),
        F.bround(100.0 * F.count_if(_is("status", "PASS")) / F.count(F.lit(1)), 2).alias("pass_rate"),
        F.count_if(_is("status", "FAIL") & _is("severity", "critical")).alias("critical_failures"),
    )
    # A run has one row per dataset, so this window holds a handful of rows per run.
    whole_run = Window.partitionBy("run_id")
    return per_dataset.select(
        "run_id",
        F.min("_start").over(whole_run).alias("executed_at"),
        "dataset",
        "checks",
        "pass_rate",
        "critical_failures",
    ).orderBy(F.col("executed_at").asc_nulls_last(), F.col("dataset").asc_nulls_last(), "run_id")


# ---------------------------------------------------------------------------
# Jobs over the delivered history table
# ---------------------------------------------------------------------------


def history_status_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Checks, passes and failures per dataset over the whole run history."""
    return status_counts(read_history(spark, raw_dir))


def history_failures(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every failed check of the history, most severe first, for triage."""
    return failures(read_history(spark, raw_dir))


def history_pass_rate(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Pass percentage per run and dataset, newest run id first."""
    return pass_rate(read_history(spark, raw_dir))


def history_unified(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Both history layouts merged into one, stored one partition per run.

    Returns the stored table as read back, so later steps do not recompute it.
    """
    path = history_store_path(out_dir or output_dir(spark))
    delivered = read_history(spark, raw_dir)
    append_runs(unify(delivered), path)
    # The store may also hold runs appended by quality runs; return only the merged ones.
    runs = delivered.select("run_id").distinct()
    return read_runs(spark, path).join(runs, "run_id", "left_semi")


def run_scores(spark: SparkSession, raw_dir: str, weights: Mapping[str, float] | None = None) -> DataFrame:
    """Severity-weighted score per run and dataset."""
    return run_scores_of(read_history(spark, raw_dir), weights)


def latest_scores(spark: SparkSession, raw_dir: str, out_dir: str | None = None,
                  weights: Mapping[str, float] | None = None) -> DataFrame:
    """Scores of the most recent run only; replaces the stored latest score table."""
    root = out_dir or output_dir(spark)
    scores = latest_scores_of(read_history(spark, raw_dir), weights).select(
        "run_id", "dataset", "score", "checks", "passed", "failed", "critical_failures")
    path = f"{root}/reports/quality_scores"
    write_parquet(scores, path)
    stored = spark.read.parquet(path)
    write_csv(stored, f"{root}/reports/quality_scores_csv")
    return stored


def run_headline(spark: SparkSession, raw_dir: str, weights: Mapping[str, float] | None = None) -> DataFrame:
    """One headline row per run."""
    return headline_of(read_history(spark, raw_dir), weights)


def critical_gate(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per stored run: would it block delivery?"""
    return gate_of(read_history(spark, raw_dir))


def quality_trend(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Quality trend per run and dataset over time."""
    return trend_of(read_history(spark, raw_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the raw tables as views) used by the test suite
# ---------------------------------------------------------------------------

STATUS_COUNTS_SQL = """
SELECT dataset, count(*) AS checks,
       count_if(status = 'PASS') AS passed,
       count_if(status = 'FAIL') AS failed
FROM check_runs GROUP BY dataset ORDER BY dataset NULLS LAST
"""

FAILURES_SQL = """
SELECT run_id, coalesce(executed_at, run_timestamp) AS run_time, layer, dataset, rule, severity,
       observed_value, threshold, detail
FROM check_runs WHERE status = 'FAIL'
ORDER BY severity, dataset, rule
"""

PASS_RATE_SQL = """
SELECT run_id, dataset, round(100.0 * count_if(status = 'PASS') / count(*), 2) AS pass_rate
FROM check_runs GROUP BY run_id, dataset ORDER BY run_id DESC, dataset NULLS LAST
"""

UNIFIED_SQL = r"""
SELECT run_id, coalesce(executed_at, run_timestamp) AS executed_at,
       CASE WHEN executed_at IS NULL THEN 'legacy' ELSE 'current' END AS layout,
       layer, dataset, rule, status, severity, observed_value,
       CASE WHEN regexp_full_match(observed_value, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
            THEN CAST(trim(observed_value) AS DOUBLE) END AS observed_num,
       threshold, failed_rows, detail, duration_ms
FROM check_runs
"""

_WEIGHT = "CASE severity WHEN 'critical' THEN 5.0 WHEN 'error' THEN 3.0 WHEN 'warning' THEN 1.0 ELSE 1.0 END"

RUN_SCORES_SQL = f"""
SELECT run_id, dataset,
       coalesce(round_even(100.0 * sum(CASE WHEN status = 'PASS' THEN {_WEIGHT} ELSE 0 END) / sum({_WEIGHT}), 2), 0.0)
         AS score,
       count(*) AS checks, count_if(status = 'PASS') AS passed, count_if(status = 'FAIL') AS failed,
       count_if(status = 'FAIL' AND severity = 'critical') AS critical_failures
FROM check_runs GROUP BY run_id, dataset
"""

LATEST_SCORES_SQL = f"""
WITH runs AS (
  SELECT run_id, max(coalesce(executed_at, run_timestamp)) AS t FROM check_runs GROUP BY run_id
), latest AS (
  SELECT run_id FROM runs WHERE t IS NOT NULL ORDER BY t DESC, run_id DESC LIMIT 1
)
SELECT run_id, dataset,
       coalesce(round_even(100.0 * sum(CASE WHEN status = 'PASS' THEN {_WEIGHT} ELSE 0 END) / sum({_WEIGHT}), 2), 0.0)
         AS score,
       count(*) AS checks, count_if(status = 'PASS') AS passed, count_if(status = 'FAIL') AS failed,
       count_if(status = 'FAIL' AND severity = 'critical') AS critical_failures
FROM check_runs WHERE run_id IN (SELECT run_id FROM latest) GROUP BY run_id, dataset
"""

HEADLINE_SQL = f"""
WITH per_dataset AS (
  SELECT run_id, dataset, min(coalesce(executed_at, run_timestamp)) AS start_t,
         sum({_WEIGHT}) AS total_w, sum(CASE WHEN status = 'PASS' THEN {_WEIGHT} ELSE 0 END) AS earned_w,
         count(*) AS checks, count_if(status = 'FAIL') AS failed,
         count_if(status = 'FAIL' AND severity = 'critical') AS critical_failures
  FROM check_runs GROUP BY run_id, dataset
)
SELECT run_id, min(start_t) AS started_at, sum(checks)::BIGINT AS checks, sum(failed)::BIGINT AS failed,
       sum(critical_failures)::BIGINT AS critical_failures,
       coalesce(round_even(100.0 * sum(earned_w) / sum(total_w), 2), 0.0) AS global_score,
       avg(coalesce(round_even(100.0 * earned_w / total_w, 2), 0.0)) AS mean_dataset_score
FROM per_dataset GROUP BY run_id
"""

GATE_SQL = """
SELECT run_id, count_if(status = 'FAIL' AND severity = 'critical') AS critical_failures,
       count_if(status = 'FAIL' AND severity = 'critical') > 0 AS blocked
FROM check_runs GROUP BY run_id
"""

TREND_SQL = """
WITH per_dataset AS (
  SELECT run_id, dataset, count(*) AS checks,
         round_even(100.0 * count_if(status = 'PASS') / count(*), 2) AS pass_rate,
         count_if(status = 'FAIL' AND severity = 'critical') AS critical_failures
  FROM check_runs GROUP BY run_id, dataset
), starts AS (
  SELECT run_id, min(coalesce(executed_at, run_timestamp)) AS executed_at FROM check_runs GROUP BY run_id
)
SELECT p.run_id, s.executed_at, p.dataset, p.checks, p.pass_rate, p.critical_failures
FROM per_dataset p JOIN starts s USING (run_id)
ORDER BY s.executed_at NULLS LAST, p.dataset NULLS LAST, p.run_id
"""
