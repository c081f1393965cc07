"""A quality run over one layer: suites, stamped results, history, scores and a gate.

The run is saved before the gate decides: results are appended to the history (one
partition per run id, so a rerun replaces only its own partition), the per-dataset
score table is replaced (Parquet and CSV), and the run is blocked when any critical
check failed. Later steps read the stored run back instead of recomputing the suites.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakecheck.model import DATASETS, REFERENCE_TIME
from lakecheck.operators.checks import run_checks, run_isolated
from lakecheck.plans.history import (
    UNIFIED_COLUMNS,
    UNIFIED_TYPES,
    append_runs,
    history_store_path,
    read_runs,
    run_scores_of,
)
from lakecheck.plans.validation import validate_layer_tables
from lakecheck.session import output_dir
from lakecheck.sources.sinks import run_concurrently, write_csv, write_parquet
from lakecheck.sources.tables import read_layer_tables, read_raw_layer

RUN_COLUMNS = ("dataset", "rule", "status", "severity", "observed_num", "failed_rows", "observed_value", "threshold",
               "detail", "run_id", "executed_at", "layer", "blocked")


def default_run_id(layer: str, executed_at: str) -> str:
    """A stable id for a (layer, time) pair, so reruns replace rather than duplicate."""
    return "run_" + hashlib.sha256(f"{layer}|{executed_at}".encode()).hexdigest()[:16]


def read_layer_for_run(spark: SparkSession, raw_dir: str, layer: str, root: str) -> dict[str, DataFrame]:
    """The five tables of a layer. The raw delivery is the bronze layer; others are stored layers."""
    if layer == "bronze":
        return read_raw_layer(spark, raw_dir)
    return read_layer_tables(spark, root, layer)


def stamp(results: DataFrame, run_id: str, executed_at: str, layer: str) -> DataFrame:
    return results.withColumns({
        "run_id": F.lit(run_id),
        "executed_at": F.lit(executed_at).cast("timestamp"),
        "layer": F.lit(layer),
    })


def as_history_rows(stamped: DataFrame) -> DataFrame:
    """Results in the stored history layout."""
    exprs = {
        "layout": F.lit("current"),
        "duration_ms": F.lit(None),
    }
    return stamped.select(*[(exprs[c] if c in exprs else F.col(c)).cast(UNIFIED_TYPES[c]).alias(c)
                            for c in UNIFIED_COLUMNS])


def failure_list(results: DataFrame) -> DataFrame:
    """Failed checks ordered by severity, dataset, rule (critical sorts first)."""
    return results.filter(F.col("status") == "FAIL").select(
        "severity", "dataset", "rule", "observed_value", "threshold", "detail").orderBy("severity", "dataset", "rule")


@dataclass
class RunOutcome:
    results: DataFrame
    scores: DataFrame
    blocked: bool


def validate_layer_run(spark: SparkSession, raw_dir: str, layer: str = "bronze", run_id: str | None = None,
                       executed_at: str = REFERENCE_TIME, out_dir: str | None = None,
                       reference_time: str = REFERENCE_TIME,
                       bounds: Mapping[str, tuple[int, int | None]] | None = None) -> RunOutcome:
    """Run all five suites over a layer, save the run, write scores, evaluate the gate."""
    root = out_dir or output_dir(spark)
    run_id = run_id or default_run_id(layer, executed_at)
    tables = read_layer_for_run(spark, raw_dir, layer, root)
    missing_tables = [d for d in DATASETS if d not in tables]
    if missing_tables:
        raise FileNotFoundError(f"layer {layer!r} lacks tables {missing_tables}")
    history = history_store_path(root)

    def save(run) -> None:
        results = stamp(validate_layer_tables(tables, reference_time, bounds, run), run_id, executed_at, layer)
        append_runs(as_history_rows(results), history)

    try:
        save(run_checks)
    except Exception:  # a value that no check expected; find the checks that it stops
        save(run_isolated)
    stored = read_runs(spark, history, [run_id])
    scores = run_scores_of(stored)
    critical_fail = F.coalesce((F.col("status") == "FAIL") & (F.col("severity") == "critical"), F.lit(False))
    _, _, blocked = run_concurrently([
        lambda: write_parquet(scores, f"{root}/reports/quality_scores"),
        lambda: write_csv(scores, f"{root}/reports/quality_scores_csv"),
        lambda: stored.filter(critical_fail).limit(1).count() > 0,
    ])
    # One run is one small group of results: the gate is a window over it.
    run = Window.partitionBy("run_id")
    rows = stored.select(
        "dataset", "rule", "status", "severity", "observed_num", "failed_rows", "observed_value", "threshold",
        "detail", "run_id", F.col("executed_at").cast("timestamp").alias("executed_at"), "layer",
        F.max(critical_fail).over(run).alias("blocked"),
    )
    return RunOutcome(results=rows.select(*RUN_COLUMNS), scores=scores, blocked=blocked)


def validate_layer(spark: SparkSession, raw_dir: str, layer: str = "bronze", run_id: str | None = None,
                   executed_at: str = REFERENCE_TIME, out_dir: str | None = None) -> DataFrame:
    """Entry-point quality run over one layer; returns the stamped results with the gate flag."""
    return validate_layer_run(spark, raw_dir, layer, run_id, executed_at, out_dir).results


# ---------------------------------------------------------------------------
# Repair effect and score drift
# ---------------------------------------------------------------------------


def validate_gold_layer(spark: SparkSession, raw_dir: str, reference_time: str = REFERENCE_TIME) -> DataFrame:
    """The 41-check suites over the gold tables the repair job derives from the raw layer."""
    from lakecheck.plans.gold import repair_layer

    return validate_layer_tables(repair_layer(read_raw_layer(spark, raw_dir), reference_time), reference_time)


def repair_effect(spark: SparkSession, raw_dir: str, reference_time: str = REFERENCE_TIME) -> DataFrame:
    """Per check: status and failed rows on the raw layer and on its repaired gold layer.

    ``fixed`` is true for checks that fail on raw and pass on gold, ``broken`` for the
    reverse; the result shows which defects the repair clears and which it leaves.
    """
    from lakecheck.plans.gold import repair_layer

    raw = read_raw_layer(spark, raw_dir)
    before = validate_layer_tables(raw, reference_time).select(
        "dataset", "rule", "severity", F.col("status").alias("raw_status"), F.col("failed_rows").alias("raw_failed"))
    after = validate_layer_tables(repair_layer(raw, reference_time), reference_time).select(
        "dataset", "rule", F.col("status").alias("gold_status"), F.col("failed_rows").alias("gold_failed"))
    # Both sides hold one row per check (a few dozen rows).
    joined = before.join(after, ["dataset", "rule"], "full")
    return joined.select(
        "dataset", "rule", "severity", "raw_status", "gold_status",
        F.col("raw_failed").cast("bigint").alias("raw_failed_rows"),
        F.col("gold_failed").cast("bigint").alias("gold_failed_rows"),
        F.coalesce((F.col("raw_status") == "FAIL") & (F.col("gold_status") == "PASS"), F.lit(False)).alias("fixed"),
        F.coalesce((F.col("raw_status") == "PASS") & (F.col("gold_status") == "FAIL"), F.lit(False)).alias("broken"),
    )


def score_drift(history: DataFrame, max_drop: float = 5.0) -> DataFrame:
    """Per dataset and run, the score change since the dataset's previous run.

    Runs are ordered by start time (run id breaks ties). ``flagged`` marks drops of
    more than ``max_drop`` points. The window holds one row per run of a dataset.
    """
    from lakecheck.plans.history import run_time
    from lakecheck.operators.scoring import score_columns

    per_run = history.groupBy("dataset", "run_id").agg(
        F.min(run_time(history)).alias("started_at"), score_columns()[0].alias("score"))
    order = Window.partitionBy("dataset").orderBy(F.col("started_at").asc_nulls_first(), "run_id")
    previous = F.lag("score").over(order)
    return per_run.select(
        "dataset", "run_id", "started_at", "score", previous.alias("previous_score"),
        (F.col("score") - previous).alias("change"),
        F.coalesce(previous - F.col("score") > F.lit(max_drop), F.lit(False)).alias("flagged"),
    )


def quality_score_drift(spark: SparkSession, raw_dir: str, max_drop: float = 5.0) -> DataFrame:
    """Score change of each dataset between consecutive runs of the stored history."""
    from lakecheck.sources.tables import read_history

    return score_drift(read_history(spark, raw_dir), max_drop)


SCORE_DRIFT_SQL = """
WITH per_run AS (
  SELECT dataset, run_id, min(coalesce(executed_at, run_timestamp)) AS started_at,
         coalesce(round_even(100.0 * sum(CASE WHEN status = 'PASS' THEN
           CASE severity WHEN 'critical' THEN 5.0 WHEN 'error' THEN 3.0 ELSE 1.0 END ELSE 0 END)
           / sum(CASE severity WHEN 'critical' THEN 5.0 WHEN 'error' THEN 3.0 ELSE 1.0 END), 2), 0.0) AS score
  FROM check_runs GROUP BY dataset, run_id
)
SELECT dataset, run_id, started_at, score,
       lag(score) OVER w AS previous_score, score - lag(score) OVER w AS change,
       coalesce(lag(score) OVER w - score > 5.0, false) AS flagged
FROM per_run
WINDOW w AS (PARTITION BY dataset ORDER BY started_at NULLS FIRST, run_id)
"""


def _layer_run_sql() -> str:
    from lakecheck.plans import validation as V

    suites = " UNION ALL ".join(f"({sql})" for sql in (
        V.VALIDATE_CUSTOMERS_SQL, V.VALIDATE_PRODUCTS_SQL, V.VALIDATE_ORDERS_SQL, V.VALIDATE_PAYMENTS_SQL,
        V.VALIDATE_EVENTS_SQL))
    run_id = default_run_id("bronze", REFERENCE_TIME)
    return (f"WITH r AS ({suites}) SELECT r.*, '{run_id}' AS run_id, TIMESTAMP '{REFERENCE_TIME}' AS executed_at, "
            "'bronze' AS layer, bool_or(status = 'FAIL' AND severity = 'critical') OVER () AS blocked FROM r")


# Reference SQL (DuckDB, over the raw tables as views): the default bronze run.
VALIDATE_LAYER_SQL = _layer_run_sql()
