"""Session construction and the storage locations jobs write to.

Jobs never invent a machine-local folder. Outputs go under ``spark.lakecheck.outputDir`` when
the session sets it, else under the session's warehouse directory. Streaming checkpoints
and lineage cuts go under the cluster's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

OUTPUT_DIR_KEY = "spark.lakecheck.outputDir"
CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def build_session(app_name: str = "lakecheck", master: str | None = None, **conf: str) -> SparkSession:
    """A session tuned for the quality jobs: AQE with skew-join handling, UTC."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _strip_slash(path: str) -> str:
    return path[:-1] if path.endswith("/") else path


def output_dir(spark: SparkSession) -> str:
    """Root folder for the layers, history and reports this library writes."""
    configured = spark.conf.get(OUTPUT_DIR_KEY, None)
    if configured:
        return _strip_slash(configured)
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return _strip_slash(warehouse) + "/lakecheck"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the cluster; fails when none is set."""
    configured = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not configured:
        raise RuntimeError(
            f"{CHECKPOINT_DIR_KEY} is not set; streaming jobs need a shared checkpoint folder"
        )
    return _strip_slash(configured)


def reliable_checkpoint(df):
    """``df.checkpoint()`` into the cluster's shared checkpoint folder (lineage cut).

    The folder is the session's ``spark.checkpoint.dir``; the SparkContext is pointed at
    it when it has no checkpoint folder yet. Without any such folder ``df`` is returned
    as it is.
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        configured = df.sparkSession.conf.get(CHECKPOINT_DIR_KEY, None)
        if not configured:
            # No shared folder: keep the lineage; Spark recomputes instead of reading a copy.
            return df
        sc.setCheckpointDir(_strip_slash(configured))
    return df.checkpoint(eager=True)
