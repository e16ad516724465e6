"""Session settings the jobs rely on."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

# Settings every job assumes: zone-less timestamps compared in UTC, ANSI
# arithmetic (guarded explicitly where a division can hit zero) and adaptive
# execution so joins against small aggregates become broadcasts only after
# their real size is known.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Constraint inference grows exponentially on projections with many
    # coalesced columns (wide feature tables); the jobs do not rely on it.
    "spark.sql.constraintPropagation.enabled": "false",
    # Local sessions run everything in the driver JVM; the 1 GB default is too
    # small for model fitting. Ignored when the JVM is already running.
    "spark.driver.memory": "12g",
}


def build_session(master: str = "local[*]", app_name: str = "lodestar",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings above."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """Folder for lineage-cutting checkpoints and intermediate tables.

    On a cluster this is the shared folder named by ``spark.checkpoint.dir``.
    Only a local session without that setting gets a fresh scratch folder;
    elsewhere a missing setting is an error, because executors on other
    machines could not read a folder of the driver's machine.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="lodestar-ckpt-")
        spark.conf.set("spark.checkpoint.dir", folder)
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder


def checkpoint(df: DataFrame) -> DataFrame:
    """``df`` computed once into the shared checkpoint folder; later reads
    survive lost executors and don't compute it again."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
