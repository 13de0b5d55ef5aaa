"""Session settings the package relies on, and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every plan in this package assumes.  They are runtime SQL settings,
# so they can be applied to a session somebody else created.
REQUIRED_SQL_CONF = {
    # A repeated JSON key keeps its last value, as Python's json module does.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Recommended for large runs; applied only when the session has no value yet.
RECOMMENDED_SQL_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the settings the package needs to ``spark`` and return it."""
    for key, value in REQUIRED_SQL_CONF.items():
        spark.conf.set(key, value)
    for key, value in RECOMMENDED_SQL_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def build_session(master: str = "local[*]", app_name: str = "liftoff", **conf: str) -> SparkSession:
    """Build a session for local runs and tests with the package's settings."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", "8")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return configure_session(builder.getOrCreate())


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    When a local session has none, a fresh folder is made and set as the
    checkpoint folder, so every later call agrees on it.  A cluster session
    without one is an error: a folder on one machine is not shared.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a folder shared by the cluster; "
                "ingestion writes its intermediate results there")
        root = tempfile.mkdtemp(prefix="liftoff-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared checkpoint folder for one run."""
    return f"{checkpoint_root(spark)}/liftoff/{purpose}-{uuid.uuid4().hex[:12]}"
