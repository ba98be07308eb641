"""Session settings the jobs expect, and where jobs keep intermediate tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock, adaptive execution (runtime
# broadcast conversion, partition coalescing, skew-join splitting),
# microsecond Parquet timestamps, which keep min/max statistics usable for
# row-group skipping, and RocksDB for streaming state, so per-user state is
# kept off the JVM heap and checkpointed incrementally.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "clickflow", **conf: str) -> SparkSession:
    """Create or reuse a session with :data:`RECOMMENDED_CONF` plus ``conf``.

    The web UI is off unless ``conf`` turns it on (``spark.ui.enabled``).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {"spark.ui.enabled": "false", **RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_recommended(spark: SparkSession) -> None:
    """Set the runtime part of :data:`RECOMMENDED_CONF` on an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def use_micros_timestamps(spark: SparkSession) -> None:
    """Make Parquet writes store timestamps as TIMESTAMP_MICROS.

    The INT96 encoding keeps no usable min/max statistics, so readers could
    not skip row groups on ``event_time``. Jobs that write tables call this;
    it changes only that one session setting.
    """
    if spark.conf.get("spark.sql.parquet.outputTimestampType", "INT96") == "INT96":
        spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")


def allow_repeated_keys(spark: SparkSession) -> None:
    """Let JSON objects with a repeated key be read, with its last value."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for intermediate tables and stream checkpoints.

    It is the folder named by ``spark.checkpoint.dir``. A session that runs on
    this machine alone may name none; a private folder is then created and
    set. On a cluster that would scatter the tables over the machines' own
    disks, so there it is an error.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        # Spark Connect sessions have no SparkContext; read the setting only.
        sc = None
    if sc is None:
        base = spark.conf.get("spark.checkpoint.dir", None)
        if not base:
            raise ValueError("set spark.checkpoint.dir to a folder that the whole cluster shares")
        return base.rstrip("/")
    base = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that the whole cluster shares")
        base = tempfile.mkdtemp(prefix="clickflow-")
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing path under :func:`shared_dir` for one run."""
    return f"{shared_dir(spark)}/clickflow/{name}-{uuid.uuid4().hex}"
