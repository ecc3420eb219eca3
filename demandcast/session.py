"""Session settings and the shared folder that jobs write into."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.demandcast.outputDir"


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None,
                  app_name: str = "demandcast", extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    AQE re-plans joins and coalesces shuffle partitions at run time and splits
    skewed join partitions (one SKU can hold a large share of the sale rows).
    The web UI stays off.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    It is read from ``spark.checkpoint.dir`` or the context.  Only a local
    session without one gets a fresh folder of its own; on a cluster a missing
    setting is an error, because a machine-local folder would not be shared by
    the executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        local = tempfile.mkdtemp(prefix="demandcast-checkpoint-")
        sc.setCheckpointDir(local)
        return sc.getCheckpointDir() or local
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def output_dir(spark: SparkSession, job: str, explicit: str | None = None, source: str | None = None) -> str:
    """Where a job writes its tables.

    An explicit path wins; then a folder under ``spark.demandcast.outputDir``
    named for the job and its input folder ``source``, so a rerun over the
    same inputs finds its stored features and stream checkpoints again while
    a run over other inputs never resumes from them; otherwise a fresh folder
    for this run under the shared checkpoint folder.
    """
    if explicit:
        return explicit
    base = spark.conf.get(OUTPUT_DIR_CONF, None)
    if base:
        if source is None:
            return os.path.join(base, job)
        digest = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
        return os.path.join(base, f"{job}-{digest}")
    root = checkpoint_dir(spark)
    return f"{root.rstrip('/')}/demandcast-output/{job}-{uuid.uuid4().hex[:12]}"
