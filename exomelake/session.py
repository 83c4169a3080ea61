"""Spark session defaults for exomelake jobs."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app: str = "exomelake", shuffle_partitions: int | None = None):
    """A session with adaptive execution on and UTC timestamps.

    On a cluster leave ``master`` unset and size ``spark.sql.shuffle.partitions``
    to the data; adaptive execution coalesces small shuffle partitions and
    splits skewed join partitions at run time.
    """
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    b = (
        b.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        # Rank and alignment steps write reliable checkpoints; remove them once their DataFrames are gone.
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return b.getOrCreate()


def job_dir(spark: SparkSession, name: str, cohort_root: str) -> str:
    """``work_dir`` for one job over one cohort directory, so cohorts never share state."""
    import hashlib

    tag = hashlib.sha1(cohort_root.rstrip("/").encode()).hexdigest()[:12]
    return work_dir(spark, f"{name}/{tag}")


def work_dir(spark: SparkSession, name: str) -> str:
    """A folder for job outputs and stream checkpoints under the shared checkpoint dir.

    The folder comes from ``spark.checkpoint.dir``, which a cluster sets to
    shared storage. Only when it is unset in local mode is a fresh local
    folder created and recorded in the session; on a cluster an unset
    setting is an error, since executors could not read a folder on one
    machine's disk after a loss.
    """
    sc = spark.sparkContext
    base = sc.getConf().get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if not base:
        if not sc.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder on storage shared by the cluster")
        base = tempfile.mkdtemp(prefix="exomelake-")
        sc.setCheckpointDir(base)
        base = sc.getCheckpointDir() or base
    path = f"{base.rstrip('/')}/exomelake/{name}"
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``exomelake`` importable in Python workers (once per application).

    Operators that run Python on executors (``applyInPandas``,
    ``mapInPandas``) need the package there. A cluster deployment usually
    ships it with ``--py-files``; otherwise the package is zipped into the
    session's work folder and added with ``addPyFile``.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    if "exomelake" in (sc.getConf().get("spark.submit.pyFiles", "") or ""):
        _SHIPPED.add(app)
        return
    import zipfile

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(work_dir(spark, "pyfiles"), f"exomelake-{app}.zip")
    if "://" in target:
        target = os.path.join(tempfile.mkdtemp(prefix="exomelake-pyfiles-"), "exomelake.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(target)
    _SHIPPED.add(app)
