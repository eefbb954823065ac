"""Where jobs keep intermediate tables, checkpoints and their outputs.

On a cluster the shared folder is the one the cluster names in
``spark.checkpoint.dir``; jobs read it from the session.  Only when it is
unset on a local-mode session (tests, a laptop) is a private folder created
and registered as the checkpoint directory.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder, creating a local one only
    for local-mode sessions that have none."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    local = tempfile.mkdtemp(prefix="marquee-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def job_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """A folder for one job's outputs and progress, keyed by the job and its
    inputs.  It lies in the configured ``spark.checkpoint.dir`` itself, not in
    the session's own part of it, so a later session goes on where this one
    stopped."""
    from marquee import __version__

    key = hashlib.sha1("\x00".join((__version__,) + inputs).encode("utf-8")).hexdigest()[:16]
    base = spark.conf.get("spark.checkpoint.dir", None) or shared_dir(spark)
    return os.path.join(base, "marquee-jobs", job, key)
