"""Where jobs keep files they write themselves.

On a cluster this must be shared storage that every executor and a restarted
driver can reach.  The session's ``spark.checkpoint.dir`` names such a folder.
Only a session on one machine may leave it unset; its warehouse folder is used
then.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job-owned files."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` usable, setting a folder only if none is set."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    folder = _join(shared_root(spark), "taxilens", "checkpoints")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


# Part of every job folder's key.  Bump it whenever a job's output layout or
# streaming state schema changes, so folders written by an older layout are
# never resumed by code that cannot read them.
LAYOUT_VERSION = "5"


def job_dir(spark: SparkSession, job: str, *keys: str) -> str:
    """A stable folder for one job over one set of inputs.

    The same job over the same inputs always gets the same folder, so a rerun
    finds what an earlier run published and can prove it changes nothing.
    """
    digest = hashlib.sha1("\x00".join((LAYOUT_VERSION, *keys)).encode()).hexdigest()[:12]
    return _join(shared_root(spark), "taxilens", job, digest)


def _join(root: str, *parts: str) -> str:
    if "://" in root:
        return "/".join([root.rstrip("/"), *parts])
    return os.path.join(root, *parts)
