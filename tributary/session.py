"""Session settings and the shared work folder of a job."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on.  A JSON object that repeats a key keeps the
# last value, as JSON object readers commonly do, instead of failing to parse.
SESSION_SETTINGS = {
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply the runtime SQL settings the jobs need."""
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job state.

    On a cluster this is ``spark.checkpoint.dir``, which every executor can
    reach; it also becomes the folder of ``DataFrame.checkpoint()``.  Only
    when the session names none (a local session, as in tests) a fresh local
    folder is made and set as the checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    try:
        context = spark.sparkContext
    except Exception:
        # A remote (Spark Connect) session: the server names the folder.
        if not root:
            raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")
        return root.rstrip("/")
    if root:
        if not context.getCheckpointDir():
            context.setCheckpointDir(root)
    else:
        root = context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="tributary-")
        context.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/tributary/{job}/{uuid.uuid4().hex}"
