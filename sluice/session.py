"""Where jobs keep their outputs.

Jobs write under the shared folder the cluster names in the session's checkpoint directory
(``spark.checkpoint.dir``). When a local session has none, one is created for it, as in tests;
a cluster session without a shared folder is an error, never a machine-local fallback.
"""

from __future__ import annotations

import hashlib
import re
import tempfile

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint directory; set to a fresh folder only for a local session without one."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="sluice-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def work_path(spark: SparkSession, source: str, *parts: str) -> str:
    """A stable output path of a job: ``<shared>/sluice/<source tag>/<parts...>``.

    ``source`` is the input folder; its tag keeps outputs of different inputs apart, while a rerun
    over the same input finds (and replaces) its earlier outputs.
    """
    root = shared_dir(spark)
    # the checkpoint directory is a per-application subfolder; outputs live beside it so reruns find them
    base = re.sub(r"/[0-9a-f-]{36}$", "", root)
    tag = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    safe = [re.sub(r"[^A-Za-z0-9_.=-]", "_", str(p)) for p in parts]
    return "/".join([base, "sluice", tag, *safe])
