"""Session helpers: where jobs keep their intermediate and output folders.

Jobs that write tables (sinks, streaming checkpoints, lineage cuts) place them
under the folder the cluster names in ``spark.checkpoint.dir``.  On a cluster
that folder is shared storage, so an executor loss never loses a written
table.  Only a local-mode session without that setting gets a private
temporary folder, which is then registered as the checkpoint folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def _configured_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get(CHECKPOINT_CONF, None)
    if value:
        return value
    try:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        if jdir.isDefined():
            return jdir.get()
    except Exception:
        return None
    return None


def work_root(spark: SparkSession) -> str:
    """The shared folder for this session's written tables and checkpoints."""
    root = _configured_dir(spark)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; a cluster job needs a shared folder "
            "for its checkpoints and written tables"
        )
    root = tempfile.mkdtemp(prefix="eventlens-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the work root, unique per call."""
    path = f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        local = path[len("file:"):] if path.startswith("file:") else path
        os.makedirs(os.path.dirname(local) or ".", exist_ok=True)
    return path


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme for Python-side access to a local folder."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``eventlens`` importable in Python workers (once per session).

    Pandas UDFs, ``mapInPandas`` functions and Python data sources defined in
    this package are pickled by reference, so workers must import it.  The
    package is zipped into the work folder and added with ``addPyFile``.
    """
    key = spark.sparkContext.applicationId
    if key in _SHIPPED:
        return
    import shutil
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    root = work_root(spark)
    if "://" in root and not root.startswith("file:"):
        # addPyFile ships a driver-side file; a shared work folder is not one.
        target = tempfile.mkdtemp(prefix="eventlens-pyfiles-")
    else:
        target = local_path(fresh_dir(spark, "pyfiles"))
        os.makedirs(target, exist_ok=True)
    archive = shutil.make_archive(os.path.join(target, "eventlens"), "zip",
                                  root_dir=os.path.dirname(pkg_dir), base_dir="eventlens")
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(key)
