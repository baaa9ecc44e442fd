"""Where the library writes: the shared folder the cluster names in ``spark.checkpoint.dir``.

Tables written by jobs (reports, quarantines, merged catalogues, stream sinks and
their checkpoints) go below that folder so that every executor can reach them and
they survive the loss of any one machine.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder from the session's ``spark.checkpoint.dir``.

    Falls back to the folder of an already set checkpoint directory. In local mode
    with neither configured, a new temporary folder is used. On a cluster it raises
    instead: a machine-local temporary folder is not reachable from every executor.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get(CHECKPOINT_KEY, None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/").rsplit("/", 1)[0]
    if sc.master.startswith("local"):
        # One machine runs every task, so a private temporary folder is shared by all of them.
        import tempfile

        folder = tempfile.mkdtemp(prefix="reelstats-shared-")
        sc.setCheckpointDir(folder)
        return sc.getCheckpointDir().rstrip("/").rsplit("/", 1)[0]
    raise RuntimeError(
        f"{CHECKPOINT_KEY} is not set: point it at a folder every executor can reach"
    )


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` and iterative training use the shared folder."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir(spark))


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder below the shared folder for one job run."""
    return f"{shared_dir(spark)}/reelstats/{name}-{uuid.uuid4().hex}"


def free_shuffle_files(spark: SparkSession) -> None:
    """Lets Spark delete the shuffle files of finished work now.

    It deletes them once the JVM has collected the objects they belong to, which can take longer than several
    trainings, each of which shuffles many times its input.
    """
    spark.sparkContext._jvm.System.gc()


_SHIPPED: set[str] = set()
_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"


def ship_library(spark: SparkSession) -> None:
    """Make this package importable in Python workers, once per application, and bound their batches.

    Pandas functions run in Python worker processes, which import this package
    by name. When it is not installed on the workers (a plain checkout run with
    ``spark-submit``), a zip of the package is added with ``addPyFile``, as
    ``--py-files`` would.

    Spark sends the workers 10,000 rows at a time, however long their texts are. Unless
    the session sets another limit, a batch here ends at 4 MB.
    """
    if spark.conf.get(_BATCH_LIMIT, None) is None:
        spark.conf.set(_BATCH_LIMIT, 4 << 20)
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    import os
    import tempfile
    import zipfile

    package_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(package_dir)
    archive = os.path.join(tempfile.mkdtemp(prefix="reelstats-code-"), "reelstats.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    zf.write(path, os.path.relpath(path, root))
    sc.addPyFile(archive)
    _SHIPPED.add(app)
