"""Where jobs keep state, checkpoints and intermediate tables.

Jobs write only below the folder the cluster names in ``spark.checkpoint.dir``
(a file system every executor shares), never to a machine-local temporary
folder. Each run takes a fresh sub-folder of its own.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def work_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session."""
    d = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder that all executors share "
            "(SparkContext.setCheckpointDir) before running jobs that keep state"
        )
    return d.rstrip("/")


def fresh_dir(spark: SparkSession, prefix: str) -> str:
    """A new, unused folder path below the work folder."""
    return f"{work_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def _package_zip() -> bytes:
    """This package as a zip archive, built in memory."""
    import io
    import os
    import zipfile

    import rxledger

    package_dir = os.path.dirname(os.path.abspath(rxledger.__file__))
    root = os.path.dirname(package_dir)
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for folder, _dirs, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    archive.write(path, os.path.relpath(path, root))
    return buffer.getvalue()


def ensure_package_on_executors(spark: SparkSession) -> None:
    """Make this package importable by the executors' Python workers.

    Steps that run Python in the executors (Pandas functions) need the
    package there. It is zipped once per SparkContext and registered with
    ``SparkContext.addPyFile``, which ships it to every executor as
    ``--py-files`` does (harmless where the package is installed already).
    The archive is written to the shared checkpoint folder; only when the
    session names none is it kept in a temporary folder on the driver, from
    where Spark serves it.
    """
    import tempfile

    sc = spark.sparkContext
    if getattr(sc, "_rxledger_package_shipped", False):
        return
    data = _package_zip()
    shared = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if shared:
        from pyarrow import fs as pafs

        target = f"{shared.rstrip('/')}/package-{uuid.uuid4().hex}/rxledger.zip"
        fs, path = pafs.FileSystem.from_uri(target)
        fs.create_dir(path.rsplit("/", 1)[0], recursive=True)
        with fs.open_output_stream(path) as out:
            out.write(data)
    else:
        target = f"{tempfile.mkdtemp(prefix='rxledger-package-')}/rxledger.zip"
        with open(target, "wb") as out:
            out.write(data)
    sc.addPyFile(target)
    sc._rxledger_package_shipped = True


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint in the
    session's checkpoint folder. The rows are cached while the checkpoint is
    written, so the plan runs once rather than twice; the returned DataFrame
    reads the checkpoint files and survives the loss of executors."""
    df.persist()
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()
