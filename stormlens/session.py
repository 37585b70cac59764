"""Session-level helpers: where intermediate tables are written, and their removal."""

import atexit
import tempfile
import uuid

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

_written: list = []


def checkpoint_dir(spark: SparkSession) -> str:
    """The folder all executors share, as the cluster names it in ``spark.checkpoint.dir``.

    On a single machine without that setting a temporary folder serves; on a cluster a
    machine-local folder would lose rows, so a missing setting is an error there.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder:
            if context.master != "local" and not context.master.startswith("local["):
                raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
            folder = tempfile.mkdtemp(prefix="stormlens-checkpoints-")
            _remove_at_exit(spark, folder)
        context.setCheckpointDir(folder)
    return context.getCheckpointDir()


def materialise(df: DataFrame) -> DataFrame:
    """Compute a small, reused intermediate table once and cut its lineage.

    The rows lie in the shared checkpoint folder, so they survive the loss of executors and
    no cached copy outlives a change of the input files.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A new folder below the shared checkpoint folder; it is removed when the process ends."""
    folder = f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    _remove_at_exit(spark, folder)
    return folder


def _remove_at_exit(spark: SparkSession, folder: str) -> None:
    """Note a folder that this process made."""
    if not _written:
        atexit.register(_remove_written)
    _written.append((spark.sparkContext._jvm, folder))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as compressed Parquet into a scratch folder and read back.

    Preferred over ``materialise`` for tables that grow with the input: columns compress and
    later reads take only what they need.
    """
    folder = scratch_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _remove_written() -> None:
    for jvm, folder in _written:
        try:
            path = jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(jvm.org.apache.hadoop.conf.Configuration()).delete(path, True)
        except (Py4JError, OSError):  # the JVM has already gone
            return
