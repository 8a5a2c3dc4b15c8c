"""Session settings the jobs rely on, and lineage cutting through the shared checkpoint folder."""

from __future__ import annotations

import atexit
import contextlib
import uuid
import weakref

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

_cuts: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()
_left: dict[str, SparkSession] = {}


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    `spark.checkpoint.dir`, else the context's own checkpoint folder, else a folder in the
    warehouse, which every executor can reach as well.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    return path or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"


def prepare(spark: SparkSession) -> SparkSession:
    """Pin UTC, keep generated code compilable and make reliable checkpoints go to the configured shared folder.

    The JVM never compiles methods of over 8,000 bytes of code, and the many rules of a table generate longer
    ones. Below that limit Spark splits them up instead of leaving them interpreted.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.codegen.hugeMethodLimit", "8000")
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir(spark))
    return spark


def cut(df: DataFrame, compression: str = "zstd") -> DataFrame:
    """Materialise a frame reused by several jobs and cut its lineage.

    The frame is written once as Parquet into a new folder of the shared
    checkpoint folder and read back: one job, columnar and compressed, with
    column pruning and filter pushdown for every later reader, and it
    survives the loss of any executor. `discard` removes the folder; what is
    left goes when Python exits.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/fieldspark-cuts/{uuid.uuid4().hex}"
    df.write.option("compression", compression).parquet(path)
    _left[path] = spark
    read = spark.read.schema(df.schema).parquet(path)
    _cuts[read] = path
    return read


def discard(*frames: DataFrame) -> None:
    """Remove the folders that `cut` wrote for these frames; nothing may read them afterwards."""
    for frame in frames:
        _remove(_cuts.pop(frame))


def _remove(path: str) -> None:
    spark = _left.pop(path)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


@atexit.register
def _remove_left() -> None:
    for path in list(_left):
        with contextlib.suppress(Exception):  # the JVM may have ended already
            _remove(path)
