"""Running streaming queries, per-batch idempotent outputs and versioned state.

Jobs that must give the same result for any cut into micro-batches and after
any restart use ``foreachBatch`` with two rules:

* every output of batch ``b`` goes to ``<out>/batch=b``; Spark's commit
  protocol makes its files appear only when the write commits (with a
  ``_SUCCESS`` marker), and a replay of ``b`` after a restart finds the
  committed folder and writes nothing, so each batch is written once and no
  earlier output is ever deleted;
* per-key state (counts, last values, table contents) is a Parquet table
  versioned by batch id in the checkpoint folder. Batch ``b`` reads the
  newest version before ``b`` and writes version ``b`` the same way; a batch
  without input writes nothing. Recomputing a batch gives the same rows, so
  keeping the first committed version is exact.

Inside a batch the work is an ordinary batch plan (bucketed ordered scans,
grouped aggregates), so a hot key in a large micro-batch is still spread
over many tasks.
"""

from __future__ import annotations

import contextlib
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def batch_dirs(root: str, batch_id: int) -> Iterator[str]:
    """Folders for the attempts to write one micro-batch: ``batch=7``, ``batch=07``, ..."""
    name = str(batch_id)
    while True:
        yield f"{root}/batch={name}"
        name = f"0{name}"


def committed_dir(spark: SparkSession, root: str, batch_id: int) -> str | None:
    """The folder of micro-batch ``batch_id`` whose write has committed, if any."""
    for path in batch_dirs(root, batch_id):
        if committed(spark, path):
            return path
        if not path_exists(spark, path):
            return None


def committed(spark: SparkSession, path: str) -> bool:
    """True when a write to ``path`` has committed (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, f"{path}/_SUCCESS")


def write_batch(df: DataFrame, root: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write the output of one micro-batch once; a replay finds it committed and skips.

    What a write that stopped half-way has left is neither read nor touched: the next
    attempt takes a folder of its own.
    """
    if committed_dir(df.sparkSession, root, batch_id):
        return
    df.write.format(fmt).save(next(p for p in batch_dirs(root, batch_id) if not path_exists(df.sparkSession, p)))


def read_batches(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """Union of all per-batch outputs below ``root`` (empty if none yet)."""
    paths = [p for b in batch_ids(spark, root) if (p := committed_dir(spark, root, b))]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", root).parquet(*paths)


class VersionedState:
    """Per-key state kept as a Parquet table per micro-batch id."""

    def __init__(self, root: str, schema: StructType):
        self.root = root
        self.schema = schema

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """State as of the newest version written before batch ``batch_id``
        (empty before the first). Batches without input write no version."""
        for b in reversed(batch_ids(spark, self.root)):
            if b < batch_id and (path := committed_dir(spark, self.root, b)):
                return spark.read.schema(self.schema).parquet(path)
        return spark.createDataFrame([], self.schema)

    def write(self, df: DataFrame, batch_id: int) -> None:
        write_batch(df.select(*self.schema.fieldNames()), self.root, batch_id)

    def latest(self, spark: SparkSession) -> DataFrame:
        """The newest committed version (empty when no batch has run)."""
        b = latest_committed(spark, self.root)
        if b is None:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(committed_dir(spark, self.root, b))


@contextlib.contextmanager
def rocksdb_state(spark: SparkSession) -> Iterator[None]:
    """Queries started within keep their state in RocksDB, as keyed functions and timers need."""
    setting = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def run_to_end(writer: DataStreamWriter, checkpoint: str, timeout_s: float | None = None) -> StreamingQuery:
    """Start ``writer`` over everything available now and wait for it to finish."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination(timeout_s)
    if q.exception() is not None:
        raise q.exception()
    return q


def batch_ids(spark: SparkSession, root: str) -> list[int]:
    """Ids of the per-batch folders below ``root``, ascending."""
    if not path_exists(spark, root):
        return []
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(root)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    ids = set()
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("batch="):
            ids.add(int(name.split("=", 1)[1]))
    return sorted(ids)


def skip_empty(fn):
    """Wrap a ``foreachBatch`` function so that batches without rows do nothing
    (no output folder, no state version)."""

    def run(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        fn(batch, batch_id)

    return run


def latest_committed(spark: SparkSession, root: str) -> int | None:
    """Id of the newest committed per-batch folder below ``root``, if any."""
    return next((b for b in reversed(batch_ids(spark, root)) if committed_dir(spark, root, b)), None)
