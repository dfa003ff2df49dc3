"""Session settings and the shared scratch folder.

Jobs that write intermediate results (reports read back, iterative graph
algorithms cutting their lineage) put them under the cluster's checkpoint
folder, ``spark.checkpoint.dir``, which must be on storage every executor
and the driver share. The folder is read from the session, never chosen by
the library.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

# Settings every job here relies on: adaptive execution (runtime join
# choice, partition coalescing and skew splitting) and UTC session time.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str | None = None, app_name: str = "amity", **conf: str) -> SparkSession:
    """Create or get a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_folder(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    Raises when none is set: a machine-local default would lose data when an
    executor is lost.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder shared by the cluster"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A fresh, not yet existing path under the checkpoint folder."""
    return f"{checkpoint_folder(spark).rstrip('/')}/amity-{prefix}-{uuid.uuid4().hex}"


def _delete(spark: SparkSession, path: str) -> None:
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(where, True)


# The intermediate tables written since the innermost temporary_tables began.
_written: ContextVar[list[tuple[SparkSession, str]] | None] = ContextVar("written", default=None)


@contextmanager
def temporary_tables() -> Iterator[None]:
    """Delete, on leaving, the intermediate tables that jobs wrote inside.

    Results are lazy and may read such tables, so store them before leaving.
    Without it the tables stay in the checkpoint folder.
    """
    outer = _written.set([])
    try:
        yield
    finally:
        for spark, path in _written.get():
            _delete(spark, path)
        _written.reset(outer)


def materialize(df, prefix: str, metric=None):
    """Write ``df`` as a Parquet table under the checkpoint folder and read
    it back.

    Used between rounds of iterative jobs: like a checkpoint it cuts the
    lineage and survives lost executors, and in addition the optimizer's
    size estimate restarts from the real file size instead of compounding
    over the rounds' joins. With ``metric`` (an aggregate column) the value
    is gathered while writing, without a second job, and returned as well.
    """
    from pyspark.sql import Observation

    path = new_scratch_path(df.sparkSession, prefix)
    if (written := _written.get()) is not None:
        written.append((df.sparkSession, path))
    if metric is None:
        df.write.parquet(path)
        return df.sparkSession.read.parquet(path)
    seen = Observation(prefix)
    df.observe(seen, metric.alias("m")).write.parquet(path)
    return df.sparkSession.read.parquet(path), seen.get["m"]


# Rows of one bucket, on average.
BUCKET_ROWS = 1_000_000


def materialize_buckets(df, prefix: str, key: str, frequent: list[int]):
    """Like ``materialize``, in buckets of ``key``: joins on it read the table
    as it lies and shuffle only their other side.

    Many tasks write the rows of the ``frequent`` keys, a bounded list.
    """
    from pyspark.sql import functions as F

    spark = df.sparkSession
    stored = materialize(df, prefix)
    buckets = max(spark.sparkContext.defaultParallelism, -(-stored.count() // BUCKET_ROWS))
    other = next(c for c in df.columns if c != key)
    path = new_scratch_path(spark, f"{prefix}-buckets")
    if (written := _written.get()) is not None:
        written.append((spark, path))
    name = f"amity_{uuid.uuid4().hex}"
    spread = F.when(F.col(key).isin(frequent), F.col(other)).otherwise(F.col(key)) if frequent else F.col(key)
    stored.repartition(buckets, spread).write.bucketBy(buckets, key).sortBy(key).option("path", path).saveAsTable(name)
    table = spark.table(name)
    # The frame knows its files and buckets; only the name is given up.
    spark.sql(f"DROP TABLE {name}")
    return table


class StoredRounds:
    """Holds the current table of an iterative job in the scratch folder.

    ``store`` writes the next round's table and then deletes the one it
    replaces, so a long loop keeps two tables on shared storage, not one per
    round. Only folders written by the same object are ever deleted.
    """

    def __init__(self, spark: SparkSession, prefix: str):
        self.spark = spark
        self.prefix = prefix
        self._path: str | None = None
        # Tables belong to where this object was made, not to where it stores.
        self._written = _written.get()

    def store(self, df, metric=None):
        """Write ``df``, drop the previous table, and return the stored one
        (with the value of the aggregate ``metric`` when given)."""
        from pyspark.sql import Observation

        path = new_scratch_path(self.spark, self.prefix)
        if self._written is not None:
            self._written.append((self.spark, path))
        seen = None
        if metric is not None:
            seen = Observation(self.prefix)
            df = df.observe(seen, metric.alias("m"))
        df.write.parquet(path)
        self.drop()
        self._path = path
        stored = self.spark.read.schema(df.schema).parquet(path)
        return stored if seen is None else (stored, seen.get["m"])

    def drop(self) -> None:
        """Delete the table held now; frames reading it become invalid."""
        if self._path is not None:
            _delete(self.spark, self._path)
            self._path = None
