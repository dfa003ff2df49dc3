"""Structured Streaming jobs that keep stored tables current as files arrive.

Sources are folders (or globs) of Parquet files of lines or feed rows; each
job runs with a checkpoint location, so a stopped job resumes where it left
off without losing or repeating a file.

Two kinds of stored table are used:

* append-only tables written by Spark's file sink, which records committed
  batches in its own log (exactly once);
* ``BatchTable``: one folder per micro-batch and a snapshot of all rows now
  and then. A replayed batch overwrites its own folder with the same rows,
  and readers combine a key's rows with a combinable aggregate, so no batch
  rewrites the whole table.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.errors import AnalysisException

from amity.sources.adjacency import adjacency_edges, adjacency_rejects
from amity.sources.feed import edge_set, usable_rows
from amity.sources.profiles import parse_profiles, profile_rejects
from amity.sources.tables import ADJACENCY_LINES, FRIEND_EDGES, PROFILE_LINES


def table_files(folder: str, name: str) -> str:
    """Glob of the Parquet files of table ``name`` arriving in ``folder``."""
    return f"{folder.rstrip('/')}/{name}*.parquet"


def stored(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The table at ``path``, or nothing if it was never written. Any other
    trouble with it is an error."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


@dataclass
class BatchTable:
    """A table kept as one folder of rows per micro-batch, and snapshots.

    Readers combine the rows of all batches to one row per key. After every
    ``snapshot_every`` batches the combined rows are stored as a snapshot,
    and readers start from the latest one, so they never read more than that
    many batches besides it. Older folders are not read any more and may be
    removed by whoever owns the storage.
    """

    path: str
    keys: list[str]
    snapshot_every: int = 20

    def _schema(self, folder_column: str) -> str | None:
        """The columns to read, where files alone may not tell them."""
        return None

    def combined(self, rows: DataFrame) -> DataFrame:
        raise NotImplementedError

    def _write(self, rows: DataFrame, path: str) -> None:
        rows.write.mode("overwrite").parquet(path)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Store a batch; a replayed one replaces its own folder."""
        self._write(batch, f"{self.path}/batches/batch_id={batch_id}")
        if (batch_id + 1) % self.snapshot_every == 0:
            rows = self.rows(batch.sparkSession, batch_id)
            self._write(self.combined(rows), f"{self.path}/snapshots/through={batch_id}")

    def rows(self, spark: SparkSession, before_snapshot: int | None = None) -> DataFrame:
        """The latest snapshot (of those before batch ``before_snapshot``)
        and the rows of all batches after it, not combined."""
        batches = stored(spark, f"{self.path}/batches", self._schema("batch_id"))
        snapshots = stored(spark, f"{self.path}/snapshots", self._schema("through"))
        if snapshots is not None and before_snapshot is not None:
            snapshots = snapshots.where(F.col("through") < before_snapshot)
        # Reads folder names only.
        through = None if snapshots is None else snapshots.select("through").distinct().agg(F.max("through")).first()[0]
        if through is None:
            return batches
        latest = snapshots.where(F.col("through") == through).withColumnRenamed("through", "batch_id")
        return latest.unionByName(batches.where(F.col("batch_id") > through))

    def read(self, spark: SparkSession) -> DataFrame:
        return self.combined(self.rows(spark))


@dataclass
class KeyedTable(BatchTable):
    """An upsert table: of each key's rows the latest counts.

    ``order`` names the columns that decide which row that is (the greatest
    wins); later batches win ties.
    """

    order: list[str] | None = None

    def combined(self, rows: DataFrame) -> DataFrame:
        payload = [c for c in rows.columns if c not in self.keys and c != "batch_id"]
        rank = [*(self.order or []), "batch_id"]
        value = F.struct(*[F.col(c) for c in rank], *[F.col(c).alias(f"_v_{c}") for c in payload])
        latest = rows.groupBy(*self.keys).agg(F.max(value).alias("_v"))
        return latest.select(*self.keys, *[F.col(f"_v._v_{c}").alias(c) for c in payload])


@dataclass
class CounterTable(BatchTable):
    """A table of counters: each key's rows are added up."""

    def combined(self, rows: DataFrame) -> DataFrame:
        counters = [c for c in rows.columns if c not in self.keys and c != "batch_id"]
        return rows.groupBy(*self.keys).agg(*[F.sum(c).cast("long").alias(c) for c in counters])


@dataclass
class EdgeStore:
    """All edges of a stream, looked up by one of their users.

    ``by`` (``src`` or ``dst``) is the user that edges are stored by. They lie
    in buckets of users, so that a batch reads the buckets of its own users
    only. Like a ``BatchTable`` it has a folder per batch and snapshots that
    join them.
    """

    path: str
    by: str
    buckets: int = 64
    snapshot_every: int = 20

    def _table(self) -> BatchTable:
        return _EdgeBuckets(f"{self.path}/by_{self.by}", [self.by], self.snapshot_every)

    def _bucket(self, user: Column) -> Column:
        return F.pmod(F.xxhash64(user), F.lit(self.buckets)).cast("int")

    def write_batch(self, edges: DataFrame, batch_id: int) -> None:
        """Store ``src, dst`` of a batch; a replayed one replaces itself."""
        self._table().write_batch(edges.select("src", "dst", self._bucket(F.col(self.by)).alias("bucket")), batch_id)

    def of(self, users: DataFrame, batch_id: int) -> DataFrame:
        """``src, dst, batch_id`` of the edges up to ``batch_id`` in the
        buckets of ``users`` (one column). Edges in a snapshot carry its last
        batch."""
        # At most one number per bucket.
        touched = [r[0] for r in users.select(self._bucket(F.col(users.columns[0]))).distinct().collect()]
        rows = self._table().rows(users.sparkSession, batch_id)
        return rows.where(F.col("bucket").isin(touched) & (F.col("batch_id") <= batch_id)).select("src", "dst", "batch_id")


@dataclass
class _EdgeBuckets(BatchTable):
    """Distinct edges with a folder per ``bucket``."""

    def _schema(self, folder_column: str) -> str:
        # A batch without edges leaves no file to read the columns from.
        return f"src long, dst long, bucket int, {folder_column} int"

    def combined(self, rows: DataFrame) -> DataFrame:
        return rows.drop("batch_id")

    def _write(self, rows: DataFrame, path: str) -> None:
        # One file per bucket, or several where a hub makes it large.
        rows.hint("rebalance", "bucket").write.mode("overwrite").partitionBy("bucket").parquet(path)


def _start(stream, checkpoint: str, once: bool) -> StreamingQuery:
    writer = stream.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingest_adjacency(
    spark: SparkSession, source: str, edge_path: str, quarantine_path: str, checkpoint: str,
    once: bool = True, files_per_batch: int | None = None,
) -> list[StreamingQuery]:
    """Stream adjacency line files into a duplicate-free edge table and a
    quarantine of rejected lines.

    Edges are deduplicated by streaming state keyed by ``(src, dst)``, so an
    edge listed again on a later line or file is never appended twice.
    """
    reader = spark.readStream.schema(ADJACENCY_LINES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    lines = reader.parquet(source)
    edges = adjacency_edges(lines)
    q_edges = _start(
        edges.writeStream.format("parquet").option("path", edge_path), f"{checkpoint}/edges", once
    )
    q_rejects = _start(
        adjacency_rejects(lines).writeStream.format("parquet").option("path", quarantine_path),
        f"{checkpoint}/rejects", once,
    )
    return [q_edges, q_rejects]


def dedupe_feed(
    spark: SparkSession, source: str, table: KeyedTable, checkpoint: str,
    once: bool = True, files_per_batch: int | None = None,
) -> StreamingQuery:
    """Stream feed files into an edge table keyed by ``(src, dst)`` holding
    each edge's earliest ``recorded_at`` and ``loaded_at``.

    A streaming aggregation in update mode emits only the edges a batch
    changed (new, or an earlier time from a late row); each batch is upserted.
    """
    reader = spark.readStream.schema(FRIEND_EDGES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    agg = edge_set(reader.parquet(source))
    stream = agg.writeStream.outputMode("update").foreachBatch(table.write_batch)
    return _start(stream, checkpoint, once)


def edge_table(path: str) -> KeyedTable:
    return KeyedTable(path, ["src", "dst"])


def upsert_profiles(
    spark: SparkSession, source: str, table: KeyedTable, quarantine: str, checkpoint: str,
    once: bool = True, files_per_batch: int | None = None,
) -> StreamingQuery:
    """Merge arriving profile line files into a profile table keyed by
    ``user_id``; the last valid line by ``loaded_at``, ``file_name``,
    ``line_no`` wins across all batches. Rejected lines go to ``quarantine``.
    """
    reader = spark.readStream.schema(PROFILE_LINES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    lines = reader.parquet(source)

    def merge(batch: DataFrame, batch_id: int) -> None:
        profile_rejects(batch).write.mode("overwrite").parquet(f"{quarantine}/batch_id={batch_id}")
        parsed = parse_profiles(batch)
        latest = parsed.groupBy("user_id").agg(
            F.max(F.struct("loaded_at", "file_name", "line_no", "name", "street", "city", "state", "dob")).alias("p")
        ).select(
            "user_id",
            F.col("p.loaded_at").alias("updated_at"),
            F.col("p.file_name").alias("file_name"),
            F.col("p.line_no").alias("line_no"),
            "p.name", "p.street", "p.city", "p.state", "p.dob",
        )
        table.write_batch(latest, batch_id)

    return _start(lines.writeStream.foreachBatch(merge), checkpoint, once)


def profile_table(path: str) -> KeyedTable:
    return KeyedTable(path, ["user_id"], order=["updated_at", "file_name", "line_no"])


def read_profile_table(spark: SparkSession, table: KeyedTable) -> DataFrame:
    return table.read(spark).select("user_id", "name", "street", "city", "state", "dob", "updated_at")


def _stored_batch(batch: DataFrame, edges_path: str, batch_id: int) -> DataFrame:
    """``src, dst`` of a batch, stored and read back."""
    path = f"{edges_path}/arrived/batch_id={batch_id}"
    batch.select("src", "dst").write.mode("overwrite").parquet(path)
    return batch.sparkSession.read.parquet(path)


def track_degrees(
    spark: SparkSession, source: str, edges_path: str, deltas_path: str, checkpoint: str,
    once: bool = True, files_per_batch: int | None = None,
) -> StreamingQuery:
    """Keep listed-friend, lister and two-way counts current as feed files
    arrive.

    Streaming state drops repeated edges, so each batch sees only edges that
    are new. The batch adds them to an ``EdgeStore`` and writes degree
    deltas: +1 out for the source, +1 in for the target, and +1 two-way for
    both users when the reverse edge is already stored or arrives in the
    same batch (counted once). The degree table is the sum of the deltas.
    """
    reader = spark.readStream.schema(FRIEND_EDGES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    new_edges = usable_rows(reader.parquet(source)).select("src", "dst").dropDuplicates(["src", "dst"])

    def apply(batch: DataFrame, batch_id: int) -> None:
        # Stored first, so that its source is read and deduplicated once.
        batch = _stored_batch(batch, edges_path, batch_id)
        edges = EdgeStore(edges_path, "src")
        edges.write_batch(batch, batch_id)
        earlier = edges.of(batch.select("dst"), batch_id).where(F.col("batch_id") < batch_id)
        completes_old = batch.alias("b").join(
            earlier.alias("r"), (F.col("b.src") == F.col("r.dst")) & (F.col("b.dst") == F.col("r.src")), "left_semi"
        )
        completes_new = batch.alias("b").join(
            batch.alias("r"),
            (F.col("b.src") == F.col("r.dst")) & (F.col("b.dst") == F.col("r.src")) & (F.col("b.src") < F.col("b.dst")),
            "left_semi",
        )
        pairs = completes_old.unionByName(completes_new)
        ones = F.lit(1).cast("long")
        zero = F.lit(0).cast("long")
        deltas = (
            batch.select(F.col("src").alias("user_id"), ones.alias("out_degree"), zero.alias("in_degree"), zero.alias("friend_count"))
            .unionByName(batch.select(F.col("dst").alias("user_id"), zero.alias("out_degree"), ones.alias("in_degree"), zero.alias("friend_count")))
            .unionByName(pairs.select(F.explode(F.array("src", "dst")).alias("user_id"), zero.alias("out_degree"), zero.alias("in_degree"), ones.alias("friend_count")))
            .groupBy("user_id").agg(*[F.sum(c).alias(c) for c in ("out_degree", "in_degree", "friend_count")])
        )
        CounterTable(deltas_path, ["user_id"]).write_batch(deltas, batch_id)

    return _start(new_edges.writeStream.foreachBatch(apply), checkpoint, once)


def read_degrees(spark: SparkSession, deltas_path: str) -> DataFrame:
    """The degree table: the sum of all batches' deltas per user."""
    return CounterTable(deltas_path, ["user_id"]).read(spark)


def track_common_counts(
    spark: SparkSession, source: str, edges_path: str, deltas_path: str, checkpoint: str,
    once: bool = True, files_per_batch: int | None = None,
) -> StreamingQuery:
    """Keep the shared-friend count of every two-way pair current as feed
    files arrive.

    Streaming state drops repeated edges, so a batch holds only new edges.
    For a pair that was already two-way, each new shared friend ``w`` adds
    one: a new edge ``s -> w`` credits every partner of ``s`` that lists
    ``w`` (once, when both edges to ``w`` are new). These are found from the
    shorter side, the partners of ``s`` or the users who list ``w``, so a hub
    on one side costs nothing. A pair that becomes two-way in the batch gets
    its whole count, expanded from the user with the shorter list.
    """
    reader = spark.readStream.schema(FRIEND_EDGES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    new_edges = usable_rows(reader.parquet(source)).select("src", "dst").dropDuplicates(["src", "dst"])
    named = lambda df, a, b: df.select(F.col("src").alias(a), F.col("dst").alias(b))
    size = lambda df, key, name: df.groupBy(key).agg(F.count(F.lit(1)).alias(name))

    def apply(batch: DataFrame, batch_id: int) -> None:
        # Stored first, so that its source is read and deduplicated once.
        b = _stored_batch(batch, edges_path, batch_id)
        users = b.select(F.explode(F.array("src", "dst")).alias("user")).distinct()
        by_src, by_dst = EdgeStore(edges_path, "src"), EdgeStore(edges_path, "dst")
        for edges in (by_src, by_dst):
            edges.write_batch(b, batch_id)
        # Every look-up below starts from a user of the batch.
        lists, listed = by_src.of(users, batch_id), by_dst.of(users, batch_id)
        is_old = F.col("batch_id") < batch_id

        # Earlier partners of the users with new edges, and who lists the
        # users these edges lead to.
        new = named(b, "s", "w")
        partners = (
            named(lists.where(is_old), "s", "x")
            .join(new.select("s").distinct(), "s", "left_semi")
            .join(named(listed.where(is_old), "x", "s"), ["s", "x"], "left_semi")
        )
        listers = named(listed, "x", "w").join(new.select("w").distinct(), "w", "left_semi")
        sized = new.join(size(partners, "s", "n_partners"), "s").join(size(listers, "w", "n_listers"), "w")
        from_s = F.col("n_partners") <= F.col("n_listers")
        shared = (
            sized.where(from_s).select("s", "w").join(partners, "s").join(listers, ["x", "w"], "left_semi")
            .unionByName(sized.where(~from_s).select("s", "w").join(listers, "w").join(partners, ["s", "x"], "left_semi"))
        )
        both_new = shared.join(named(b, "x", "w").withColumn("x_new", F.lit(True)), ["x", "w"], "left")
        credited = both_new.where(F.col("x_new").isNull() | (F.col("s") < F.col("x"))).select(
            F.least("s", "x").alias("user_a"), F.greatest("s", "x").alias("user_b"), F.lit(1).cast("long").alias("n")
        )

        # Pairs that became two-way in this batch: their whole count.
        fresh = (
            b.join(named(listed, "dst", "src"), ["src", "dst"], "left_semi")
            .select(F.least("src", "dst").alias("user_a"), F.greatest("src", "dst").alias("user_b"))
            .distinct()
        )
        ends = fresh.select(F.explode(F.array("user_a", "user_b")).alias("src")).distinct()
        outs = size(lists.join(ends, "src", "left_semi"), "src", "d")
        o = (
            fresh.join(outs.select(F.col("src").alias("user_a"), F.col("d").alias("da")), "user_a")
            .join(outs.select(F.col("src").alias("user_b"), F.col("d").alias("db")), "user_b")
        )
        a_low = F.col("da") <= F.col("db")
        oriented = o.select(
            "user_a", "user_b",
            F.when(a_low, F.col("user_a")).otherwise(F.col("user_b")).alias("x"),
            F.when(a_low, F.col("user_b")).otherwise(F.col("user_a")).alias("y"),
        )
        members = oriented.join(named(lists, "x", "w"), "x").join(named(lists, "y", "w"), ["y", "w"], "left_semi")
        whole = fresh.select("user_a", "user_b", F.lit(0).cast("long").alias("n")).unionByName(
            members.select("user_a", "user_b", F.lit(1).cast("long").alias("n"))
        )
        deltas = credited.unionByName(whole).groupBy("user_a", "user_b").agg(F.sum("n").alias("n_common"))
        CounterTable(deltas_path, ["user_a", "user_b"]).write_batch(deltas, batch_id)

    return _start(new_edges.writeStream.foreachBatch(apply), checkpoint, once)


def read_common_counts(spark: SparkSession, deltas_path: str) -> DataFrame:
    """The count table: the sum of all batches' deltas per pair."""
    return CounterTable(deltas_path, ["user_a", "user_b"]).read(spark)


def _daily_rows(feed: DataFrame) -> DataFrame:
    day = F.floor(F.unix_micros("recorded_at") / F.lit(86_400_000_000)).cast("int")
    closes = (day.cast("long") + 3) * F.lit(86_400_000_000)
    return usable_rows(feed).select(
        F.least("src", "dst").alias("lo"), F.greatest("src", "dst").alias("hi"),
        "recorded_at", "loaded_at", F.date_from_unix_date(day).alias("day"),
        (F.unix_micros("loaded_at") < closes).alias("counted"),
    )


def read_daily_state(
    spark: SparkSession, state_path: str, through: int | None = None, days: list[date] | None = None
) -> DataFrame:
    """``day, new_pairs, late_rows`` from the stored state: all of it, or
    that of the batches up to ``through`` for some ``days``."""
    def part(name: str) -> DataFrame:
        df = spark.read.parquet(f"{state_path}/{name}")
        return df if through is None else df.where(F.col("batch_id") <= through)

    firsts, seen = part("firsts"), part("days")
    if days is not None:
        # Later times can't be a pair's first on one of these days.
        last = (max(days) - date(1970, 1, 1)).days + 1
        firsts = firsts.where(F.col("first") < F.timestamp_micros(F.lit(last * 86_400_000_000)))
        seen = seen.where(F.col("day").isin(days))
    firsts = firsts.groupBy("lo", "hi").agg(F.min("first").alias("first"))
    new = firsts.groupBy(
        F.date_from_unix_date(F.floor(F.unix_micros("first") / F.lit(86_400_000_000)).cast("int")).alias("day")
    ).agg(F.count(F.lit(1)).alias("new_pairs"))
    late = seen.groupBy("day").agg(F.sum("late_rows").cast("long").alias("late_rows"))
    return late.join(new, "day", "left").select(
        "day", F.coalesce("new_pairs", F.lit(0)).alias("new_pairs"), "late_rows"
    )


def track_daily_friendships(
    spark: SparkSession, source: str, state_path: str, emitted_path: str, checkpoint: str,
    once: bool = True, files_per_batch: int | None = None,
) -> StreamingQuery:
    """Count new friendships per UTC day from the feed stream.

    Each batch stores, one folder per batch, the earliest counted time of
    every pair it saw, its late rows per day and its latest ``loaded_at``
    (the clock). Then every day whose window (day start plus three days) the
    clock has passed, and that was not emitted before, is appended once to
    ``emitted_path`` with the counts known at that moment. Late rows keep
    arriving after a day is emitted; ``read_daily_state`` gives the counts
    over everything stored.
    """
    reader = spark.readStream.schema(FRIEND_EDGES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    feed = reader.parquet(source)

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = _daily_rows(batch)
        rows.where("counted").groupBy("lo", "hi").agg(F.min("recorded_at").alias("first")) \
            .write.mode("overwrite").parquet(f"{state_path}/firsts/batch_id={batch_id}")
        rows.groupBy("day").agg(F.count_if(~F.col("counted")).alias("late_rows")) \
            .write.mode("overwrite").parquet(f"{state_path}/days/batch_id={batch_id}")
        batch.agg(F.max("loaded_at").alias("clock")) \
            .write.mode("overwrite").parquet(f"{state_path}/clock/batch_id={batch_id}")
        clock = spark.read.parquet(f"{state_path}/clock").where(F.col("batch_id") <= batch_id) \
            .agg(F.max("clock")).first()[0]
        if clock is None:
            return
        closed = (
            spark.read.parquet(f"{state_path}/days")
            .where(F.col("batch_id") <= batch_id)
            .where((F.unix_date("day").cast("long") + 3) * F.lit(86_400_000_000) <= F.unix_micros(F.lit(clock)))
            .select("day")
            .distinct()
        )
        if (done := stored(spark, emitted_path)) is not None:
            closed = closed.join(done.where(F.col("batch_id") < batch_id).select("day"), "day", "left_anti")
        # Most batches close no day, and then nothing else is read.
        if days := [r.day for r in closed.collect()]:
            state = read_daily_state(spark, state_path, batch_id, days)
            state.write.mode("overwrite").parquet(f"{emitted_path}/batch_id={batch_id}")

    return _start(feed.writeStream.foreachBatch(apply), checkpoint, once)
