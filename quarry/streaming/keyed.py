"""A keyed table maintained by a stream: per-batch deltas plus snapshots.

Every micro-batch writes the rows it changed into ``<path>/_batch=<id>``
(overwriting that folder, so a batch replayed after a restart rewrites the
same rows).  The current row of a key is the one from the latest batch that
wrote it; reads before batch ``b`` see the table as it was when ``b`` began,
which keeps a replayed batch's merge identical to its first run.

Every ``compact_every`` batches the current rows are also written as a
snapshot, ``<path>/_snapshots/upto=<id>`` (a hidden folder, so delta reads
never list it).  A read starts from the newest complete snapshot before the
batch it serves and adds only the later delta folders, pruned by their
``_batch`` partition value, so the work of a batch follows the table size
once and the recent deltas -- not the number of batches so far.

An ``append_only`` table never rewrites a key (each key is written by one
batch), so its reads skip the newest-version aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.relational import broadcast_if_small, latest_per_key

DEFAULT_COMPACT_EVERY = 16


class KeyedTable:
    def __init__(self, path: str, keys: Sequence[str], schema: T.StructType,
                 compact_every: int = DEFAULT_COMPACT_EVERY, append_only: bool = False):
        self.path = path.rstrip("/")
        self.append_only = append_only
        self.keys = list(keys)
        self.schema = schema
        self.compact_every = compact_every

    @property
    def snapshot_root(self) -> str:
        return f"{self.path}/_snapshots"

    def _deltas(self, spark: SparkSession) -> DataFrame | None:
        try:
            with_batch = T.StructType(list(self.schema.fields) + [T.StructField("_batch", T.LongType())])
            return spark.read.schema(with_batch).parquet(self.path)
        except Exception as exc:  # no batch folder written yet
            if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
                return None
            raise

    def snapshots(self, spark: SparkSession) -> list[int]:
        """Batch ids of the complete snapshots (those with a success marker)."""
        jvm = spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(self.snapshot_root)
        fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(root):
            return []
        ids = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith("upto="):
                if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                    ids.append(int(name[len("upto="):]))
        return sorted(ids)

    def _versions(self, spark: SparkSession, before: int | None, base_before: int | None) -> DataFrame | None:
        """Stored rows that may be current as of ``before``, each tagged with
        the batch that wrote it: the newest usable snapshot and later deltas."""
        limit = base_before if base_before is not None else before
        usable = [s for s in self.snapshots(spark) if limit is None or s < limit]
        base = usable[-1] if usable else None
        parts = []
        deltas = self._deltas(spark)
        if deltas is not None:
            if base is not None:
                deltas = deltas.where(F.col("_batch") > base)
            if before is not None:
                deltas = deltas.where(F.col("_batch") < before)
            parts.append(deltas)
        if base is not None:
            snap = spark.read.schema(self.schema).parquet(f"{self.snapshot_root}/upto={base}")
            parts.append(snap.withColumn("_batch", F.lit(base).cast("long")))
        if not parts:
            return None
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def read(self, spark: SparkSession, before: int | None = None, base_before: int | None = None) -> DataFrame:
        """Current rows, as of the start of batch ``before`` when given.
        ``base_before`` restricts the snapshots used to earlier ones."""
        versions = self._versions(spark, before, base_before)
        if versions is None:
            return spark.createDataFrame([], self.schema)
        if self.append_only:
            return versions.select(*self.schema.names)
        return latest_per_key(versions, self.keys, "_batch").select(*self.schema.names)

    def read_matching(self, spark: SparkSession, wanted: DataFrame, on: Sequence[str] | None = None,
                      before: int | None = None) -> DataFrame:
        """Current rows whose ``on`` columns (the keys by default) occur in
        ``wanted``, as of the start of batch ``before``.

        The stored versions are semi-joined with the wanted keys (broadcast
        when their count allows) before the newest-version aggregation, so
        only matching rows are shuffled.  That order is exact because ``on``
        is part of the key; an append-only table may match on any columns.
        """
        on = list(on or self.keys)
        if not self.append_only and not set(on) <= set(self.keys):
            raise ValueError(f"matching columns {on} must be part of the key {self.keys}")
        versions = self._versions(spark, before, None)
        if versions is None:
            return spark.createDataFrame([], self.schema)
        versions = versions.join(broadcast_if_small(wanted.select(*on).distinct()), on, "left_semi")
        if self.append_only:
            return versions.select(*self.schema.names)
        return latest_per_key(versions, self.keys, "_batch").select(*self.schema.names)

    def write(self, rows: DataFrame, batch_id: int) -> None:
        rows.select(*self.schema.names).write.mode("overwrite").parquet(f"{self.path}/_batch={batch_id}")
        if self.compact_every and (batch_id + 1) % self.compact_every == 0:
            self.compact(rows.sparkSession, batch_id)

    def compact(self, spark: SparkSession, batch_id: int) -> None:
        """Write the current rows after ``batch_id`` as a snapshot.  It is
        built from an earlier snapshot, so a replayed batch can rewrite its
        own snapshot; it is used only once its success marker exists."""
        current = self.read(spark, before=batch_id + 1, base_before=batch_id)
        current.write.mode("overwrite").parquet(f"{self.snapshot_root}/upto={batch_id}")
