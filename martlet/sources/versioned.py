"""Versioned Parquet tables with a commit ledger.

Each commit writes a complete new version to ``<root>/v=<n>`` and then an
empty marker file ``<root>/_commits/<n>``; readers take the highest committed
version. A crash between the two writes leaves the old version current, and
repeating the commit with the same number overwrites the half-written one,
so a job that re-runs a step after a failure never sees partial data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class Markers:
    """Empty marker files named by number in one folder of the table's file
    system (local disk, HDFS or object store, as the path says)."""

    def __init__(self, spark: SparkSession, folder: str):
        jvm = spark.sparkContext._jvm
        self._path = jvm.org.apache.hadoop.fs.Path(folder)
        self._fs = self._path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._jvm = jvm

    def numbers(self) -> set[int]:
        if not self._fs.exists(self._path):
            return set()
        names = [status.getPath().getName() for status in self._fs.listStatus(self._path)]
        return {int(n) for n in names if n.isdigit()}

    def add(self, number: int) -> None:
        self._fs.create(self._jvm.org.apache.hadoop.fs.Path(self._path, str(number)), True).close()

    def remove(self, number: int) -> None:
        self._fs.delete(self._jvm.org.apache.hadoop.fs.Path(self._path, str(number)), False)


class VersionedTable:
    """A table whose versions are numbered by the batch that wrote them."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self._written_this_run: list[int] = []
        self._versions: set[int] | None = None
        self._markers = Markers(spark, f"{self.root}/_commits")

    def _version_path(self, version: int) -> str:
        return f"{self.root}/v={version}"

    def committed_versions(self) -> list[int]:
        """Committed versions, read from storage once and then kept up to
        date by this object's own commits (one writer per table)."""
        if self._versions is None:
            self._versions = self._markers.numbers()
        return sorted(self._versions)

    def latest_version(self, at_most: int | None = None) -> int | None:
        """The highest committed version, or the highest not above ``at_most``."""
        versions = [v for v in self.committed_versions() if at_most is None or v <= at_most]
        return versions[-1] if versions else None

    def read(self, at_most: int | None = None) -> DataFrame | None:
        """The latest committed version not above ``at_most``; None if there
        is none."""
        version = self.latest_version(at_most)
        if version is None:
            return None
        reader = self.spark.read if self.schema is None else self.spark.read.schema(self.schema)
        return reader.parquet(self._version_path(version))

    def read_or_empty(self, at_most: int | None = None) -> DataFrame:
        current = self.read(at_most)
        if current is not None:
            return current
        if self.schema is None:
            raise ValueError(f"{self.root} has no committed version and no schema")
        return self.spark.createDataFrame([], self.schema)

    def commit(self, df: DataFrame, version: int) -> DataFrame:
        """Write ``df`` as ``version``, mark it committed, and return it as
        read back from storage."""
        out = df if self.schema is None else df.select(*[F.col(f.name).cast(f.dataType) for f in self.schema])
        out.write.mode("overwrite").option("compression", "zstd").parquet(self._version_path(version))
        self._markers.add(version)
        self.committed_versions()
        self._versions.add(version)
        if version not in self._written_this_run:
            self._written_this_run.append(version)
        self._drop_superseded()
        return self.read(version)

    def upsert(
        self,
        changed: DataFrame,
        keys: list[str],
        version: int,
        base: int | None,
        touched: DataFrame | None = None,
    ) -> DataFrame:
        """Commit ``version`` as version ``base`` with the rows whose ``keys``
        appear in ``touched`` (default: in ``changed``) replaced by the rows of
        ``changed``. A touched key without a row in ``changed`` is deleted.
        Starting from an explicit base keeps a repeated commit idempotent."""
        touched = (touched if touched is not None else changed).select(*keys).distinct()
        current = self.read(base) if base is not None else None
        if current is None:
            return self.commit(changed, version)
        # Keys compare null-safely: a null key value is a key of its own.
        renamed = touched.select(*[F.col(k).alias(f"_touched_{k}") for k in keys])
        condition = [current[k].eqNullSafe(renamed[f"_touched_{k}"]) for k in keys]
        kept = current.join(renamed, condition, "left_anti")
        return self.commit(kept.unionByName(changed.select(*current.columns)), version)

    def _drop_superseded(self) -> None:
        """Remove versions this object wrote earlier in the same run once a
        newer one is committed; versions from other runs are left alone."""
        if len(self._written_this_run) < 3:
            return
        stale = self._written_this_run[:-2]
        self._written_this_run = self._written_this_run[-2:]
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for version in stale:
            self._markers.remove(version)
            path = jvm.org.apache.hadoop.fs.Path(self._version_path(version))
            path.getFileSystem(conf).delete(path, True)
            self._versions.discard(version)


class BatchLedger:
    """Append-only record of applied batch numbers, one marker per batch,
    never pruned. Read from storage once, then kept by this object."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._applied: set[int] | None = None
        self._markers = Markers(spark, self.root)

    def applied(self) -> list[int]:
        if self._applied is None:
            self._applied = self._markers.numbers()
        return sorted(self._applied)

    def record(self, batch_id: int) -> None:
        self._markers.add(batch_id)
        self.applied()
        self._applied.add(batch_id)
