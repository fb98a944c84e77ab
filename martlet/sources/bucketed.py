"""Rows kept by batch and bucketed by one key.

Rows are shuffled by the key once, when they are written. Joins and groupings by
that key over any number of batches then read each bucket where it lies. The
session's catalog holds the table's definition, which a later session makes again
from the folder.
"""

from __future__ import annotations

import hashlib

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlet.sources.versioned import Markers

BATCH = "batch"


class BucketedRows:
    """A growing table under ``root``, partitioned by batch and bucketed by ``key``.

    Tables with the same number of buckets join without a shuffle. The number is
    the session's shuffle partitions when the first batch is written.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, key: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.key = key
        self.name = f"martlet_rows_{hashlib.sha1(self.root.encode()).hexdigest()[:16]}"
        self._buckets: int | None = None

    def _defined(self) -> int:
        """Put the table into the catalog if it isn't there; its number of buckets."""
        if self._buckets is None:
            marker = Markers(self.spark, f"{self.root}/rows/_buckets")
            if not marker.numbers():
                marker.add(int(self.spark.conf.get("spark.sql.shuffle.partitions")))
            self._buckets = max(marker.numbers())
            place = f"{self.root}/rows".replace("\\", "\\\\").replace("'", "\\'")
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.schema)
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.name} ({columns}, {BATCH} BIGINT) USING parquet "
                f"OPTIONS (compression 'zstd') PARTITIONED BY ({BATCH}) CLUSTERED BY ({self.key}) INTO {self._buckets} BUCKETS "
                f"LOCATION '{place}'"
            )
            self.spark.catalog.recoverPartitions(self.name)
        return self._buckets

    def write(self, rows: DataFrame, batch: int, in_place: bool = False) -> None:
        """Write the rows of a batch; writing a batch again replaces them. Rows that
        come from a table with the same key and buckets can stay ``in_place``: they
        aren't shuffled again."""
        buckets = self._defined()
        dealt = rows.select(*self.schema.names)
        if not in_place:
            dealt = dealt.repartition(buckets, self.key)
        # A micro-batch belongs to a session of its own, which shares the catalog.
        session, view = rows.sparkSession, f"{self.name}_new"
        dealt.createOrReplaceTempView(view)
        session.sql(f"INSERT OVERWRITE TABLE {self.name} PARTITION ({BATCH} = {batch}) SELECT * FROM {view}")
        session.catalog.dropTempView(view)
        self.spark.catalog.refreshTable(self.name)

    def read(self, upto: int) -> DataFrame:
        """The rows of all batches up to ``upto``, with their batch."""
        self._defined()
        return self.spark.table(self.name).where(F.col(BATCH) <= upto)

    def added(self, batch: int) -> DataFrame:
        """The rows of one batch."""
        return self.read(batch).where(F.col(BATCH) == batch)

    def read_touched(self, batch: int, by: Sequence[BucketedRows]) -> DataFrame:
        """The rows up to ``batch`` whose key the batch added to one of the tables
        ``by``, which have this key and these buckets too. Rows without a key are
        all given, if this table is among them.

        Only the batch's keys are held in memory; the rows stream past them, neither
        shuffled nor sorted.
        """
        rows, found = self.read(batch), F.col(self.key).isNull() if self in by else F.lit(False)
        for i, table in enumerate(by):
            keys = table.added(batch).select(self.key).distinct().withColumn(f"touched_{i}", F.lit(True))
            rows = rows.join(keys.hint("shuffle_hash"), self.key, "left")
            found = found | F.col(f"touched_{i}").isNotNull()
        return rows.where(found).select(*self.schema.names, BATCH)
