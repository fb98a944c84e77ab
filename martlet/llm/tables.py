"""Reading text tables and cutting lineage, shared by the operators here."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.sources.store import shared_root

#: Narrow rows that a join may send to every executor, at most.
BROADCAST_ROWS = 500_000


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in ``source_dir``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept as a table in the shared folder, so that a
    lost executor costs a reread and not the whole chain before it.

    Unlike a checkpoint, a table doesn't carry the plan's constraints along,
    which would grow with every pass of a loop until the driver runs out of memory.
    """
    path = f"{shared_root(df.sparkSession)}/steps/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def if_small(df: DataFrame) -> DataFrame:
    """``df``, a frame of ids and numbers, to be broadcast if its rows are few
    enough. The texts on the other side of the join are then not shuffled."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` isn't in ``dropped``."""
    return docs.join(if_small(cut_lineage(dropped.select("doc_id").distinct())), "doc_id", "left_anti")
