"""Stored tables: Parquet locations under the cluster's shared folder."""

from __future__ import annotations

import hashlib
import os
import tempfile
import time
import uuid

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Stored tables, checkpoints and streaming state live under it, never in a
    machine-local temporary folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for tables and state")
        # A single-machine session has no shared storage: a fresh folder of
        # its own is the shared folder.
        root = tempfile.mkdtemp(prefix="martlet-")
        spark.conf.set("spark.checkpoint.dir", root)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def dataset_root(spark: SparkSession, source_dir: str) -> str:
    """A folder of stored tables for the data in ``source_dir``, under the
    shared root, so that tables built from different inputs never mix."""
    path = spark._jvm.org.apache.hadoop.fs.Path(source_dir.rstrip("/"))
    qualified = path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toString()
    tag = hashlib.sha1(qualified.encode("utf-8")).hexdigest()[:12]
    name = os.path.basename(source_dir.rstrip("/")) or "data"
    return f"{shared_root(spark)}/martlet/{name}-{tag}"


def input_fingerprint(spark: SparkSession, paths: Sequence[str], settings: object) -> str:
    """A digest of input files and settings: equal as long as neither changes.

    Files count by path, length and time of change. Spark lists them and reads
    none of their content.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(paths))
    each = F.xxhash64("path", "length", "modificationTime")
    found = files.agg(F.count("*"), F.sum("length"), F.bit_xor(each), F.sum(F.shiftright(each, 20))).first()
    return hashlib.sha1(repr((tuple(found), settings)).encode("utf-8")).hexdigest()[:16]


def write_table(df: DataFrame, location: str, fingerprint: str = "") -> None:
    """Write ``df`` as a new version of the Parquet table at ``location``. The
    version keeps the ``fingerprint`` of what it was built from, if given.

    Versions are folders named by time. A version counts once its write has
    ended, so a write that breaks off leaves the table as it was, and readers
    of an earlier version keep their files. Earlier versions are left to the
    owner of the shared folder to remove.
    """
    df.write.parquet(f"{location}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}-{fingerprint}")


def _current_version(spark: SparkSession, location: str, fingerprint: str = "") -> str | None:
    """The latest version, of those built from what ``fingerprint`` says if given."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{location}/*{fingerprint}/_SUCCESS")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern)
    return max((status.getPath().getParent().toString() for status in found or ()), default=None)


def _read_version(spark: SparkSession, version: str, schema: T.StructType | None) -> DataFrame:
    return (spark.read if schema is None else spark.read.schema(schema)).parquet(version)


def read_stored(spark: SparkSession, location: str, schema: T.StructType | None = None) -> DataFrame:
    """Read the current version of a stored table, with its declared schema when given."""
    version = _current_version(spark, location)
    if version is None:
        raise FileNotFoundError(f"no stored table at {location}")
    return _read_version(spark, version, schema)


def stored_or_built(
    spark: SparkSession, location: str, fingerprint: str, build: Callable[[], DataFrame], schema: T.StructType | None = None, anew: bool = False
) -> DataFrame:
    """The stored table that was built from what ``fingerprint`` says. If there is
    none, or it is wanted ``anew``, ``build`` makes it and it is stored."""
    version = _current_version(spark, location, fingerprint)
    if version is None or anew:
        write_table(build(), location, fingerprint)
        version = _current_version(spark, location, fingerprint)
    return _read_version(spark, version, schema)
