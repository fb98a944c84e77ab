"""Session settings the jobs are designed for.

The jobs take whatever session they are given; these are the settings that
matter at scale, for a session builder to apply.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED = {
    # Re-plan at run time: coalesce small shuffle partitions, split skewed
    # join partitions (one customer or order can hold a large share of rows).
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Timestamps are without time zone end to end; pin the session zone so
    # date functions on them never depend on the machine.
    "spark.sql.session.timeZone": "UTC",
    # Streaming state kept in RocksDB scales past executor memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def apply_recommended(builder: SparkSession.Builder, shuffle_partitions: int | None = None) -> SparkSession.Builder:
    """Add the recommended settings to a session builder. Size
    ``shuffle_partitions`` so one partition of the largest shuffle (orders
    with their facts) fits an executor core's memory, e.g. input bytes / 128 MB."""
    for key, value in RECOMMENDED.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder
