"""Sharding by sampled splitters: shards of nearly equal size in bytes.

Documents are keyed by a hash of their text, so equal texts stay together. A
sample of keys, drawn in proportion to size, gives the quantiles that cut the key
range into many small ranges. A range that turns out overfull is subdivided; only
a text whose copies outgrow a whole shard is spread over several. The ranges,
whose number depends on the parameters and not on the data, are then packed into
shards, the largest first. Slots number the documents of a shard without gaps.

A null text counts as empty. Repeated rows are separate documents with slots of
their own. An empty table gives an empty result.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlet.llm.tables import cut_lineage, read_table

#: Bytes that each record takes besides its text.
RECORD_OVERHEAD = 8
#: Key ranges per shard, and sampled keys per range.
RANGES_PER_SHARD = 64
SAMPLES_PER_RANGE = 16


def _splitters(records: DataFrame, total: int, ranges: int) -> np.ndarray:
    """Quantile boundaries from a size-weighted sample of keys. The sample has
    about ``ranges * SAMPLES_PER_RANGE`` keys, whatever the input."""
    chance = F.col("size") * (ranges * SAMPLES_PER_RANGE / total)
    drawn = np.sort([row[0] for row in records.where(F.rand(seed=7) < chance).select("key").collect()])
    if len(drawn) == 0:
        return np.zeros(0, dtype=np.int64)
    at = (np.arange(1, ranges) * len(drawn)) // ranges
    return np.unique(drawn[at]).astype(np.int64)


def _pack(parts: list[tuple], shards: int) -> list[tuple]:
    """Each part's shard and first slot, packing the largest parts first."""
    load = [(0, shard) for shard in range(shards)]
    rows = [0] * shards
    placed = []
    for part, size, count in sorted(parts, key=lambda p: (-p[1], p[0])):
        filled, shard = heapq.heappop(load)
        placed.append((part, shard, rows[shard]))
        rows[shard] += count
        heapq.heappush(load, (filled + size, shard))
    return placed


def assign_shards(docs: DataFrame, shards: int = 24) -> DataFrame:
    """``(doc_id, size, text_crc32, shard, slot)`` for every document."""
    text = F.coalesce("text", F.lit(""))
    records = cut_lineage(
        docs.select(
            "doc_id",
            (F.octet_length(text).cast("long") + RECORD_OVERHEAD).alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("key"),
        )
    )
    total = records.agg(F.sum("size")).first()[0] or 1
    fair = total / shards
    bounds = _splitters(records, total, shards * RANGES_PER_SHARD)

    @F.pandas_udf("int")
    def key_range(keys: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in keys:
            yield pd.Series(np.searchsorted(bounds, batch.to_numpy(), side="left").astype(np.int32))

    ranged = cut_lineage(records.withColumn("range", key_range("key")))
    # Texts whose copies outgrow a shard are at most as many as there are shards.
    heavy = ranged.groupBy("key").agg(F.sum("size").alias("weight")).where(F.col("weight") > fair)
    heavy = F.broadcast(cut_lineage(heavy.withColumn("spread", F.ceil(F.col("weight") / fair * 8))))
    full = ranged.join(heavy, "key", "left_anti").groupBy("range").agg(F.ceil(F.sum("size") / fair * 8).alias("pieces"))
    full = F.broadcast(cut_lineage(full))
    # A part is a range, or a piece of an overfull one, or a share of one heavy text.
    parted = ranged.join(heavy, "key", "left").join(full, "range", "left").select(
        "doc_id",
        "size",
        "text_crc32",
        "key",
        F.when(F.col("spread").isNotNull(), F.xxhash64("key", F.pmod(F.xxhash64("doc_id"), "spread")))
        .otherwise(F.xxhash64("range", F.pmod(F.xxhash64("key"), "pieces")))
        .alias("part"),
    )
    parted = cut_lineage(parted)
    parts = [tuple(row) for row in parted.groupBy("part").agg(F.sum("size"), F.count("*")).collect()]
    places = docs.sparkSession.createDataFrame(_pack(parts, shards), "part long, shard int, first_slot long")
    order = F.row_number().over(Window.partitionBy("part").orderBy("key", "doc_id")) - 1
    return (
        parted.withColumn("within", order)
        .join(F.broadcast(places), "part")
        .select("doc_id", "size", "text_crc32", "shard", (F.col("first_slot") + F.col("within")).alias("slot"))
    )


def write_shards(docs: DataFrame, path: str, shards: int = 24) -> None:
    """Write the documents as one folder of Parquet files per shard."""
    docs.join(assign_shards(docs, shards).select("doc_id", "shard", "slot"), "doc_id").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shard and slot of every row of the ``documents`` table. ``law`` says what
    holds for the shards: their sizes in bytes are nearly equal."""
    return assign_shards(read_table(spark, source_dir, "documents")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
