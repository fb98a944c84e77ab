"""Approximate nearest neighbours by inner product, over graphs built by NN-descent.

Equal vectors are one node. Nodes are dealt by hash into shards of bounded size. A
shard's graph starts with random neighbours; then, round by round, each node's list
is joined with those of its neighbours, and the nearest nodes found stay. Every
round is a Spark job over stored lists, so a lost executor costs part of one round.

A query goes to every shard, follows the graph greedily from some random nodes and
brings back the best, scored anew in double precision on the original vectors. The
size of shards grows with the root of the number of vectors, and so does the number
of shards; neither a task nor the copies of a query grow faster than that.

Vectors that are null, empty or zero, or hold a null or non-finite component, take no
part, nor do rows without an id. Of rows with one id but different vectors the
smallest vector counts. Vectors meet only those of their own length. Ties go to
smaller ids. Other columns are ignored, and an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, sqrt

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlet.llm.neighbour_graph import descend, greedy_search, with_reverse
from martlet.llm.tables import cut_lineage, read_table

#: Neighbours kept for each node, and rounds of looking at theirs.
NEIGHBOURS = 20
ROUNDS = 6
#: Nodes that a query keeps in view in each shard.
SEARCH_WIDTH = 128
#: Nodes of a shard: this many times the root of their number, but no fewer than the least.
SHARD_FACTOR = 36
LEAST_SHARD = 4096
#: Queries that are sent to one task, about, and searched at once.
TASK_QUERIES = 500_000
BATCH_CELLS = 1 << 22


def usable_vectors(rows: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``(id, vector, key, length)``: vectors as their bytes, with a digest."""
    double = "array<double>" == rows.schema[vector_column].dataType.simpleString()
    kind, width = (pa.float64(), 8) if double else (pa.float32(), 4)

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1).filter(batch.column(1).is_valid())
            ids = batch.column(0).filter(batch.column(1).is_valid())
            lengths = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
            ends = np.concatenate([[0], np.cumsum(lengths)])
            # Adding nothing turns negative zeros into zeros, so that equal vectors have equal bytes.
            values = lists.flatten().cast(kind).to_numpy(zero_copy_only=False) + 0
            odd = np.concatenate([[0], np.cumsum(~np.isfinite(values))])[ends]
            set_ = np.concatenate([[0], np.cumsum(values != 0)])[ends]
            data = [None, pa.py_buffer((ends * width).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(values))]
            vectors = pa.Array.from_buffers(pa.binary(), len(lists), data)
            good = pa.array((np.diff(odd) == 0) & (np.diff(set_) > 0))
            yield pa.record_batch([ids.filter(good), vectors.filter(good)], names=["id", "vector"])

    chosen = rows.select(F.col(id_column).cast("long"), vector_column).where(F.col(id_column).isNotNull())
    converted = chosen.mapInArrow(convert, "id long, vector binary")
    one = converted.groupBy("id").agg(F.min("vector").alias("vector"))
    return one.select("id", "vector", F.unhex(F.md5("vector")).alias("key"), (F.octet_length("vector") / width).cast("int").alias("length"))


def _matrix(column: pd.Series, kind: str) -> np.ndarray:
    """Rows of equal length from their bytes."""
    return np.frombuffer(b"".join(column), dtype=kind).reshape(len(column), -1)


def _smallest_ids(rows: DataFrame, count: int) -> DataFrame:
    """The ``count`` smallest ids of each key. Many parts of a key are cut first, so
    no task sorts all copies of a common vector."""
    part = F.row_number().over(Window.partitionBy("key", F.pmod(F.xxhash64("id"), F.lit(64))).orderBy("id"))
    whole = F.row_number().over(Window.partitionBy("key").orderBy("id"))
    first = rows.select("key", "id").withColumn("n", part).where(F.col("n") <= count).withColumn("n", whole).where(F.col("n") <= count)
    return first.groupBy("key").agg(F.sort_array(F.collect_list("id")).alias("ids"))


@dataclass(frozen=True)
class VectorIndex:
    """Nodes ``(shard, node, vector, ids)`` and their neighbours ``(shard, node, near)``,
    which count the shard's nodes in the order of ``node``."""

    nodes: DataFrame
    lists: DataFrame
    shards: int
    kind: str
    copies: int

    def search(self, queries: DataFrame, count: int, width: int = SEARCH_WIDTH) -> DataFrame:
        """``(query_id, rank, vec_id, score)``: the nearest ``count`` rows found for each
        of ``queries`` (``query_id`` and ``embedding``), other than the row of its id."""
        if count >= self.copies:
            raise ValueError(f"the index keeps {self.copies} ids of equal vectors, too few for {count} neighbours")
        asked = cut_lineage(usable_vectors(queries, "query_id", "embedding"))
        distinct = asked.groupBy("key").agg(F.first("vector").alias("vector"), F.first("length").alias("length"))
        blocks = ceil(max(1, asked.count()) / TASK_QUERIES)
        block = F.pmod(F.xxhash64("key"), F.lit(blocks))
        sent = distinct.select("key", "vector", block.alias("block"), F.explode(F.sequence(F.lit(0), F.lit(self.shards - 1))).alias("part"), "length")
        sent = sent.select("key", "vector", "block", (F.col("part") + F.col("length").cast("long") * self.shards).alias("shard"))
        graph = self.nodes.join(self.lists, ["shard", "node"]).withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
        kind = self.kind

        def look(own: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
            if own.empty or wanted.empty:
                return pd.DataFrame({"key": [], "score": [], "ids": []})
            own = own.sort_values("node")
            exact, asked_for = _matrix(own["vector"], kind), _matrix(wanted["vector"], kind)
            vectors = exact.astype(np.float32)
            graph = with_reverse(vectors, _matrix(own["near"], "i4"), 2 * NEIGHBOURS)
            starts = np.random.default_rng(1).permutation(len(own))[:width]
            first, ids, keys, found = own["node"].to_numpy(), own["ids"].to_numpy(), wanted["key"].to_numpy(), []
            step = max(1, BATCH_CELLS // max(len(own), 64 * width))
            for a in range(0, len(wanted), step):
                some = asked_for[a : a + step]
                near, _ = greedy_search(vectors, graph, some.astype(np.float32), starts, width)
                scores = np.einsum("ij,ikj->ik", some.astype(np.float64), exact[near].astype(np.float64))
                scores[near < 0] = -np.inf
                order = np.lexsort((first[near], -scores))[:, : count + 1]
                near, scores = np.take_along_axis(near, order, 1), np.take_along_axis(scores, order, 1)
                query, place = np.nonzero(scores > -np.inf)
                found.append(pd.DataFrame({"key": keys[a + query], "score": scores[query, place], "ids": ids[near[query, place]]}))
            return pd.concat(found)

        grouped = graph.groupBy("shard", "block").cogroup(sent.groupBy("shard", "block"))
        found = grouped.applyInPandas(look, "key binary, score double, ids array<long>")

        def best(rows: DataFrame, by: str, tie: str, most: int) -> DataFrame:
            rank = F.row_number().over(Window.partitionBy(by).orderBy(F.desc("score"), tie))
            return rows.withColumn("rank", rank).where(F.col("rank") <= most)

        nodes = best(found.withColumn("first", F.get("ids", F.lit(0))), "key", "first", count + 1)
        rows = best(nodes.select("key", "score", F.explode("ids").alias("vec_id")), "key", "vec_id", count + 1)
        pairs = asked.select(F.col("id").alias("query_id"), "key").join(rows.drop("rank"), "key").where("vec_id != query_id")
        return best(pairs, "query_id", "vec_id", count).select("query_id", "rank", "vec_id", "score")


def build_index(rows: DataFrame, copies: int, neighbours: int = NEIGHBOURS, rounds: int = ROUNDS, least_shard: int = LEAST_SHARD) -> VectorIndex:
    """An index of all vectors in ``rows`` (``vec_id`` and ``embedding``). Of equal
    vectors it keeps the ``copies`` smallest ids, more than a search may ask for."""
    kind = "f8" if rows.schema["embedding"].dataType.simpleString() == "array<double>" else "f4"
    usable = cut_lineage(usable_vectors(rows, "vec_id", "embedding"))
    distinct = usable.groupBy("key").agg(F.min("id").alias("node"), F.first("vector").alias("vector"), F.first("length").alias("length"))
    number = usable.select("key").distinct().count()
    shards = ceil(max(1, number) / max(least_shard, SHARD_FACTOR * sqrt(number)))
    shard = F.pmod(F.xxhash64("key"), F.lit(shards)) + F.col("length").cast("long") * shards
    nodes = cut_lineage(distinct.join(_smallest_ids(usable, copies), "key").select(shard.alias("shard"), "node", "vector", "ids"))

    def improve(own: pd.DataFrame, lists: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values("node")
        count, vectors = len(own), _matrix(own["vector"], kind).astype(np.float32)
        if lists.empty:
            graph = np.random.default_rng(count).integers(0, count, (count, neighbours))
            graph[graph == np.arange(count)[:, None]] = -1
        else:
            graph = _matrix(lists.sort_values("node")["near"], "i4").astype(np.int64)
        near = descend(vectors, graph).astype(np.int32)
        return pd.DataFrame({"shard": own["shard"].to_numpy(), "node": own["node"].to_numpy(), "near": [row.tobytes() for row in near]})

    fields = "shard long, node long, near binary"
    lists = rows.sparkSession.createDataFrame([], fields)
    vectors = nodes.select("shard", "node", "vector")
    for _ in range(rounds):
        joined = vectors.groupBy("shard").cogroup(lists.groupBy("shard"))
        lists = cut_lineage(joined.applyInPandas(improve, fields))
    return VectorIndex(nodes, lists, shards, kind, copies)


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest rows of the ``embeddings`` table for one in 20 of its rows."""
    rows = read_table(spark, source_dir, "embeddings").select("vec_id", "embedding")
    queries = rows.where(F.col("vec_id") % 20 == 0).withColumnRenamed("vec_id", "query_id")
    return build_index(rows, copies=21).search(queries, 20)
